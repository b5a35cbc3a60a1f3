"""Physical plan shape: pruned scans, no Python evaluation, broadcast lookups, one shuffle per report."""

import io
from contextlib import redirect_stdout

import pytest

from adpulse.plans import audience, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_reads_only_its_columns_and_shuffles_once(spark, small_dir):
    plan = _plan(reports.location_kpis(spark, small_dir))
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema:"))
    assert schema.count(":") - 1 == 10
    details = [line for line in plan.splitlines() if line.startswith("(")]
    assert sum(" Exchange" in line for line in details) == 1
    assert "partial_count" in plan


def test_dictionary_lookup_is_a_broadcast_join(spark, small_dir):
    plan = _plan(reports.media_kpi_vectors(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_top_keywords_per_province_limits_before_shuffle(spark, small_dir):
    plan = _plan(audience.top_keywords_by_province(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_broadcast_needs_a_small_measured_size(spark):
    from adpulse.session import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(10).withColumnRenamed("id", "k")
    events = spark.range(1000).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in _plan(events.join(broadcast_if_small(small), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in _plan(events.join(broadcast_if_small(big, max_bytes=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_coordinate_parse_is_not_copied_into_scan_filters(spark, small_dir):
    from adpulse.operators import geo
    from adpulse.sources import tables

    plan = _plan(geo.refresh_area_cache(tables.ad_events(spark, small_dir), tables.area_cache(spark, small_dir),
                                        tables.geocode_replies(spark, small_dir)))
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions and max(line.count("RLIKE") for line in conditions) <= 4
