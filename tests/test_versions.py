"""Output and progress kept between runs in a folder that the caller names."""

import pytest
from pyspark.sql import functions as F

from adpulse.functions.kpi import KPI_NAMES
from adpulse.operators import geo, kpi
from adpulse.plans import daily, ingest, profiles, publish
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log
from adpulse.sources.sinks import read_partitioned_json, write_partitioned_json
from adpulse.sources.versions import commit_version, current_version, new_version
from adpulse.streaming import jobs as streaming


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_last_complete_run_is_current(spark, scratch):
    assert current_version(spark, scratch) is None
    for rows in (5, 2):
        path = new_version(scratch)
        spark.range(rows).write.parquet(path)
        commit_version(spark, scratch, path)
    spark.range(1).write.parquet(new_version(scratch))  # a run that stopped before it was recorded
    assert spark.read.parquet(current_version(spark, scratch)).count() == 2


def test_null_and_empty_keys_stay_apart_in_json(spark, scratch):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "007", None)], "n long, province string, city string")
    write_partitioned_json(rows, f"{scratch}/report", ["province", "city"])
    assert _same(read_partitioned_json(spark, f"{scratch}/report", rows, ["province", "city"]), rows)


def test_publishing_again_replaces_the_report(spark, small_dir, medium_dir, scratch):
    publish.location_kpis(spark, medium_dir, scratch)
    report = publish.location_kpis(spark, small_dir, scratch)
    keys = kpi.DIMENSIONS["location"]
    assert _same(read_partitioned_json(spark, current_version(spark, scratch), report, keys), report)


@pytest.mark.parametrize("job", [
    ingest.incremental_ingest_new_files, profiles.merge_daily_user_profiles,
    streaming.streaming_ingest_ad_log, streaming.streaming_event_tags, streaming.streaming_location_kpis,
])
def test_a_second_call_adds_nothing(spark, small_dir, scratch, job):
    fresh = job(spark, small_dir, scratch).collect()
    assert len(fresh) > 0
    assert sorted(map(repr, job(spark, small_dir, scratch).collect())) == sorted(map(repr, fresh))


def test_daily_batch_takes_the_last_full_day_and_goes_on_from_the_refreshed_cache(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir).where(F.col("source_file").contains("/dt=2026-03-08/"))
    events = parse_ad_log(lines)
    outputs = {r.step: r for r in daily.daily_batch_run(spark, small_dir, scratch).collect()}
    assert _same(spark.read.parquet(outputs["ingest"].path), events)
    for dimension, keys in kpi.DIMENSIONS.items():
        report = kpi.dimension_report(events, dimension).select(*keys, *KPI_NAMES)
        assert _same(read_partitioned_json(spark, outputs[dimension].path, report, keys), report)
    cache, replies = tables.area_cache(spark, small_dir), tables.geocode_replies(spark, small_dir)
    first = spark.read.parquet(outputs["area_cache"].path)
    assert _same(first.select("geohash", "areas"), geo.refresh_area_cache(events, cache, replies).select("geohash", "areas"))
    # An earlier day finds the cells that the first run added.
    config = daily.DailyConfig(data_dir=small_dir, output_dir=scratch, day="2026-03-03")
    second = {r.step: r.path for r in daily.run_daily_batch(spark, config).collect()}["area_cache"]
    assert first.select("geohash").exceptAll(spark.read.parquet(second).select("geohash")).count() == 0


def test_stream_closes_hours_with_the_batch_values(spark, small_dir):
    closed = streaming.streaming_hourly_kpis_watermarked(spark, small_dir)
    events = parse_ad_log(tables.ad_log_lines(spark, small_dir))
    batch = {r.hour: r for r in kpi.hourly_kpis(events).collect()}
    rows = closed.collect()
    assert len(rows) > 0
    for row in rows:
        assert [row[n] for n in KPI_NAMES] == pytest.approx([batch[row.hour][n] for n in KPI_NAMES], rel=1e-9)
