"""Streaming jobs across restarts: nothing lost, nothing repeated."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from adpulse.operators import kpi, tagging
from adpulse.plans.ingest import LINE_KEYS
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log
from adpulse.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(df, folder, files=None):
    """Write rows (of some source files) into the watched folder as one new Parquet file."""
    part = df if files is None else df.where(F.col("source_file").isin(files))
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(part.select("source_file", "line_no", "value").toPandas(), preserve_index=False)
    pq.write_table(table, f"{folder}/lines-{time.time_ns()}.parquet")


def _arrive(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    return lines, files[: len(files) // 2], files[len(files) // 2:]


def test_stream_ingest_resumes_after_restart(spark, small_dir, scratch):
    lines, first, second = _arrive(spark, small_dir, scratch)
    src = f"{scratch}/incoming"
    _land(lines, f"{src}/a", first)
    jobs.start_ingest(jobs.line_stream(spark, f"{src}/a", "*.parquet"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _land(lines, f"{src}/a", second)
    jobs.start_ingest(jobs.line_stream(spark, f"{src}/a", "*.parquet"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out").select(*LINE_KEYS, *AD_LOG_COLUMNS)
    assert _same(got, parse_ad_log(lines, keep=LINE_KEYS))


def test_stream_kpis_do_not_double_count(spark, small_dir, scratch):
    lines, first, second = _arrive(spark, small_dir, scratch)
    src = f"{scratch}/incoming"
    _land(lines, src, first)
    jobs.start_location_kpis(jobs.line_stream(spark, src), f"{scratch}/report", f"{scratch}/ck").awaitTermination()
    _land(lines, src, second)
    jobs.start_location_kpis(jobs.line_stream(spark, src), f"{scratch}/report", f"{scratch}/ck").awaitTermination()
    jobs.start_location_kpis(jobs.line_stream(spark, src), f"{scratch}/report", f"{scratch}/ck").awaitTermination()
    got = jobs.read_report(spark, f"{scratch}/report")
    assert _same(got, kpi.dimension_report(parse_ad_log(lines), "location"))


def test_stream_tags_equal_batch_tags(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir)
    dict_lines = tables.app_dict_lines(spark, small_dir)
    jobs.start_event_tags(jobs.line_stream(spark, small_dir, "ad_log_lines.parquet"), dict_lines,
                          f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    batch = tagging.event_tags(parse_ad_log(lines, keep=LINE_KEYS), dict_lines, keep=LINE_KEYS)
    assert _same(got, batch)


def test_watermark_drops_rows_later_than_the_limit(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir)
    parsed = parse_ad_log(lines, keep=("source_file", "line_no", "value"))
    src = f"{scratch}/incoming"
    # First a batch of recent events, then a file holding only events far older.
    recent = parsed.where(F.col("requestdate") >= "2026-03-08").select("source_file", "line_no", "value")
    old = parsed.where(F.col("requestdate").between("2026-03-02 00:00:00", "2026-03-02 23:59:59")).select(
        "source_file", "line_no", "value")
    _land(recent, src)
    jobs.start_hourly_kpis(jobs.line_stream(spark, src), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    _land(old, src)
    jobs.start_hourly_kpis(jobs.line_stream(spark, src), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    hours = spark.read.parquet(f"{scratch}/out")
    assert hours.count() > 0
    assert hours.where(F.col("hour") < "2026-03-03").count() == 0
    assert old.count() > 0


def test_a_date_in_the_far_future_closes_no_hour(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    # Made up: a copy of one line that claims to be from 2099.
    odd = parse_ad_log(lines, keep=("source_file", "value")).where(F.col("source_file") == files[0]).where("requestdate > '2026'").limit(1)
    odd = odd.select("source_file", F.lit(-1).cast("long").alias("line_no"), F.expr("replace(value, requestdate, '2099-01-01 00:00:00')").alias("value"))
    hours = []
    for name, first in (("plain", lines.where(F.col("source_file") == files[0])), ("odd", lines.where(F.col("source_file") == files[0]).unionByName(odd))):
        for part in (first, lines.where(F.col("source_file") != files[0])):
            _land(part, f"{scratch}/{name}/in")
            jobs.start_hourly_kpis(jobs.line_stream(spark, f"{scratch}/{name}/in"), f"{scratch}/{name}/out", f"{scratch}/{name}/ck").awaitTermination()
        hours.append(sorted(map(str, spark.read.parquet(f"{scratch}/{name}/out").collect())))
    assert hours[0] == hours[1] and len(hours[0]) > 50
    assert [(r.source_file, r.rows, r.latest) for r in jobs.future_rows(odd).collect()] == [(files[0], 1, "2099-01-01 00:00:00")]
