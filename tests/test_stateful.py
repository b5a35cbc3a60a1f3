"""Incremental ingest, daily profile merges and the area-cache refresh across reruns."""

import datetime

from pyspark.sql import functions as F

from adpulse.functions.numbers import parse_log_timestamp
from adpulse.operators import geo, tagging
from adpulse.plans import profiles
from adpulse.plans.ingest import LINE_KEYS, ingest_new_files, read_incremental_table
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log
from adpulse.sources.sinks import write_parquet


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_ingest_over_arriving_files(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    table = f"{scratch}/table"
    assert ingest_new_files(spark, lines.where(F.col("source_file").isin(first)), table) is not None
    assert ingest_new_files(spark, lines, table) is not None
    assert ingest_new_files(spark, lines, table) is None
    got = read_incremental_table(spark, table).select(*LINE_KEYS, *AD_LOG_COLUMNS)
    assert _same(got, parse_ad_log(lines, keep=LINE_KEYS))
    assert len(second) > 0


def test_stopped_run_is_redone_not_repeated(spark, small_dir, scratch):
    lines = tables.ad_log_lines(spark, small_dir)
    table = f"{scratch}/table"
    # A run that stopped after writing its rows but before recording its files.
    write_parquet(parse_ad_log(lines, keep=LINE_KEYS), f"{table}/data/batch=bstopped")
    assert ingest_new_files(spark, lines, table) is not None
    got = read_incremental_table(spark, table).select(*LINE_KEYS, *AD_LOG_COLUMNS)
    assert got.count() == parse_ad_log(lines).count()
    assert _same(got, parse_ad_log(lines, keep=LINE_KEYS))


def _daily(spark, small_dir, scratch):
    events = tables.ad_events(spark, small_dir).withColumn(
        "day", F.to_date(parse_log_timestamp(F.col("requestdate"))))
    tagged = tagging.event_tags(events, tables.app_dict_lines(spark, small_dir), keep=("day",))
    write_parquet(profiles.daily_tag_weights(tagged), f"{scratch}/daily")
    return spark.read.parquet(f"{scratch}/daily"), tagged


def test_day_by_day_merge_equals_single_run(spark, small_dir, scratch):
    daily, tagged = _daily(spark, small_dir, scratch)
    days = sorted(r[0] for r in daily.select("day").distinct().collect())
    state = f"{scratch}/state"
    assert profiles.merge_days(spark, daily.where(F.col("day") <= days[2]), state) == [str(d) for d in days[:3]]
    merged = profiles.merge_days(spark, daily, state)
    assert merged == [str(d) for d in days[3:]]
    assert profiles.merge_days(spark, daily, state) == []
    final = profiles.current_profiles(spark, state)
    once = (
        tagging.user_tag_weights(tagged.where(F.col("day").isNotNull()), extra=("day",))
        .groupBy("user_id", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    assert _same(final, once)


def test_merge_rewrites_only_buckets_with_new_tags(spark, scratch):
    day = lambda text: datetime.date.fromisoformat(text)
    daily = lambda rows: spark.createDataFrame(rows, "day date, user_id string, tag string, weight long")
    first = [(day("2026-03-02"), f"IM:{i}", "D00010001", 1) for i in range(100)]
    second = [(day("2026-03-03"), "IM:7", "D00010001", 2), (day("2026-03-03"), "IM:7", "K:a", 1)]
    profiles.merge_days(spark, daily(first), scratch, n_buckets=8)
    before = profiles.bucket_paths(spark, scratch)
    profiles.merge_days(spark, daily(second), scratch, n_buckets=5)
    after = profiles.bucket_paths(spark, scratch)
    assert set(before) == set(after) == set(range(8))
    assert sum(before[b] != after[b] for b in before) == 1
    got = {(r.user_id, r.tag): (r.weight, str(r.first_day), str(r.last_day))
           for r in profiles.current_profiles(spark, scratch).collect()}
    expected = {(user, tag): (weight, "2026-03-02", "2026-03-02") for _, user, tag, weight in first}
    expected |= {("IM:7", "D00010001"): (3, "2026-03-02", "2026-03-03"), ("IM:7", "K:a"): (1, "2026-03-03", "2026-03-03")}
    assert got == expected


def test_area_refresh_is_idempotent(spark, small_dir):
    events = tables.ad_events(spark, small_dir)
    cache, replies = tables.area_cache(spark, small_dir), tables.geocode_replies(spark, small_dir)
    once = geo.refresh_area_cache(events, cache, replies).cache()
    assert once.count() > cache.count()
    assert once.select("geohash").distinct().count() == once.count()
    twice = geo.refresh_area_cache(events, once, replies)
    assert _same(once, twice)
    assert _same(once.join(cache.select("geohash"), "geohash", "left_semi"), cache.select(*once.columns))


def test_event_tags_with_business_areas(spark, small_dir):
    events = tables.ad_events(spark, small_dir)
    cache, replies = tables.area_cache(spark, small_dir), tables.geocode_replies(spark, small_dir)
    tagged = tagging.event_tags(events, tables.app_dict_lines(spark, small_dir), keep=("sessionid",),
                                area_tables=(cache, replies))
    assert tagged.columns[-1] == "business" and tagged.count() == events.count()
    direct = geo.business_area_tags(events, cache, replies).select("sessionid", F.col("areas").alias("business"))
    assert _same(tagged.select("sessionid", "business"), direct)
