"""Day-by-day merge of audience tag profiles into a profile table in buckets.

State lives in one folder: profiles/ holds what each merge wrote, in a folder
of its own, and merged_days/ the record of every merged day: (day, version,
path, buckets, n_buckets). Users are spread over buckets by a hash of their id.
A merge rewrites only buckets whose users have new tags, and a bucket's present
rows are those of the last version that lists it, so other buckets keep their
files. Appending the record as a single file commits a merge; a stopped run
leaves at most unreferenced files, and the next run merges that day again into
another new folder. Merging is a union and a grouped sum/min/max, so it equals
one run over all days.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numbers import parse_log_timestamp
from adpulse.operators import tagging
from adpulse.session import broadcast_if_small, new_work_dir
from adpulse.sources import tables
from adpulse.sources.sinks import write_parquet

PROFILE_SCHEMA = "user_id string, tag string, weight long, first_day date, last_day date"
# Buckets of a new profile table. Choose as many as keep a bucket at a few gigabytes.
DEFAULT_BUCKETS = 64


def daily_tag_weights(tagged_with_day: DataFrame) -> DataFrame:
    """(day, user_id, tag, weight) summed per day; rows without a day are left out."""
    return (
        tagging.user_tag_weights(tagged_with_day.where(F.col("day").isNotNull()), extra=("day",))
        .groupBy("day", "user_id", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )


def merged_days(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return tables.read_if_present(spark, f"{state_dir}/merged_days")


def bucket_paths(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """The folder with the present rows of each bucket that has any."""
    done = merged_days(spark, state_dir)
    if done is None:
        return {}
    latest = done.select("version", "path", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.max_by("path", "version").alias("path")
    )
    return {row["bucket"]: f"{row['path']}/bucket={row['bucket']}" for row in latest.collect()}


def current_profiles(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The profile table as of the last committed merge, or None before the first."""
    paths = bucket_paths(spark, state_dir)
    return spark.read.schema(PROFILE_SCHEMA).parquet(*paths.values()) if paths else None


def merge_days(spark: SparkSession, daily: DataFrame, state_dir: str, n_buckets: int = DEFAULT_BUCKETS) -> list[str]:
    """Merge every day of `daily` not merged before; returns the days merged, oldest first.

    `daily` is (day, user_id, tag, weight). All pending days go into one new
    version, so catching up on several days rewrites a bucket once; the sums,
    minima and maxima do not depend on the order of days. Only the days and the
    bucket numbers are brought to the driver. n_buckets counts for a new table;
    a table keeps the number that it began with.
    """
    done = merged_days(spark, state_dir)
    days = daily.select("day").distinct()
    version = 0
    if done is not None:
        days = days.join(done.select("day"), "day", "left_anti")
        last = done.agg(F.max("version").alias("version"), F.max("n_buckets").alias("n_buckets")).first()
        version, n_buckets = last["version"] + 1, last["n_buckets"]
    todo = sorted(r["day"] for r in days.collect())
    if not todo:
        return []
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int")
    fresh = daily.where(F.col("day").isin(todo)).select(
        "user_id", "tag", "weight", F.col("day").alias("first_day"), F.col("day").alias("last_day")
    )
    touched = sorted(r["bucket"] for r in fresh.select(bucket.alias("bucket")).distinct().collect())
    stored = bucket_paths(spark, state_dir)
    earlier = [stored[b] for b in touched if b in stored]
    both = spark.read.schema(PROFILE_SCHEMA).parquet(*earlier).unionByName(fresh) if earlier else fresh
    merged = both.groupBy("user_id", "tag").agg(
        F.sum("weight").cast("long").alias("weight"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    path = f"{state_dir}/profiles/v{version}-{uuid.uuid4().hex}"
    # Rebalancing gathers a bucket in few files, and still splits one that is too large for a task.
    write_parquet(merged.withColumn("bucket", bucket).hint("rebalance", "bucket"), path, partition_by=["bucket"])
    record = spark.createDataFrame(
        [(d, version, path, touched, n_buckets) for d in todo],
        "day date, version int, path string, buckets array<int>, n_buckets int",
    )
    write_parquet(record.coalesce(1), f"{state_dir}/merged_days", mode="append")
    return [str(d) for d in todo]


def merge_daily_user_profiles(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the tags of every day that the profile table in state_dir lacks; returns the table.

    Only rows of those days are tagged. Without state_dir the table starts
    empty in a fresh folder.
    """
    state = state_dir or new_work_dir(spark, "user_profiles")
    events = tables.ad_events(spark, data_dir).withColumn(
        "day", F.to_date(parse_log_timestamp(F.col("requestdate")))
    )
    done = merged_days(spark, state)
    if done is not None:
        events = events.join(broadcast_if_small(done.select("day").distinct()), "day", "left_anti")
    tagged = tagging.event_tags(events, tables.app_dict_lines(spark, data_dir), keep=("day",))
    weights_path = f"{state}/daily_weights/{uuid.uuid4().hex}"
    weights = daily_tag_weights(tagged)
    write_parquet(weights, weights_path, partition_by=["day"])
    daily = spark.read.schema(weights.schema).parquet(weights_path)
    merge_days(spark, daily, state)
    profiles = current_profiles(spark, state)
    if profiles is None:
        return daily.limit(0).select(
            "user_id", "tag", "weight", F.col("day").alias("first_day"), F.col("day").alias("last_day")
        )
    return profiles
