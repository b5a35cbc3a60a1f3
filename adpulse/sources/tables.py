"""Reading the tables a job works on from one data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import broadcast_if_small

AD_EVENTS = "ad_events"
AD_LOG_LINES = "ad_log_lines"
APP_DICT_LINES = "app_dict_lines"
AREA_CACHE = "area_cache"
GEOCODE_REPLIES = "geocode_replies"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table data_dir/name.parquet."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None if nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_EVENTS)


def ad_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AD_LOG_LINES)


def app_dict_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APP_DICT_LINES)


def area_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AREA_CACHE)


def geocode_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GEOCODE_REPLIES)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (source_file, line_no, value), line_no 1-based within each file.

    A file's lines lie in consecutive partitions, in order, and
    monotonically_increasing_id grows along each partition. Lines are
    therefore numbered from a small table with one row per (file, partition):
    its row count and first id, and a running total over the file's
    partitions. That table is broadcast back after a size check, so no file's
    lines are ever gathered in one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    pieces = raw.groupBy("source_file", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.partitionBy("source_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        "source_file", "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = raw.join(broadcast_if_small(offsets), ["source_file", "_part"])
    return numbered.select(
        "source_file", (F.col("_offset") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "value"
    )
