"""Continuous ingest, tagging and KPI reports over raw log lines.

Sources are file streams of raw-line tables (source_file, line_no, value).
Progress and state live in a checkpoint folder under spark.checkpoint.dir, so
a restarted query resumes where it stopped: the file sink and the
batch-idempotent report writer neither lose nor repeat a line. Parsing and
tagging are stateless projections; the KPI reports keep one state row per
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.kpi import KPI_NAMES, kpi_aggregates
from adpulse.functions.numbers import instant_to_wall_clock, parse_log_timestamp, wall_clock_instant
from adpulse.operators import tagging
from adpulse.operators.quality import file_hour
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log, typed_arrays
from adpulse.sources.versions import commit_version, current_version, new_version

LINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
LINE_KEYS = ("source_file", "line_no")


def line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw-line Parquet files appearing in folder (matching file_glob), as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw-line table data_dir/name.parquet, one file or a folder of part files, as a stream.

    A file stream takes a single file only through a pattern, so the name is
    given as one. It finds the part files of a folder as well.
    """
    return line_stream(spark, f"{data_dir.rstrip('/')}/{{{name}.parquet}}")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_ingest(lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append typed 85-column rows (with their line keys) to a Parquet table."""
    parsed = parse_ad_log(lines, keep=LINE_KEYS)
    writer = parsed.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def start_event_tags(lines: DataFrame, dict_lines: DataFrame, output_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append tagged rows keyed by (source_file, line_no).

    The dictionary is a static side, read and size-checked when the stream
    starts; restart the stream to pick up a new dictionary.
    """
    tagged = tagging.event_tags(parse_ad_log(lines, keep=LINE_KEYS), dict_lines, keep=LINE_KEYS)
    writer = tagged.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def start_location_kpis(lines: DataFrame, report_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a named KPI report per province and city current as lines arrive.

    The aggregate state is checkpointed and every micro-batch writes the
    complete result as the new current version in report_dir. Replaying a
    batch after a restart writes the same rows again instead of counting twice.
    """
    aggs = [c.alias(n) for n, c in kpi_aggregates("sql").items()]
    report = parse_ad_log(lines).groupBy("provincename", "cityname").agg(*aggs)

    def replace_report(batch: DataFrame, batch_id: int) -> None:
        path = new_version(report_dir)
        batch.write.parquet(path)
        commit_version(batch.sparkSession, report_dir, path)

    writer = (report.writeStream.outputMode("complete").foreachBatch(replace_report)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _with_event_time(lines: DataFrame) -> DataFrame:
    rows = parse_ad_log(lines.withColumn("arrival", file_hour()), keep=("source_file", "arrival"))
    return rows.withColumn("event_time", wall_clock_instant(parse_log_timestamp(F.col("requestdate"))))


def _from_the_future() -> Column:
    """True for rows dated after the hour in which their file arrived; false where that is unknown."""
    end = wall_clock_instant(F.col("arrival")) + F.expr("INTERVAL 1 HOUR")
    return F.coalesce(F.col("event_time") >= end, F.lit(False))


def future_rows(lines: DataFrame) -> DataFrame:
    """Per file, the rows that the hourly report leaves out because they are dated after their arrival."""
    late = _with_event_time(lines).where(_from_the_future())
    return late.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.max("requestdate").alias("latest"))


def start_hourly_kpis(lines: DataFrame, output_dir: str, checkpoint_dir: str, lateness: str = "2 hours",
                      available_now: bool = True) -> StreamingQuery:
    """Named KPIs per event hour, emitted once an hour is closed by the watermark.

    Rows later than the lateness limit behind the newest event time seen are
    dropped, and so are rows whose event time does not parse. An event cannot
    be later than the hour of arrival in its file's name. Rows that claim to be
    are left out too, since a single one would close all hours before it;
    future_rows counts them.
    """
    parsed = _with_event_time(lines).where(F.col("event_time").isNotNull() & ~_from_the_future())
    aggs = [c.alias(n) for n, c in kpi_aggregates("sql").items()]
    hourly = (
        parsed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(*aggs)
        .select(instant_to_wall_clock(F.col("window.start")).alias("hour"),
                instant_to_wall_clock(F.col("window.end")).alias("hour_end"), *KPI_NAMES)
    )
    writer = hourly.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The newest complete report written by start_location_kpis."""
    return spark.read.parquet(current_version(spark, report_dir))


# --- jobs over a data folder -------------------------------------------------
# Output and progress stay in state_dir, where the next call goes on. Without it
# a job starts anew in a fresh folder.

def streaming_ingest_ad_log(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the raw lines into a typed table; returns the table as typed arrays."""
    root = state_dir or new_work_dir(spark, "stream_ingest")
    run_to_end(start_ingest(table_stream(spark, data_dir, tables.AD_LOG_LINES), f"{root}/data", f"{root}/checkpoint"))
    table = spark.read.parquet(f"{root}/data").select(*LINE_KEYS, *AD_LOG_COLUMNS)
    return typed_arrays(table, keep=LINE_KEYS)


def streaming_event_tags(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or new_work_dir(spark, "stream_tags")
    query = start_event_tags(table_stream(spark, data_dir, tables.AD_LOG_LINES), tables.app_dict_lines(spark, data_dir),
                             f"{root}/data", f"{root}/checkpoint")
    run_to_end(query)
    return spark.read.parquet(f"{root}/data")


def streaming_location_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or new_work_dir(spark, "stream_location_kpis")
    run_to_end(start_location_kpis(table_stream(spark, data_dir, tables.AD_LOG_LINES), f"{root}/report", f"{root}/checkpoint"))
    return read_report(spark, f"{root}/report")


def streaming_hourly_kpis_watermarked(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or new_work_dir(spark, "stream_hourly_kpis")
    run_to_end(start_hourly_kpis(table_stream(spark, data_dir, tables.AD_LOG_LINES), f"{root}/data", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/data")
