"""Ingest jobs: raw comma-separated lines → the typed ad log, plus line-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import kpi, quality
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.session import broadcast_if_small, new_work_dir
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log, short_lines, typed_arrays
from adpulse.sources.sinks import write_parquet
from adpulse.sources.versions import commit_version, new_version

LINE_KEYS = ("source_file", "line_no")


def write_ad_log(lines: DataFrame, path: str) -> None:
    """Parse lines and write them to path as the typed 85-column ad log in Parquet.

    The write is a single narrow stage (scan → split → typed projection →
    files) into a new folder; a rerun after a stop writes the same table to
    a fresh folder, and the stopped run's folder is never read.
    """
    write_parquet(parse_ad_log(lines), path)


def ingest_ad_log(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Ingest every raw line into a Parquet table and return its rows as typed arrays.

    The table is the new current version in state_dir, or in a fresh folder.
    """
    folder = state_dir or new_work_dir(spark, "ad_events")
    path = new_version(folder)
    write_ad_log(tables.ad_log_lines(spark, data_dir), path)
    commit_version(spark, folder, path)
    return typed_arrays(spark.read.parquet(path))


def raw_to_location_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines and report named KPIs per province and city, in one job."""
    return kpi.dimension_report(parse_ad_log(tables.ad_log_lines(spark, data_dir)), "location")


def write_quarantine(lines: DataFrame, quarantine_path: str, ad_log_path: str) -> None:
    """Write lines too short to ingest to their own table and ingest the rest."""
    write_parquet(short_lines(lines), quarantine_path)
    write_ad_log(lines, ad_log_path)


def quarantine_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines under 85 fields with their origin, set aside next to a normal ingest."""
    root = new_work_dir(spark, "quarantine")
    write_quarantine(tables.ad_log_lines(spark, data_dir), f"{root}/short_lines", f"{root}/ad_events")
    return spark.read.parquet(f"{root}/short_lines")


def coerced_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.coerced_field_counts(tables.ad_log_lines(spark, data_dir))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals_by_day(tables.ad_log_lines(spark, data_dir))


def daily_kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event day's KPIs as they stood after each day on which log files came in."""
    lines = tables.ad_log_lines(spark, data_dir).withColumn("file_day", quality.file_day())
    return kpi.daily_kpi_revisions(parse_ad_log(lines, keep=("file_day",)))


def ad_events_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ad_events_quality_report(tables.ad_events(spark, data_dir))


# --- incremental ingest -----------------------------------------------------

def ingested_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """(source_file, batch) of every committed file, or None before the first run."""
    return tables.read_if_present(spark, f"{table_dir}/files")


def read_incremental_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Rows of committed batches only; a batch written by a stopped run is ignored."""
    files = ingested_files(spark, table_dir)
    data = tables.read_if_present(spark, f"{table_dir}/data")
    if files is None or data is None:
        return None
    committed = files.select("batch").distinct()
    return data.join(broadcast_if_small(committed), "batch", "left_semi").drop("batch")


def ingest_new_files(spark: SparkSession, lines: DataFrame, table_dir: str) -> str | None:
    """Append the lines of files not ingested before; return the batch id or None.

    Protocol: (1) new files = input files minus the committed file list;
    (2) their rows go to data/batch=<new id>; (3) the file list of the batch is
    appended to files/ as one file, which commits the batch. A run stopped
    before (3) leaves an uncommitted batch that readers skip and the next run
    redoes, so no file is lost or repeated.
    """
    import uuid

    done = ingested_files(spark, table_dir)
    arrived = lines.select("source_file").distinct()
    new_files = arrived if done is None else arrived.join(done.select("source_file"), "source_file", "left_anti")
    new_files = new_files.cache()
    try:
        if new_files.isEmpty():
            return None
        batch = "b" + uuid.uuid4().hex  # a letter first keeps the partition value a string
        # File names between these two are all that Parquet has to read.
        first, last = new_files.agg(F.min("source_file"), F.max("source_file")).first()
        lines = lines.where(F.col("source_file").between(first, last))
        # The file list is broadcast after a size check, so a file holding a
        # large share of the lines never lands in one join task.
        rows = parse_ad_log(lines.join(broadcast_if_small(new_files), "source_file", "left_semi"), keep=LINE_KEYS)
        write_parquet(rows, f"{table_dir}/data/batch={batch}")
        record = new_files.select("source_file", F.lit(batch).alias("batch")).coalesce(1)
        write_parquet(record, f"{table_dir}/files", mode="append")
        return batch
    finally:
        new_files.unpersist()


def incremental_ingest_new_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Add the files that the table in state_dir does not have yet.

    Returns the whole committed table as typed arrays with line keys. Without
    state_dir the table starts empty in a fresh folder.
    """
    table_dir = state_dir or new_work_dir(spark, "incremental_ad_events")
    lines = tables.ad_log_lines(spark, data_dir)
    ingest_new_files(spark, lines, table_dir)
    table = read_incremental_table(spark, table_dir)
    if table is None:
        return typed_arrays(parse_ad_log(lines.limit(0), keep=LINE_KEYS), keep=LINE_KEYS)
    return typed_arrays(table.select(*LINE_KEYS, *AD_LOG_COLUMNS), keep=LINE_KEYS)
