"""Outputs that each run replaces, kept as versions in one folder.

A run writes its output to a new folder and then records it. Readers take the
version recorded last, so they never see a run that stopped while writing, and
earlier files are not touched. One run at a time may write to a folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import read_if_present


def new_version(folder: str) -> str:
    """A path for the next version of the output in folder."""
    return f"{folder.rstrip('/')}/versions/v{uuid.uuid4().hex}"


def _recorded(spark: SparkSession, folder: str) -> DataFrame | None:
    return read_if_present(spark, f"{folder.rstrip('/')}/recorded")


def commit_version(spark: SparkSession, folder: str, path: str) -> None:
    """Make the complete output at path the current version."""
    done = _recorded(spark, folder)
    number = 0 if done is None else done.agg(F.max("number")).first()[0] + 1
    record = spark.createDataFrame([(number, path)], "number long, path string")
    write_parquet(record.coalesce(1), f"{folder.rstrip('/')}/recorded", mode="append")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the version recorded last, or None before the first."""
    done = _recorded(spark, folder)
    return None if done is None else done.orderBy(F.desc("number")).first()["path"]
