"""Building small ad log DataFrames for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schema import AD_LOG_FIELDS, AD_LOG_SCHEMA

_DEFAULTS = {"s": "", "i": 0, "d": 0.0}


def ad_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Full 85-column ad log rows; columns not given take '' / 0 / 0.0."""
    full = [tuple(r.get(name, _DEFAULTS[kind]) for name, kind in AD_LOG_FIELDS) for r in rows]
    return spark.createDataFrame(full, AD_LOG_SCHEMA)


def one_column(spark: SparkSession, values: list, type_name: str = "string") -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


def evaluate(spark: SparkSession, values: list, expr, type_name: str = "string") -> list:
    df = one_column(spark, values, type_name)
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]
