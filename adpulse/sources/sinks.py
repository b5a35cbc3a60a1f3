"""Where reports go: JSON folders, Parquet tables and JDBC tables.

File sinks never delete: by default they refuse a folder that already
exists. A job that republishes a report writes a new version of it (see
adpulse.sources.versions), so earlier output is replaced without removing
files this run did not make.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings for a JDBC database; credentials come from the caller."""

    url: str
    properties: dict = field(default_factory=dict, repr=False)  # holds the password
    num_partitions: int = 8
    batch_size: int = 10_000


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the rows as JSON lines to a new folder."""
    df.write.mode(mode).json(path)


def write_partitioned_json(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """JSON lines in one folder per value of keys (nested in key order), under a new folder.

    Rows are first hash-partitioned on the keys, so each folder is written by
    one task as one file instead of one small file per task and key.
    Folder names cannot hold NULL or the empty string, so both go to the default
    folder. Each row therefore also has its keys in the field `group`, from
    which read_partitioned_json restores them.
    """
    keyed = df.withColumn("group", F.struct(*keys))
    keyed.repartition(*keys).write.mode(mode).partitionBy(*keys).json(path)


def read_partitioned_json(spark: SparkSession, path: str, like: DataFrame, keys: list[str]) -> DataFrame:
    """What write_partitioned_json wrote, with the columns and types of like."""
    schema = like.drop(*keys).withColumn("group", F.lit(None).cast(like.select(*keys).schema)).schema
    rows = spark.read.schema(schema).json(path)
    return rows.select(*[F.col(f"group.{c}") if c in keys else F.col(c) for c in like.columns])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_jdbc(df: DataFrame, target: JdbcTarget, table: str, mode: str = "overwrite") -> None:
    """Write df to a database table over num_partitions parallel connections.

    The default replaces the table's rows, as published report tables are.

    repartition (not coalesce) keeps the stages that compute df at full
    parallelism; only the final write is narrowed to what the database takes.
    """
    (
        df.repartition(target.num_partitions)
        .write.mode(mode)
        .option("batchsize", target.batch_size)
        .option("numPartitions", target.num_partitions)
        .jdbc(target.url, table, properties=dict(target.properties))
    )
