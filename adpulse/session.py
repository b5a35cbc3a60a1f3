"""Storage locations and plan helpers that depend on the running session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (dictionaries, area caches) are broadcast only when their
# encoded size is at most this; a larger table takes a shuffle join instead.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


# Settings these jobs are planned for on a large cluster. They are advice for
# whoever builds the session; jobs never change the caller's session.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs keep their state (stream progress, ingested-file records, profile
    snapshots) and cut long lineages under it, so it must be storage every
    executor can reach.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
        # A local session runs on one machine, so a fresh folder of its own is shared by all tasks.
        root = tempfile.mkdtemp(prefix="adpulse-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/adpulse/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark a dimension table for broadcast after checking its size.

    The table is measured in one small job: the total length of its rows
    encoded as JSON, an upper estimate of what each executor would hold. Above
    max_bytes the table is returned unmarked and the planner joins it with a
    shuffle (sort-merge, with adaptive skew splitting). Nothing stays cached;
    the join reads the table again.
    """
    encoded = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    size = df.select(F.coalesce(F.sum(encoded), F.lit(0)).alias("bytes")).first()["bytes"]
    return F.broadcast(df) if size <= max_bytes else df
