"""Clicks matched with the impressions they came from while both stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.numbers import flag, parse_log_timestamp
from adpulse.functions.text import not_blank
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log
from adpulse.streaming.jobs import run_to_end, table_stream


def attributed_clicks(lines: DataFrame) -> DataFrame:
    """One row per click and impression of a session, whichever comes first and however late.

    Both sides drop repeats and keep what they have seen as state without a
    time limit, so every later counterpart still finds its match. Works on a
    stream and, for the same lines, on a table.
    """
    time = parse_log_timestamp(F.col("requestdate"))
    used = parse_ad_log(lines).where(not_blank(F.col("sessionid")) & time.isNotNull() & (flag("iseffective") == 1))
    impressions = (
        used.where(F.col("requestmode") == 2)
        .select("sessionid", "adorderid", time.alias("impression_time")).dropDuplicates()
    )
    clicks = used.where(F.col("requestmode") == 3).select("sessionid", time.alias("click_time")).dropDuplicates()
    return impressions.join(clicks, "sessionid").select(
        "sessionid", "adorderid", "impression_time", "click_time",
        F.timestamp_diff("SECOND", "impression_time", "click_time").alias("delay_seconds"))


def start_click_attribution(lines: DataFrame, output_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append matches to a Parquet table as they are found.

    The file sink records which batches are complete, so a restart neither
    loses nor repeats a match. State grows with the sessions seen; the RocksDB
    state store of session.CLUSTER_SETTINGS keeps it out of executor memory.
    """
    writer = attributed_clicks(lines).writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def streaming_click_attribution(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the raw lines and return all matches found so far.

    Output and progress stay in state_dir, where the next call goes on, or in a fresh folder.
    """
    root = state_dir or new_work_dir(spark, "stream_click_attribution")
    lines = table_stream(spark, data_dir, tables.AD_LOG_LINES)
    run_to_end(start_click_attribution(lines, f"{root}/data", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/data")
