"""Sketch-based estimates: distinct users and price quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.identity import NO_USER, user_id
from adpulse.functions.numbers import flag

# HyperLogLog++ relative standard deviation: 1%, so 5% is five deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_distinct_users_by_app(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact rows and estimated distinct known users per appid.

    HyperLogLog++ sketches merge on the map side, so the shuffle carries one
    small sketch per app and task however many users an app has.
    """
    uid = user_id()
    return events.groupBy("appid").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct(F.when(uid != F.lit(NO_USER), uid), rsd).cast("double").alias("approx_users"),
    )


def approx_winprice_quantiles(events: DataFrame, by: str = "ispname",
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Row count and estimated p50, p90, p99 of winning prices per group."""
    wins = events.where((flag("iswin") == 1) & (F.col("winprice") > 0))
    q = F.percentile_approx("winprice", [0.5, 0.9, 0.99], accuracy)
    return (
        wins.groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )
