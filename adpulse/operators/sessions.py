"""Session funnels and exact de-duplication of repeated log rows.

About 1% of log rows are exact repeats. De-duplication groups on all 85
columns: partial aggregation drops repeats inside each task, the shuffle is
hashed on the whole row (so a hot session spreads over many tasks), and the
later per-session aggregate is again partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import flag
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.sources.raw_log import typed_arrays


def dedupe_ad_events(events: DataFrame) -> DataFrame:
    """One row per distinct log row with its number of copies, as typed arrays."""
    counted = events.groupBy(*AD_LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return typed_arrays(counted, keep=("copies",)).select("strings", "ints", "doubles", "copies")


def distinct_rows(events: DataFrame) -> DataFrame:
    return events.select(*AD_LOG_COLUMNS).dropDuplicates()


def session_funnel(events: DataFrame) -> DataFrame:
    """Per session: distinct rows, requests, effective impressions and clicks, and whether it won."""
    rm, eff = flag("requestmode"), flag("iseffective")
    return distinct_rows(events).groupBy("sessionid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rm == 1).alias("requests"),
        F.count_if((rm == 2) & (eff == 1)).alias("impressions"),
        F.count_if((rm == 3) & (eff == 1)).alias("clicks"),
        F.max(flag("iswin") == 1).alias("won"),
    )


def clicks_without_impressions(events: DataFrame) -> DataFrame:
    """Sessions with click rows but no impression row (of any flags)."""
    rm = flag("requestmode")
    # Only click rows are compared whole; repeats do not change what a session has.
    clicks = distinct_rows(events.where(rm == 3)).groupBy("sessionid").agg(F.count(F.lit(1)).alias("clicks"))
    has = events.groupBy("sessionid").agg(F.max(rm == 2).alias("_shown"), F.max(rm == 1).alias("has_request"))
    return clicks.join(has.where(~F.col("_shown")), "sessionid").select("sessionid", "clicks", "has_request")


def funnel_by_app_slot(events: DataFrame) -> DataFrame:
    """Sessions requested, shown and clicked per (appid, adspacetype) of their request rows."""
    rm, eff = flag("requestmode"), flag("iseffective")
    requests = events.where(rm == 1).select("sessionid", "appid", "adspacetype").distinct()
    outcome = events.groupBy("sessionid").agg(
        F.max((rm == 2) & (eff == 1)).alias("_shown"), F.max((rm == 3) & (eff == 1)).alias("_clicked")
    )
    return (
        requests.join(outcome, "sessionid")
        .groupBy("appid", "adspacetype")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if("_shown").alias("shown_sessions"),
            F.count_if("_clicked").alias("clicked_sessions"),
        )
    )
