"""How users come back, and how often ads reach them: retention by first day, visits and exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.identity import is_known_user, user_id
from adpulse.functions.numbers import flag, instant_to_wall_clock, parse_log_timestamp, wall_clock_instant
from adpulse.functions.text import not_blank


def _seen(events: DataFrame, *columns) -> DataFrame:
    """user_id, seen and columns of the rows of known users with a usable requestdate."""
    seen = parse_log_timestamp(F.col("requestdate"))
    rows = events.select(user_id().alias("user_id"), seen.alias("seen"), *columns)
    return rows.where(is_known_user(F.col("user_id")) & F.col("seen").isNotNull())


def user_retention_by_cohort(events: DataFrame) -> DataFrame:
    """Of the users first seen on cohort_day, how many were active days_later days after it.

    Each user's active days are gathered as one small set, so the log is
    shuffled once and never joined to itself. retention is the share of the
    cohort; days on which nobody came back have no row.
    """
    active = _seen(events).groupBy("user_id").agg(F.collect_set(F.to_date("seen")).alias("days"))
    first = F.array_min("days")
    returned = (
        active.select(first.alias("cohort_day"), F.explode(F.transform("days", lambda day: F.date_diff(day, first))).alias("days_later"))
        .groupBy("cohort_day", "days_later")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return returned.withColumn("retention", F.col("users") / cohort)


def user_visits(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Each user's rows, split where more than gap_seconds pass without one.

    Rows of one user and second are combined before the shuffle, which bounds
    what a very active user brings to one task. apps counts distinct non-blank
    appids; clicks counts effective ones.
    """
    click = (flag("requestmode") == 3) & (flag("iseffective") == 1)
    app = F.when(not_blank(F.col("appid")), F.col("appid"))
    moments = (
        _seen(events, click.alias("click"), app.alias("app"))
        .groupBy("user_id", "seen")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if("click").alias("clicks"), F.collect_set("app").alias("apps"))
        .withColumn("instant", wall_clock_instant(F.col("seen")))
    )
    # Times are whole seconds, so half a second more keeps a gap of exactly gap_seconds within a visit.
    visit = F.session_window("instant", f"{gap_seconds} seconds 500 milliseconds")
    return moments.groupBy("user_id", visit).agg(
        instant_to_wall_clock(F.min("instant")).alias("visit_start"), instant_to_wall_clock(F.max("instant")).alias("visit_end"),
        F.sum("events").alias("events"), F.sum("clicks").alias("clicks"),
        F.size(F.array_distinct(F.flatten(F.collect_list("apps")))).cast("long").alias("apps"),
    ).drop("session_window")


def advertiser_reach_frequency(events: DataFrame) -> DataFrame:
    """How many known users each advertiser reached once, twice and so on.

    An exposure is a session with an effective impression, so repeated rows
    count once. An advertiser's users add up to its reach.
    """
    shown = (flag("requestmode") == 2) & (flag("iseffective") == 1)
    return (
        events.where(shown).select("advertisersid", user_id().alias("user_id"), "sessionid")
        .where(is_known_user(F.col("user_id")) & F.col("sessionid").isNotNull())
        .groupBy("advertisersid", "user_id").agg(F.count_distinct("sessionid").alias("exposures"))
        .groupBy("advertisersid", "exposures").agg(F.count(F.lit(1)).alias("users"))
    )
