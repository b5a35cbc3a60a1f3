"""Audience and activity reports keyed by user, app, channel or advertiser."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.identity import NO_USER, user_id, user_id_source
from adpulse.functions.numbers import amount, flag, parse_log_timestamp
from adpulse.functions.tags import UNKNOWN_APP
from adpulse.functions.text import not_blank
from adpulse.session import broadcast_if_small
from adpulse.sources.dictionary import app_names


def _known_user():
    uid = user_id()
    return F.when(uid != F.lit(NO_USER), uid)


def distinct_users_by_location(events: DataFrame) -> DataFrame:
    """Rows and distinct known users per province and city."""
    return events.groupBy("provincename", "cityname").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(_known_user()).alias("users")
    )


def user_id_source_counts(events: DataFrame) -> DataFrame:
    """Rows per device-id column that supplies the user id ('none' when no id)."""
    return events.groupBy(user_id_source().alias("source")).agg(F.count(F.lit(1)).alias("rows"))


def user_activity_summary(events: DataFrame) -> DataFrame:
    rm = flag("requestmode")
    seen = parse_log_timestamp(F.col("requestdate"))
    return (
        events.select(user_id().alias("user_id"), rm.alias("_rm"), seen.alias("_seen"),
                      F.when(not_blank(F.col("appid")), F.col("appid")).alias("_app"))
        .where(F.col("user_id") != F.lit(NO_USER))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("_rm") == 1).alias("requests"),
            F.count_if(F.col("_rm") == 2).alias("impressions"),
            F.count_if(F.col("_rm") == 3).alias("clicks"),
            F.min("_seen").alias("first_seen"),
            F.max("_seen").alias("last_seen"),
            F.count_distinct("_app").alias("apps"),
        )
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Rows, distinct known users and effective clicks per event day."""
    day = F.to_date(parse_log_timestamp(F.col("requestdate")))
    click = (flag("requestmode") == 3) & (flag("iseffective") == 1)
    return events.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_known_user()).alias("users"),
        F.count_if(click).alias("clicks"),
    )


def unknown_app_ids(events: DataFrame, dict_lines: DataFrame) -> DataFrame:
    """Logged appids the dictionary cannot name, with rows and distinct user ids."""
    keys = broadcast_if_small(app_names(dict_lines).select("appid"))
    return (
        events.join(keys, "appid", "left_anti")
        .groupBy("appid")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(user_id()).alias("users"))
    )


def click_through_by_app(events: DataFrame, dict_lines: DataFrame) -> DataFrame:
    """Effective impressions, clicks and CTR per appid, with the dictionary name.

    The log is aggregated per appid first and only the small result is joined
    to the dictionary.
    """
    eff = flag("iseffective") == 1
    rm = flag("requestmode")
    per_app = events.groupBy("appid").agg(
        F.count_if((rm == 2) & eff).alias("impressions"), F.count_if((rm == 3) & eff).alias("clicks")
    )
    names = app_names(dict_lines)
    return per_app.join(names, "appid", "left").select(
        "appid",
        F.coalesce(F.col("name"), F.lit(UNKNOWN_APP)).alias("name"),
        "impressions",
        "clicks",
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("ctr"),
    )


def _billable():
    return (flag("iseffective") == 1) & (flag("isbilling") == 1)


def win_rates_by_channel(events: DataFrame) -> DataFrame:
    bids = _billable() & (flag("isbid") == 1)
    wins = bids & (flag("iswin") == 1) & (amount("adpayment") != 0)
    paid = _billable() & (flag("iswin") == 1)
    per = events.groupBy("adplatformproviderid").agg(
        F.count_if(bids).alias("bids"),
        F.count_if(wins).alias("wins"),
        (F.sum(F.when(paid, amount("adpayment")).otherwise(0.0)) / 1000.0).alias("spend"),
    )
    return per.select(
        "adplatformproviderid", "bids", "wins",
        F.when(F.col("bids") > 0, F.col("wins") / F.col("bids")).alias("win_rate"), "spend",
    )


def advertiser_spend(events: DataFrame) -> DataFrame:
    paid = _billable() & (flag("iswin") == 1)
    wins = _billable() & (flag("isbid") == 1) & (flag("iswin") == 1) & (amount("adpayment") != 0)
    order = F.when(paid & (flag("adorderid") != 0), F.col("adorderid"))
    return events.groupBy("advertisersid").agg(
        F.count_if(wins).alias("wins"),
        (F.sum(F.when(paid, amount("winprice")).otherwise(0.0)) / 1000.0).alias("winprice"),
        (F.sum(F.when(paid, amount("adpayment")).otherwise(0.0)) / 1000.0).alias("spend"),
        F.count_distinct(order).alias("orders"),
    )


def slot_hour_ctr(events: DataFrame) -> DataFrame:
    """Effective impressions, clicks and CTR per ad-slot code and hour of day.

    Slot code and event hour are the fields that separate clicked from
    unclicked impressions best, so this is the table to watch for shifts in
    click behaviour. Rows without a parseable requestdate form the NULL hour.
    """
    eff = flag("iseffective") == 1
    rm = flag("requestmode")
    hour = F.hour(parse_log_timestamp(F.col("requestdate")))
    per = events.groupBy("adspacetype", hour.alias("hour")).agg(
        F.count_if((rm == 2) & eff).alias("impressions"), F.count_if((rm == 3) & eff).alias("clicks")
    )
    return per.select(
        "adspacetype", "hour", "impressions", "clicks",
        F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).alias("ctr"),
    )


def provider_daily_spend(events: DataFrame) -> DataFrame:
    """Bids, wins, win rate and spend per event day and ad platform provider, for pacing."""
    bids = _billable() & (flag("isbid") == 1)
    wins = bids & (flag("iswin") == 1) & (amount("adpayment") != 0)
    paid = _billable() & (flag("iswin") == 1)
    day = F.to_date(parse_log_timestamp(F.col("requestdate")))
    per = events.groupBy(day.alias("day"), "adplatformproviderid").agg(
        F.count_if(bids).alias("bids"),
        F.count_if(wins).alias("wins"),
        (F.sum(F.when(paid, amount("adpayment")).otherwise(0.0)) / 1000.0).alias("spend"),
    )
    return per.select(
        "day", "adplatformproviderid", "bids", "wins",
        F.when(F.col("bids") > 0, F.col("wins") / F.col("bids")).alias("win_rate"), "spend",
    )
