"""Audience, identity and activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.identity import id_tokens
from adpulse.functions.numbers import amount, flag, parse_log_timestamp
from adpulse.functions.tags import tag, tag_list
from adpulse.operators import approx, audience, identity_graph, keywords, lookalike, planning, privacy, sessions, tagging, users
from adpulse.operators.propensity import click_propensity
from adpulse.operators.win_price import bids, forecast_win_prices
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.dictionary import app_names, channel_names, duplicate_appids
from adpulse.sources.sinks import write_parquet
from adpulse.sources.versions import commit_version, new_version


def event_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """User id and the eight audience tag lists of every ad log row."""
    return tagging.event_tags(tables.ad_events(spark, data_dir), tables.app_dict_lines(spark, data_dir))


def custom_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The built-in tags plus two caller-defined rules through the shared rule interface.

    device: the device type as a tag; spend: a win tag weighted by the
    winning price in whole currency units.
    """
    device_names = {1: "phone", 2: "tablet"}
    device = F.coalesce(
        *[F.when(flag("devicetype") == k, F.lit(f"DT:{v}")) for k, v in device_names.items()], F.lit("DT:other")
    )
    win = flag("iswin") == 1
    extra = {
        "device": lambda: tag_list(device),
        "spend": lambda: F.when(win, F.array(tag(F.lit("WIN"), F.floor(amount("winprice") / 1000).cast("int"))))
        .otherwise(F.array()),
    }
    return tagging.event_tags(
        tables.ad_events(spark, data_dir), tables.app_dict_lines(spark, data_dir),
        keep=("sessionid",), extra_rules=extra,
    )


def tag_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.tag_label_counts(event_tags(spark, data_dir))


def user_tag_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.user_tag_profiles(event_tags(spark, data_dir))


def audience_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known users with the WIFI network tag and the keyword tag K:游戏 (games)."""
    return tagging.audience_with_tags(tables.ad_events(spark, data_dir))


def user_id_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_id_source_counts(tables.ad_events(spark, data_dir))


def distinct_users_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.distinct_users_by_location(tables.ad_events(spark, data_dir))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.user_activity_summary(tables.ad_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.daily_active_users(tables.ad_events(spark, data_dir))


def unknown_app_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.unknown_app_ids(tables.ad_events(spark, data_dir), tables.app_dict_lines(spark, data_dir))


def click_through_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.click_through_by_app(tables.ad_events(spark, data_dir), tables.app_dict_lines(spark, data_dir))


def win_rates_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.win_rates_by_channel(tables.ad_events(spark, data_dir))


def advertiser_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.advertiser_spend(tables.ad_events(spark, data_dir))


def advertiser_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.advertiser_reach_frequency(tables.ad_events(spark, data_dir))


def top_keywords_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.top_keywords_by_province(tables.ad_events(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.top_keywords(tables.ad_events(spark, data_dir))


def approx_distinct_users_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_users_by_app(tables.ad_events(spark, data_dir))


def approx_winprice_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_winprice_quantiles(tables.ad_events(spark, data_dir))


def app_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return app_names(tables.app_dict_lines(spark, data_dir))


def channel_name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_names(tables.app_dict_lines(spark, data_dir))


def dictionary_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_appids(tables.app_dict_lines(spark, data_dir))


def dedupe_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.dedupe_ad_events(tables.ad_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_funnel(tables.ad_events(spark, data_dir))


def funnel_by_app_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.funnel_by_app_slot(tables.ad_events(spark, data_dir))


def clicks_without_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.clicks_without_impressions(tables.ad_events(spark, data_dir))


def identity_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device-id token with its connected identity group and row count."""
    return identity_graph.token_components(tables.ad_events(spark, data_dir))


def identity_component_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day, device-id tokens whose identity group changed since the day before."""
    day = F.to_date(parse_log_timestamp(F.col("requestdate")))
    return identity_graph.component_drift(tables.ad_events(spark, data_dir).withColumn("day", day))


def merged_identity_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag weights per merged identity group instead of per device id."""
    events = tables.ad_events(spark, data_dir)
    components = identity_graph.token_components(events)
    tagged = tagging.event_tags(
        events, tables.app_dict_lines(spark, data_dir), extra_rules={"tokens": id_tokens}
    ).where(F.size("tokens") > 0)
    return identity_graph.merged_identity_profiles(tagged, components)


# The log week: impressions of the first five days train the click model, the
# last two are scored.
TRAIN_DAYS = ("2026-03-02", "2026-03-06")
SCORE_DAYS = ("2026-03-07", "2026-03-08")


def click_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_propensity(tables.ad_events(spark, data_dir), TRAIN_DAYS, SCORE_DAYS)


def slot_hour_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.slot_hour_ctr(tables.ad_events(spark, data_dir))


def provider_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.provider_daily_spend(tables.ad_events(spark, data_dir))


def keyword_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_trend_by_day(tables.ad_events(spark, data_dir))


def keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that at least one in 200 sessions has together."""
    return keywords.keyword_sets(tables.ad_events(spark, data_dir))


def user_retention_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_retention_by_cohort(tables.ad_events(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's activity, split into visits where half an hour passes without any."""
    return users.user_visits(tables.ad_events(spark, data_dir))


def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the tags of users who never clicked resemble those of users who did."""
    click = (flag("requestmode") == 3) & (flag("iseffective") == 1)
    tagged = tagging.event_tags(tables.ad_events(spark, data_dir), tables.app_dict_lines(spark, data_dir), extra_rules={"seed": click})
    return lookalike.lookalike_audience(tagged)


def audience_overlap(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Users shared by each two tags that at least 1% of users carry.

    The log's users are added to the summaries in state_dir, or in a fresh
    folder; the answer comes from the summaries.
    """
    folder = state_dir or new_work_dir(spark, "audience_summaries")
    lookalike.add_to_summaries(event_tags(spark, data_dir), folder)
    return lookalike.audience_overlap(spark, folder)


def win_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bid of the last two days costs if won, learned from the five days before."""
    rows = bids(tables.ad_events(spark, data_dir))
    within = lambda days: F.col("day").between(*[F.lit(day).cast("date") for day in days])
    return forecast_win_prices(rows.where(within(TRAIN_DAYS)), rows.where(within(SCORE_DAYS)))


def bid_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of auctions that a bid of a given price would win, per ad-slot type."""
    return planning.bid_landscape(tables.ad_events(spark, data_dir))


def app_mix_for_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten apps to advertise in, each adding the most users not reached by those before."""
    return planning.app_mix_for_reach(tables.ad_events(spark, data_dir))


def advertiser_audience_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tags that set the users who click an advertiser's ads apart from all users."""
    click = (flag("requestmode") == 3) & (flag("iseffective") == 1)
    clicked = F.when(click, F.col("advertisersid"))
    tagged = tagging.event_tags(tables.ad_events(spark, data_dir), tables.app_dict_lines(spark, data_dir),
                                extra_rules={"clicked": clicked})
    return planning.advertiser_audience_index(tagged)


def audience_device_export(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write the hashed device ids of the WIFI and games audience to state_dir, in place of the export before.

    Without state_dir the export goes to a fresh folder.
    """
    folder = state_dir or new_work_dir(spark, "device_export")
    path = new_version(folder)
    write_parquet(privacy.audience_device_ids(tables.ad_events(spark, data_dir)), path)
    commit_version(spark, folder, path)
    return spark.read.parquet(path)
