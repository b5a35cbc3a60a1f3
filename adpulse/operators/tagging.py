"""Audience tagging: a user id and weighted tag lists for every log row.

Tagging is a projection plus one broadcast dictionary join, so it runs in the
scan's stage with no shuffle. Rules are Columns of array<struct<tag,weight>>;
callers add their own through apply_tag_rules.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions import tags as T
from adpulse.functions.identity import NO_USER, user_id
from adpulse.operators.geo import with_areas
from adpulse.operators.lookups import with_app_name

TAG_LISTS = ["ad", "app", "channel", "os", "carrier", "network", "keywords", "location"]

TagRule = Callable[[], Column]

# The built-in rules, each a function giving one Column over ad log columns.
BUILT_IN_RULES: dict[str, TagRule] = {
    "ad": lambda: T.ad_slot_tags(F.col("adspacetype"), F.col("adspacetypename")),
    "app": lambda: T.app_tag(F.col("app_name")),
    "channel": lambda: T.channel_tags(F.col("adplatformproviderid")),
    "os": lambda: T.os_tags(F.col("client")),
    "carrier": lambda: T.carrier_tags(F.col("ispname")),
    "network": lambda: T.network_tags(F.col("networkmannername")),
    "keywords": lambda: T.keyword_tags(F.col("keywords")),
    "location": lambda: T.location_tags(F.col("provincename"), F.col("cityname")),
}


def apply_tag_rules(df: DataFrame, rules: Mapping[str, TagRule | Column], keep: tuple[str, ...] = ()) -> DataFrame:
    """One output column per rule, next to the columns in keep.

    A rule is a Column (or a function returning one) whose value is a tag
    struct or a list of them; rules see every column of df.
    """
    cols = [(rule() if callable(rule) else rule).alias(name) for name, rule in rules.items()]
    return df.select(*keep, *cols)


def event_tags(events: DataFrame, dict_lines: DataFrame, keep: tuple[str, ...] = (),
               extra_rules: Mapping[str, TagRule | Column] | None = None,
               area_tables: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """user_id and the eight tag lists (app is a single tag) for every row.

    With area_tables = (area cache, geocoder replies) a ninth list, `business`,
    holds one unprefixed tag per business area of the row's cell.
    """
    named = with_app_name(events, dict_lines)
    if area_tables is not None:
        named = with_areas(named, *area_tables)
        extra_rules = {**(extra_rules or {}),
                       "business": lambda: F.when(F.col("_in_box"), T.area_tags(F.col("areas"))).otherwise(T.empty_tags())}
    rules: dict[str, TagRule | Column] = {"user_id": user_id, **BUILT_IN_RULES}
    if extra_rules:
        rules.update(extra_rules)
    return apply_tag_rules(named, rules, keep)


def all_tags(tagged: DataFrame | None = None) -> Column:
    """Every tag of a tagged row in list order, as one array."""
    parts = [F.array(F.col(n)) if n == "app" else F.col(n) for n in TAG_LISTS]
    return F.concat(*parts)


def tag_label_counts(tagged: DataFrame) -> DataFrame:
    """Per tag label: rows carrying it at least once and its total weight."""
    tags = all_tags()
    labels = F.transform(tags, lambda t: t["tag"])
    items = F.transform(
        tags,
        lambda t, i: F.struct(
            t["tag"].alias("tag"), t["weight"].alias("weight"),
            F.when(F.array_position(labels, t["tag"]) == i + 1, 1).otherwise(0).alias("first"),
        ),
    )
    return (
        tagged.select(F.inline(items))
        .groupBy("tag")
        .agg(F.sum("first").cast("long").alias("rows"), F.sum("weight").cast("long").alias("weight"))
    )


def user_tag_weights(tagged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(user_id, *extra, tag, weight) per tag occurrence of a known user."""
    return (
        tagged.where(F.col("user_id") != F.lit(NO_USER))
        .select("user_id", *extra, F.inline(all_tags()))
    )


def user_tag_profiles(tagged: DataFrame) -> DataFrame:
    """Total weight of every tag per user over all of the user's rows."""
    return (
        user_tag_weights(tagged)
        .groupBy("user_id", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )


def audience_with_tags(events: DataFrame, network_label: str = T.NETWORK_CODES["WIFI"],
                       keyword_label: str = "K:游戏") -> DataFrame:
    """Known users with network_label on some row and keyword_label on some row.

    Only the network and keyword rules decide membership, so the other tag
    lists (and the dictionary join behind the app tag) are not computed.
    """
    network = T.network_tags(F.col("networkmannername"))
    keywords = T.keyword_tags(F.col("keywords"))
    has_net = F.exists(network, lambda t: t["tag"] == F.lit(network_label))
    has_kw = F.exists(keywords, lambda t: t["tag"] == F.lit(keyword_label))
    return (
        events.select(user_id().alias("user_id"), has_net.alias("_net"), has_kw.alias("_kw"))
        .where(F.col("user_id") != F.lit(NO_USER))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("events"), F.max("_net").alias("_net"), F.max("_kw").alias("_kw"))
        .where(F.col("_net") & F.col("_kw"))
        .select("user_id", "events")
    )
