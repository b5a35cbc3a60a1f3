"""Name lookups through the app dictionary.

Each lookup is a many-to-one left join with a default: the dictionary keys
are unique, so the log keeps its row count. The dictionary is broadcast after
a size check, which keeps the log from being shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import broadcast_if_small
from adpulse.sources.dictionary import app_names, channel_names

UNKNOWN_MEDIA = "unknown"
# Default channel name; the spelling is the one the published reports use.
UNKNOWN_CHANNEL = "unknow"


def _lookup(events: DataFrame, names: DataFrame, key_expr, key_col: str, name_col: str) -> DataFrame:
    dictionary = broadcast_if_small(names.select(F.col(key_col).alias("_key"), F.col("name").alias(name_col)))
    return events.join(dictionary, key_expr == dictionary["_key"], "left").drop("_key")


def with_app_name(events: DataFrame, dict_lines: DataFrame, name_col: str = "app_name") -> DataFrame:
    """Adds the dictionary name of appid (NULL when the appid is not a key)."""
    return _lookup(events, app_names(dict_lines), F.col("appid"), "appid", name_col)


def with_media_name(events: DataFrame, dict_lines: DataFrame, fill_missing: bool = False,
                    default: str = UNKNOWN_MEDIA) -> DataFrame:
    """Adds `name`, the media name of each row.

    By default a logged app name that is present is replaced by the dictionary
    name of appid (or default), and an empty logged name stays empty; this is
    how the published media report counts. fill_missing=True keeps logged
    names and fills only the empty ones from the dictionary.
    """
    joined = with_app_name(events, dict_lines, "_dict_name")
    logged = F.coalesce(F.col("appname"), F.lit(""))
    looked_up = F.coalesce(F.col("_dict_name"), F.lit(default))
    has_name = F.length(logged) > 0
    name = F.when(has_name, logged if fill_missing else looked_up).otherwise(looked_up if fill_missing else logged)
    return joined.withColumn("name", name).drop("_dict_name")


def with_channel_name(events: DataFrame, dict_lines: DataFrame, default: str = UNKNOWN_CHANNEL) -> DataFrame:
    """Adds `name`: the dictionary name whose provider key equals the decimal
    text of adplatformproviderid (a key '0100012' does not match 100012)."""
    key = F.coalesce(F.col("adplatformproviderid"), F.lit(0)).cast("string")
    joined = _lookup(events, channel_names(dict_lines), key, "provider_key", "_dict_name")
    return joined.withColumn("name", F.coalesce(F.col("_dict_name"), F.lit(default))).drop("_dict_name")
