"""The app dictionary: a whitespace-separated text file.

Each line is split at every single ASCII whitespace character with empty
fields kept, so a space inside a name shifts the later fields; lines with
fewer than five fields are skipped. Field 1 is a provider key, field 2 a
name and field 5 an appid (1-based). When a key repeats, the line with the
highest line number wins. The result has unique keys, so joining it to the
log never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import ASCII_WHITESPACE

MIN_FIELDS = 5
PROVIDER_FIELD, NAME_FIELD, APPID_FIELD = 0, 1, 4


def dictionary_entries(lines: DataFrame, separator: str = ASCII_WHITESPACE) -> DataFrame:
    """(line_no, provider_key, name, appid) for each usable dictionary line.

    separator is a regular expression; each match separates two fields.
    """
    fields = F.split(F.col("value"), separator, -1)
    return (
        lines.select("line_no", fields.alias("_f"))
        .where(F.size("_f") >= MIN_FIELDS)
        .select(
            "line_no",
            F.get("_f", PROVIDER_FIELD).alias("provider_key"),
            F.get("_f", NAME_FIELD).alias("name"),
            F.get("_f", APPID_FIELD).alias("appid"),
        )
    )


def _last_name_by(lines: DataFrame, key: str, separator: str) -> DataFrame:
    entries = dictionary_entries(lines, separator)
    return entries.groupBy(key).agg(F.max_by("name", "line_no").alias("name"))


def app_names(lines: DataFrame, separator: str = ASCII_WHITESPACE) -> DataFrame:
    """appid → name, one row per appid."""
    return _last_name_by(lines, "appid", separator)


def channel_names(lines: DataFrame, separator: str = ASCII_WHITESPACE) -> DataFrame:
    """provider_key (text, kept exactly) → name, one row per key."""
    return _last_name_by(lines, "provider_key", separator)


def duplicate_appids(lines: DataFrame) -> DataFrame:
    """appids defined on two or more lines, the winning name and all names."""
    entries = dictionary_entries(lines)
    first_seen = entries.groupBy("appid", "name").agg(F.min("line_no").alias("first_line"))
    names = first_seen.groupBy("appid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_line", "name"))), lambda s: s["name"]).alias(
            "names"
        )
    )
    counts = entries.groupBy("appid").agg(
        F.count("*").alias("lines"), F.max_by("name", "line_no").alias("winning_name")
    )
    return counts.where(F.col("lines") >= 2).join(names, "appid").select("appid", "lines", "winning_name", "names")
