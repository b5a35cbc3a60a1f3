"""Audience tags: weighted labels derived from one ad log row.

A tag is struct<tag:string, weight:int>; every built-in tag weighs 1. Tag
lists are arrays so that a label may repeat (a map would merge repeats).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.numbers import flag
from adpulse.functions.text import not_blank, utf16_length

TAG_TYPE = T.StructType([T.StructField("tag", T.StringType()), T.StructField("weight", T.IntegerType())])
TAG_LIST_TYPE = T.ArrayType(TAG_TYPE)

# OS tag by client code; any other code is the last label ("other").
OS_LABELS = {1: "Android D00010001", 2: "IOS D00010002", 3: "WinPhone D00010003"}
OS_OTHER = "其 他 D00010004"

# Carrier tag by carrier name: China Mobile, China Unicom, China Telecom.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

# Network tag by connection name (case-sensitive).
NETWORK_CODES = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"

# App name used when an appid is not in the dictionary ("unknown").
UNKNOWN_APP = "未知"

KEYWORD_MIN_UNITS, KEYWORD_MAX_UNITS = 1, 8


def tag(label: Column, weight: int | Column = 1) -> Column:
    w = weight if isinstance(weight, Column) else F.lit(weight)
    return F.struct(label.cast("string").alias("tag"), w.cast("int").alias("weight"))


def tag_list(*optional_labels: Column) -> Column:
    """Tags for the labels that are not NULL, in order."""
    return F.array_compact(F.array(*[F.when(lbl.isNotNull(), tag(lbl)) for lbl in optional_labels])).cast(
        TAG_LIST_TYPE
    )


def empty_tags() -> Column:
    return F.array().cast(TAG_LIST_TYPE)


def _code_table(value: Column, table: dict, other: str) -> Column:
    expr = None
    for key, label in table.items():
        expr = (F.when(value == F.lit(key), F.lit(label)) if expr is None
                else expr.when(value == F.lit(key), F.lit(label)))
    return expr.otherwise(F.lit(other))


def ad_slot_tags(slot_type: Column, slot_name: Column, strict: bool = False) -> Column:
    """LC:<code, two digits at least> when the code is positive, then LN:<name> unless blank.

    A code of 0 or less gives no LC tag; strict=True fails the job on such a
    code instead, for pipelines that must not tag unknown slots silently.
    """
    code = flag(slot_type)
    lc = F.when(code > 0, F.concat(F.lit("LC:"), F.format_string("%02d", code)))
    if strict:
        lc = F.when(code <= 0, F.raise_error(F.concat(F.lit("ad slot code must be positive, got "),
                                                      code.cast("string")))).otherwise(lc)
    ln = F.when(not_blank(slot_name), F.concat(F.lit("LN:"), slot_name))
    return tag_list(lc, ln)


def app_tag(app_name: Column) -> Column:
    """App:<dictionary name>, App:未知 when the appid has no name."""
    return tag(F.concat(F.lit("App:"), F.coalesce(app_name, F.lit(UNKNOWN_APP))))


def channel_tags(provider_id: Column) -> Column:
    return tag_list(F.concat(F.lit("CN:"), flag(provider_id).cast("string")))


def os_tags(client: Column) -> Column:
    return tag_list(_code_table(flag(client), OS_LABELS, OS_OTHER))


def carrier_tags(isp_name: Column) -> Column:
    return tag_list(_code_table(isp_name, CARRIER_CODES, CARRIER_OTHER))


def network_tags(network_name: Column) -> Column:
    return tag_list(_code_table(network_name, NETWORK_CODES, NETWORK_OTHER))


def keyword_tokens(keywords: Column, min_units: int = KEYWORD_MIN_UNITS,
                   max_units: int = KEYWORD_MAX_UNITS) -> Column:
    """|-separated tokens of a non-blank keyword field with min..max UTF-16 units."""
    pieces = F.split(keywords, r"\|", -1)
    kept = F.filter(pieces, lambda t: utf16_length(t).between(min_units, max_units))
    return F.when(not_blank(keywords), kept).otherwise(F.array().cast("array<string>"))


def keyword_tags(keywords: Column, min_units: int = KEYWORD_MIN_UNITS,
                 max_units: int = KEYWORD_MAX_UNITS) -> Column:
    tokens = keyword_tokens(keywords, min_units, max_units)
    return F.transform(tokens, lambda t: tag(F.concat(F.lit("K:"), t))).cast(TAG_LIST_TYPE)


def location_tags(province: Column, city: Column) -> Column:
    zp = F.when(not_blank(province), F.concat(F.lit("ZP:"), province))
    zc = F.when(not_blank(city), F.concat(F.lit("ZC:"), city))
    return tag_list(zp, zc)


def area_tags(areas: Column) -> Column:
    """One unprefixed tag per business-area name, in order, repeats kept."""
    return F.coalesce(F.transform(areas, lambda a: tag(a)), F.array()).cast(TAG_LIST_TYPE)
