"""Raw comma-separated ad log lines → the typed 85-column ad log.

A line is split at every comma with empty fields kept; quotes mean nothing.
Lines under 85 fields are too short to ingest and fields past 85 are ignored.
Int fields must be ASCII digits with an optional sign and fit in 32 bits;
double fields may carry spaces, an exponent or a d/f suffix. Anything else
becomes 0 so that one bad field never loses an event. The whole parse is one
projection, so it pipelines with the scan inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import is_valid_double, is_valid_int, parse_double, parse_int
from adpulse.schema import (
    AD_LOG_COLUMNS, AD_LOG_FIELDS, DOUBLE_COLUMNS, INT_COLUMNS, STRING_COLUMNS,
)

FIELD_COUNT = len(AD_LOG_FIELDS)


def split_fields(value: Column) -> Column:
    return F.split(value, ",", -1)


def field_count(value: Column) -> Column:
    return F.size(split_fields(value))


def _typed(field: Column, kind: str) -> Column:
    if kind == "i":
        return parse_int(field)
    if kind == "d":
        return parse_double(field)
    return field


def typed_columns(fields: Column) -> list[Column]:
    """The 85 typed columns from an array of at least 85 text fields."""
    return [
        _typed(F.get(fields, i), kind).alias(name) for i, (name, kind) in enumerate(AD_LOG_FIELDS)
    ]


def parse_ad_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ad log rows from a DataFrame with a text column `value`.

    Columns named in keep (for example source_file, line_no) are carried in
    front of the 85 ad log columns.
    """
    fields = F.col("_fields")
    return (
        lines.select(*keep, split_fields(F.col("value")).alias("_fields"))
        .where(F.size(fields) >= FIELD_COUNT)
        .select(*keep, *typed_columns(fields))
    )


def short_lines(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Lines with fewer than 85 fields, with their field count and text."""
    return (
        lines.select(*keep, field_count(F.col("value")).alias("fields"), "value")
        .where(F.col("fields") < FIELD_COUNT)
        .select(*keep, F.col("fields").cast("int").alias("fields"), "value")
    )


def typed_arrays(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ad log rows as three arrays: strings, ints and doubles, in column order."""
    return df.select(
        *keep,
        F.array(*[F.col(c) for c in STRING_COLUMNS]).alias("strings"),
        F.array(*[F.col(c) for c in INT_COLUMNS]).alias("ints"),
        F.array(*[F.col(c) for c in DOUBLE_COLUMNS]).alias("doubles"),
    )


def format_ad_log(df: DataFrame) -> DataFrame:
    """Typed ad log rows back to comma-joined text lines (column `value`)."""
    return df.select(
        F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in AD_LOG_COLUMNS]).alias(
            "value"
        )
    )


def field_validity(fields: Column) -> list[tuple[str, str, Column, Column]]:
    """(column, type, is_empty, is_bad) for each numeric field of a split line."""
    out = []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        if kind == "s":
            continue
        field = F.get(fields, i)
        valid = is_valid_int(field) if kind == "i" else is_valid_double(field)
        empty = field == F.lit("")
        out.append((name, "int" if kind == "i" else "double", empty, ~empty & ~valid))
    return out
