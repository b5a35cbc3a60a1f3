"""Lenient number and date parsing that never fails a task.

Log fields are text; a bad number becomes 0 instead of failing the job, as
the ingest has always done.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, ASCII digits, nothing else (\z: no trailing line break).
_INT_TEXT = r"\A[+-]?[0-9]+\z"
# After trimming: a signed decimal or exponent number with an optional d/f
# suffix, or NaN / Infinity in exact case.
_DOUBLE_TEXT = r"\A[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)\z"
# Spaces and control characters trimmed around a double (chars <= U+0020).
_EDGE_CONTROL = "".join(chr(c) for c in range(0x21))
_TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_valid_int(text: Column) -> Column:
    """True when text is a 32-bit integer in plain ASCII digits."""
    return F.coalesce(text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def parse_int(text: Column) -> Column:
    """Text to int; anything else, overflow and NULL included, becomes 0."""
    return F.coalesce(F.when(text.rlike(_INT_TEXT), text.try_cast("int")), F.lit(0))


def _trim_controls(text: Column) -> Column:
    return F.btrim(text, F.lit(_EDGE_CONTROL))


def is_valid_double(text: Column) -> Column:
    return F.coalesce(_trim_controls(text).rlike(_DOUBLE_TEXT), F.lit(False))


def parse_double(text: Column) -> Column:
    """Text to double; unparseable text and NULL become 0.0.

    One pattern test decides validity; the cast itself accepts the d/f suffix.
    """
    trimmed = _trim_controls(text)
    return F.coalesce(F.when(trimmed.rlike(_DOUBLE_TEXT), trimmed.try_cast("double")), F.lit(0.0))


def parse_log_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; any other text gives NULL."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    value = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(text.rlike(_TIMESTAMP_TEXT), value)


def truncate_to_hour(ts: Column) -> Column:
    """A TIMESTAMP_NTZ cut to its hour, field by field, so no time zone (and no
    daylight-saving gap) is involved."""
    return F.try_make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_instant(ts: Column) -> Column:
    """A TIMESTAMP_NTZ read as UTC, as a TIMESTAMP: hours stay whole wall-clock
    hours whatever the session time zone, which event-time windows need."""
    return F.timestamp_seconds(F.timestamp_diff("SECOND", _epoch_ntz(), ts))


def instant_to_wall_clock(ts: Column) -> Column:
    """The inverse of wall_clock_instant."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch_ntz())


def flag(c: Column | str) -> Column:
    """A 0/1 flag or code where NULL reads as 0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0))


def amount(c: Column | str) -> Column:
    """A money amount where NULL reads as 0.0."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0.0))
