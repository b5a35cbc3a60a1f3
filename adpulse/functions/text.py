"""Text predicates and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character the JVM does not count as whitespace: tabs, line breaks and
# U+3000 are whitespace, the no-break space U+00A0 is not.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# The single ASCII whitespace characters: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def not_blank(c: Column) -> Column:
    """True when c is not NULL, not empty and not only whitespace."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    return ~not_blank(c)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def split_keep_empty(c: Column, pattern: str) -> Column:
    """Split on every match of pattern, keeping empty and trailing fields."""
    return F.split(c, pattern, -1)
