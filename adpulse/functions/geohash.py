"""Coordinates, the China bounding box and 6-character geohash cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.numbers import parse_double

# Base-32 alphabet of geohash cells.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# The coordinate box (roughly China) inside which business areas are looked up.
LONG_MIN, LONG_MAX = 73.0, 136.0
LAT_MIN, LAT_MAX = 3.0, 53.0

_AXIS_BITS = 15  # 6 characters x 5 bits = 30 bits, 15 per axis


def coordinate(text: Column) -> Column:
    """Coordinate text to double; bad or missing text reads as 0."""
    return parse_double(text)


def in_box(long: Column, lat: Column) -> Column:
    """True for points in the box, edges included; NaN and NULL are outside."""
    inside = long.between(LONG_MIN, LONG_MAX) & lat.between(LAT_MIN, LAT_MAX)
    return F.coalesce(inside, F.lit(False))


def axis_indices(lat: Column, long: Column) -> tuple[Column, Column]:
    """The slice of each axis, of 2^15, in which a point lies."""
    return _axis_index(lat, -90.0, 90.0), _axis_index(long, -180.0, 180.0)


def _axis_index(value: Column, low: float, high: float) -> Column:
    cells = 1 << _AXIS_BITS
    scaled = F.floor((value - F.lit(low)) / F.lit(high - low) * F.lit(cells))
    return F.greatest(F.lit(0), F.least(scaled, F.lit(cells - 1))).cast("long")


def _interleave(lon_idx: Column, lat_idx: Column) -> Column:
    """30-bit code with longitude bits on the odd positions, latitude on the even ones.

    A sum of one term per bit keeps each index referenced once per term, so
    the expression stays small inside generated code.
    """
    terms = []
    for i in range(_AXIS_BITS):
        terms.append(F.shiftleft(F.shiftright(lon_idx, i).bitwiseAND(F.lit(1)), 2 * i + 1))
        terms.append(F.shiftleft(F.shiftright(lat_idx, i).bitwiseAND(F.lit(1)), 2 * i))
    code = terms[0]
    for t in terms[1:]:
        code = code.bitwiseOR(t)
    return code


# conv() writes base-32 digits as 0-9 then A-V; translate maps them onto the
# geohash alphabet digit by digit.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def geohash6(lat: Column, long: Column) -> Column:
    """The 6-character geohash of a point, longitude bit first.

    Each axis is cut into 2^15 equal slices, which is what 15 bisection steps
    give; the two indices are interleaved into 30 bits, read 5 bits per
    character.
    """
    return cell_name(*axis_indices(lat, long))


def cell_name(lat_idx: Column, lon_idx: Column) -> Column:
    """The geohash of the cell in the given slices.

    Each index is used once per bit, so compute the indices in a select of
    their own where many rows need a cell.
    """
    code = _interleave(lon_idx, lat_idx)
    digits = F.lpad(F.conv(code.cast("string"), 10, 32), 6, "0")
    return F.translate(digits, _CONV_DIGITS, GEOHASH_ALPHABET)
