"""User identity from the fifteen device-id columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank

# Device-id columns in priority order: raw ids, then md5 digests, then sha1
# digests, each tier ordered imei, mac, idfa, openudid, androidid.
DEVICE_ID_COLUMNS: list[str] = [
    "imei", "mac", "idfa", "openudid", "androidid",
    "imeimd5", "macmd5", "idfamd5", "openudidmd5", "androididmd5",
    "imeisha1", "macsha1", "idfasha1", "openudidsha1", "androididsha1",
]

# Family prefix of each device-id column: IM imei, MC mac, ID idfa,
# OP openudid, AN androidid, the same for the md5 and sha1 forms.
_FAMILY_PREFIX = {"imei": "IM:", "mac": "MC:", "idfa": "ID:", "openudid": "OP:", "androidid": "AN:"}

# The user id of a row without any usable device id ("other").
NO_USER = "其他"


def id_prefix(column: str) -> str:
    for family, prefix in _FAMILY_PREFIX.items():
        if column in (family, family + "md5", family + "sha1"):
            return prefix
    raise ValueError(f"not a device-id column: {column}")


def _id_token(column: str) -> Column:
    c = F.col(column)
    return F.when(not_blank(c), F.concat(F.lit(id_prefix(column)), c))


def user_id() -> Column:
    """First non-blank device id with its family prefix, untrimmed; else NO_USER."""
    return F.coalesce(*[_id_token(c) for c in DEVICE_ID_COLUMNS], F.lit(NO_USER))


def user_id_source() -> Column:
    """Name of the device-id column that supplies user_id(), or 'none'."""
    return F.coalesce(
        *[F.when(not_blank(F.col(c)), F.lit(c)) for c in DEVICE_ID_COLUMNS], F.lit("none")
    )


def id_tokens() -> Column:
    """Distinct prefixed device ids of a row, as array<string> (possibly empty)."""
    return F.array_distinct(F.array_compact(F.array(*[_id_token(c) for c in DEVICE_ID_COLUMNS])))


def is_known_user(c: Column) -> Column:
    return c != F.lit(NO_USER)
