"""Business-area names out of reverse-geocoder JSON replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.text import not_blank

_AREAS_PATH = "$.regeocode.addressComponent.businessAreas"


def reply_area_names(body: Column) -> Column:
    """Names of the business areas in a reply, in order, as array<string>.

    Only a valid JSON reply with status 1 or "1" counts. Elements that are not
    objects, and objects whose name is missing or blank, are skipped. Malformed
    or NULL bodies give an empty list.
    """
    doc = F.try_parse_json(body)
    status = F.try_variant_get(doc, "$.status", "string")
    areas = F.try_variant_get(doc, _AREAS_PATH, "array<variant>")
    names = F.transform(areas, lambda a: F.try_variant_get(a, "$.name", "string"))
    kept = F.filter(names, lambda n: not_blank(n))
    empty = F.array().cast("array<string>")
    return F.when(F.coalesce(status == F.lit("1"), F.lit(False)), F.coalesce(kept, empty)).otherwise(empty)


def drop_blank_names(areas: Column) -> Column:
    """A cached area list without empty or whitespace-only names."""
    return F.filter(areas, lambda n: not_blank(n))
