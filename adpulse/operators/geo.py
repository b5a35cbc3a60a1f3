"""Business areas around event coordinates.

Each in-box event gets its 6-character geohash cell. A cell's areas come from
the area cache when the cell is cached, otherwise from the latest geocoder
reply inside the cell. The per-cell table is bounded by the cache and the
reply log, not by the event log, so it is broadcast (after a size check) and
the events are never shuffled to find their areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geohash import axis_indices, cell_name, coordinate, geohash6, in_box
from adpulse.functions.identity import NO_USER, user_id
from adpulse.functions.kpi import KPI_NAMES, kpi_aggregates
from adpulse.functions.numbers import parse_log_timestamp
from adpulse.functions.replies import drop_blank_names, reply_area_names
from adpulse.functions.tags import area_tags, empty_tags
from adpulse.schema import KPI_INPUT_COLUMNS
from adpulse.session import broadcast_if_small


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def with_cells(events: DataFrame) -> DataFrame:
    """Adds parsed `_long`, `_lat`, `_in_box` and `geohash` (NULL outside the box).

    Each step has a select of its own, so that no value is computed again for
    every bit of the cell.
    """
    long, lat = coordinate(F.col("long")), coordinate(F.col("lat"))
    lat_idx, long_idx = axis_indices(F.col("_lat"), F.col("_long"))
    return (
        events.withColumn("_long", long)
        .withColumn("_lat", lat)
        .withColumn("_in_box", in_box(F.col("_long"), F.col("_lat")))
        .withColumns({"_lat_idx": F.when(F.col("_in_box"), lat_idx), "_long_idx": F.when(F.col("_in_box"), long_idx)})
        .withColumn("geohash", cell_name(F.col("_lat_idx"), F.col("_long_idx")))
        .drop("_lat_idx", "_long_idx")
    )


def event_geo_cells(events: DataFrame) -> DataFrame:
    """sessionid, requestmode, parsed long and lat and geohash of every in-box row."""
    return (
        with_cells(events)
        .where(F.col("_in_box"))
        .select("sessionid", "requestmode", F.col("_long").alias("long"), F.col("_lat").alias("lat"), "geohash")
    )


def geocode_reply_areas(replies: DataFrame) -> DataFrame:
    """Every reply with its cell and the business-area names it holds."""
    return replies.select(
        "long", "lat", "fetched_at",
        geohash6(F.col("lat"), F.col("long")).alias("geohash"),
        reply_area_names(F.col("body")).alias("areas"),
    )


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per cell: latest fetched_at, ties to the smallest (long, lat, body).

    min_by over a sort key is a partial aggregate, so a cell with many replies
    never gathers them in one task.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), _epoch())  # smaller = later
    picked = (
        replies.where(F.col("body").isNotNull())
        .withColumn("geohash", geohash6(F.col("lat"), F.col("long")))
        .groupBy("geohash")
        .agg(F.min_by(F.struct("body", "fetched_at"),
                      F.struct(age.alias("a"), F.col("long"), F.col("lat"), F.col("body"))).alias("_r"))
    )
    return picked.select(
        "geohash", reply_area_names(F.col("_r.body")).alias("areas"), F.col("_r.fetched_at").alias("fetched_at")
    )


def cell_areas(cache: DataFrame, replies: DataFrame) -> DataFrame:
    """(geohash, areas, cached, replied) for every cell in the cache or the replies."""
    cached = cache.select("geohash", drop_blank_names(F.col("areas")).alias("_cache_areas"), F.lit(True).alias("cached"))
    replied = latest_replies(replies).select(
        "geohash", F.col("areas").alias("_reply_areas"), F.lit(True).alias("replied")
    )
    return cached.join(replied, "geohash", "full").select(
        "geohash",
        F.coalesce(F.col("_cache_areas"), F.col("_reply_areas")).alias("areas"),
        F.coalesce(F.col("cached"), F.lit(False)).alias("cached"),
        F.coalesce(F.col("replied"), F.lit(False)).alias("replied"),
    )


def with_areas(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Adds geohash, `areas` (names, empty outside the box or when unresolved) and the cell flags."""
    cells = broadcast_if_small(cell_areas(cache, replies))
    located = with_cells(events)
    joined = located.join(cells, "geohash", "left")
    return joined.withColumn(
        "areas", F.coalesce(F.col("areas"), F.array().cast("array<string>"))
    ).withColumn("cached", F.coalesce(F.col("cached"), F.lit(False))).withColumn(
        "replied", F.coalesce(F.col("replied"), F.lit(False))
    )


def business_area_tags(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """sessionid, requestmode and one unprefixed weight-1 tag per area of the row's cell."""
    tagged = with_areas(events, cache, replies)
    return tagged.select(
        "sessionid", "requestmode",
        F.when(F.col("_in_box"), area_tags(F.col("areas"))).otherwise(empty_tags()).alias("areas"),
    )


def uncached_cells(events: DataFrame, cache: DataFrame) -> DataFrame:
    """Cells of in-box rows missing from the cache, each with its smallest
    (long, lat) as the point to geocode and its row count."""
    keys = broadcast_if_small(cache.select("geohash"))
    return (
        with_cells(events)
        .where(F.col("_in_box"))
        .join(keys, "geohash", "left_anti")
        .groupBy("geohash")
        .agg(F.min(F.struct(F.col("_long").alias("long"), F.col("_lat").alias("lat"))).alias("_p"),
             F.count(F.lit(1)).alias("events"))
        .select("geohash", F.col("_p.long").alias("long"), F.col("_p.lat").alias("lat"), "events")
    )


def refresh_area_cache(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """The cache plus non-empty reply results for the cells events need and it lacks.

    Existing entries stay as they are; running again on the output adds nothing.
    """
    # A non-nullable key: a nullable one makes the optimizer push an inferred
    # NOT NULL test on the cell below the projection, re-evaluating the whole
    # coordinate parse and geohash inside the scan's filter.
    needed = uncached_cells(events, cache).select(F.coalesce(F.col("geohash"), F.lit("")).alias("geohash"))
    fresh = (
        latest_replies(replies)
        .join(needed, "geohash", "left_semi")
        .where(F.size("areas") > 0)
        .select("geohash", "areas", F.col("fetched_at").alias("cached_at"))
    )
    return cache.select("geohash", "areas", "cached_at").unionByName(fresh)


def area_cache_hit_rates(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Per province of in-box rows: rows the cache resolves, rows needing the
    geocoder, rows nobody resolves."""
    rows = with_areas(events, cache, replies).where(F.col("_in_box"))
    return rows.groupBy("provincename").agg(
        F.count(F.lit(1)).alias("inbox_rows"),
        F.count_if(F.col("cached")).alias("cached_rows"),
        F.count_if(~F.col("cached") & F.col("replied")).alias("replied_rows"),
        F.count_if(~F.col("cached") & ~F.col("replied")).alias("unresolved_rows"),
    )


def geo_cell_event_counts(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Rows, distinct known users and areas per cell; aggregated before the cell join."""
    uid = user_id()
    per_cell = (
        with_cells(events)
        .where(F.col("_in_box"))
        .groupBy("geohash")
        .agg(F.count(F.lit(1)).alias("events"),
             F.count_distinct(F.when(uid != F.lit(NO_USER), uid)).alias("users"))
    )
    cells = cell_areas(cache, replies).select("geohash", "areas")
    return per_cell.join(cells, "geohash", "left").select(
        "geohash", "events", "users", F.coalesce(F.col("areas"), F.array().cast("array<string>")).alias("areas")
    )


def _rows_per_area(events: DataFrame, cache: DataFrame, replies: DataFrame, *extra) -> DataFrame:
    rows = with_areas(events, cache, replies).where(F.col("_in_box") & (F.size("areas") > 0))
    return rows.select(F.explode(F.array_distinct("areas")).alias("area"), *extra)


def business_area_kpis(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Named KPIs per business area; a row counts once for each distinct area of its cell."""
    exploded = _rows_per_area(events, cache, replies, *KPI_INPUT_COLUMNS)
    aggs = [c.alias(n) for n, c in kpi_aggregates("sql").items()]
    return exploded.groupBy("area").agg(*aggs).select("area", *KPI_NAMES)


def business_area_audience(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Distinct known users and rows per business area."""
    exploded = _rows_per_area(events, cache, replies, user_id().alias("_uid"))
    return exploded.groupBy("area").agg(
        F.count_distinct(F.when(F.col("_uid") != F.lit(NO_USER), F.col("_uid"))).alias("users"),
        F.count(F.lit(1)).alias("events"),
    )


def area_hourly_footfall(events: DataFrame, cache: DataFrame, replies: DataFrame) -> DataFrame:
    """Rows and distinct known users per business area and hour of day."""
    hour = F.hour(parse_log_timestamp(F.col("requestdate")))
    exploded = _rows_per_area(events, cache, replies, hour.alias("hour"), user_id().alias("_uid"))
    return exploded.groupBy("area", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.when(F.col("_uid") != F.lit(NO_USER), F.col("_uid"))).alias("users"),
    )
