"""Device ids that leave the log: exports as digests, and people who ask to be erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.identity import user_id
from adpulse.functions.text import not_blank
from adpulse.operators.identity_graph import component_links, token_edges
from adpulse.operators.tagging import audience_with_tags
from adpulse.session import broadcast_if_small, cut_lineage
from adpulse.sources.sinks import write_parquet
from adpulse.sources.versions import commit_version, new_version

ID_TYPES = ["imei", "mac", "idfa", "openudid", "androidid"]


def hashed_device_ids(events: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (id_type, id_md5) over all rows of users (user_id), for platforms that match MD5 digests.

    A raw id is hashed as it stands. A logged digest is taken in lower case if
    it has the form of one. SHA-1 digests cannot be turned into MD5 ones.
    """
    found = []
    for kind in ID_TYPES:
        raw, digest = F.col(kind), F.col(f"{kind}md5")
        found.append((kind, F.when(not_blank(raw), F.md5(raw.cast("binary")))))
        found.append((kind, F.when(digest.rlike(r"\A[0-9A-Fa-f]{32}\z"), F.lower(digest))))
    ids = F.array(*[F.struct(F.lit(kind).alias("id_type"), value.alias("id_md5")) for kind, value in found])
    rows = events.select(user_id().alias("user_id"), ids.alias("ids"))
    chosen = rows.join(broadcast_if_small(users.select("user_id")), "user_id", "left_semi")
    return chosen.select(F.inline("ids")).where(F.col("id_md5").isNotNull()).distinct()


def audience_device_ids(events: DataFrame) -> DataFrame:
    """The hashed device ids of users with the WIFI network tag and the games keyword tag."""
    return hashed_device_ids(events, cut_lineage(audience_with_tags(events)))


def _is_id(value: Column) -> Column:
    return value.rlike("[0-9A-Za-z]")


def _digests(kind: str, raw: Column) -> list[Column]:
    """The names of a raw id: those of its MD5 and of its SHA-1 digest."""
    text = raw.cast("binary")
    return [F.concat(F.lit(f"{kind}:md5:"), F.md5(text)), F.concat(F.lit(f"{kind}:sha1:"), F.sha1(text))]


def _person_tokens() -> Column:
    """All names of the ids on a row. Raw ids go by their digests, so both forms of an id meet."""
    names = []
    for kind in ID_TYPES:
        names += [F.when(_is_id(F.col(kind)), name) for name in _digests(kind, F.col(kind))]
        for form in ("md5", "sha1"):
            logged = F.col(kind + form)
            names.append(F.when(_is_id(logged), F.concat(F.lit(f"{kind}:{form}:"), F.lower(logged))))
    return F.array_distinct(F.array_compact(F.array(*names)))


def ids_of_people(events: DataFrame, requests: DataFrame) -> DataFrame:
    """token: every name of every id linked to the requested ones.

    requests has id_type (imei, mac, idfa, openudid or androidid) and id, a raw
    device id. Ids on one row belong to one person, and so do ids joined
    through further rows.
    """
    tokens = events.select(_person_tokens().alias("tokens")).where(F.size("tokens") > 0)
    links = component_links(token_edges(tokens))
    names = F.array(*[
        name for kind in ID_TYPES for name in
        [F.when(F.col("id_type") == kind, digest) for digest in _digests(kind, F.col("id"))]
    ])
    asked = requests.where(_is_id(F.col("id"))).select(F.explode(F.array_compact(names)).alias("u")).distinct()
    roots = cut_lineage(asked.join(links, "u", "left").select(F.coalesce("v", "u").alias("v")).distinct())
    linked = links.join(broadcast_if_small(roots), "v", "left_semi").select(F.col("u").alias("token"))
    return cut_lineage(linked.union(roots))


def without_people(events: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of events that carry none of ids, as ids_of_people() gives them.

    All ids of a row belong to one person, so its first one decides.
    """
    keyed = events.withColumn("token", F.array_min(_person_tokens()))
    return keyed.join(broadcast_if_small(ids), "token", "left_anti").select(events.columns)


def rows_with_ids(events: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per name of ids that is on a row of events, whatever its place there."""
    return events.select(F.explode(_person_tokens()).alias("token")).join(broadcast_if_small(ids), "token", "left_semi")


def erase_people(events: DataFrame, requests: DataFrame, state_dir: str) -> DataFrame:
    """Write the log without the people in requests (id_type, id) to state_dir, and return it.

    The new log is read back and must not hold any of their ids. Only then does
    it become the current version, and state_dir/erasures gets a row with the
    number of rows erased. It holds no ids. Earlier versions stay until the
    owner of the folder deletes them.
    """
    spark = events.sparkSession
    ids = ids_of_people(events, requests)
    path = new_version(state_dir)
    write_parquet(without_people(events, ids), path)
    kept = spark.read.schema(events.schema).parquet(path)
    if not rows_with_ids(kept, ids).isEmpty():
        raise RuntimeError("the rewritten log still holds ids of people to erase; it was not made current")
    erased = events.count() - kept.count()
    commit_version(spark, state_dir, path)
    record = spark.range(1).select(F.current_timestamp().alias("erased_at"), F.lit(erased).cast("long").alias("rows"))
    write_parquet(record.coalesce(1), f"{state_dir.rstrip('/')}/erasures", mode="append")
    return kept
