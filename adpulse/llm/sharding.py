"""Dividing documents among shards of near equal size.

Equal texts stay together. Groups of equal texts are packed by best-fit
decreasing: the largest group first, each into the shard with the least room
that still holds it. The packing sees how many groups there are of each size,
so its work grows with the number of different sizes.
"""

from __future__ import annotations

import bisect

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import broadcast_if_small, cut_lineage

# Bytes that a document takes in a shard besides its text.
ROW_BYTES = 16
# The rows of a shard, and the groups of a size, are numbered in this many parts.
_PARTS = 256


class RoomTree:
    """Shards ordered by the room they have left, in a balanced tree of two levels.

    Leaves hold up to 2 * _LEAF entries and are split when they grow beyond
    that, so finding, adding and removing an entry touches one leaf.
    """

    _LEAF = 256

    def __init__(self) -> None:
        self._leaves: list[list[tuple[int, int]]] = []
        self._last: list[tuple[int, int]] = []  # the largest entry of each leaf

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self._leaves:
            self._leaves, self._last = [[entry]], [entry]
            return
        i = min(bisect.bisect_left(self._last, entry), len(self._leaves) - 1)
        leaf = self._leaves[i]
        bisect.insort(leaf, entry)
        if len(leaf) > 2 * self._LEAF:
            self._leaves[i : i + 1] = [leaf[: self._LEAF], leaf[self._LEAF :]]
            self._last[i : i + 1] = [leaf[self._LEAF - 1], leaf[-1]]
        else:
            self._last[i] = leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, shard) with the least room of at least size."""
        i = bisect.bisect_left(self._last, (size, -1))
        if i == len(self._leaves):
            return None
        leaf = self._leaves[i]
        entry = leaf.pop(bisect.bisect_left(leaf, (size, -1)))
        if leaf:
            self._last[i] = leaf[-1]
        else:
            del self._leaves[i], self._last[i]
        return entry


def best_fit_decreasing(counts: list[tuple[int, int]], capacity: int) -> list[tuple[int, int, int]]:
    """(size, shard, number of groups) for the given (size, number of groups), largest size first.

    Opens as few shards of the given capacity as best fit needs. A size over
    capacity gets a shard of its own. The shard with the least room stays the
    tightest one until it is full, so it takes all it can hold of a size at once.
    """
    tree, placed, n = RoomTree(), [], 0
    for size, count in sorted(counts, reverse=True):
        while count:
            found = tree.take_tightest(size)
            if found is None:
                found, n = (max(capacity, size), n), n + 1
            room, shard = found
            taken = min(count, room // size)
            placed.append((size, shard, taken))
            tree.add(room - taken * size, shard)
            count -= taken
    return placed


def balanced_shards(counts: list[tuple[int, int]], n_shards: int) -> list[tuple[int, int, int]]:
    """(size, shard, number of groups) with shards 0 to n_shards - 1 of near equal size.

    Groups over an equal share get a shard of their own. For the others, the
    capacity starts at an equal share and grows, by at most a twentieth of a
    per cent at a time, until best-fit decreasing needs no more shards than
    there are.
    """
    left, total = n_shards, sum(size * count for size, count in counts)
    alone, rest = [], []
    for size, count in sorted(counts, reverse=True):
        while count and left > 1 and size * left > total:
            alone.append((size, len(alone), 1))
            total, left, count = total - size, left - 1, count - 1
        if count:
            rest.append((size, count))
    capacity, step = -(-total // left), 1
    while rest:
        packed = best_fit_decreasing(rest, capacity)
        if max(shard for _, shard, _ in packed) < left:
            return alone + [(size, len(alone) + shard, count) for size, shard, count in packed]
        capacity += min(step, max(1, capacity // 2000))
        step *= 2
    return alone


def _numbered(rows: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """rows with a column `name` that counts the rows of each key from 0 without gaps.

    rows has a column _part, and each part of a key is numbered by itself.
    """
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(key, "_part").count().select(
        key, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")
    )
    within = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order))
    numbered = rows.withColumn("_row", within).join(first, [key, "_part"])
    return numbered.withColumn(name, F.col("_first") + F.col("_row") - 1).drop("_first", "_row")


def shard_documents(docs: DataFrame, n_shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of docs (doc_id, text).

    size is the text's UTF-8 bytes plus 16. Equal texts get the same shard, and
    the shards' sizes are as equal as that allows: a group of equal texts
    larger than an equal share has a shard of its own. slot numbers the rows
    of a shard from 0 without gaps. NULL texts count as empty. Other columns
    are ignored, and repeated rows are kept.

    Only the different group sizes are collected, with their counts. They add
    up to no more than all bytes, so there are at most sqrt(2 * bytes) of them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
        )
    )
    part = lambda column: F.pmod(F.xxhash64(column), F.lit(_PARTS)).cast("int")
    groups = cut_lineage(rows.groupBy("_text").agg(F.sum("size").alias("_size")).withColumn("_part", part("_text")))
    counts = [(row["_size"], row["count"]) for row in groups.groupBy("_size").count().collect()]
    # For each size, the shards that take its groups and the number of groups up to each.
    places: dict[int, list[tuple[int, int]]] = {}
    for size, shard, count in balanced_shards(counts, n_shards):
        taken = places.setdefault(size, [])
        taken.append((count + (taken[-1][0] if taken else 0), shard))
    found = docs.sparkSession.createDataFrame(
        list(places.items()), "_size long, _places array<struct<upto: long, shard: int>>"
    )
    shard = F.filter("_places", lambda place: F.col("_number") < place["upto"])[0]["shard"]
    sharded = cut_lineage(
        _numbered(groups, "_size", ["_text"], "_number")
        .join(broadcast_if_small(found), "_size")
        .select("_text", shard.alias("shard"))
    )
    placed = cut_lineage(rows.join(sharded, "_text").withColumn("_part", part("doc_id")))
    return _numbered(placed, "shard", ["doc_id", "_text"], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
