"""Grouping near copies of documents with b-bit MinHash signatures.

The minima of 128 hash functions over a document's word shingles give 25 band
keys; documents that share a key are candidates. Only the lowest bits of each
minimum are kept, packed into a few machine words. The number of equal ones
among two documents, corrected for those that agree by chance, estimates their
similarity at the cost of a bit count. What passes is confirmed on the full
sets of shingles.

A group of very many near copies is not compared pair by pair. Its members are
first joined within blocks, and with a few members that all blocks share. What
remains is to compare documents that are still in different components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingles import mix
from adpulse.operators.identity_graph import component_links
from adpulse.session import broadcast_if_small, cut_lineage

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MINIMA, _BANDS, _BAND_ROWS, _BITS = 128, 25, 5, 4
_TEXTS_AT_A_TIME = 512
_SHINGLES_AT_A_TIME = 2048
_BLOCK_ROWS = 250
_SHARED_MEMBERS = 4
# An estimate may lie this many standard deviations below the threshold.
_DEVIATIONS = 6


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text, as 64-bit hashes.

    Words are separated by ASCII white space and taken in lower case (A-Z). A
    text of fewer words is one shingle, and a text without words has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False)
    indices = coded.indices.to_numpy()
    filled = (known != "")[indices]
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())[filled]
    words = pd.util.hash_array(known, categorize=False)[indices][filled]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    run = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        run = run * _PRIME + words[i : i + len(run)]
    run = mix(run)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size or end == start:
            yield np.unique(run[start : max(start, end - size + 1)])
        else:
            value = np.array([end - start], dtype=np.uint64)
            for word in words[start:end]:
                value = value * _PRIME + word
            yield mix(value)


def _functions() -> tuple[np.ndarray, np.ndarray]:
    numbers = mix(np.arange(1, 2 * _MINIMA + 1, dtype=np.uint64)).astype(np.uint32)
    return numbers[:_MINIMA, None] | np.uint32(1), numbers[_MINIMA:, None]


def signature(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The band keys of a set, and the lowest bits of its minima: first all lowest ones, then the next."""
    factors, offsets = _functions()
    least = np.full(_MINIMA, np.iinfo(np.uint32).max, dtype=np.uint32)
    low = shingles.astype(np.uint32)
    for i in range(0, len(low), _SHINGLES_AT_A_TIME):
        np.minimum(least, (low[i : i + _SHINGLES_AT_A_TIME] * factors + offsets).min(axis=1), out=least)
    keys = np.arange(_BANDS, dtype=np.uint64)
    for column in least[: _BANDS * _BAND_ROWS].reshape(_BANDS, _BAND_ROWS).T:
        keys = mix(keys + column)
    bits = least >> np.arange(_BITS, dtype=np.uint32)[:, None] & np.uint32(1)
    return keys.astype(np.int64), np.packbits(bits.astype(np.uint8)).tobytes()


def estimated_similarity(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """The similarity of each of left to each of right, from packed signatures."""
    mine, theirs = (np.frombuffer(b"".join(side), dtype=np.uint64).reshape(len(side), _BITS, -1) for side in (left, right))
    differ = np.zeros((len(left), len(right)), dtype=np.int64)
    for word in range(mine.shape[2]):
        other = mine[:, None, 0, word] ^ theirs[None, :, 0, word]
        for bit in range(1, _BITS):
            other |= mine[:, None, bit, word] ^ theirs[None, :, bit, word]
        differ += np.bitwise_count(other)
    by_chance = 2.0**-_BITS
    return (1 - differ / _MINIMA - by_chance) / (1 - by_chance)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets have in common."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times[columns] > 1
    order = np.argsort(columns[several], kind="stable")
    rows, columns = rows[several][order], columns[several][order]
    columns = np.cumsum(np.diff(columns, prepend=columns[:1]) != 0)
    common = np.zeros((len(sets), len(sets)))
    ends = np.searchsorted(columns, np.arange(0, (columns[-1] if len(columns) else 0) + _SHINGLES_AT_A_TIME + 1, _SHINGLES_AT_A_TIME))
    for first, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        held = np.zeros((len(sets), _SHINGLES_AT_A_TIME), dtype=np.float32)
        held[rows[a:b], columns[a:b] - first * _SHINGLES_AT_A_TIME] = 1
        common += held @ held.T
    return common


def _links(groups: DataFrame, signatures: DataFrame, fetch, percent: int) -> DataFrame:
    """(a, b) for linked members of a group, enough of them to connect all that are linked.

    groups has group, id, component and side: members of one component are not
    compared, nor are two on the same side if that is 1 or 2 (0: any).
    """
    threshold = percent / 100
    least = threshold - _DEVIATIONS * np.sqrt(threshold * (1 - threshold) / _MINIMA)

    def wanted(group: pd.DataFrame) -> np.ndarray:
        component, side = group["component"].to_numpy(), group["side"].to_numpy()
        return (component[:, None] != component) & ((side[:, None] != side) | (side == 0))

    def estimate(group: pd.DataFrame) -> pd.DataFrame:
        size = group["n_shingles"].to_numpy()
        close = np.minimum(size[:, None], size) >= threshold * np.maximum(size[:, None], size) - 1e-6
        packed = group["signature"].tolist()
        close &= wanted(group) & (estimated_similarity(packed, packed) >= least)
        return group.loc[close.any(axis=1), ["group", "id", "component", "side"]]

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, dtype=np.uint64) for s in group["shingles"]]
        size, ids = np.array([len(s) for s in sets]), group["id"].to_numpy()
        common = _shared(sets)
        linked = wanted(group) & (100 * common >= percent * (size[:, None] + size - common))
        root = ids.copy()
        while True:
            lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
            if (lower == root).all():
                return pd.DataFrame({"a": ids, "b": root})[root != ids]
            root = lower

    likely = cut_lineage(
        groups.join(signatures, "id").groupBy("group").applyInPandas(estimate, "group string, id long, component long, side int")
    )
    sets = fetch(likely.select("id").distinct())
    return cut_lineage(likely.join(sets, "id").groupBy("group").applyInPandas(confirm, "a long, b long").distinct())


def near_copies(docs: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    Two documents are linked if they share at least percent of all the word
    shingles that they have together. component_id is the smallest doc_id that
    can be reached over links, and kept says whether it is the document's own.

    Texts of fewer words than a shingle are linked to texts of the same words
    only. Texts without words (NULL counts as empty) have no shingles and are
    linked to nothing. Rows with a NULL doc_id link like others, but name no
    component, so component_id can be NULL; they are never kept. Different
    texts may share a doc_id. Repeated rows and all ties stay; other columns
    are ignored.
    """

    def by_text(make, names: list[str], types: list[pa.DataType], keep: str):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                    part = batch.slice(i, _TEXTS_AT_A_TIME)
                    made = list(zip(*map(make, shingle_sets(part.column("text"), shingle_words))))
                    columns = [pa.array(values, kind) for values, kind in zip(made, types)]
                    yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep.split()), *columns], names=[*keep.split(), *names])

        return run

    def sketch(shingles: np.ndarray) -> tuple:
        if not len(shingles):
            return None, 0, None, None
        keys, packed = signature(shingles)
        return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), len(shingles), keys, packed

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    sketched = cut_lineage(rows.mapInArrow(
        by_text(sketch, ["content", "n_shingles", "keys", "signature"],
                [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary()], "doc_id row"),
        "doc_id long, row long, content binary, n_shingles long, keys array<long>, signature binary"))
    contents = cut_lineage(
        sketched.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.min(F.struct("row", "n_shingles", "keys", "signature")).alias("one"))
        .select("content", "first", "one.*")
        .withColumn("id", F.monotonically_increasing_id())
    )
    signatures = contents.select("id", "n_shingles", "signature")

    def fetch(ids: DataFrame) -> DataFrame:
        """id and shingles of these contents, computed again from one row of each."""
        chosen = broadcast_if_small(cut_lineage(contents.select("id", "row").join(ids, "id")))
        sets = rows.join(chosen, "row").mapInArrow(
            by_text(lambda shingles: (shingles.tobytes(),), ["shingles"], [pa.binary()], "id"), "id long, shingles binary")
        return sets.groupBy("id").agg(F.first("shingles").alias("shingles"))

    # Bands often agree on who shares a key. Then one of them is enough.
    under = contents.select("id", F.explode("keys").alias("key"))
    shared = (
        under.groupBy("key")
        .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"),
             F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("also"),
             F.array_distinct(F.array(*[F.min(F.struct(F.xxhash64(F.lit(k), "id"), "id"))["id"] for k in range(_SHARED_MEMBERS)])).alias("first"))
        .where(F.col("members") > 1)
        .groupBy("members", "who", "also")
        .agg(F.min(F.struct("key", "first")).alias("one"))
        .select("one.*", "members")
    )
    members = cut_lineage(under.join(shared, "key"))

    # Each document in its largest group only: in blocks, with the same few members in all of them.
    largest = members.groupBy("id").agg(F.max(F.struct("members", "key", "first")).alias("one")).select("id", "one.*")
    block = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / _BLOCK_ROWS)).cast("int")
    blocks = largest.select("key", block.alias("block"), "id", "first")
    first = blocks.select("key", "block", F.explode("first").alias("id")).distinct()
    groups = blocks.select("key", "block", "id").union(first).distinct().select(
        F.concat_ws(" ", "key", "block").alias("group"), "id", F.col("id").alias("component"), F.lit(0).alias("side"))
    links = _links(groups, signatures, fetch, percent)

    # All groups that still have members in different components.
    components = component_links(links)
    joined = members.select("key", "id").join(components.select(F.col("u").alias("id"), "v"), "id", "left").select(
        "key", "id", F.coalesce("v", "id").alias("component"))
    sizes = joined.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    open_keys = sizes.groupBy("key").agg(
        F.count(F.lit(1)).alias("components"), F.sum(F.when(F.col("n") < _BLOCK_ROWS, F.col("n")).otherwise(0)).alias("small"),
    ).where(F.col("components") > 1)
    # Large components have blocks of their own, and the small ones share blocks.
    large = F.col("n") >= _BLOCK_ROWS
    placed = cut_lineage(
        joined.join(sizes.join(open_keys, "key"), ["key", "component"]).select(
            "key", "id", "component", F.when(large, F.col("component")).alias("owner"),
            F.when(large, F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / _BLOCK_ROWS)))
            .otherwise(F.pmod(F.xxhash64("component"), F.ceil(F.col("small") / _BLOCK_ROWS))).alias("block")))
    parts = placed.select("key", F.struct(F.coalesce("owner", F.lit(-1)).alias("owner"), "block").alias("part")).distinct()
    pairs = parts.join(parts.select("key", F.col("part").alias("other")), "key").where(
        (F.col("part") < F.col("other")) & ((F.col("part.owner") != F.col("other.owner")) | (F.col("part.owner") == -1))
        | (F.col("part") == F.col("other")) & (F.col("part.owner") == -1))
    named = pairs.withColumn("group", F.concat_ws(" ", "key", "part.owner", "part.block", "other.owner", "other.block"))
    sides = named.select("key", "group", F.col("part"), F.when(F.col("part") == F.col("other"), 0).otherwise(1).alias("side")).union(
        named.where(F.col("part") != F.col("other")).select("key", "group", "other", F.lit(2)))
    here = placed.withColumn("part", F.struct(F.coalesce("owner", F.lit(-1)).alias("owner"), "block"))
    rest = here.join(sides, ["key", "part"]).select("group", "id", "component", "side")
    late = _links(rest, signatures, fetch, percent)

    final = component_links(components.select(F.col("u").alias("a"), F.col("v").alias("b")).union(late))
    named = contents.join(final.select(F.col("u").alias("id"), "v"), "id", "left").select(
        "content", "first", F.coalesce("v", "id").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    described = cut_lineage(named.join(least, "component").select("content", "component_id"))
    component_id = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return sketched.select("doc_id", "content", "n_shingles").join(described, "content", "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(False)).alias("kept"))
