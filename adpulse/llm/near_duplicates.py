"""Joining documents whose word shingles overlap, by banded MinHash.

Each document has a MinHash signature, cut into one label per tree. Labels are
as long as they can be while a pair at the threshold still shares one with the
target recall. Documents that share a label are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingles import mix, shingle_sets
from adpulse.operators.identity_graph import component_links
from adpulse.session import cut_lineage

# Documents under one node are compared in blocks of about this many.
_BLOCK_ROWS = 500
_TEXTS_AT_A_TIME = 512
_SHINGLES_AT_A_TIME = 4096


def prefix_length(threshold: float, n_trees: int, depth: int, recall: float) -> int:
    """The longest prefix at which pairs at the threshold are found with the given recall."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** n_trees < recall:
        length -= 1
    return length


def _labels(shingles: np.ndarray, n_trees: int, length: int) -> np.ndarray:
    """For each tree, one number for the label's prefix: the minima of `length` hash functions."""
    factors, offsets = mix(np.arange(1, 2 * n_trees * length + 1, dtype=np.uint64)).reshape(2, -1)
    factors = factors | np.uint64(1)
    least = np.full(n_trees * length, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), _SHINGLES_AT_A_TIME):
        hashed = np.outer(factors, shingles[i : i + _SHINGLES_AT_A_TIME])
        hashed += offsets[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    label = np.zeros(n_trees, dtype=np.uint64)
    for column in least.reshape(n_trees, length).T:
        label = mix(label + column)
    return label.astype(np.int64)


def _similar(left: pd.DataFrame, right: pd.DataFrame, tree: int, threshold: float) -> np.ndarray:
    """Which documents of left and right are similar and share no prefix in an earlier tree."""
    sets = [np.frombuffer(s, dtype=np.uint64) for s in (*left["shingles"], *right["shingles"])]
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[columns] > 1  # the others are in no intersection
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    n = len(left)
    common = np.zeros((n, len(right)), dtype=np.float32)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, _SHINGLES_AT_A_TIME):
        part = slice(*np.searchsorted(columns, [first, first + _SHINGLES_AT_A_TIME]))
        held = np.zeros((len(sets), min(_SHINGLES_AT_A_TIME, int(columns[-1]) + 1 - first)), dtype=np.float32)
        held[rows[part], columns[part] - first] = 1
        common += held[:n] @ held[n:].T
    union = sizes[:n, None] + sizes[None, n:] - common
    found = common >= threshold * union - 1e-6
    if tree:
        mine, theirs = (np.array(side["labels"].tolist())[:, :tree] for side in (left, right))
        for column in range(tree):
            found &= mine[:, column, None] != theirs[None, :, column]
    return found


def _roots(found: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id connected to each id of left and right through found."""
    left_root, right_root = left.copy(), right.copy()
    largest = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left_root, np.where(found, right_root[None, :], largest).min(axis=1))
        new_right = np.minimum(right_root, np.where(found, new_left[:, None], largest).min(axis=0))
        if (new_left == left_root).all() and (new_right == right_root).all():
            return left_root, right_root
        left_root, right_root = new_left, new_right


def similar_documents(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5, n_trees: int = 16, depth: int = 8, recall: float = 0.998
) -> DataFrame:
    """doc_id, class_id and links for every row of docs (doc_id, text).

    Two documents are linked if the Jaccard similarity of their word shingles
    is at least threshold. links counts the other rows that a document is
    linked to. class_id is the smallest doc_id that can be reached over links.

    Texts of fewer words than a shingle are similar only to texts of the same
    words, and texts without words (NULL counts as empty) only to equal ones.
    Rows with equal doc_id are all kept. A row with a NULL doc_id joins the
    class of the texts with the same shingles, or has a NULL class. Other
    columns are ignored.

    Documents with the same shingles are compared as one. Nodes with very many
    different documents are compared block by block, and only counts and the
    smallest connected id leave a comparison, never the pairs.
    """
    length = prefix_length(threshold, n_trees, depth, recall)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(i, _TEXTS_AT_A_TIME)
                keys, labels = [], []
                for shingles in shingle_sets(part.column("text"), shingle_words):
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    labels.append(_labels(shingles, n_trees, length))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(keys, pa.binary()), pa.array(labels, pa.list_(pa.int64()))],
                    names=["doc_id", "content", "labels"])

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(i, _TEXTS_AT_A_TIME)
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), shingle_words)]
                content = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(content, pa.binary()), pa.array(sets, pa.binary())],
                    names=["id", "content", "shingles"])

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, tree, first, second = key
        group = group.drop_duplicates("id")
        left, right = group[group["block"] == first], group[group["block"] == second]
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        if not len(ids) or not len(others):
            return pd.DataFrame({"id": [], "links": [], "root": []})
        found = _similar(left, right, tree, threshold)
        if first == second:
            np.fill_diagonal(found, False)
        root, other_root = _roots(found, ids, others)
        links = pd.DataFrame({"id": ids, "links": found @ right["copies"].to_numpy(), "root": root})
        if first != second:
            back = {"id": others, "links": found.T @ left["copies"].to_numpy(), "root": other_root}
            links = pd.concat([links, pd.DataFrame(back)])
        return links[links["links"] > 0]

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = cut_lineage(texts.mapInArrow(sketch, "doc_id long, content binary, labels array<long>"))
    contents = cut_lineage(
        sketched.groupBy("content").agg(
            F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("labels").alias("labels")
        )
    )
    # Nodes with several documents. Trees often agree on who is under a node; then the first tree has it.
    under = contents.where(F.col("id").isNotNull()).select("id", F.posexplode("labels").alias("tree", "label"))
    nodes = (
        under.groupBy("tree", "label")
        .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"),
             F.bit_xor(F.xxhash64(F.lit(1), "id")).alias("also"))
        .where(F.col("members") > 1)
        .groupBy("members", "who", "also")
        .agg(F.min(F.struct("tree", "label")).alias("node"))
        .select("node.*", F.ceil(F.col("members") / _BLOCK_ROWS).cast("int").alias("blocks"))
    )
    members = cut_lineage(under.join(cut_lineage(nodes), ["tree", "label"]))
    compared = members.select("id").distinct().join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
    shingles = compared.mapInArrow(shingle, "id long, content binary, shingles binary")
    details = shingles.join(contents.select("content", "copies", "labels"), "content").drop("content")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = members.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "id", "tree", "label", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    links = cut_lineage(
        spread.join(details, "id")
        .groupBy("label", "tree", "first", "second")
        .applyInPandas(compare, "id long, links long, root long")
        .groupBy("id", "root")
        .agg(F.sum("links").alias("links"))
    )
    classes = component_links(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    described = cut_lineage(
        contents.join(counts, "id", "left")
        .join(classes.select(F.col("u").alias("id"), F.col("v").alias("root")), "id", "left")
        .select("content", F.coalesce("root", "id").alias("class_id"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    )
    return sketched.select("doc_id", "content").join(described, "content").select("doc_id", "class_id", "links")
