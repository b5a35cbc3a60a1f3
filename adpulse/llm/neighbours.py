"""Nearest neighbours by inner product, through a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random
projection. A query walks all trees at once: one priority queue holds the
branches it has passed by, nearest border first, and supplies the next leaf
until enough leaves are found. The vectors in those leaves are then ranked by
their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import cut_lineage

# Vectors compared in one task at a time, of the index and of the queries.
_BLOCK_ROWS = 20_000


@dataclass(frozen=True)
class Forest:
    """Complete binary trees; the children of node i are 2i + 1 and 2i + 2.

    directions is trees x nodes x dimensions, borders is trees x nodes.
    """

    directions: np.ndarray
    borders: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (vectors x trees)."""
        found = np.empty((len(vectors), len(self.borders)), dtype=np.int64)
        for tree, (directions, borders) in enumerate(zip(self.directions, self.borders)):
            right = vectors @ directions.T > borders
            node = np.zeros(len(vectors), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + right[np.arange(len(vectors)), node]
            found[:, tree] = node - len(borders) + tree * (len(borders) + 1)
        return found

    def search(self, vector: np.ndarray, n_leaves: int, sizes: dict[int, int], k: int) -> list[int]:
        """The first n_leaves leaves for a query, or more until one tree's leaves hold over k vectors."""
        margins = self.directions @ vector - self.borders
        n_nodes = self.borders.shape[1]
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        found, held = [], [0] * len(margins)
        while queue and (len(found) < n_leaves or max(held) <= k):
            passed, tree, node = heapq.heappop(queue)
            while node < n_nodes:
                margin = margins[tree, node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(passed, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            leaf = node - n_nodes + tree * (n_nodes + 1)
            found.append(leaf)
            held[tree] += sizes.get(leaf, 0)
        return found


def grow_forest(sample: np.ndarray, n_trees: int, depth: int, seed: int = 0) -> Forest:
    """Trees whose borders are the medians of the sample's projections."""
    draw = np.random.default_rng(seed)
    n_nodes = 2**depth - 1
    directions = draw.standard_normal((n_trees, n_nodes, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    borders = np.zeros((n_trees, n_nodes))
    for tree in range(n_trees):
        members = {0: sample}
        for node in range(n_nodes):
            own = members.pop(node)
            projected = own @ directions[tree, node]
            borders[tree, node] = np.median(projected) if len(own) else 0.0
            right = projected > borders[tree, node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]
    return Forest(directions, borders, depth)


def _usable(vector: str):
    """Whether a vector has a direction: not NULL or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 20,
    n_trees: int = 10,
    depth: int = 6,
    n_leaves: int = 80,
    sample_rows: int = 20_000,
) -> DataFrame:
    """query_id, rank, vec_id and score: the k best found for each query.

    vectors has vec_id and embedding; the rows where the column is_query holds
    are searched for among all rows but their own. Candidates are ranked by
    inner product in double precision, equal ones by vec_id. A query gets
    fewer than k rows only if there are no more candidates.

    Vectors that are NULL, zero or empty, or have NULL or non-finite
    components, take no part, nor do those of another length than most of the
    sample. Rows that repeat a vec_id count once. Other columns are ignored.

    The trees are grown on sample_rows vectors, drawn evenly by a hash of
    vec_id, and every vector is indexed. Leaves are compared in blocks of
    bounded size, so a direction that very many vectors share does not
    overload a task.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    ).where(F.col("vec_id").isNotNull() & _usable("vector"))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(sample_rows).toPandas()["vector"]
    lengths = sample.map(len).mode()
    length = int(lengths[0]) if len(lengths) else 1
    usable = usable.where(F.size("vector") == length)
    forest = grow_forest(np.array([v for v in sample if len(v) == length]).reshape(-1, length), n_trees, depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = forest.leaves(_matrix(batch["vector"]).reshape(-1, length))
            yield batch[["vec_id", "vector"]].assign(leaf=list(leaves)).explode("leaf").astype({"leaf": "int64"})

    # Of equal vectors, only the first k + 1 ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    index = cut_lineage(candidates.select("vec_id", "vector").mapInPandas(place, "vec_id long, vector array<double>, leaf long"))
    # At most n_trees x 2^depth rows.
    sizes = {row["leaf"]: row["count"] for row in index.groupBy("leaf").count().collect()}
    queries = usable.where("is_query").select("vec_id", "vector").dropDuplicates(["vec_id"])
    blocks = max([1, *(-(-size // _BLOCK_ROWS) for size in sizes.values())])
    query_blocks = max(1, -(-queries.count() // _BLOCK_ROWS))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [forest.search(v, n_leaves, sizes, k) for v in _matrix(batch["vector"]).reshape(-1, length)]
            yield batch.assign(leaf=found).explode("leaf").astype({"leaf": "int64"})

    def rank(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(queries) and len(index):
            own, ids, asked = _matrix(index["vector"]), index["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            for i, vector in enumerate(_matrix(queries["vector"])):
                # Products are summed in the same order for every row, so equal vectors have equal scores.
                rough = own @ vector
                rough[ids == asked[i]] = -np.inf
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= least - 1e-9 * (1 + abs(least))) & (ids != asked[i]) if np.isfinite(least) else ids != asked[i])
                scores = (own[near] * vector).sum(axis=1)
                best = near[order := np.lexsort((ids[near], -scores))[:k]]
                parts.append(pd.DataFrame({"query_id": asked[i], "vec_id": ids[best], "score": scores[order]}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    split = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["leaf", "block", "query_block"]
    asked = queries.mapInPandas(search, "vec_id long, vector array<double>, leaf long").select(
        "*", every(blocks).alias("block")).withColumn("query_block", split(query_blocks))
    indexed = index.select("*", every(query_blocks).alias("query_block")).withColumn("block", split(blocks))
    found = asked.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInPandas(
        rank, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
