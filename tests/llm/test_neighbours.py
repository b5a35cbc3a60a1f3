import numpy as np
from pyspark.sql import functions as F

from adpulse.llm.neighbours import nearest_neighbours

COLUMNS = "vec_id long, embedding array<float>, label int, vector string, leaf int"


def brute_force(rows, queries, k):
    vectors = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows}
    found = {}
    for q in queries:
        scores = sorted((-float((v * vectors[q]).sum()), i) for i, v in vectors.items() if i != q)
        found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def search(spark, rows, **more):
    table = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows], COLUMNS)
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, **more).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_few_vectors_are_all_found_with_ties_by_id(spark):
    draw = np.random.default_rng(0)
    rows = [(i, draw.integers(-2, 3, 4).astype(float).tolist()) for i in range(1, 60)]
    rows = [(i, v) for i, v in rows if any(v)] + [(i, [1.0, 1.0, 0.0, 2.0]) for i in range(100, 160)]
    queries = [i for i, _ in rows if i % 20 == 0]
    odd = [(200, None), (220, [0.0] * 4), (240, [1.0, None, 1.0, 1.0]), (260, [float("nan"), 1.0, 1.0, 1.0]),
           (280, [float("inf"), 1.0, 1.0, 1.0]), (300, []), (320, [1.0]), (None, [1.0] * 4), rows[0]]
    assert search(spark, rows + odd, k=5, n_leaves=640) == brute_force(rows, queries, 5)
    few = rows[:8] + [(20, [1.0, 0.0, 0.0, 0.5])]
    few = [(i, v) for i, v in dict(few).items()]
    assert search(spark, few, k=20, n_leaves=1) == brute_force(few, [20], 20)


def test_recall_on_all_vectors(spark, medium_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()]
    expected = brute_force(rows, [i for i, _ in rows if i % 20 == 0], 20)
    found = search(spark, rows)
    assert found.keys() == expected.keys() and all(len(v) == 20 for v in found.values())
    hits = [len(dict(found[q]).keys() & dict(expected[q]).keys()) / 20 for q in expected]
    assert np.mean(hits) >= 0.9


def test_empty_table(spark):
    assert search(spark, []) == {}
