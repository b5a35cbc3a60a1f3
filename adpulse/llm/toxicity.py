"""Scoring texts for toxicity with a sparse linear model over words.

A logistic regression, fitted by FTRL-proximal with a learning rate for every
coordinate, over hashed words, word pairs and pairs that skip a word. Its L1
penalty leaves few weights, which every task gets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingles import mix, word_hashes

_BITS = 22
_TEXTS_AT_A_TIME = 512


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and the text that each belongs to, in parts; number 0 is every text's bias."""
    hashes, bounds = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    yield np.zeros(len(texts), dtype=np.int64), np.arange(len(texts))
    for gap in range(3):
        n = max(0, len(hashes) - gap)
        values = hashes[:n] if not gap else (hashes[:n] * np.uint64(2 * gap + 1)) ^ mix(hashes[gap:])
        numbers = (mix(values) >> np.uint64(64 - _BITS)).astype(np.int64)
        same = owner[:n] == owner[gap:]
        yield numbers[same], owner[:n][same]


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, passes: int = 5, rate: float = 1.0, l1: float = 6.0, l2: float = 0.1
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of the non-zero weights for rows of feature numbers.

    FTRL-proximal (McMahan et al., KDD 2013) with features of value 1. The
    bias is not penalised.
    """
    z, n = np.zeros(1 << _BITS), np.zeros(1 << _BITS)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == 0, 0, l1), 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    numbers = np.flatnonzero(n)
    values = weights(numbers)
    return numbers[values != 0], values[values != 0]


def learn_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, sample_rows: int = 12_000) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a model of labels (doc_id, toxic) for docs (doc_id, text).

    It is fitted on up to sample_rows labelled documents, drawn evenly by a
    hash of doc_id among those where may_learn, a condition on doc_id, holds.
    NULL labels are left out; a document with several is toxic if one says so.
    """
    known = labels.where(may_learn & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    drawn = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # The sample's size is bounded, so it is broadcast and later fits one task.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(i, _TEXTS_AT_A_TIME)
                numbers, owners = (np.concatenate(x) for x in zip(*_features(part.column("text"))))
                pairs = np.unique(owners << _BITS | numbers)
                bounds = np.searchsorted(pairs, np.arange(part.num_rows + 1) << _BITS)
                numbers = (pairs & ((1 << _BITS) - 1)).astype(np.int32)
                features = [numbers[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"), pa.array(features, pa.binary())],
                    names=["doc_id", "toxic", "features"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.iloc[np.argsort(mix(group["doc_id"].to_numpy().astype(np.uint64)), kind="stable")]
        rows = [np.frombuffer(f, dtype=np.int32) for f in group["features"]]
        numbers, values = fit_ftrl(rows, group["toxic"].to_numpy())
        return pd.DataFrame({"number": numbers, "value": values})

    features = sample.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "text")
    extracted = features.mapInArrow(extract, "doc_id long, toxic int, features binary").withColumn("model", F.lit(0))
    weights = extracted.groupBy("model").applyInPandas(fit, "number long, value double").toPandas()
    return weights["number"].to_numpy(dtype=np.int64), weights["value"].to_numpy(dtype=np.float64)


def score_toxicity(docs: DataFrame, weights: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """docs with score, the probability that a text is toxic.

    A NULL text counts as empty, and an empty text has the score of the bias.
    All columns of docs are kept, but an existing column score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << _BITS)
        numbers, values = shared.value
        table[numbers] = values
        for batch in texts:
            sums = []
            for i in range(0, len(batch), _TEXTS_AT_A_TIME):
                part = pa.array(batch.iloc[i : i + _TEXTS_AT_A_TIME], pa.string())
                weighty = []
                for found, owners in _features(part):
                    kept = table[found] != 0
                    weighty.append(owners[kept] << _BITS | found[kept])
                pairs = np.unique(np.concatenate(weighty))
                sums.append(np.bincount(pairs >> _BITS, table[pairs & ((1 << _BITS) - 1)], len(part)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([*sums, np.empty(0)]), -700, 700))))

    return docs.withColumn("score", score("text"))
