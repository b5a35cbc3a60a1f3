"""Recognising the language of texts from their characters.

A multinomial naive Bayes classifier over hashed runs of one to three
characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_BUCKETS = 1 << 16
_LONGEST_RUN = 3
_CHARACTERS_AT_A_TIME = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def _buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three characters, piece by piece."""
    for i in range(0, len(text), _CHARACTERS_AT_A_TIME):
        codes = text[max(0, i - _LONGEST_RUN + 1) : i + _CHARACTERS_AT_A_TIME].lower().encode("utf-32-le", "replace")
        codes = np.frombuffer(codes, dtype=np.uint32)
        hashed = np.zeros(len(codes), dtype=np.uint32)
        for n in range(_LONGEST_RUN):
            hashed = (hashed[: len(codes) - n] + codes[n:]) * _FACTORS[n]
            yield hashed >> np.uint32(16)


class LanguageModel:
    """Languages and, for each bucket, the log probability in every language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.5
        share = smoothed / smoothed.sum(axis=1, keepdims=True)
        self._log = np.log(share).T.astype(np.float32)
        self._usual = (share * np.log(share)).sum(axis=1)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its probability, and how usual the text is for it.

        The last is the mean log probability of the text's runs of characters,
        less that of the texts learned from: near 0 or above for texts in the
        language, and far below for others.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, 0.0
        total, runs = np.zeros(len(self.languages)), 0
        for buckets in _buckets(text):
            total += self._log[buckets].sum(axis=0, dtype=np.float64)
            runs += len(buckets)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(total[best] / runs - self._usual[best])


def learn_languages(docs: DataFrame, may_learn: Column, rows_per_language: int = 1000) -> LanguageModel:
    """A model of the languages in docs (doc_id, text, lang).

    It is fitted on up to rows_per_language rows of each language, drawn
    evenly by a hash of doc_id among those where may_learn holds and neither text
    nor lang is NULL. All languages count as equally likely.
    """
    known = docs.where(may_learn & F.col("text").isNotNull() & F.col("lang").isNotNull())
    # About twice the rows wanted of each language are drawn first, so that a common one is no burden on a task.
    share = known.groupBy("lang").agg((F.lit(2.0 * rows_per_language + 100) / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    some = known.select("doc_id", "lang", place.alias("place")).join(F.broadcast(share), "lang").where("place <= share")
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    drawn = some.withColumn("row", F.row_number().over(order)).where(F.col("row") <= rows_per_language)
    # A few rows for each language, whatever the size of docs.
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(drawn.select("doc_id").distinct()), "doc_id")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(_BUCKETS, dtype=np.int64)
        for text in group["text"]:
            for buckets in _buckets(text):
                counts += np.bincount(buckets, minlength=_BUCKETS)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "counts": [counts]})

    found = sample.groupBy("lang").applyInPandas(count, "lang string, counts array<long>").orderBy("lang").collect()
    return LanguageModel([r["lang"] for r in found], np.array([r["counts"] for r in found]).reshape(-1, _BUCKETS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with lang_pred, score and usual for each text.

    lang_pred is one of the model's languages, or `und` with score 0 where the
    text is NULL or has no letter. score is the probability of that language
    among all the model knows. usual tells texts in an unknown language apart:
    see LanguageModel.predict. All columns of docs are kept, but existing
    columns lang_pred, score and usual are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, usual double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(text) for text in batch], columns=["lang_pred", "score", "usual"])

    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "usual")])
    return docs.select(kept.alias("row"), predict("text").alias("found")).select("row.*", "found.*")
