"""Finding stretches of text that repeat themselves with a fixed period.

Every factor of 1, 2, 4, 8 ... words gets a number that says which factor it
is (a dictionary of basic factors). Where a factor comes again no farther on
than it is long, its occurrences form an arithmetic progression whose step is
a period of the text there. Each progression is extended to the whole stretch
that keeps the period, by comparing ever shorter factors at its two ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_TEXTS_AT_A_TIME = 512


def _number(factors: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """For each of n positions the number of the factor there, or -1 if it is found once only."""
    codes = pd.factorize(factors)[0]
    again = np.bincount(codes)[codes] > 1 if len(codes) else np.zeros(0, dtype=bool)
    numbers = np.full(n, -1, dtype=np.int64)
    numbers[at[again]] = codes[again]
    return numbers


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words are the same from a and from b on (a < b), or before a and before b."""
    length = np.zeros(len(a), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        size, numbers = 1 << level, levels[level]
        i, j = (a - length - size, b - length - size) if backwards else (a + length, b + length)
        inside = (i >= 0) & (j < len(numbers))
        mine, other = numbers[np.where(inside, i, 0)], numbers[np.where(inside, j, 0)]
        length += np.where(inside & (mine >= 0) & (mine == other), size, 0)
    return length


def find_runs(words: np.ndarray, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of each run in words, by start and then period.

    A run is a stretch in which words a period apart are equal and which
    neither neighbour extends. It has at least least_words words and
    least_repeats periods (3 or more).
    """
    n, size = len(words), 1
    levels, starts, periods = [], [], []
    numbers = _number(words, np.arange(n), n)
    while (numbers >= 0).any():
        levels.append(numbers)
        at = np.flatnonzero(numbers >= 0)
        at = at[np.argsort(numbers[at], kind="stable")]
        step = np.diff(at)
        # Shorter steps have been found with shorter factors.
        near = (numbers[at[1:]] == numbers[at[:-1]]) & (step <= size) & (2 * step > size)
        first = near & ~np.append(False, near[:-1] & (step[1:] == step[:-1]))[: len(near)]
        starts.append(at[:-1][first])
        periods.append(step[first])
        both = np.flatnonzero((numbers[: max(0, n - size)] >= 0) & (numbers[size:] >= 0))
        numbers = _number(numbers[both] * n + numbers[both + size], both, n)
        size *= 2
    if not levels:
        return (np.zeros(0, dtype=np.int64),) * 3
    start, period = np.concatenate(starts), np.concatenate(periods)
    before = _common(levels, start, start + period, backwards=True)
    length = before + period + _common(levels, start, start + period, backwards=False)
    runs = np.stack([start - before, period, length])[:, length >= np.maximum(least_words, least_repeats * period)]
    start, period, length = np.unique(runs, axis=1)
    return start, length, period


def periodic_runs(docs: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """doc_id, runs and collapsed for every row of docs (doc_id, text).

    Words are separated by ASCII white space and numbered from 0. runs lists
    start, length and period of the stretches of at least least_words words and
    least_repeats periods, by start and then period. collapsed is the text's
    words without those that only repeat an earlier one of their run, joined by
    one space. A text without words (NULL counts as empty) has no runs, and
    collapsed is empty. Repeated rows are all kept; other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(i, _TEXTS_AT_A_TIME)
                split = pc.ascii_split_whitespace(pc.fill_null(part.column("text"), ""))
                owner = np.repeat(np.arange(len(part)), pc.list_value_length(split).to_numpy())
                words = split.flatten()
                filled = pc.greater(pc.binary_length(words), 0)
                words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
                coded = words.dictionary_encode()
                # Numbers of one text never equal those of another, so that no run goes on into the next text.
                numbers = coded.indices.to_numpy().astype(np.int64) + owner * len(coded.dictionary)
                start, length, period = find_runs(numbers, least_words, least_repeats)
                repeats = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(repeats, start + period, 1)
                np.add.at(repeats, start + length, -1)
                kept = np.cumsum(repeats)[:-1] == 0

                def lists(owners: np.ndarray, values: pa.Array) -> pa.Array:
                    ends = np.cumsum(np.bincount(owners, minlength=len(part)))
                    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)

                first = np.searchsorted(owner, np.arange(len(part)))
                text = owner[start]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists(text, runs), pc.binary_join(lists(owner[kept], words.filter(pa.array(kept))), " ")],
                    names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
