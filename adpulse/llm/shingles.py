"""Word shingles of texts as 64-bit hashes, for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_NOT_WORD = r"[^\p{L}\p{N}]+"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin and end.

    Words are runs of letters and digits in lower case. NULL texts have none.
    """
    plain = pc.utf8_trim_whitespace(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), _NOT_WORD, " "))
    words = pc.split_pattern(plain, " ")
    coded = words.flatten().dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(known, categorize=False)[coded.indices.to_numpy()]
    ends = np.cumsum(pc.list_value_length(words).to_numpy())
    # A text without words splits into one empty string.
    lengths = np.diff(ends, prepend=0)
    empty = pc.equal(pc.binary_length(plain), 0).to_numpy(zero_copy_only=False)
    hashes = np.delete(hashes, ends[empty] - 1)
    return hashes, np.concatenate([[0], np.cumsum(lengths - empty)])


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted different shingles of each text: runs of `size` words.

    A text with fewer words is one shingle, and a text without words is one
    shingle of its characters. Every text therefore has at least one.
    """
    hashes, bounds = word_hashes(texts)
    run = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for i in range(size):
        run = run * _PRIME + hashes[i : i + len(run)]
    run = mix(run)
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if end - start >= size:
            yield np.unique(run[start : end - size + 1])
        else:
            short = hashes[start:end] if end > start else pd.util.hash_array(np.array([texts[i].as_py() or ""], dtype=object))
            value = np.array([end - start + 1], dtype=np.uint64)
            for one in short:
                value = value * _PRIME + one
            yield mix(value)
