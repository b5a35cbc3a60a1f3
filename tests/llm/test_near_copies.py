import random

import numpy as np
import pytest

from adpulse.llm import near_copies as module
from adpulse.llm.near_copies import estimated_similarity, near_copies, signature
from tests.llm.texts import ODD_TEXTS


def shingles(text, size=3):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_comparing_all(rows, percent):
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[top(i)] = top(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(top(i), []).append(doc_id)
    out = []
    for i, (doc_id, _) in enumerate(rows):
        least = min((d for d in groups[top(i)] if d is not None), default=None)
        out.append((doc_id, len(sets[i]), least, doc_id is not None and doc_id == least))
    return out


def changed(chance, words, changes):
    words = list(words)
    for _ in range(changes):
        words[chance.randrange(len(words))] = f"new{chance.randrange(10_000)}"
    return " ".join(words)


@pytest.mark.parametrize("block_rows", [250, 6])
def test_components_equal_those_of_all_pairs(make_docs, monkeypatch, block_rows):
    monkeypatch.setattr(module, "_BLOCK_ROWS", block_rows)
    chance = random.Random(5)
    texts = [*ODD_TEXTS, "Two Words", "two\twords", "two words more", *["same text of some words"] * 20]
    for size, copies, most in ((90, 60, 6), (200, 30, 12), (30, 15, 2), (400, 10, 30)):
        base = [f"w{chance.randrange(3_000)}" for _ in range(size)]
        texts += [changed(chance, base, chance.randrange(most + 1)) for _ in range(copies)]
    chance.shuffle(texts)
    rows = [*enumerate(texts, 10), (None, texts[0]), (None, "only here and without an id"), (11, "another text with this id"), (12, texts[2])]
    found = [tuple(row) for row in near_copies(make_docs(rows)).collect()]
    order = lambda row: [(value is None, value or 0) for value in row]
    assert sorted(found, key=order) == sorted(by_comparing_all(rows, 85), key=order)


def test_estimates_are_near_the_true_similarity():
    chance = np.random.default_rng(1)
    numbers = chance.integers(0, 2**63, 3_000).astype(np.uint64)
    left, errors = signature(numbers[:2_000])[1], []
    for start in range(0, 2_000, 100):
        other = signature(numbers[start // 2 : 2_000 + start // 2])[1]
        common = 2_000 - start // 2
        errors.append(estimated_similarity([left], [other])[0, 0] - common / (4_000 - common))
    assert np.abs(errors).max() < 0.15 and abs(np.mean(errors)) < 0.04


def test_empty_table_and_no_copies(make_docs):
    assert near_copies(make_docs([])).count() == 0
    assert [tuple(r) for r in near_copies(make_docs([(1, "a b c d")])).collect()] == [(1, 2, 1, True)]
