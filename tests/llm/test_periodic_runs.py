import random

import numpy as np
import pytest

from adpulse.llm.periodic_runs import find_runs, periodic_runs
from tests.llm.texts import ODD_TEXTS


def by_trying_every_period(words, least_words, least_repeats):
    runs = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(least_words, least_repeats * period):
                runs.setdefault((start, length), period)  # multiples of the period give the same stretch
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


@pytest.mark.parametrize("least_words, least_repeats", [(6, 4), (3, 3), (1, 5)])
def test_runs_equal_those_found_by_trying_every_period(least_words, least_repeats):
    chance = random.Random(3)
    for _ in range(400):
        words = [chance.randrange(chance.choice([1, 2, 3, 9])) for _ in range(chance.randrange(0, 40))]
        for _ in range(chance.randrange(3)):
            words += [chance.randrange(3) for _ in range(chance.randrange(1, 12))] * chance.randrange(1, 8)
        found = find_runs(np.array(words, dtype=np.int64), least_words, least_repeats)
        assert list(zip(*(part.tolist() for part in found))) == by_trying_every_period(words, least_words, least_repeats)


def test_runs_and_collapsed_texts_of_documents(make_docs):
    long = "a long passage of nine different words stands here " * 5_000
    texts = [*ODD_TEXTS, "so so so so so so it is", "is", "is is is is is", "a b c a b c a b c a b c a x", long, long + "end"]
    rows = [*enumerate(texts), (None, "no no no no no no"), (3, "x y"), (3, "x y")]
    found = periodic_runs(make_docs(rows)).collect()
    assert len(found) == len(rows)
    expected = []
    for doc_id, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 45_000, 9)] if text == long else [(0, 45_000, 9)] if text == long + "end" else by_trying_every_period(words, 6, 4)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, " ".join(w for i, w in enumerate(words) if i not in repeats)))
    order = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found), key=order) == sorted(expected, key=order)


def test_empty_table(make_docs):
    assert periodic_runs(make_docs([])).count() == 0
