import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.llm.ppm import score_texts
from tests.llm.texts import ODD_TEXTS

TEXTS = ["the cat sat on the mat", "The CAT ran\nfar  away", "that hat", "été à la mer", *ODD_TEXTS[:12]] * 3


def words_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def by_matching(learned, text, order, share):
    """The log probability of a text, looking up every context in plain dictionaries."""
    coded = [(t or "").encode().lower() for t in learned]
    followers = defaultdict(Counter)
    n_bytes = 0
    for t in coded:
        run = b"\xff" * order + t + b"\xff"
        for i in range(order, len(run)):
            n_bytes += 1
            for k in range(order + 1):
                followers[run[i - k : i]][run[i]] += 1
    kept = {c: f for c, f in followers.items() if sum(f.values()) >= share * n_bytes}
    run, total = b"\xff" * order + (text or "").encode().lower() + b"\xff", 0.0
    for i in range(order, len(run)):
        ruled_out, p = set(), 1.0
        contexts = [run[i - k : i] for k in range(order, -1, -1) if run[i - k : i] in kept]
        for context in contexts:
            seen = {b: n for b, n in kept[context].items() if b not in ruled_out}
            if run[i] in seen:
                p *= seen[run[i]] / (sum(seen.values()) + len(seen))
                break
            if seen:
                p *= len(seen) / (sum(seen.values()) + len(seen))
            ruled_out |= seen.keys()
        else:
            p /= 256 - len(ruled_out)
        total += math.log10(p)
    return total


@pytest.mark.parametrize("order, share", [(3, 1e-9), (2, 0.004)])
def test_scores_equal_a_direct_computation(make_docs, order, share):
    rows = list(enumerate(TEXTS)) + [(None, "no id")]
    learned = [text for i, text in rows if i is not None and i % 3 != 2]
    found = score_texts(make_docs(rows), F.col("doc_id") % 3 != 2, order, share, shared_words=8).collect()
    assert len(found) == len(rows)
    counts = Counter(w for t in learned for w in words_of(t))
    n = sum(counts.values()) + len(learned)
    for row in found:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        words = words_of(text)
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 2)) for w in words)
        base += math.log10((len(learned) + 1) / (n + len(counts) + 2))
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words) + 1, sum(w in counts for w in words) + 1, n)
        assert row.base_score == pytest.approx(base, abs=1e-6)
        assert row.score == pytest.approx(by_matching(learned, text, order, share), rel=1e-4)


def test_rare_long_contexts_are_kept_however_much_text_is_added(make_docs):
    texts = ["a quick zebra"] * 2 + ["and so on " * 10_000] * 3
    rows = score_texts(make_docs(list(enumerate(texts))), F.lit(True)).collect()
    expected = by_matching(texts, texts[0], 6, 0)
    assert [row.score for row in rows if row.doc_id < 2] == pytest.approx([expected] * 2, rel=1e-4)


def test_nothing_to_learn_from_and_empty_table(make_docs):
    (row,) = score_texts(make_docs([(1, "a b")]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score == pytest.approx(-4 * math.log10(256), rel=1e-5)
    assert score_texts(make_docs([]), F.lit(True)).count() == 0
