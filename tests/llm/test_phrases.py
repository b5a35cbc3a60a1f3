import random
import re
from collections import Counter, defaultdict

import pytest

from adpulse.llm.phrases import collocations, frequent_runs
from tests.llm.texts import ODD_TEXTS


def by_counting_all(rows, least):
    counts = defaultdict(Counter)
    for text, lang in rows:
        data = (text or "").encode().lower()
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", data):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for size in range(5):
                for i in range(len(words) - max(size, 1) + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    return {lang: Counter({p: n for p, n in found.items() if n >= least}) for lang, found in counts.items()}


def ranked(counts, top):
    rows = []
    for lang, found in counts.items():
        kept = []
        for phrase, a in found.items():
            if len(phrase) < 2:
                continue
            cuts = [(2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            inside = lambda long: any(long[i : i + len(phrase)] == phrase for i in range(len(long) - len(phrase) + 1))
            if not any(len(long) > len(phrase) and 100 * n >= 80 * a and inside(long) for long, n in found.items()):
                kept.append((-score, -a, b" ".join(phrase), found[phrase[:k]], found[phrase[k:]]))
        rows += [(lang, i, p.decode(), -a, l, r, found[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return rows


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(7)
    vocabulary = ["New", "York", "city", "of", "the", "state", "été", "a", "b", "c"]
    texts = []
    for i in range(300):
        words = [chance.choice(vocabulary) + chance.choice(["", "", "", ",", ".", "\n", "\t"]) for _ in range(chance.randrange(30))]
        texts.append((chance.choice(["", " "]).join(["", " ".join(words), " new york city" * chance.randrange(3)]), chance.choice(["en", "fr", None])))
    return texts + [(text, "en") for text in ODD_TEXTS] + [("rare words only", "xx")] + [texts[0]] * 3


@pytest.mark.parametrize("bits", [64, 9])  # with 9 bits, most fingerprints are shared by different phrases
def test_phrases_equal_those_of_a_direct_count(spark, rows, bits):
    docs = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], "doc_id long, text string, lang string, phrase string, n int")
    runs = frequent_runs(docs.repartition(3), least=8, fingerprint_bits=bits)
    expected = by_counting_all(rows, 8)
    found = {(r.lang, r.phrase): r.n for r in runs.collect()}
    assert found == {(lang, b" ".join(p).decode()): n for lang, counts in expected.items() for p, n in counts.items()}
    assert sorted(map(tuple, collocations(runs, top=25).collect())) == sorted(ranked(expected, 25))


def test_scores_beyond_64_bits_are_exact(spark):
    many = 9_000_000_000_000_000_001
    runs = spark.createDataFrame([("en", "", 0, many), ("en", "a", 1, many), ("en", "b", 1, many - 2), ("en", "a b", 2, many - 4)], "lang string, phrase string, size int, n long")
    (row,) = collocations(runs).collect()
    assert row.score == 2_000_000 * (many - 4) // (2 * many - 2)


def test_empty_table(spark):
    runs = frequent_runs(spark.createDataFrame([], "text string, lang string"))
    assert runs.count() == 0 and collocations(runs).count() == 0
