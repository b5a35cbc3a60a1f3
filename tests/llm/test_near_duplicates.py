import random
import re

import pyarrow as pa

from adpulse.llm.near_duplicates import prefix_length, similar_documents
from adpulse.llm.shingles import shingle_sets
from tests.llm.texts import ODD_TEXTS


def shingles_of(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    if not words:
        return {("text", text or "")}
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(rows):
    """class and number of links of each row by comparing all pairs."""
    sets = [shingles_of(text) for _, text in rows]
    linked = {i: [j for j in range(len(rows)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))}
    result = []
    for i in linked:
        seen, open_rows = {i}, [i]
        while open_rows:
            for j in linked[open_rows.pop()]:
                if j not in seen:
                    seen.add(j)
                    open_rows.append(j)
        result.append((rows[i][0], min(rows[j][0] for j in seen), len(linked[i])))
    return sorted(result)


def made_up_copies(draw, words, n_texts):
    """Random texts, and copies of them with a few words changed."""
    rows = []
    for _ in range(n_texts):
        text = [draw.choice(words) for _ in range(draw.randint(60, 300))]
        for _ in range(draw.choice([1, 1, 2, 5])):
            copy = list(text)
            for _ in range(draw.randint(0, 2)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append(" ".join(copy))
    return rows


def test_equal_to_comparing_all_pairs(make_docs):
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(900)]
    texts = made_up_copies(draw, words, 60) + ODD_TEXTS + ODD_TEXTS + ["One,  ONE!", "one one"]
    rows = [(10 + i, text) for i, text in enumerate(texts)]
    found = sorted(tuple(r) for r in similar_documents(make_docs(rows)).collect())
    assert found == brute_force(rows)


def test_many_near_copies_are_compared_in_blocks(make_docs):
    draw = random.Random(4)
    text = ["w%d" % i for i in range(200)]
    rows = []
    for i in range(1300):
        copy = list(text)
        copy[draw.randrange(200)] = "x%d" % i
        rows.append((i, " ".join(copy)))
    found = similar_documents(make_docs(rows)).collect()
    assert len(found) == 1300 and {r.class_id for r in found} == {0}
    # Every pair is alike (at least 190 of 206 shingles), and few links may be missed.
    assert sum(r.links for r in found) >= 0.999 * 1300 * 1299
    assert max(r.links for r in found) <= 1299


def test_repeated_and_missing_ids(make_docs):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "g h i j k l"), (7, None), (8, "")]
    found = sorted(similar_documents(make_docs(rows)).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.class_id), r.links) for r in found) == [
        ("5", "5", 2), ("5", "5", 2), ("7", "7", 1), ("8", "7", 1), ("None", "5", 2), ("None", "None", 0)]


def test_empty_table(make_docs):
    assert similar_documents(make_docs([])).count() == 0


def test_prefixes_are_shortened_until_the_recall_is_met():
    length = prefix_length(0.8, 16, 8, 0.998)
    assert 1 - (1 - 0.8**length) ** 16 >= 0.998 > 1 - (1 - 0.8 ** (length + 1)) ** 16


def test_shingles_match_their_definition():
    sets = list(shingle_sets(pa.array(ODD_TEXTS, pa.string())))
    assert [len(s) for s in sets] == [len(shingles_of(t)) for t in ODD_TEXTS]
