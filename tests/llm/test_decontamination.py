import random

import pytest

from adpulse.llm import decontamination
from adpulse.llm.decontamination import contained_items
from tests.llm.test_near_duplicates import shingles_of
from tests.llm.texts import ODD_TEXTS


@pytest.mark.parametrize("broadcast", [True, False])
def test_equal_to_checking_every_pair(spark, make_docs, monkeypatch, broadcast):
    if not broadcast:  # as for a benchmark too large for it
        monkeypatch.setattr(decontamination, "broadcast_if_small", lambda df: df)
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefé") for _ in range(4)) for _ in range(300)]
    items = [(i, " ".join(draw.choices(words, k=draw.choice([5, 9, 30, 60, 200])))) for i in range(30)]
    items += [(40, None), (41, ""), (42, "One, two"), (43, "..."), (1, items[1][1])]
    docs = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(50, "one TWO!"), (50, "one two"), (None, "x"), (None, items[2][1])]
    for i in range(100, 160):
        around = draw.choices(words, k=draw.choice([0, 10, 3000]))
        quoted = (items[draw.randrange(30)][1] or "").upper().split()
        for _ in range(draw.randint(0, 1)):
            quoted[draw.randrange(len(quoted))] = "changed"
        at = draw.randrange(len(around) + 1)
        docs.append((i, "  ".join([*around[:at], *quoted[: draw.randint(len(quoted) * 3 // 4, len(quoted))], *around[at:]])))
    expected = {}
    for doc_id, text in docs:
        for item_id, item in items:
            wanted = shingles_of(item)
            if not any(shingle[0] == "text" for shingle in wanted):
                share = len(wanted & shingles_of(text)) / len(wanted)
                if share >= 0.8:
                    expected[doc_id, item_id] = share
    table = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(make_docs(docs), table).collect()}
    assert found == expected and len(found) > 15


def test_short_items_are_found_inside_longer_documents(spark, make_docs):
    items = spark.createDataFrame([(1, "Tea!"), (2, "two plus two is"), (3, "plus is"), (4, None)], "item_id long, text string")
    docs = [(1, "We know that two plus, two is four; tea"), (2, "teapot and steam from two plus two"), (3, "tea"), (4, None)]
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(make_docs(docs), items).collect()}
    assert found == {(1, 1): 1.0, (1, 2): 1.0, (3, 1): 1.0}


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(make_docs([]), items).count() == 0
    assert contained_items(make_docs([(1, "a b c d e f")]), items.limit(0)).count() == 0
