import random
import zlib
from collections import Counter, defaultdict

from adpulse.llm.sharding import RoomTree, balanced_shards, best_fit_decreasing, shard_documents
from tests.llm.texts import ODD_TEXTS


def test_tree_finds_the_tightest_room():
    draw, tree, entries = random.Random(1), RoomTree(), []
    for i in range(5000):
        if entries and draw.random() < 0.4:
            size = draw.randint(0, 900)
            fitting = [e for e in entries if e[0] >= size]
            found = tree.take_tightest(size)
            assert found == (min(fitting) if fitting else None)
            if found:
                entries.remove(found)
        else:
            entries.append((draw.randint(0, 1000), i))
            tree.add(*entries[-1])


def test_best_fit_decreasing_equals_a_plain_scan():
    draw = random.Random(2)
    sizes = [draw.randint(1, 70) for _ in range(400)]
    rooms, expected = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, j) for j, room in enumerate(rooms) if room >= sizes[i]]
        j = min(fitting)[1] if fitting else len(rooms)
        if not fitting:
            rooms.append(100)
        rooms[j] -= sizes[i]
        expected[i] = j
    found = best_fit_decreasing(list(Counter(sizes).items()), 100)
    assert Counter({(size, shard): n for size, shard, n in found}) == Counter(zip(sizes, expected))


def test_oversized_groups_get_a_shard_and_the_rest_stay_equal():
    sums = defaultdict(int)
    for size, shard, count in balanced_shards([(1000, 1), (10, 6)], 4):
        sums[shard] += size * count
    assert sorted(sums.values()) == [20, 20, 20, 1000]
    assert balanced_shards([], 4) == []


def test_shards_of_documents(make_docs, spark, medium_dir):
    odd = [(i, text) for i, text in enumerate(ODD_TEXTS)] + [(3, "\n"), (90, "\n"), (None, None)]
    real = [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()]
    rows = odd + real
    placed = shard_documents(make_docs(rows), 7).collect()
    assert len(placed) == len(rows)
    shard_of, sums, slots = {}, defaultdict(int), defaultdict(list)
    texts = defaultdict(set)
    for doc_id, text in rows:
        texts[doc_id].add(text or "")
    for r in placed:
        assert (r.size, r.text_crc32) in {(len(t.encode()) + 16, zlib.crc32(t.encode())) for t in texts[r.doc_id]}
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
        sums[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(sums) == set(range(7))
    assert max(sums.values()) <= 1.002 * min(sums.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(make_docs):
    assert shard_documents(make_docs([])).count() == 0
