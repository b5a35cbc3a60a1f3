import itertools
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from adpulse.llm.packing import best_fit_patterns, cut_into_pieces, pack_lengths, pack_pieces, sequences_needed
from tests.llm.texts import ODD_TEXTS


def fewest_sequences(lengths, capacity):
    """The optimum by trying every partition, one piece at a time."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for j, room in enumerate(rooms):
            if room >= lengths[i]:
                place(i + 1, [*rooms[:j], room - lengths[i], *rooms[j + 1 :]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_packing_is_optimal_on_small_cases():
    draw = random.Random(5)
    improved = 0
    for _ in range(150):
        lengths = sorted((draw.randint(3, 30) for _ in range(draw.randint(1, 9))), reverse=True)
        counts = Counter(lengths)
        patterns = pack_lengths(counts, 30)
        placed = Counter()
        for times, pattern in patterns:
            assert sum(pattern) <= 30
            placed.update(Counter(pattern * times))
        assert placed == counts
        n = sum(times for times, _ in patterns)
        assert sequences_needed(counts, 30) <= n == fewest_sequences(lengths, 30)
        improved += n < sum(times for times, _ in best_fit_patterns(counts, 30))
    assert best_fit_patterns(Counter(), 30) == []


def test_search_improves_on_best_fit():
    for lengths in itertools.combinations_with_replacement(range(2, 9), 7):
        counts = Counter(lengths)
        greedy = sum(times for times, _ in best_fit_patterns(counts, 12))
        found = sum(times for times, _ in pack_lengths(counts, 12))
        if found < greedy:
            assert found == fewest_sequences(sorted(lengths, reverse=True), 12)
            return
    raise AssertionError("no case in which the search helps")


def test_search_does_not_depend_on_the_number_of_pieces_or_lengths():
    skewed = {850: 60_000, 680: 60_000, 510: 60_000}
    pairs = {n: 1_000 for i in range(40) for n in (1100 + i, 948 - i)}
    for counts, fewest in ((skewed, 60_000), (skewed | pairs, 100_000)):
        patterns = pack_lengths(counts, 2048)
        placed = Counter()
        for times, lengths in patterns:
            assert sum(lengths) <= 2048
            for length in lengths:
                placed[length] += times
        assert placed == counts
        assert sum(times for times, _ in patterns) == fewest


def test_pieces_fill_sequences_without_gaps_and_give_back_the_ids(make_docs, tokenizer_file):
    rows = list(enumerate(ODD_TEXTS)) + [(4, "one"), (4, "one"), (None, "no id")]
    pieces = pack_pieces(cut_into_pieces(make_docs(rows), tokenizer_file, capacity=100), 100).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    texts = dict(enumerate(ODD_TEXTS))
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        if doc_id == 4:
            assert len(own) == 3
            continue
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert all(p.length == 100 for p in own[1:])
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in by_sequence.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 100


def test_whole_corpus_needs_no_more_sequences_than_the_bound(spark, medium_dir, tokenizer_file):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    packed = pack_pieces(cut_into_pieces(docs, tokenizer_file).drop("ids")).collect()
    counts = Counter(p.length for p in packed)
    assert len({p.sequence_id for p in packed}) <= sequences_needed(counts, 2048) + 1


def test_empty_table(make_docs, tokenizer_file):
    assert pack_pieces(cut_into_pieces(make_docs([]), tokenizer_file)).count() == 0
