"""Packing tokenized documents into as few fixed-length sequences as possible.

How full sequences can get depends only on how many pieces there are of each
length. Those counts, at most one per token of capacity, are all that the
search sees, however large the corpus is. It returns patterns of lengths with
the number of sequences that follow each one, and every piece finds its place
from its rank among the pieces of its length.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.tokens import word_cached_encoder
from adpulse.session import cut_lineage

_TEXTS_AT_A_TIME = 256
# Pieces of one length are ranked in this many parts, since one length may be very common.
_RANK_PARTS = 256

# (number of sequences, lengths of the pieces in each of them)
Pattern = tuple[int, tuple[int, ...]]


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids of each piece of docs (doc_id, text).

    A document is its text's ids and the end id; a NULL text counts as empty.
    Documents over capacity are cut into pieces of exactly capacity tokens, but
    for the first piece, which takes the rest. ids are little-endian unsigned
    32-bit integers. Other columns are ignored, and repeated rows are kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_cached_encoder(tokenizer_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(i, _TEXTS_AT_A_TIME)
                rows: list[tuple] = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    ids += end
                    size = len(ids) // 4
                    cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                columns = list(zip(*rows))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def sequences_needed(counts: Counter, capacity: int) -> int:
    """A lower bound on the number of sequences (Martello and Toth's L2).

    Pieces over half the capacity need a sequence each. For each k, pieces
    longer than capacity - k leave no room for pieces of k or more.
    """
    dense = np.zeros(capacity + 1, dtype=np.int64)
    dense[list(counts.keys())] = list(counts.values())
    return _bound(dense)


def _bound(counts: np.ndarray) -> int:
    """sequences_needed for counts by length, from 0 to the capacity."""
    capacity, half = len(counts) - 1, (len(counts) - 1) // 2
    pieces, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(half + 1)
    small = tokens[half] - np.where(k > 0, tokens[k - 1], 0)
    room = capacity * (pieces[capacity - k] - pieces[half]) - (tokens[capacity - k] - tokens[half])
    return int(pieces[-1] - pieces[half] + np.maximum(0, -((room - small) // capacity)).max())


def best_fit_patterns(counts: Counter, capacity: int) -> list[Pattern]:
    """Best-fit decreasing over counts of lengths.

    Sequences with the same room are kept as one group, so that the work
    depends on the number of lengths and not on the number of pieces.
    """
    groups: dict[int, list[Pattern]] = {}  # by room left
    rooms: list[int] = []

    def put(room: int, times: int, lengths: tuple[int, ...]) -> None:
        if room not in groups:
            groups[room] = []
            bisect.insort(rooms, room)
        groups[room].append((times, lengths))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, lengths = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, times, lengths = capacity, left, ()
            each = min(room // length, left)  # the tightest fit stays the tightest while it has room
            filled = min(times, left // each)
            put(room - each * length, filled, lengths + (length,) * each)
            if lengths and filled < times:
                put(room, times - filled, lengths)
            left -= filled * each
    return [pattern for group in groups.values() for pattern in group]


def _sums(lengths: list[int], counts: np.ndarray, room: int) -> list[int]:
    """For each i, the sums up to room that lengths[i:] can make, as the bits of a number."""
    mask, sums = (1 << room + 1) - 1, [1]
    for length in reversed(lengths):
        made, copies, step = sums[-1], min(int(counts[length]), room // length), 1
        while copies:
            step = min(step, copies)
            made |= made << step * length & mask
            copies -= step
            step *= 2
        sums.append(made)
    return sums[::-1]


def _fillings(counts: np.ndarray, room: int, waste: int) -> Iterator[tuple[int, ...]]:
    """All fillings of room that waste at most waste: the fullest first, and of these the longest pieces first.

    counts may change between two fillings, but must be as before when the next one is taken.
    """
    lengths = np.flatnonzero(counts[: room + 1])[::-1].tolist()

    def make(sums: list[int], i: int, total: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        while i < len(lengths) and sums[i] >> total & 1:
            length = lengths[i]
            i += 1
            for times in range(min(int(counts[length]), total // length), 0, -1):
                if sums[i] >> total - times * length & 1:
                    for others in make(sums, i, total - times * length):
                        yield (length,) * times + others

    def every() -> Iterator[tuple[int, ...]]:
        sums = _sums(lengths, counts, room)
        for total in range(room, max(room - waste, 0) - 1, -1):
            if sums[0] >> total & 1:
                yield from make(sums, 0, total)

    # Most searches take only the first filling of a place, so the table of sums is not kept for the others.
    first = next(every(), None)
    if first is not None:
        yield first
        yield from itertools.islice(every(), 1, None)


def _dominated(filling: tuple[int, ...], counts: np.ndarray, left: int) -> bool:
    """Whether some of the filling's pieces can be exchanged for one longer piece that still fits.

    The exchange leaves only smaller pieces for the other sequences.
    """
    one, several = 0, 0  # sums of one piece or more, and of two or more, as bits
    for length in filling:
        several |= (several | one) << length
        one |= one << length | 1 << length
    longer, reach = one << 1 if left else 0, 1
    while reach < left:
        step = min(reach, left - reach)
        longer |= longer << step
        reach += step
    used = Counter(filling)
    makes = longer | several
    return any(makes >> length & 1 for length in np.flatnonzero(counts).tolist() if counts[length] > used[length])


# Packing is NP-hard, so the search gives up after so many steps without a better packing, besides one for each length.
_PATIENCE = 5_000


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place counts[length] pieces of each length in few sequences.

    The first solution is best-fit decreasing. If it needs more sequences than
    the lower bound, bin completion searches for a better one: it fills the
    sequence around the longest piece left in every undominated way, skips
    fillings whose waste rules out an improvement, and stops when the bound is
    reached. A filling is used for as many sequences as the pieces left allow,
    and for fewer when the search comes back to it, so the steps depend on the
    number of lengths and not on the number of pieces. All pieces are always
    placed.
    """
    start = Counter({n: c for n, c in counts.items() if c})
    best = best_fit_patterns(start, capacity)
    size = sum(times for times, _ in best)
    if size == sequences_needed(start, capacity):
        return best
    left = np.zeros(capacity + 1, dtype=np.int64)
    left[list(start.keys())] = list(start.values())
    # No sequence can be fuller than the largest sum of lengths.
    capacity = _sums(sorted(start, reverse=True), left, capacity)[0].bit_length() - 1
    left = left[: capacity + 1]
    bound = _bound(left)
    patterns: list[Pattern] = []
    used, steps, patience = 0, 0, _PATIENCE + len(start)
    reached: dict[bytes, int] = {}  # the fewest sequences with which the same pieces were left

    def place(times: int, lengths: tuple[int, ...]) -> None:
        np.subtract.at(left, list(lengths), times)

    def fillings() -> Iterator[Pattern]:
        """What to try for the longest piece left."""
        longest = int(np.flatnonzero(left)[-1])
        tokens = int(left @ np.arange(capacity + 1))
        left[longest] -= 1
        options = _fillings(left, capacity - longest, (size - 1 - used) * capacity - tokens)
        while (filling := next(options, None)) is not None:
            wrong = _dominated(filling, left, capacity - longest - sum(filling))
            left[longest] += 1
            lengths = (longest, *filling)
            times = 0 if wrong else min(int(left[n]) // c for n, c in Counter(lengths).items())
            yield times, lengths
            while times > 1:
                times //= 2
                yield times, lengths
            left[longest] -= 1
        left[longest] += 1

    open_places = [fillings()]
    while open_places and steps < patience and size > bound:
        steps += 1
        times, lengths = next(open_places[-1], (0, None))
        if lengths is None:
            open_places.pop()
            if patterns:
                times, lengths = patterns.pop()
                place(-times, lengths)
                used -= times
            continue
        if not times:
            continue
        place(times, lengths)
        used += times
        state = hashlib.blake2b(left.tobytes(), digest_size=16).digest()
        if used + _bound(left) < size and used < reached.get(state, size):
            reached[state] = used
            if left.any():
                patterns.append((times, lengths))
                open_places.append(fillings())
                continue
            best, size, steps = [*patterns, (times, lengths)], used, 0
        place(-times, lengths)
        used -= times
    return best


def _slots(patterns: list[Pattern]) -> pd.DataFrame:
    """For each run of pieces of one length: its first rank, sequence and offset."""
    rows, ranks, sequence = [], Counter(), 0
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """pieces with sequence_id and offset: where each piece lies.

    pieces has doc_id, piece and length (1 to capacity) and any further
    columns, which are kept; existing columns sequence_id and offset are
    replaced. pieces is stored in the shared checkpoint folder first, since
    counting and ranking must see the same rows. Repeated rows get places of
    their own. An empty table gives an empty result.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_RANK_PARTS)).cast("int")
    rows = cut_lineage(
        pieces.select("doc_id", "piece", "length", part.alias("part"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    )
    counts = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most capacity x _RANK_PARTS rows, whatever the number of pieces.
    first = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    lengths = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(pack_lengths(lengths, capacity))

    # One number orders length and rank together.
    shift = 1 << 42
    keys = (slots["length"] * shift + slots["rank"]).to_numpy(dtype=np.int64)
    ranks, sequences, offsets = (slots[c].to_numpy(dtype=np.int64) for c in ("rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length * shift + rank).to_numpy(dtype=np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = rows.withColumn("within", within).join(F.broadcast(first), ["length", "part"])
    return ranked.withColumn("at", place("length", F.col("first") + F.col("within") - 1)).select(
        "row.*", "at.sequence_id", "at.offset"
    )
