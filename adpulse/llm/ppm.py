"""Scoring texts with a language model that predicts bytes by partial matching.

The model is the byte contexts of the training texts, each with the counts of
the bytes that followed it. A byte is predicted from the longest known context.
If it never followed that one, the model escapes to the next shorter context,
leaving out the bytes it has already ruled out. Escapes are estimated by the
number of different bytes seen (method C of Moffat, 1990).

The model grows with the training texts and is never in one place. Every task
has its top, the contexts of up to two bytes. Texts are gathered in chunks. Each
chunk sends its different runs (a context and the byte after it) to the groups of
their last three context bytes, where all longer contexts of these runs are
counted, and gets back what each run costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.shingles import mix
from adpulse.session import cut_lineage

# This byte is in no UTF-8 text. It ends every text, and stands before its beginning.
_END = 0xFF
_TEXTS_AT_A_TIME = 1024
_CHUNK_BYTES = 8_000_000
_HELD_COUNTS = 4_000_000
# Contexts of up to this many bytes are known to every task: at most 2**24 runs, in UTF-8 text far fewer.
_TOP = 2
_FEWEST_GROUPS, _MOST_GROUPS = 32, 4096


def _runs(texts: list[bytes], order: int) -> np.ndarray:
    """For each byte of each text and its end: the byte and the `order` bytes before it, as one number.

    The byte is in the lowest 8 bits and the one just before it in the highest,
    so that runs whose contexts end alike are next to each other in order.
    """
    before = bytes([_END]) * order
    codes = np.frombuffer(before + b"".join(text + b"\xff" + before for text in texts), dtype=np.uint8)
    # What stands before the next text is not predicted.
    spans = np.array([[len(text) + 1, order] for text in texts], dtype=np.int64).ravel()
    n = len(codes) - order
    run = np.zeros(n, dtype=np.int64)
    for k in (*range(order - 1, -1, -1), order):
        run <<= 8
        run |= codes[k : k + n]
    return run[np.repeat(np.tile([True, False], len(texts)), spans)]


def _different(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different runs in order, and the place of each run among them."""
    codes, found = pd.factorize(runs)
    order = np.argsort(found)
    place = np.empty(len(order), dtype=np.int32)
    place[order] = np.arange(len(order))
    return found[order], place[codes]


def _dealt(runs: np.ndarray, width: int, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the runs in the order of their groups, and where each group begins and ends.

    Runs whose contexts have the same last three bytes are in one group.
    """
    group = (mix((runs >> 8 * (width - _TOP)).astype(np.uint64)) % np.uint64(n_groups)).astype(np.uint16)
    return np.argsort(group, kind="stable"), np.cumsum([0, *np.bincount(group, minlength=n_groups)])


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers: their first bytes, then their second ones and so on."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, codec="zstd"), dtype=np.uint8)
    return planes.reshape(size, n).T.copy().view(kind).ravel()


def _shorter(runs: np.ndarray) -> np.ndarray:
    """The runs without the first byte of their contexts."""
    return runs >> 16 << 8 | runs & 255


def _top_of(runs: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The runs after contexts of 0, 1 and so on bytes with their counts, from those after the longest."""
    top = [(runs, counts)]
    for _ in range(_TOP):
        runs, at = np.unique(_shorter(runs), return_inverse=True)
        counts = np.bincount(at, counts, minlength=len(runs))
        top.insert(0, (runs, counts))
    return top


def _costs(runs: np.ndarray, counts: np.ndarray, top: list, order: int, width: int, least: float) -> np.ndarray:
    """The log10 probability of the byte of each run.

    runs are different, in order and of `width` context bytes, and counts says
    how often each was learned. All runs learned whose contexts have the same
    last three bytes as one of them are among them. top has the runs after
    shorter contexts. Contexts seen fewer than `least` times are unknown.
    """
    cost, escaped, unseen = np.zeros(len(runs)), np.zeros(len(runs)), np.ones(len(runs), dtype=bool)
    ruled_out: np.ndarray | int = 0  # how many bytes the longer context has ruled out
    longer = None
    for size in range(order, -1, -1):
        asked = runs >> 8 * (width - size + 1) << 8 | runs & 255
        if size > _TOP:
            known, place = np.unique(asked, return_inverse=True)
            times = np.bincount(place, counts)
        else:
            learned, often = top[size]
            here = np.isin(learned >> 8, asked >> 8)
            known, place = np.unique(np.concatenate([learned[here], asked]), return_inverse=True)
            times = np.bincount(place[: here.sum()], often[here], minlength=len(known))
            place = place[here.sum() :]
        owner = np.cumsum(np.diff(known >> 8, prepend=known[:1] >> 8) != 0)
        context = owner[place]
        times = np.where(np.bincount(owner, times)[owner] >= least, times, 0)
        total, different = np.bincount(owner, times)[context], np.bincount(owner, times > 0)[context]
        seen = times[place]
        if longer is not None:
            # All that followed the longer context followed this one, too.
            its_known, its_owner, its_context = longer
            again = times[np.searchsorted(known, _shorter(its_known))]
            total = total - np.bincount(its_owner, again, minlength=its_context.max() + 1)[its_context]
        new = different - ruled_out
        every = np.maximum(total + new, 1)
        cost = np.where(unseen & (seen > 0), escaped + np.log10(np.maximum(seen, 1) / every), cost)
        escaped = np.where(new > 0, escaped + np.log10(np.maximum(new, 1) / every), escaped)
        unseen &= seen == 0
        ruled_out, longer = different, (known[times > 0], owner[times > 0], context)
    return np.where(unseen, escaped - np.log10(np.maximum(256 - ruled_out, 1)), cost)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (a run of other characters than ASCII white space), and the text it is in."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    known = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.where(known == "", 0, pd.util.hash_array(known, categorize=False) | np.uint64(1)).astype(np.uint64)
    found = hashes[coded.indices.to_numpy()].view(np.int64)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return found[found != 0], owner[found != 0]


class _Counter:
    """Sums counts by key over arrays of keys."""

    def __init__(self) -> None:
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray) -> None:
        self._parts.append(np.unique(keys, return_counts=True))
        self.size += len(self._parts[-1][0])
        if self.size > _HELD_COUNTS:
            self._parts = [self.sums()]
            self.size = len(self._parts[0][0])

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        if not self._parts:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        keys, at = np.unique(np.concatenate([k for k, _ in self._parts]), return_inverse=True)
        return keys, np.bincount(at, np.concatenate([n for _, n in self._parts])).astype(np.int64)


def _lower(part: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(part.column("text"), ""))


def score_texts(
    docs: DataFrame, learns: Column, order: int = 6, context_share: float = 0.0, shared_words: int = 1_000_000
) -> DataFrame:
    """Scores of every row of docs (doc_id, text), learned from those where learns holds.

    Texts are taken in lower case (A-Z only), NULL ones as empty. The result has
    doc_id, learned, and

    - score: the log10 probability of the text's bytes and its end
    - n_tokens: its words and one end
    - n_known: those that the texts learned from have too
    - train_tokens: the number of tokens learned from
    - base_score: the log10 probability under a model of single words, with
      one added to each count

    All contexts of up to `order` bytes, 1 to 6, are kept, unless context_share
    asks for those only that are at least that share of the text learned from.
    Counts of single words are exact for all words: those of the most frequent
    ones, at most shared_words, go to every task, and the others are joined. Words are told apart by 64-bit hashes. Rows with
    equal doc_id are all kept; other columns are ignored.
    """
    width = max(order, _TOP + 1)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as writer:
                writer.write_table(pa.Table.from_batches(parts).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["texts"])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME // 8):
                part = batch.slice(i, _TEXTS_AT_A_TIME // 8)
                texts = _lower(part)
                held.append(pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("learned"), texts], names=["doc_id", "learned", "text"]))
                size += pc.sum(pc.binary_length(texts)).as_py() or 0
                if size >= _CHUNK_BYTES:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def opened(data: pa.Scalar) -> pa.Table:
        return pa.ipc.open_stream(data.as_buffer()).read_all().combine_chunks()

    def coded(texts: pa.Table) -> list[bytes]:
        return texts["text"].cast(pa.binary()).to_pylist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: int, counter: _Counter) -> pa.RecordBatch:
            keys, counts = counter.sums()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys), pa.array(counts)], names=["kind", "key", "n"])

        words, top, chunks = _Counter(), _Counter(), _Counter()
        for batch in batches:
            for data in batch.column("texts"):
                chunks.add(np.zeros(1, dtype=np.int64))
                texts = opened(data)
                texts = texts.filter(texts["learned"])
                if not len(texts):
                    continue
                words.add(np.concatenate([_words(texts["text"].combine_chunks())[0], np.zeros(len(texts), dtype=np.int64)]))
                top.add(_runs(coded(texts), _TOP))
                if words.size > _HELD_COUNTS // 2:
                    yield rows(0, words)
                    words = _Counter()
        yield rows(0, words)
        yield rows(1, top)
        yield rows(2, chunks)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data in zip(batch.column("chunk"), batch.column("texts")):
                texts = opened(data)
                own = coded(texts)
                learned = np.repeat(texts["learned"].to_numpy(), [len(text) + 1 for text in own])
                runs, at = _different(_runs(own, width))
                counts = np.bincount(at[learned], minlength=len(runs))
                places, bounds = _dealt(runs, width, n_groups)
                runs, counts = runs[places], counts[places]
                spans = [(group, a, b) for group, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(spans), chunk.as_py())), pa.array([group for group, _, _ in spans], pa.int32()),
                     pa.array([b - a for _, a, b in spans], pa.int64()),
                     pa.array([_packed(np.diff(runs[a:b], prepend=0)) for _, a, b in spans], pa.binary()),
                     pa.array([_packed(counts[a:b]) for _, a, b in spans], pa.binary())],
                    names=["chunk", "group", "n", "runs", "counts"])

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learns, F.lit(False)).alias("learned")
    )
    chunks = cut_lineage(texts.mapInArrow(gather, "texts binary").withColumn("chunk", F.monotonically_increasing_id()))
    counted = cut_lineage(
        chunks.select("texts").mapInArrow(count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    )
    words = counted.where("kind = 0").select("key", "n")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("key").alias("different")).first()
    # Words by the binary digits of their counts, the most frequent first.
    least, n_shared = 2**63 - 1, 0
    for row in words.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect():
        n_shared += row["count"]
        if n_shared > shared_words:
            break
        least = 2 ** (row["digits"] - 1)
    common = words.where(F.col("n") >= least).orderBy("key").toArrow()
    top = counted.where("kind = 1").orderBy("key").select("key", "n").toArrow()
    top = _top_of(top["key"].to_numpy(), top["n"].to_numpy())
    n_chunks = counted.where("kind = 2").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    # A group then gets about as many runs as a chunk has.
    n_groups = min(max(n_chunks, _FEWEST_GROUPS), _MOST_GROUPS)
    shared = docs.sparkSession.sparkContext.broadcast((common["key"].to_numpy(), common["n"].to_numpy(), top))

    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        top, sizes = shared.value[2], asked["n"].to_pylist()
        runs = [np.cumsum(_unpacked(data.as_py(), n, "<i8")) for data, n in zip(asked["runs"], sizes)]
        every, at = _different(np.concatenate(runs))
        counts = np.bincount(at, np.concatenate([_unpacked(data.as_py(), n, "<i8") for data, n in zip(asked["counts"], sizes)]))
        costs = _costs(every, counts, top, order, width, context_share * top[0][1].sum()).astype("<f4")[at]
        # Many runs cost the same, so each answer lists its different costs once.
        found = [np.unique(own, return_inverse=True) for own in np.split(costs, np.cumsum(sizes)[:-1])]
        return pa.table({"chunk": asked["chunk"], "group": asked["group"], "n": asked["n"],
                         "costs": pa.array([different.tobytes() for different, _ in found], pa.binary()),
                         "places": pa.array([_packed(places.astype("<u4")) for _, places in found], pa.binary())})

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        words, counts, _ = shared.value
        keys, logs = np.append(words, np.iinfo(np.int64).max), np.append(np.log10(counts + 1.0), 0)
        part = opened(chunk["texts"][0])
        own = coded(part)
        runs, at = _different(_runs(own, width))
        answers = answers.sort_by("group")
        costs = np.empty(len(runs), dtype=np.float32)
        costs[_dealt(runs, width, n_groups)[0]] = np.concatenate(
            [np.frombuffer(own.as_py(), dtype="<f4")[_unpacked(places.as_py(), n.as_py(), "<u4")]
             for own, places, n in zip(answers["costs"], answers["places"], answers["n"])])
        costs = costs[at]
        starts = np.cumsum([0, *(len(text) + 1 for text in own)])[:-1]
        found, owner = _words(part["text"].combine_chunks())
        place, different = pd.factorize(found)
        at = np.searchsorted(keys, different)
        known, logs = (keys[at] == different)[place], logs[at][place]
        n = len(part)
        rare = np.split(found[~known], np.cumsum(np.bincount(owner[~known], minlength=n))[:-1])
        return pa.table({
            "doc_id": part["doc_id"], "learned": part["learned"], "score": np.add.reduceat(costs, starts, dtype=np.float64),
            "n_tokens": np.bincount(owner, minlength=n) + 1, "n_common": np.bincount(owner[known], minlength=n),
            "common": pa.array(np.bincount(owner[known], logs[known], minlength=n), pa.float64()),
            "rare": pa.array(rare, pa.list_(pa.int64()))})

    answers = (
        chunks.mapInArrow(ask, "chunk long, group int, n long, runs binary, counts binary")
        .groupBy("group").applyInArrow(answer, "chunk long, group int, n long, costs binary, places binary")
    )
    scored = cut_lineage(
        chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
        .applyInArrow(score, "doc_id long, learned boolean, score double, n_tokens long, n_common long, common double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
    )
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(words.where(F.col("n") < least), "key")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    n_ends = words.where("key = 0").select(F.sum("n").alias("n")).first()["n"] or 0
    zero = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "learned", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", zero) + F.lit(int(n_ends > 0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("logs", zero) + F.log10(F.lit(n_ends + 1))
         - F.col("n_tokens") * F.log10(F.lit(totals["tokens"] + totals["different"] + 1))).alias("base_score"),
        "score",
    )
