"""Mining the phrases whose words occur together more than their parts suggest.

Every run of words gets a 64-bit fingerprint from prefix polynomials, as in the
search of Rabin and Karp, so that a run costs the same whatever its length. The
shuffle adds up fingerprints, each with a pointer to one document that has it.
Only for those frequent enough is the text looked up there and checked against
a second number; if different runs turn out to share a fingerprint, they are
counted again by their text. Longer runs are counted only where both runs of
one word less are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.shingles import mix
from adpulse.session import broadcast_if_small, cut_lineage

_TEXTS_AT_A_TIME = 256
_HELD_RUNS = 2_000_000
# The filter of frequent fingerprints takes at most 32 MB, whatever their number. A full one only saves less.
_MOST_FILTER_BITS = 1 << 28

_BYTE_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_WORD_FACTORS = (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)
_WORD, _SPACE, _BREAK = 0, 1, 2
_KINDS = np.full(256, _WORD, dtype=np.uint8)
_KINDS[[0x20, 0x09]] = _SPACE
_KINDS[np.frombuffer(b".,;:!?\n\v\f\r", dtype=np.uint8)] = _BREAK


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, factor, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Polynomial:
    """Hashes of any stretch of a list of numbers, from the sums of its beginnings."""

    def __init__(self, values: np.ndarray, factor: int):
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(factor, len(values))[:-1], dtype=np.uint64, out=self._sums[1:])
        self._back = _powers(pow(factor, -1, 1 << 64), len(values))

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._back[start]


class _Words:
    """The words of some texts in lower case (A-Z), and fingerprints of the runs that begin with each."""

    def __init__(self, texts: pa.Array, lang_keys: np.ndarray):
        lower = pc.ascii_lower(pc.fill_null(texts, ""))
        lengths = pc.binary_length(lower).to_numpy()
        self._data = b"".join(lower.cast(pa.binary()).to_pylist())
        codes = np.frombuffer(self._data, dtype=np.uint8)
        kinds = _KINDS[codes]
        text_ends = np.cumsum(lengths)
        inside = np.zeros(len(codes) + 1, dtype=bool)
        inside[1:] = kinds == _WORD
        inside[0] = False
        begins = inside[1:] & ~inside[:-1]
        ends = np.append(~inside[1:], True)[1:] & inside[1:] if len(codes) else begins
        cuts = text_ends[(text_ends > 0) & (text_ends < len(codes))]
        begins[cuts] = inside[1:][cuts]
        ends[cuts - 1] = inside[1:][cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.owner = np.searchsorted(text_ends, self.start, side="right")
        # Runs end with their piece. The number grows with every break and every text.
        self._piece = np.cumsum(kinds == _BREAK)[self.start] + self.owner
        self._lang = lang_keys.astype(np.uint64)[self.owner]
        self._runs = [
            _Polynomial(mix(_Polynomial(codes.astype(np.uint64) + np.uint64(1), by_byte).stretch(self.start, self.end)), by_word)
            for by_byte, by_word in zip(_BYTE_FACTORS, _WORD_FACTORS)
        ]

    def fingerprints(self, size: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words with which runs of `size` words begin, the runs' fingerprints, and their second numbers."""
        n = max(0, len(self.start) - max(size - 1, 0))
        at = np.arange(n)
        if size > 1:
            at = at[self._piece[size - 1 :] == self._piece[:n]]
        first, second = (mix(runs.stretch(at, at + size) + self._lang[at] * np.uint64(2 * size + 1)) for runs in self._runs)
        return at, first >> np.uint64(64 - bits), (second >> np.uint64(32)).astype(np.int64)

    def text(self, at: int, size: int) -> str:
        words = zip(self.start[at : at + size].tolist(), self.end[at : at + size].tolist())
        return b" ".join(self._data[a:b] for a, b in words).decode()


def _summed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """The different fingerprints with a second number, the smallest document and the number of occurrences."""
    prints, seconds, docs = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(prints)
    prints, seconds, docs = prints[order], seconds[order], docs[order]
    # Fingerprints shared by different runs may give several rows here; the shuffle adds these up.
    new = np.append(True, (prints[1:] != prints[:-1]) | (seconds[1:] != seconds[:-1])) if len(prints) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(new)
    if not len(first):
        return [np.zeros(0, dtype=np.int64)] * 4
    return [prints[first].view(np.int64), seconds[first], np.minimum.reduceat(docs, first), np.diff(np.append(first, len(prints)))]


def _filter(prints: DataFrame) -> np.ndarray:
    """A bit for each possible ending of a fingerprint, set if one of prints (fingerprint) has it."""
    bits = 1 << 12
    wanted = 16 * prints.count()
    while bits < min(wanted, _MOST_FILTER_BITS):
        bits *= 2
    place = F.col("fingerprint").bitwiseAND(bits - 1)
    bytes_set = (
        prints.select(F.shiftright(place, 3).cast("int").alias("at"), F.expr(f"shiftleft(1, cast(fingerprint & 7 as int))").alias("bit"))
        .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    )
    table = np.zeros(bits // 8, dtype=np.uint8)
    table[bytes_set["at"].to_numpy()] = bytes_set["bits"].to_numpy()
    return table


def _passes(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    place = prints & np.uint64(8 * len(table) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def frequent_runs(docs: DataFrame, longest: int = 4, least: int = 30, fingerprint_bits: int = 64) -> DataFrame:
    """lang, phrase, size and n: runs of up to `longest` words found at least `least` times in a language.

    docs has text and lang; NULL languages count as "und" and NULL texts as
    empty. Texts are taken in lower case (A-Z). They are split into pieces at
    . , ; : ! ? and line ends, and these into words at spaces and tabs; runs lie
    within a piece and may overlap. The phrase is the run's words joined by one
    space. The run of no words stands for all words: its n is their number.
    Repeated rows all count; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text", *(["doc_id"] if "doc_id" in docs.columns else []))
    texts = texts.select(F.xxhash64(*texts.columns).alias("doc"), F.xxhash64("lang").alias("lang_key"), "lang", "text")
    context = docs.sparkSession.sparkContext

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
        for batch in batches:
            for i in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                part = batch.slice(i, _TEXTS_AT_A_TIME)
                yield part, _Words(part.column("text"), part.column("lang_key").to_numpy())

    def counted(sizes: tuple[int, ...], shorter) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def packed(size: int) -> pa.RecordBatch:
                columns = _summed(held[size])
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(columns[0]), size, dtype=np.int32)), *map(pa.array, columns)],
                    names=["size", "fingerprint", "second", "doc", "n"])

            held = {size: [] for size in sizes}
            n = 0
            for part, words in slices(batches):
                docs = part.column("doc").to_numpy()
                for size in sizes:
                    at, prints, seconds = words.fingerprints(size, fingerprint_bits)
                    if shorter is not None:
                        parts = np.zeros(len(words.start) + 1, dtype=bool)
                        its_at, its_prints, _ = words.fingerprints(size - 1, fingerprint_bits)
                        parts[its_at] = _passes(shorter.value, its_prints)
                        likely = parts[at] & parts[at + 1]
                        at, prints, seconds = at[likely], prints[likely], seconds[likely]
                    held[size].append((prints, seconds, docs[words.owner[at]]))
                    n += len(at)
                if n >= _HELD_RUNS:
                    yield from map(packed, sizes)
                    held, n = {size: [] for size in sizes}, 0
            if any(held.values()):
                yield from map(packed, sizes)

        runs = texts.select("doc", "lang_key", "text").mapInArrow(count, "size int, fingerprint long, second long, doc long, n long")
        return cut_lineage(
            runs.groupBy("size", "fingerprint")
            .agg(F.sum("n").alias("n"), F.min("doc").alias("doc"), F.min("second").alias("low"), F.max("second").alias("high"))
            .where(F.col("n") >= least))

    found = counted((0, 1), None)
    last = found.where("size = 1")
    for size in range(2, longest + 1):
        last = counted((size,), context.broadcast(_filter(last.select("fingerprint"))))
        found = found.union(last)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            wanted = np.unique(part.column("wanted").flatten().to_numpy()).view(np.uint64)
            rows = []
            for size in range(longest + 1):
                at, prints, seconds = words.fingerprints(size, fingerprint_bits)
                prints, first = np.unique(prints, return_index=True)
                these = np.isin(prints, wanted)
                langs = part.column("lang").take(pa.array(words.owner[at[first[these]]])).to_pylist()
                rows += [(size, p, s, lang, words.text(i, size)) for p, s, lang, i in
                         zip(prints[these].view(np.int64).tolist(), seconds[first[these]].tolist(), langs, at[first[these]].tolist())]
            yield from batched(rows, [pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()], ["size", "fingerprint", "second", "lang", "phrase"])

    def batched(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    pointers = cut_lineage(found.groupBy("doc").agg(F.collect_list("fingerprint").alias("wanted")))
    spelled = texts.join(broadcast_if_small(pointers), "doc").select("lang_key", "lang", "text", "wanted").mapInArrow(
        look_up, "size int, fingerprint long, second long, lang string, phrase string"
    ).dropDuplicates(["size", "fingerprint"])
    checked = cut_lineage(found.join(spelled, ["size", "fingerprint"], "left"))
    sure = (F.col("second") == F.col("low")) & (F.col("second") == F.col("high"))
    exact = checked.where(sure).select("lang", "phrase", "size", "n")
    shared = checked.where(~F.coalesce(sure, F.lit(False))).select("size", "fingerprint")
    if shared.isEmpty():
        return exact
    again = context.broadcast(_filter(shared))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in slices(batches):
            langs = part.column("lang").to_pylist()
            for size in range(longest + 1):
                at, prints, _ = words.fingerprints(size, fingerprint_bits)
                these = _passes(again.value, prints)
                rows = [(size, p, langs[words.owner[i]], words.text(i, size)) for p, i in zip(prints[these].view(np.int64).tolist(), at[these].tolist())]
                yield from batched(rows, [pa.int32(), pa.int64(), pa.string(), pa.string()], ["size", "fingerprint", "lang", "phrase"])

    by_text = (
        texts.select("lang_key", "lang", "text").mapInArrow(spell, "size int, fingerprint long, lang string, phrase string")
        .groupBy("lang", "phrase", "size", "fingerprint").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
        .join(shared, ["size", "fingerprint"], "left_semi")
    )
    return cut_lineage(exact.union(by_text.select("lang", "phrase", "size", "n")))


def _parts(size: Column) -> Column:
    """All runs of two words or more in words that are shorter than the whole."""
    lengths = F.sequence(F.lit(2), size - 1)
    return F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))


def collocations(runs: DataFrame, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the `top` phrases of each language.

    runs is the result of frequent_runs. A phrase occurs a times. Cut in two,
    its parts occur l and r times, and the score is 2,000,000 a / (l + r),
    rounded down. The cut with the lowest score counts, and of equal ones the
    first. Phrases that occur in a longer one at least covered_percent of the
    time are left out. Ties go to the more frequent phrase, then to the first
    in byte order. n is the number of words of the language.
    """
    phrases = runs.where("size >= 2")
    parts = broadcast_if_small(runs.where("size >= 1").select("lang", F.col("phrase").alias("part"), F.col("n").alias("times")))
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
                       F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    score = F.expr("cast(2000000 as decimal(7)) * cast(a as decimal(19)) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    scored = (
        cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
        .join(parts.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
        .withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    longer = (
        phrases.where("size >= 3").withColumn("words", F.split("phrase", " "))
        .select("lang", "n", F.explode(_parts(F.col("size"))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    )
    covered = F.coalesce(100 * F.col("longer").cast("decimal(19)") >= covered_percent * F.col("a").cast("decimal(19)"), F.lit(False))
    words = F.broadcast(runs.where("size = 0").select("lang", "n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(longer, ["lang", "phrase"], "left").where(~covered)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(words, "lang")
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
