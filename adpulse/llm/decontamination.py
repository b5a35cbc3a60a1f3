"""Finding benchmark items inside documents.

A MinHash signature of a whole long document says little about a short
passage in it. The search therefore looks from the item's side: its shingles
with the smallest hashes are a fair sample of it, and a document that contains
the item has some of them. Items are partitioned by size, which sets how many
minima they need. Every document that has one of them is then checked exactly.
Items shorter than a shingle are looked up whole among the documents' runs of
just as many words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import broadcast_if_small, cut_lineage

# With so many minima, an item at the threshold is missed with a chance under (1 - threshold) ** 16.
_MOST_MINIMA = 16


def _words() -> Column:
    """The runs of letters and digits in text, in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def with_shingles(table: DataFrame, key: str, size: int) -> DataFrame:
    """key and shingles: hashes of the runs of `size` words in each text, repeats included.

    Words are runs of letters and digits in lower case. A text with fewer
    words gives one hash of all of them, and one without words gives none.
    """
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - size),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(size)]),
    )
    none = F.array().cast("array<long>")
    shorter = F.when(F.size("words") > 0, F.array(F.xxhash64(F.concat_ws(" ", "words")))).otherwise(none)
    words = table.select(key, _words().alias("words"))
    return words.select(key, F.when(F.size("words") >= size, runs).otherwise(shorter).alias("shingles"))


def _short_items(docs: DataFrame, items: DataFrame, shingle_words: int) -> DataFrame | None:
    """doc_id, item_id and containment for the items of fewer words than a shingle; None if there are none."""
    short = items.select("item_id", _words().alias("run")).where(F.size("run").between(1, shingle_words - 1))
    lengths = sorted(row["n"] for row in short.select(F.size("run").alias("n")).distinct().collect())
    if not lengths:
        return None

    def runs(n: int) -> Column:
        whole = F.transform(F.sequence(F.lit(1), F.size("words") - n + 1), lambda i: F.concat_ws(" ", F.slice("words", i, n)))
        return F.when(F.size("words") >= n, whole).otherwise(F.array().cast("array<string>"))

    found = docs.select("doc_id", _words().alias("words")).select(
        "doc_id", F.explode_outer(F.array_distinct(F.concat(*[runs(n) for n in lengths]))).alias("run")
    )
    wanted = short.select("item_id", F.concat_ws(" ", "run").alias("run"))
    return found.join(broadcast_if_small(wanted), "run").select("doc_id", "item_id", F.lit(1.0).alias("containment"))


def _found_by_shuffle(docs: DataFrame, searched: DataFrame, sized: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, item_id and both lists of shingles for each document and item that share a minimum.

    Only single shingles and keys are shuffled to find the pairs. The lists
    are then fetched once for each document and item found.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    probes = with_shingles(keyed, "row", shingle_words).select("row", F.explode(F.array_distinct("shingles")).alias("shingle"))
    pairs = cut_lineage(probes.join(searched.select("item_key", "shingle"), "shingle").select("row", "item_key").distinct())
    rows = keyed.join(broadcast_if_small(pairs.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"])
    lists = with_shingles(rows.select(F.struct("row", "doc_id").alias("doc"), "text"), "doc", shingle_words)
    return (
        pairs.join(lists.select("doc.row", "doc.doc_id", "shingles"), "row")
        .join(sized.select("item_key", "item_id", "item"), "item_key")
        .select("doc_id", "item_id", "item", "shingles")
    )


def contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """doc_id, item_id and containment for each item found in a document.

    docs has doc_id and text, items has item_id and text. containment is the
    share of the item's different word shingles that the document has; pairs
    with at least threshold are returned, once each. An item with fewer words
    than a shingle is found where a document has all of them in a row. Items without
    words (NULL counts as empty) are never found. Rows that repeat an id
    give one row for the pair, with the largest containment. Other columns are
    ignored.
    """
    sized = (
        with_shingles(items, "item_id", shingle_words)
        .select("item_id", F.array_distinct("shingles").alias("item"))
        .where(F.size("item") > 0)
        .withColumns({"partition": F.floor(F.log2(F.size("item"))), "item_key": F.xxhash64("item_id", "item")})
    )
    # In a partition, items have up to 2 ** (partition + 1) - 1 shingles. Of these, a document may lack
    # a share of 1 - threshold; with one minimum more than that, one at least is in the document.
    largest = F.pow(F.lit(2.0), F.col("partition") + 1) - 1
    minima = F.least(F.floor(largest * (1 - threshold)) + 1, F.lit(_MOST_MINIMA)).cast("int")
    searched = sized.select(
        "item_key", "item_id", "item", F.explode(F.slice(F.array_sort("item"), F.lit(1), minima)).alias("shingle")
    )
    # The list of shingles goes no further than the join, which few rows pass. A plain explode would
    # have the optimizer test the list's size in the scan, computing the words again for each shingle.
    probes = with_shingles(docs, "doc_id", shingle_words).select("doc_id", "shingles", F.explode_outer("shingles").alias("shingle"))
    shared = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    small = broadcast_if_small(searched)
    # A benchmark too large to be broadcast comes back unmarked.
    candidates = _found_by_shuffle(docs, searched, sized, shingle_words) if small is searched else probes.join(small, "shingle")
    found = candidates.select("doc_id", "item_id", shared.alias("containment")).where(F.col("containment") >= threshold)
    short = _short_items(docs, items, shingle_words)
    return (
        (found if short is None else found.unionByName(short))
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )
