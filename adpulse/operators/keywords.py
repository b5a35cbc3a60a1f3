"""Keyword token statistics."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.numbers import parse_log_timestamp
from adpulse.functions.tags import keyword_tokens
from adpulse.functions.text import not_blank
from adpulse.session import broadcast_if_small, cut_lineage


def token_counts(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each keyword token (per group of by), repeats counted."""
    return (
        events.select(*by, F.explode(keyword_tokens(F.col("keywords"))).alias("keyword"))
        .groupBy(*by, "keyword")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_keywords_by_province(events: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent tokens per province; ties go to the smaller token.

    The filter on row_number lets Spark insert a partial per-group limit before
    the window's shuffle, so each task sends at most k rows per province.
    """
    counts = token_counts(events.where(not_blank(F.col("provincename"))), ("provincename",))
    w = Window.partitionBy("provincename").orderBy(F.col("occurrences").desc(), F.col("keyword").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("provincename", F.col("rank").cast("int").alias("rank"), "keyword", "occurrences")
    )


def top_keywords(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens over the whole log in one pass.

    Counts are combined on the map side, so the shuffle carries one row per
    token and task, and the ordered limit keeps only k rows per task.
    """
    return (
        token_counts(events)
        .orderBy(F.col("occurrences").desc(), F.col("keyword").asc())
        .limit(k)
        .select("keyword", F.col("occurrences").cast("double").alias("approx_occurrences"))
    )


def keyword_trend_by_day(events: DataFrame) -> DataFrame:
    """Occurrences of each keyword token per event day, beside the count on the
    calendar day before (0 when absent) and the change between them.

    Counts are aggregated first; only the small per-day table is joined to
    itself, so no token's rows are gathered in one task.
    """
    day = F.to_date(parse_log_timestamp(F.col("requestdate")))
    counts = token_counts(events.withColumn("day", day).where(F.col("day").isNotNull()), ("day",))
    before = counts.select(
        F.date_add("day", 1).alias("day"), "keyword", F.col("occurrences").alias("previous_day_occurrences")
    )
    return counts.join(before, ["day", "keyword"], "left").select(
        "day", "keyword", "occurrences",
        F.coalesce(F.col("previous_day_occurrences"), F.lit(0)).alias("previous_day_occurrences"),
        (F.col("occurrences") - F.coalesce(F.col("previous_day_occurrences"), F.lit(0))).alias("change"),
    )


def keyword_sets(events: DataFrame, share: int = 200) -> DataFrame:
    """Sets of two or more keywords that at least one in `share` sessions has entirely.

    A session has the tokens of all its rows, once each; sessions without any
    do not count. The sets come from Spark's FP-growth, which deals the
    sessions to tasks by keyword. lift compares a set's sessions with the
    number expected if its keywords were independent.
    """
    sessions = (
        events.select("sessionid", F.explode(keyword_tokens(F.col("keywords"))).alias("keyword"))
        .groupBy("sessionid").agg(F.collect_set("keyword").alias("items"))
    )
    sessions = cut_lineage(sessions.select("items"))
    total = sessions.count()
    # A little less than the share, so that rounding loses no set; the exact test follows.
    model = FPGrowth(itemsCol="items", minSupport=(1 - 1e-9) / share, minConfidence=1.0).fit(sessions)
    found = cut_lineage(model.freqItemsets.where(F.col("freq") * share >= total))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("keyword"), F.col("freq").alias("own"))
    sets = found.where(F.size("items") > 1).select(F.array_join(F.array_sort("items"), "|").alias("keywords"), "items", "freq")
    expected = F.exp(F.sum(F.log(F.col("own") / F.lit(total)))) * total
    return (
        sets.select("keywords", "freq", F.explode("items").alias("keyword"))
        .join(broadcast_if_small(single), "keyword")
        .groupBy("keywords", "freq")
        .agg(F.count(F.lit(1)).cast("int").alias("size"), expected.alias("expected"))
        .select("keywords", "size", F.col("freq").alias("sessions"), (F.col("freq") / F.col("expected")).alias("lift"))
    )
