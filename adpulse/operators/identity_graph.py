"""Connected identity groups over device ids that share log rows.

Tokens are prefixed device ids. A row links its tokens as a star around the
row's smallest token (k - 1 edges, never all pairs). Components are found by
alternating the large-star and small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped min plus a join, needs O(log^2 n) rounds, and ends with every token
pointing at the smallest token of its component. Each round's edge list is
checkpointed to the shared checkpoint folder so the lineage stays short and a
lost executor only repeats the current round. A token on a huge share of rows
costs little in the partial min aggregates. For the joins, the minimum of each
token is checkpointed first: adaptive execution splits a skewed join only if
both sides come straight from a shuffle. All joins ask for a merge join: their
sides grow with the log, and a broadcast in each round would gather the tokens
in the driver again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.identity import id_tokens
from adpulse.operators.tagging import all_tags
from adpulse.session import cut_lineage, new_work_dir


def row_tokens(events: DataFrame, *keep: str) -> DataFrame:
    """(keep..., tokens) for rows with at least one non-blank device id."""
    return events.select(*keep, id_tokens().alias("tokens")).where(F.size("tokens") > 0)


def _normalized(pairs: DataFrame) -> DataFrame:
    """Undirected edges stored once as (u, v) with u > v, without self loops."""
    return (
        pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = cut_lineage(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")))
    moved = both.where(F.col("v") > F.col("u")).join(low.hint("merge"), "u")
    return _normalized(moved.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    low = cut_lineage(edges.groupBy("u").agg(F.min("v").alias("m")))
    moved = edges.join(low.hint("merge"), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _normalized(moved.unionByName(own))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every token has one edge and it points at a root (one job)."""
    centres = edges.select(F.col("u").alias("v")).distinct()
    pointing_at_non_root = edges.join(centres.hint("merge"), "v", "left_semi").select("u")
    several_edges = edges.groupBy("u").count().where(F.col("count") > 1).select("u")
    return pointing_at_non_root.unionByName(several_edges).isEmpty()


def component_links(edges: DataFrame) -> DataFrame:
    """(u, v) where v is the smallest token connected to u, for non-root tokens."""
    current = cut_lineage(_normalized(edges))
    while not _is_star_forest(current):
        current = cut_lineage(_small_star(_large_star(current)))
    return current


def token_edges(tokens: DataFrame, *keep: str) -> DataFrame:
    """Star edges (a, b): each token of a row to the row's smallest token."""
    return (
        tokens.where(F.size("tokens") > 1)
        .select(*keep, F.array_min("tokens").alias("b"), F.explode("tokens").alias("a"))
        .where(F.col("a") != F.col("b"))
    )


def token_components(events: DataFrame) -> DataFrame:
    """One row per token: its component (the component's smallest token) and
    the number of rows carrying it."""
    tokens = row_tokens(events)
    nodes = tokens.select(F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("rows")
    )
    links = component_links(token_edges(tokens))
    return nodes.join(links.hint("merge"), nodes["token"] == links["u"], "left").select(
        "token", F.coalesce(F.col("v"), F.col("token")).alias("component"), "rows"
    )


def component_drift(events: DataFrame) -> DataFrame:
    """(day, token, previous_component, component) where a token's group changed its name.

    events has day and the device ids; a day's groups come from all rows up to
    that day. Each day starts from the groups of the day before. New links are
    taken as links between these groups, so that only groups which merge are
    searched, and then their members are renamed. Tokens are not listed on
    their first day, and rows with a NULL day are left out.
    """
    tokens = row_tokens(events.where(F.col("day").isNotNull()), "day")
    first = F.min("day").alias("first_day")
    seen = cut_lineage(tokens.select("day", F.explode("tokens").alias("u")).groupBy("u").agg(first))
    edges = cut_lineage(token_edges(tokens, "day").groupBy("a", "b").agg(first))
    folder = new_work_dir(events.sparkSession, "identity_groups")
    groups = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).limit(0)
    changes = groups.select(F.lit(None).cast("date").alias("day"), F.col("u").alias("token"),
                            F.col("v").alias("previous_component"), F.col("v").alias("component"))
    for day in sorted(row["first_day"] for row in edges.select("first_day").distinct().collect()):
        links = edges.where(F.col("first_day") == F.lit(day)).select("a", "b")
        for end in ("a", "b"):
            named = groups.select(F.col("u").alias(end), "v")
            links = links.join(named.hint("merge"), end, "left").withColumn(end, F.coalesce("v", end)).drop("v")
        merged = component_links(links)
        new_names = merged.select(F.col("u").alias("v"), F.col("v").alias("new"))
        renamed = cut_lineage(groups.join(new_names.hint("merge"), "v", "left"))
        moved = renamed.where(F.col("new").isNotNull()).select("u", F.col("v").alias("previous"), "new").union(
            merged.select("u", "u", "v"))
        known = moved.join(seen.where(F.col("first_day") < F.lit(day)).hint("merge"), "u")
        changes = changes.union(known.select(F.lit(day), "u", "previous", "new"))
        # A checkpoint would keep what the optimizer has deduced about each column, which doubles every day.
        renamed.select("u", F.coalesce("new", "v").alias("v")).union(merged).write.parquet(f"{folder}/{day}")
        groups = events.sparkSession.read.parquet(f"{folder}/{day}")
    return changes


def merged_identity_profiles(tagged_tokens: DataFrame, components: DataFrame) -> DataFrame:
    """Total tag weight per (component, tag).

    tagged_tokens has `tokens` and the tag list columns. Weights are first
    summed per (smallest row token, tag), so only that much smaller table is
    joined to the token components.
    """
    per_token = (
        tagged_tokens.select(F.array_min("tokens").alias("token"), F.inline(all_tags()))
        .groupBy("token", "tag")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        per_token.join(components.select("token", "component").hint("merge"), "token")
        .groupBy("component", "tag")
        .agg(F.sum("weight").cast("long").alias("weight"))
    )
