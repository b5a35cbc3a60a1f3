"""Audiences compared by their tags: look-alikes of clicking users, and overlaps from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.identity import is_known_user
from adpulse.operators.tagging import all_tags
from adpulse.session import broadcast_if_small, cut_lineage
from adpulse.sources.sinks import write_parquet
from adpulse.sources.versions import commit_version, current_version, new_version

# 2^16 entries in a theta sketch: a standard error of 0.4% of the users who carry either tag.
SKETCH_LOG_SIZE = 16
# Pairs of tags are spread over blocks x (blocks + 1) / 2 groups.
_PAIR_BLOCKS = 16


def lookalike_audience(tagged: DataFrame) -> DataFrame:
    """user_id, tags and score of every known user who is no seed.

    tagged has user_id, the eight tag lists and a boolean column `seed`; one row
    with it makes the user a seed. A tag's seed share is the part of its users
    who are seeds, and a user's score is the mean over their different tags.

    Shares are counted with partial sums. They go back to the users as a
    broadcast if they are small, and otherwise in a join whose hot tags
    adaptive execution splits.
    """
    pairs = (
        tagged.where(is_known_user(F.col("user_id")))
        .select("user_id", F.coalesce("seed", F.lit(False)).alias("seed"), F.explode_outer(all_tags()).alias("t"))
        .groupBy("user_id", F.col("t.tag").alias("tag"))
        .agg(F.max("seed").alias("seed"))
    )
    pairs = cut_lineage(pairs.withColumn("seed", F.max("seed").over(Window.partitionBy("user_id"))))
    shares = pairs.groupBy("tag").agg((F.count_if("seed") / F.count(F.lit(1))).alias("share"))
    others = pairs.where(~F.col("seed")).join(broadcast_if_small(shares), "tag", "left")
    return others.groupBy("user_id").agg(F.count("tag").alias("tags"), F.coalesce(F.avg("share"), F.lit(0.0)).alias("score"))


def add_to_summaries(tagged: DataFrame, folder: str) -> None:
    """Add the users of tagged rows to the stored summary of each tag's audience in folder.

    Earlier rows are not read again: sketches of the new rows are merged with
    the stored ones into a new version. Adding rows twice changes nothing. The
    summary with a NULL tag is that of all users.
    """
    spark = tagged.sparkSession
    tags = F.array_append(F.transform(all_tags(), lambda t: t["tag"]), F.lit(None).cast("string"))
    fresh = (
        tagged.where(is_known_user(F.col("user_id")))
        .select("user_id", F.explode(F.array_distinct(tags)).alias("tag"))
        .groupBy("tag").agg(F.theta_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users"))
    )
    stored = current_version(spark, folder)
    if stored is not None:
        every = fresh.union(spark.read.parquet(stored))
        fresh = every.groupBy("tag").agg(F.theta_union_agg("users", SKETCH_LOG_SIZE).alias("users"))
    path = new_version(folder)
    write_parquet(fresh, path)
    commit_version(spark, folder, path)


def audience_overlap(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Estimated users_both and users_either for each pair of tags, from the stored summaries alone.

    Only tags that at least least_share of all users carry are paired. Pairs are
    made block by block, so that no task needs all sketches.
    """
    sketches = spark.read.parquet(current_version(spark, folder)).withColumn("n", F.theta_sketch_estimate("users"))
    everyone = sketches.where(F.col("tag").isNull()).agg(F.coalesce(F.max("n"), F.lit(0)).alias("n")).first()["n"]
    sizeable = sketches.where(F.col("tag").isNotNull() & (F.col("n") >= least_share * everyone))
    own = F.pmod(F.xxhash64("tag"), F.lit(_PAIR_BLOCKS)).cast("int")
    spread = sizeable.select("tag", "users", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(_PAIR_BLOCKS - 1))).alias("other"))
    left = spread.select(F.col("tag").alias("tag_a"), F.col("users").alias("a"), F.col("own").alias("i"), F.col("other").alias("j"))
    right = spread.select(F.col("tag").alias("tag_b"), F.col("users").alias("b"), F.col("other").alias("i"), F.col("own").alias("j"))
    return left.join(right, ["i", "j"]).where(F.col("tag_a") < F.col("tag_b")).select(
        "tag_a", "tag_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("users_both"),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LOG_SIZE)).cast("double").alias("users_either"),
    )
