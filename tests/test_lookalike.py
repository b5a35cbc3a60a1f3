"""Look-alikes and audience overlaps against exact sets of users."""

import itertools
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.functions.identity import NO_USER
from adpulse.operators import lookalike, tagging
from adpulse.plans import audience
from adpulse.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def audiences(spark, folder):
    """The users of each tag, all users, and those who clicked."""
    tagged = tagging.event_tags(tables.ad_events(spark, folder), tables.app_dict_lines(spark, folder), keep=("requestmode", "iseffective"))
    carriers, users, seeds = defaultdict(set), set(), set()
    for row in tagged.where(F.col("user_id") != NO_USER).withColumn("tags", F.transform(tagging.all_tags(), lambda t: t["tag"])).collect():
        users.add(row.user_id)
        if row.requestmode == 3 and row.iseffective == 1:
            seeds.add(row.user_id)
        for tag in row.tags:
            carriers[tag].add(row.user_id)
    return carriers, users, seeds


def test_scores_are_the_mean_seed_share_of_a_users_tags(spark, folder, audiences):
    carriers, users, seeds = audiences
    shares = defaultdict(list)
    for tag, found in carriers.items():
        for user in found - seeds:
            shares[user].append(len(found & seeds) / len(found))
    scores = {row.user_id: (row.tags, row.score) for row in audience.lookalike_audience(spark, folder).collect()}
    assert scores.keys() == users - seeds
    for user, (tags, score) in scores.items():
        assert tags == len(shares[user]) and score == pytest.approx(sum(shares[user]) / tags)


def test_overlaps_are_within_the_stated_error(spark, folder, audiences):
    carriers, users, _ = audiences
    found = {(r.tag_a, r.tag_b): (r.users_both, r.users_either) for r in audience.audience_overlap(spark, folder).collect()}
    sizeable = sorted(tag for tag, has in carriers.items() if len(has) >= 0.01 * len(users))
    assert found.keys() == set(itertools.combinations(sizeable, 2))
    for (a, b), (both, either) in found.items():
        allowed = max(2, 0.02 * len(carriers[a] | carriers[b]))
        assert abs(both - len(carriers[a] & carriers[b])) <= allowed and abs(either - len(carriers[a] | carriers[b])) <= allowed


def test_summaries_grow_without_the_earlier_rows(spark, small_dir, scratch):
    tagged = tagging.event_tags(tables.ad_events(spark, small_dir), tables.app_dict_lines(spark, small_dir), keep=("requestdate",))
    early = F.col("requestdate") < "2026-03-05"
    lookalike.add_to_summaries(tagged, f"{scratch}/whole")
    for part in (tagged.where(early), tagged.where(~early), tagged.where(early)):
        lookalike.add_to_summaries(part, f"{scratch}/parts")
    whole, parts = (sorted(lookalike.audience_overlap(spark, f"{scratch}/{name}").collect()) for name in ("whole", "parts"))
    assert len(whole) > 100 and whole == parts


def test_estimates_of_large_audiences(spark, scratch):
    none = F.array().cast("array<struct<tag: string, weight: int>>")
    tag = lambda name, has: F.when(has, F.array(F.struct(F.lit(name).alias("tag"), F.lit(1).alias("weight")))).otherwise(none)
    users = spark.range(600_000).select(
        F.concat(F.lit("IM:"), "id").alias("user_id"), tag("a", F.col("id") < 400_000).alias("ad"), tag("b", F.col("id") >= 300_000).alias("channel"),
        F.struct(F.lit("c").alias("tag"), F.lit(1).alias("weight")).alias("app"),
        *[none.alias(name) for name in tagging.TAG_LISTS if name not in ("ad", "app", "channel")])
    lookalike.add_to_summaries(users, scratch)
    found = {(r.tag_a, r.tag_b): (r.users_both, r.users_either) for r in lookalike.audience_overlap(spark, scratch).collect()}
    assert found["a", "b"] == (pytest.approx(100_000, abs=12_000), pytest.approx(600_000, rel=0.02))
    assert found["a", "c"] == (pytest.approx(400_000, abs=12_000), pytest.approx(600_000, rel=0.02))
