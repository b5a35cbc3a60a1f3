"""Connected identity groups against a brute-force union-find."""

from collections import Counter

from pyspark.sql import functions as F

from adpulse.functions.identity import id_tokens
from adpulse.operators.identity_graph import (
    _large_star, _normalized, _small_star, component_drift, row_tokens, token_components, token_edges,
)
from adpulse.sources import tables
from tests.helpers import ad_rows
from tests.test_plans import _plan


def _union_find(token_rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for toks in token_rows:
        for t in toks:
            parent.setdefault(t, t)
        for t in toks[1:]:
            a, b = find(toks[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    return {t: min(members) for members in groups.values() for t in members}


def _check(events):
    token_rows = [r[0] for r in events.select(id_tokens()).collect()]
    expected_component = _union_find([t for t in token_rows if t])
    expected_rows = Counter(t for toks in token_rows for t in toks)
    got = {r.token: (r.component, r.rows) for r in token_components(events).collect()}
    assert got == {t: (expected_component[t], expected_rows[t]) for t in expected_component}


def test_chain_and_star_components(spark):
    # Made-up device ids for the test: a chain a-b, b-c, c-d and a separate pair.
    rows = [
        {"imei": "d", "mac": "c"}, {"mac": "c", "idfa": "b"}, {"idfa": "b", "openudid": "a"},
        {"openudid": "a"}, {"androidid": "z", "imeimd5": "y"}, {"imei": " "}, {},
        {"imei": "d", "mac": "c"}, {"imeisha1": "q", "macsha1": "q"},
    ]
    _check(ad_rows(spark, rows))


def test_long_path_converges(spark):
    # A path of 40 made-up ids, given in scrambled order so labels must travel far.
    ids = [f"{i:03d}" for i in range(40)]
    order = list(range(39))[::3] + list(range(39))[1::3] + list(range(39))[2::3]
    rows = [{"imei": ids[i], "mac": ids[i + 1]} for i in order]
    _check(ad_rows(spark, rows))


def test_log_components_match_union_find(spark, small_dir):
    _check(tables.ad_events(spark, small_dir))


def test_every_token_of_a_row_shares_its_component(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    comps = token_components(events)
    rows = events.select(F.monotonically_increasing_id().alias("rid"), F.explode(id_tokens()).alias("token"))
    spread = rows.join(comps, "token").groupBy("rid").agg(F.count_distinct("component").alias("n"))
    assert spread.where("n > 1").count() == 0
    assert comps.join(comps.select(F.col("token").alias("component")), "component", "left_anti").count() == 0


def test_odd_rows_components_match_union_find(spark, data_root):
    import os

    _check(tables.ad_events(spark, os.path.join(data_root, "odd")))


def test_merged_profiles_match_brute_force(spark, small_dir):
    from adpulse.operators import tagging
    from adpulse.operators.identity_graph import merged_identity_profiles

    events = tables.ad_events(spark, small_dir)
    dict_lines = tables.app_dict_lines(spark, small_dir)
    tagged = tagging.event_tags(events, dict_lines, extra_rules={"tokens": id_tokens}).where(F.size("tokens") > 0)
    got = {(r.component, r.tag): r.weight for r in merged_identity_profiles(tagged, token_components(events)).collect()}
    rows = tagged.collect()
    comp = _union_find([r.tokens for r in rows])
    want = Counter()
    for r in rows:
        c = comp[r.tokens[0]]
        for t in [*r.ad, r.app, *r.channel, *r.os, *r.carrier, *r.network, *r.keywords, *r.location]:
            want[(c, t.tag)] += t.weight
    assert got == dict(want)


def test_hot_token_is_split_over_several_tasks(spark):
    from pyspark.sql import functions as F

    from adpulse.operators.identity_graph import _large_star
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        # One token on nine tenths of the edges.
        edges = spark.range(60_000).select(
            F.concat(F.lit("z"), "id").alias("u"),
            F.when(F.col("id") % 10 != 0, "a").otherwise(F.concat(F.lit("b"), "id")).alias("v"),
        ).repartition(8)
        starred = _large_star(edges)
        assert starred.count() == 60_000
        starred.collect()
        assert "skew=true" in starred._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _drift(events):
    """Brute force: the groups of each day's rows so far, compared with the day before."""
    rows = [(r.day, r.tokens) for r in events.select("day", id_tokens().alias("tokens")).collect() if r.day and r.tokens]
    before, found = {}, set()
    for day in sorted({day for day, _ in rows}):
        now = _union_find([tokens for at, tokens in rows if at <= day])
        found |= {(day, t, old, now[t]) for t, old in before.items() if old != now[t]}
        before = now
    return found


def test_drift_lists_the_tokens_of_the_group_that_another_row_joins(spark):
    # Made-up device ids: on the second day one row links two groups of the first.
    rows = [{"imei": "a", "mac": "b", "tagid": "2026-03-02"}, {"idfa": "c", "openudid": "d", "tagid": "2026-03-02"},
            {"imei": "a", "openudid": "d", "tagid": "2026-03-03"}, {"imei": "a", "androidid": "e", "tagid": None}]
    events = ad_rows(spark, rows).withColumn("day", F.to_date("tagid"))
    got = [tuple(r) for r in component_drift(events).collect()]
    assert len(got) == len(set(got)) and set(got) == _drift(events)
    assert {token for _, token, _, _ in got} == {"IM:a", "MC:b"}


def test_drift_of_the_log_matches_union_find(spark, small_dir):
    events = tables.ad_events(spark, small_dir).withColumn("day", F.to_date(F.try_to_timestamp("requestdate", F.lit("yyyy-MM-dd HH:mm:ss"))))
    got = [tuple(r) for r in component_drift(events).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) == _drift(events)
    assert component_drift(events.limit(0)).count() == 0


def test_groups_are_joined_without_gathering_tokens_in_the_driver(spark):
    # Made-up device ids: two groups that a row of the next day joins.
    events = ad_rows(spark, [
        {"imei": "d", "mac": "c", "requestdate": "2026-03-02"}, {"idfa": "b", "mac": "a", "requestdate": "2026-03-02"},
        {"imei": "d", "idfa": "b", "requestdate": "2026-03-03"},
    ]).withColumn("day", F.to_date("requestdate"))
    edges = _normalized(token_edges(row_tokens(events)))
    for joined in (_large_star(edges), _small_star(edges), token_components(events), component_drift(events)):
        assert joined.collect()
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
