"""Estimates against exact answers computed from the same rows."""

import math

from pyspark.sql import functions as F

from adpulse.functions.identity import NO_USER, user_id
from adpulse.functions.tags import keyword_tokens
from adpulse.operators.approx import approx_distinct_users_by_app, approx_winprice_quantiles
from adpulse.operators.keywords import top_keywords
from adpulse.sources import tables


def test_distinct_users_within_bound(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    uid = user_id()
    exact = events.groupBy("appid").agg(F.count_distinct(F.when(uid != NO_USER, uid)).alias("exact"))
    approx = approx_distinct_users_by_app(events)
    got = approx.join(exact, approx["appid"].eqNullSafe(exact["appid"]), "left").select(
        approx["appid"], "approx_users", "exact")
    assert got.count() == exact.count()
    for r in got.collect():
        allowed = 2 if r.exact < 40 else 0.05 * r.exact
        assert abs(r.approx_users - r.exact) <= allowed, r


def test_quantiles_within_five_percent(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    got = {r.ispname: r for r in approx_winprice_quantiles(events).collect()}
    wins = events.where((F.col("iswin") == 1) & (F.col("winprice") > 0)).select("ispname", "winprice").collect()
    by_group = {}
    for r in wins:
        by_group.setdefault(r.ispname, []).append(r.winprice)
    for key, values in by_group.items():
        values.sort()
        n = len(values)
        assert got[key].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(got[key][name] - exact) <= 0.05 * abs(exact), (key, name)


def test_top_keywords_bounds(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    counts = events.select(F.explode(keyword_tokens(F.col("keywords"))).alias("k")).groupBy("k").count().collect()
    exact = {r.k: r["count"] for r in counts}
    c20 = sorted(exact.values(), reverse=True)[19]
    got = {r.keyword: r.approx_occurrences for r in top_keywords(events).collect()}
    assert len(got) <= 20
    assert all(k in got for k, c in exact.items() if c > 1.01 * c20)
    assert all(exact[k] >= 0.99 * c20 and abs(v - exact[k]) <= 0.01 * exact[k] for k, v in got.items())
