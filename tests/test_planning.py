"""Campaign planning against plain loops over the same rows."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adpulse.functions.identity import NO_USER, user_id
from adpulse.operators import planning, tagging
from adpulse.plans import audience
from adpulse.sources import tables
from tests.helpers import ad_rows


def _share_by_hand(rows):
    """rows: (slot type, won, price)."""
    found = {}
    for slot in {r[0] for r in rows}:
        mine = [(price, won) for s, won, price in rows if s == slot and price and 0 < price < math.inf]
        lost = 1.0
        for price in sorted({p for p, won in mine if won}):
            wins = sum(p == price and won for p, won in mine)
            auctions = sum(p >= price for p, _ in mine)
            lost *= 1 - wins / auctions
            found[slot, price] = (wins, auctions, pytest.approx(1 - lost, abs=1e-12))
    return found


def _landscape(events):
    return {(r.adspacetype, r.price): (r.wins, r.auctions, r.win_share) for r in planning.bid_landscape(events).collect()}


def test_bid_landscape_equals_a_plain_loop(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    auctions = events.where("iseffective = 1 and isbilling = 1 and isbid = 1").collect()
    rows = [(r.adspacetype, r.iswin == 1, r.winprice if r.iswin == 1 else r.bidprice) for r in auctions]
    assert len(rows) > 1000 and _landscape(events) == _share_by_hand(rows)


def test_bid_landscape_of_odd_prices(spark):
    auction = {"iseffective": 1, "isbilling": 1, "isbid": 1}
    prices = [(1, 5.0), (1, 5.0), (0, 5.0), (0, 7.0), (1, None), (1, math.nan), (1, math.inf), (1, -1.0), (1, 0.0), (1, 9.0)]
    events = ad_rows(spark, [{**auction, "iswin": won, "winprice": p, "bidprice": p, "adspacetype": None} for won, p in prices])
    rows = [(None, won == 1, p) for won, p in prices]
    assert _landscape(events) == _share_by_hand(rows)
    assert _landscape(events)[None, 9.0] == (1, 1, 1.0)
    assert _landscape(events.limit(0)) == {}


def _mix_by_hand(reach, most):
    found, reached = [], set()
    for rank in range(1, most + 1):
        best = min(reach, key=lambda app: (-len(reach[app] - reached), app.encode()), default=None)
        if best is None or not reach[best] - reached:
            break
        new = len(reach[best] - reached)
        reached |= reach[best]
        found.append((rank, best, len(reach[best]), new, len(reached)))
    return found


def test_app_mix_equals_a_plain_loop(spark, small_dir):
    events = tables.ad_events(spark, small_dir)
    reach = defaultdict(set)
    for r in events.select(user_id().alias("user"), "appid").collect():
        if r.user != NO_USER and r.appid and r.appid.strip():
            reach[r.appid].add(r.user)
    got = [tuple(r) for r in planning.app_mix_for_reach(events).orderBy("rank").collect()]
    assert len(got) == 10 and got == _mix_by_hand(reach, 10)


def test_app_mix_ends_when_everyone_is_reached(spark):
    rows = [{"imei": user, "appid": app} for user, app in [("1", "b"), ("2", "b"), ("1", "a"), ("2", "a"), ("3", "c"), ("3", "c")]]
    events = ad_rows(spark, rows + [{"appid": "z"}, {"imei": "9", "appid": None}, {"imei": "9", "appid": " "}])
    assert [tuple(r) for r in planning.app_mix_for_reach(events).orderBy("rank").collect()] == [
        (1, "a", 2, 2, 2), (2, "c", 1, 1, 3)]
    assert planning.app_mix_for_reach(events.limit(0)).count() == 0


def test_audience_index_equals_a_plain_loop(spark, small_dir):
    events, lines = tables.ad_events(spark, small_dir), tables.app_dict_lines(spark, small_dir)
    click = F.when((F.col("requestmode") == 3) & (F.col("iseffective") == 1), F.col("advertisersid"))
    tags, clicks = defaultdict(set), defaultdict(set)
    for r in tagging.event_tags(events, lines, extra_rules={"clicked": click}).collect():
        if r.user_id != NO_USER:
            tags[r.user_id] |= {t.tag for name in tagging.TAG_LISTS for t in ([r.app] if name == "app" else r[name])}
            if r.clicked is not None:
                clicks[r.clicked].add(r.user_id)
    common = Counter(tag for carried in tags.values() for tag in carried)
    expected = {}
    for advertiser, users in clicks.items():
        for tag, n in Counter(tag for user in users for tag in tags[user]).items():
            share = n / len(users)
            expected[advertiser, tag] = (n, pytest.approx(share), pytest.approx(100 * share / (common[tag] / len(tags))))
    got = {(r.advertisersid, r.tag): (r.users, r.share, r.affinity)
           for r in audience.advertiser_audience_index(spark, small_dir).collect()}
    assert len(got) > 100 and got == expected
