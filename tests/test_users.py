"""Retention and visits against plain loops over each user's rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from adpulse.functions.identity import NO_USER, user_id
from adpulse.functions.numbers import parse_log_timestamp
from adpulse.plans import audience
from adpulse.sources import tables
from adpulse.operators.users import user_visits
from tests.helpers import ad_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows_by_user(spark, folder):
    events = tables.ad_events(spark, folder)
    rows = events.select(user_id().alias("u"), parse_log_timestamp(events["requestdate"]).alias("t"), "requestmode", "iseffective", "appid")
    found = defaultdict(list)
    for row in rows.collect():
        if row.u != NO_USER and row.t is not None:
            found[row.u].append(row)
    return found


def test_retention_equals_a_count_over_users(spark, folder, rows_by_user):
    cohorts, returned = defaultdict(int), defaultdict(int)
    for rows in rows_by_user.values():
        days = {row.t.date() for row in rows}
        cohorts[min(days)] += 1
        for day in days:
            returned[min(days), (day - min(days)).days] += 1
    expected = {(day, later, n, n / cohorts[day]) for (day, later), n in returned.items()}
    found = audience.user_retention_by_cohort(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_visits_equal_a_loop_over_each_user(spark, folder, rows_by_user):
    expected = set()
    for user, rows in rows_by_user.items():
        visits, last = [], None
        for row in sorted(rows, key=lambda row: row.t):
            if last is None or row.t - last > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(row)
            last = row.t
        for visit in visits:
            clicks = sum(row.requestmode == 3 and row.iseffective == 1 for row in visit)
            apps = len({row.appid for row in visit if row.appid and not row.appid.isspace()})
            expected.add((user, visit[0].t, visit[-1].t, len(visit), clicks, apps))
    found = audience.user_visits(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_a_visit_ends_only_after_more_than_the_gap(spark):
    times = ["2026-03-02 23:50:00", "2026-03-03 00:20:00", "2026-03-03 00:50:01"]
    events = ad_rows(spark, [{"imei": "made-up", "requestdate": t} for t in times])
    found = sorted((str(row.visit_start), row.events) for row in user_visits(events).collect())
    assert found == [("2026-03-02 23:50:00", 2), ("2026-03-03 00:50:01", 1)]


def test_reach_and_frequency_equal_a_plain_count(spark, folder):
    rows = tables.ad_events(spark, folder).select(user_id().alias("u"), "advertisersid", "sessionid", "requestmode", "iseffective").collect()
    shown = {(r.advertisersid, r.u, r.sessionid) for r in rows if r.requestmode == 2 and r.iseffective == 1 and r.u != NO_USER}
    exposures = Counter((advertiser, user) for advertiser, user, _ in shown)
    expected = Counter((advertiser, n) for (advertiser, _), n in exposures.items())
    found = audience.advertiser_reach_frequency(spark, folder)
    assert expected and {(r.advertisersid, r.exposures): r.users for r in found.collect()} == expected
    assert [t for _, t in found.dtypes] == ["int", "bigint", "bigint"]
