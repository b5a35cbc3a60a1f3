"""Exporting hashed device ids and erasing people, against plain loops over the same rows."""

import hashlib
import re
from collections import defaultdict

import pytest

from adpulse.operators import privacy
from adpulse.functions.identity import user_id
from adpulse.plans import audience
from adpulse.schema import AD_LOG_COLUMNS
from adpulse.sources import tables
from adpulse.sources.versions import current_version
from tests.helpers import ad_rows

KINDS = ["imei", "mac", "idfa", "openudid", "androidid"]


def _digest(form, text):
    return hashlib.new(form, text.encode()).hexdigest()


def test_export_equals_a_plain_loop(spark, medium_dir, scratch):
    events = tables.ad_events(spark, medium_dir)
    users = {r.user_id for r in audience.audience_by_tags(spark, medium_dir).collect()}
    expected = set()
    for r in events.select("*", user_id().alias("user")).collect():
        if r.user in users:
            for kind in KINDS:
                if r[kind] and r[kind].replace("　", " ").strip(" \t\r\n\x0b\x0c"):
                    expected.add((kind, _digest("md5", r[kind])))
                if re.fullmatch("[0-9A-Fa-f]{32}", r[kind + "md5"] or ""):
                    expected.add((kind, r[kind + "md5"].lower()))
    got = [tuple(r) for r in audience.audience_device_export(spark, medium_dir, scratch).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == expected
    first = current_version(spark, scratch)
    audience.audience_device_export(spark, medium_dir, scratch)
    assert current_version(spark, scratch) != first


def _names(row):
    found = set()
    for kind in KINDS:
        for form in ("md5", "sha1"):
            if re.search("[0-9A-Za-z]", row[kind] or ""):
                found.add((kind, form, _digest(form, row[kind])))
            if re.search("[0-9A-Za-z]", row[kind + form] or ""):
                found.add((kind, form, row[kind + form].lower()))
    return found


def _kept_by_hand(rows, asked):
    """Rows that stay, by searching outwards from the asked imei ids."""
    carriers = defaultdict(list)
    names = [_names(row) for row in rows]
    for i, found in enumerate(names):
        for name in found:
            carriers[name].append(i)
    todo, erased = [("imei", "md5", _digest("md5", imei)) for imei in asked], set()
    while todo:
        for i in carriers.pop(todo.pop(), []):
            if i not in erased:
                erased.add(i)
                todo += names[i]
    return [row for i, row in enumerate(rows) if i not in erased]


def _same_rows(a, b):
    return sorted(map(repr, a)) == sorted(map(repr, b))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasing_equals_a_search(spark, data_root, scratch, folder):
    events = tables.ad_events(spark, f"{data_root}/{folder}")
    rows = events.collect()
    asked = sorted({r.imei for r in rows if r.imei and re.search("[0-9A-Za-z]", r.imei)})[:20]
    requests = spark.createDataFrame([("imei", imei) for imei in asked], "id_type string, id string")
    kept = privacy.erase_people(events, requests, scratch)
    expected = _kept_by_hand(rows, asked)
    assert 0 < len(expected) < len(rows) and kept.columns == AD_LOG_COLUMNS
    assert _same_rows(kept.collect(), expected)
    assert spark.read.parquet(f"{scratch}/erasures").first()["rows"] == len(rows) - len(expected)
    assert _same_rows(privacy.erase_people(kept, requests, scratch).collect(), expected)


def test_ids_meet_through_their_digests(spark):
    # Made-up ids for the test.
    rows = [
        {"sessionid": "asked", "imei": "Ab7", "mac": "m1"},
        {"sessionid": "digest", "imeimd5": _digest("md5", "Ab7").upper()},
        {"sessionid": "linked", "macsha1": _digest("sha1", "m1"), "idfa": "i1"},
        {"sessionid": "further", "idfa": "i1", "openudid": "o1"},
        {"sessionid": "other case", "imei": "ab7"},
        {"sessionid": "other kind", "openudid": "Ab7"},
        {"sessionid": "no letter or digit", "imei": "--", "mac": None},
        {"sessionid": "nothing"},
    ]
    events = ad_rows(spark, rows)
    ask = lambda *ids: spark.createDataFrame([("imei", i) for i in ids], "id_type string, id string")
    left = lambda requests: {r.sessionid for r in privacy.without_people(events, privacy.ids_of_people(events, requests)).collect()}
    assert left(ask("Ab7", "--", None, "unseen")) == {"other case", "other kind", "no letter or digit", "nothing"}
    assert len(left(ask("--"))) == len(rows)
