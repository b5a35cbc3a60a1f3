import itertools
from collections import Counter, defaultdict

import pytest

from adpulse.operators.keywords import keyword_sets
from adpulse.plans import audience
from adpulse.sources import tables
from tests.helpers import ad_rows


def by_counting(rows, share):
    sessions = defaultdict(set)
    for session, keywords in rows:
        if keywords and keywords.strip():
            sessions[session] |= {t for t in keywords.split("|") if 1 <= len(t.encode("utf-16-le")) // 2 <= 8}
    sessions = [s for s in sessions.values() if s]
    counts = Counter(part for s in sessions for size in range(1, len(s) + 1) for part in itertools.combinations(sorted(s), size))
    n, out = len(sessions), {}
    for tokens, found in counts.items():
        if len(tokens) > 1 and found * share >= n:
            expected = n
            for token in tokens:
                expected *= counts[(token,)] / n
            out["|".join(tokens)] = (len(tokens), found, pytest.approx(found / expected))
    return out


def test_sets_equal_direct_counts(spark, small_dir):
    rows = tables.ad_events(spark, small_dir).select("sessionid", "keywords").collect()
    found = {r.keywords: (r["size"], r.sessions, r.lift) for r in audience.keyword_sets(spark, small_dir).collect()}
    assert found == by_counting(rows, 200) and len(found) > 10


def test_the_share_is_exact_and_repeats_count_once(spark):
    rows = [(f"s{i}", "a|b|a") for i in range(7)] + [(f"s{i}", "c") for i in range(7)] * 2 + [(f"t{i}", "other") for i in range(1393)] + [("u", "a|b|toolongtoken"), ("v", None), ("v", " ")]
    events = ad_rows(spark, [{"sessionid": s, "keywords": k} for s, k in rows])
    found = {r.keywords: r.sessions for r in keyword_sets(events).collect()}
    # 8 of 1,401 sessions are more than a 200th, and 7 are less.
    assert found == {"a|b": 8}
    assert keyword_sets(ad_rows(spark, [])).count() == 0
