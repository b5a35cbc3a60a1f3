"""Attributed clicks are the same for every order of arrival, and across restarts."""

import os
import random
import time

import pyarrow as pa
import pyarrow.parquet as pq

from adpulse.sources.raw_log import format_ad_log
from adpulse.streaming import attribution
from adpulse.streaming.jobs import line_stream
from tests.helpers import ad_rows


def made_up_lines(spark):
    chance = random.Random(2)
    rows = []
    for i in range(120):
        rows.append({
            "sessionid": chance.choice(["", " ", *[f"s{k}" for k in range(25)]]), "adorderid": chance.randrange(3),
            "requestmode": chance.choice([1, 2, 2, 3, 3]), "iseffective": chance.choice([0, 1, 1, 1]),
            "requestdate": chance.choice(["", "2026/03/02", *[f"2026-03-0{d} 10:00:0{d}" for d in range(2, 9)]])})
    lines = [row.value for row in format_ad_log(ad_rows(spark, rows)).collect()] + ["too,short"]
    return rows, lines + lines[:15]


def by_pairs(rows):
    used = [r for r in rows if r["sessionid"].strip() and r["requestdate"].startswith("2026-") and r["iseffective"] == 1]
    return {(a["sessionid"], a["adorderid"], a["requestdate"], c["requestdate"])
            for a in used for c in used if a["requestmode"] == 2 and c["requestmode"] == 3 and a["sessionid"] == c["sessionid"]}


def test_matches_do_not_depend_on_arrival(spark, scratch):
    rows, lines = made_up_lines(spark)
    expected = by_pairs(rows)
    assert len(expected) > 20
    for seed, parts in ((1, 3), (2, 4)):
        root = f"{scratch}/{seed}"
        os.makedirs(f"{root}/incoming")
        order = random.Random(seed).sample(lines, len(lines))
        for part in range(parts):  # each part is a restart
            table = pa.table({"source_file": ["x"] * len(order[part::parts]), "line_no": pa.array(range(len(order[part::parts])), pa.int64()), "value": order[part::parts]})
            pq.write_table(table, f"{root}/incoming/{time.time_ns()}.parquet")
            attribution.start_click_attribution(line_stream(spark, f"{root}/incoming"), f"{root}/out", f"{root}/progress").awaitTermination()
        found = [(r.sessionid, r.adorderid, str(r.impression_time), str(r.click_time)) for r in spark.read.parquet(f"{root}/out").collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_the_job_equals_the_same_match_over_the_whole_table(spark, medium_dir):
    from adpulse.sources import tables

    streamed = attribution.streaming_click_attribution(spark, medium_dir)
    whole = attribution.attributed_clicks(tables.ad_log_lines(spark, medium_dir))
    assert streamed.count() > 0 and sorted(streamed.collect()) == sorted(whole.collect())
