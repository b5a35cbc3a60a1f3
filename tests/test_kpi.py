import pytest
from pyspark.sql import functions as F

from adpulse.functions.kpi import KPI_NAMES
from adpulse.functions.numbers import parse_log_timestamp
from adpulse.operators import kpi
from adpulse.operators.quality import file_day
from adpulse.plans import ingest
from adpulse.sources import tables
from adpulse.sources.raw_log import parse_ad_log
from tests.helpers import ad_rows

# Eight rows of one group that tell the two rule sets apart:
# requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
_ROWS = [
    (1, 1, 0, 0, 0, 0, 0, 0, 0),
    (1, 2, 1, 1, 1, 0, 7, 0, 0),
    (1, 3, 1, 1, 1, 1, 7, 2000, 1000),
    (2, 0, 1, 1, 1, 1, 0, 4000, 3000),
    (3, 0, 1, 1, 1, 1, 7, 1000, 0),
    (2, 0, 1, 1, 0, 1, 7, 8000, 5000),
    (3, 0, 0, 1, 1, 1, 7, 9000, 9000),
    (1, 4, 1, 1, 1, 1, 0, 500, 250),
]
_COLS = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]


def _eight_rows(spark):
    rows = [dict(zip(_COLS, r), provincename="P", cityname="C") for r in _ROWS]
    for r in rows:
        r["winprice"] = float(r["winprice"])
        r["adpayment"] = float(r["adpayment"])
    return ad_rows(spark, rows)


def test_named_rules(spark):
    row = kpi.dimension_report(_eight_rows(spark), "location").first()
    assert [row[n] for n in KPI_NAMES] == [4, 3, 1, 2, 1, 5, 3, 15.5, 9.25]


def test_vector_rules(spark):
    row = kpi.dimension_report(_eight_rows(spark), "location", rules="core", layout="vector").first()
    assert (row.province, row.city) == ("P", "C")
    assert row.value == [4.0, 0.0, 0.0, 2.0, 1.0, 5.0, 2.0, 3.0, 1.0]


def test_null_flags_read_zero_and_groups_without_hits_stay(spark):
    df = ad_rows(spark, [{"provincename": "Q"}]).withColumn("requestmode", F.lit(None).cast("int")) \
        .withColumn("winprice", F.lit(None).cast("double"))
    row = kpi.dimension_report(df, "location").first()
    assert [row[n] for n in KPI_NAMES] == [0, 0, 0, 0, 0, 0, 0, 0.0, 0.0]


def test_rule_set_differences_lists_only_disagreements(spark):
    got = {r.kpi: (r.sql_value, r.core_value) for r in kpi.rule_set_differences(_eight_rows(spark)).collect()}
    assert got == {"isnum": (3.0, 0.0), "truenum": (1.0, 0.0), "winnum": (3.0, 2.0),
                   "winprice": (15.5, 3.0), "adpay": (9.25, 1.0)}


def test_report_laws_on_the_log(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    totals = {}
    for dim in kpi.DIMENSIONS:
        report = kpi.dimension_report(events, dim)
        bad = report.where((F.col("firstnum") < F.col("isnum")) | (F.col("isnum") < F.col("truenum"))
                           | (F.col("bidnum") < F.col("winnum"))).count()
        assert bad == 0
        totals[dim] = report.agg(*[F.sum(n) for n in KPI_NAMES[:7]]).first()
    assert len(set(totals.values())) == 1
    counts = kpi.location_row_counts(events).agg(F.sum("counts")).first()[0]
    assert counts == events.count()


def test_rule_sets_agree_on_shared_slots(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    named = kpi.dimension_report(events, "carrier")
    vec = kpi.dimension_report(events, "carrier", rules="core", layout="vector")
    joined = named.join(vec, named["ispname"].eqNullSafe(vec["isp"]))
    for slot, name in [(0, "firstnum"), (3, "shownum"), (4, "clicknum"), (5, "bidnum")]:
        assert joined.where(F.col("value")[slot] != F.col(name)).count() == 0
    assert joined.where((F.col("value")[1] != 0) | (F.col("value")[2] != 0)).count() == 0


def test_all_dimensions_equal_single_reports(spark, medium_dir):
    events = tables.ad_events(spark, medium_dir)
    together = kpi.all_dimension_kpis(events)
    for dim, keys in kpi.DIMENSIONS.items():
        part = together.where(F.col("dimension") == dim).select(*keys, *KPI_NAMES)
        single = kpi.dimension_report(events, dim)
        assert part.exceptAll(single).count() == 0 and single.exceptAll(part).count() == 0


def test_rollup_levels_sum_up(spark, medium_dir):
    rolled = kpi.kpi_rollup_by_province(tables.ad_events(spark, medium_dir))
    city = rolled.where("level = 'city'").groupBy("provincename").agg(F.sum("firstnum").alias("s"))
    prov = rolled.where("level = 'province'").select("provincename", "firstnum")
    assert city.join(prov, city["provincename"].eqNullSafe(prov["provincename"])).where("s != firstnum").count() == 0
    total = rolled.where("level = 'total'").first()
    assert total.firstnum == prov.agg(F.sum("firstnum")).first()[0]


def test_event_hours_ignore_the_session_time_zone(spark):
    rows = [{"requestdate": "2026-03-08 02:30:00", "requestmode": 1}, {"requestdate": "2026-11-01 01:30:00", "requestmode": 1}]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = sorted(str(r.hour) for r in kpi.hourly_kpis(ad_rows(spark, rows)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert hours == ["2026-03-08 02:00:00", "2026-11-01 01:00:00"]


def test_daily_revisions_add_up_to_the_report_over_all_lines(spark, small_dir):
    lines = tables.ad_log_lines(spark, small_dir).withColumn("file_day", file_day())
    rows = parse_ad_log(lines, keep=("file_day",)).withColumn("day", F.to_date(parse_log_timestamp(F.col("requestdate"))))
    found = {(r.event_day, r.file_day): r for r in ingest.daily_kpi_revisions(spark, small_dir).collect()}
    days = {(r.day, r.file_day): r.n for r in rows.groupBy("day", "file_day").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {key: r.new_lines for key, r in found.items()} == days
    for until in sorted({file for _, file in days}):
        then = {r.day: r for r in kpi.kpi_report(rows.where(F.col("file_day") <= until), ["day"]).collect()}
        for event, file in days:
            if file == until:
                row = found[event, file]
                assert row.lines == sum(n for (e, f), n in days.items() if e == event and f <= until)
                assert [row[name] for name in KPI_NAMES] == [pytest.approx(then[event][name], nan_ok=True) for name in KPI_NAMES]
