from pyspark.sql import functions as F

from adpulse.schema import AD_LOG_COLUMNS
from adpulse.sources import tables
from adpulse.sources.raw_log import format_ad_log, parse_ad_log, short_lines


def _lines(spark, values):
    return spark.createDataFrame([(f"f{i}", i + 1, v) for i, v in enumerate(values)],
                                 "source_file string, line_no bigint, value string")


def test_field_count_rules(spark):
    # Lines made up for the test: short, empty, quoted and over-long.
    lines = _lines(spark, [",".join(["x"] * 84), "," * 84, ",".join(["1"] * 87), '"b,c"', ""])
    parsed = parse_ad_log(lines, keep=("line_no",))
    assert sorted(r.line_no for r in parsed.collect()) == [2, 3]
    short = {r.line_no: r.fields for r in short_lines(lines).collect()}
    assert short == {1: 84, 4: 2, 5: 1}


def test_bad_numbers_become_zero_and_strings_stay(spark):
    # A line made up for the test, with deliberately corrupted numbers.
    fields = [""] * 85
    fields[0], fields[2], fields[8], fields[41], fields[84] = "s1", "abc", " 12", "1e3", "3\r"
    row = parse_ad_log(_lines(spark, [",".join(fields)])).first()
    assert (row.sessionid, row.adorderid, row.requestmode, row.winprice, row.mediatype) == ("s1", 0, 0, 1000.0, 0)
    assert row.appname == "" and row.adprice == 0.0


def test_format_then_parse_round_trip(spark, small_dir):
    events = tables.ad_events(spark, small_dir).na.fill("").na.fill(0).na.fill(0.0)
    clean = events.where(~F.col("title").contains(",") & ~F.col("rtbstreet").contains(",")
                         & ~F.col("keywords").contains(","))
    for c in AD_LOG_COLUMNS:
        if dict(clean.dtypes)[c] == "string":
            clean = clean.where(~F.col(c).contains(","))
    text = format_ad_log(clean)
    back = parse_ad_log(text).select(*AD_LOG_COLUMNS)
    original = clean.select(*AD_LOG_COLUMNS)
    numeric_safe = [c for c, t in original.dtypes if t != "double"]
    assert back.count() == original.count()
    assert back.select(*numeric_safe).exceptAll(original.select(*numeric_safe)).count() == 0


def test_text_files_read_as_lines_in_order(spark, scratch):
    from adpulse.sources.tables import read_text_lines

    # Two made-up log files: one complete line and one short line each.
    full = ",".join(["7"] * 85)
    for name in ("a.log", "b.log"):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write(full + "\n" + "x,y\n")
    lines = read_text_lines(spark, scratch)
    assert lines.count() == 4
    parsed = parse_ad_log(lines, keep=("source_file",))
    assert parsed.count() == 2 and parsed.select("requestmode").distinct().first()[0] == 7
    ordered = [(r.line_no, r.value) for r in lines.where(F.col("source_file").endswith("a.log")).orderBy("line_no").collect()]
    assert ordered == [(1, full), (2, "x,y")]


def test_line_numbers_stay_exact_across_file_splits(spark, scratch):
    from adpulse.sources.tables import read_text_lines

    # A made-up file large enough to be split into several partitions.
    with open(f"{scratch}/big.log", "w", encoding="utf-8") as fh:
        for i in range(1, 20001):
            fh.write(f"{i},{'p' * 40}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_text_lines(spark, f"{scratch}/big.log")
        assert lines.rdd.getNumPartitions() > 1
        bad = lines.where(F.split("value", ",")[0].cast("long") != F.col("line_no")).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert bad == 0 and lines.count() == 20000
