import math

from pyspark.sql import functions as F

from adpulse.functions import tags as T
from adpulse.functions.geohash import geohash6, in_box
from adpulse.functions.numbers import parse_double, parse_int, parse_log_timestamp
from adpulse.functions.replies import reply_area_names
from adpulse.functions.text import not_blank, utf16_length
from tests.helpers import ad_rows, evaluate


def test_parse_int_accepts_only_plain_32_bit_integers(spark):
    # Values made up for the test, most of them deliberately malformed.
    values = ["12", "+12", "007", "-7", "", "abc", "1.5", "1e3", "2147483648", " 12", "12 ", "１２", "12\r", None]
    assert evaluate(spark, values, parse_int) == [12, 12, 7, -7, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]


def test_parse_double_follows_the_jvm_number_grammar(spark):
    values = [" 12 ", "1e3", "1.5d", "2F", "NaN", "-Infinity", "", "abc", "nan", "inf", ".5", "1.", "\t3\r", None]
    got = evaluate(spark, values, parse_double)
    assert got[0] == 12.0 and got[1] == 1000.0 and got[2] == 1.5 and got[3] == 2.0
    assert math.isnan(got[4]) and got[5] == -math.inf
    assert got[6:10] == [0.0, 0.0, 0.0, 0.0]
    assert got[10:] == [0.5, 1.0, 3.0, 0.0]


def test_blank_means_jvm_whitespace_only(spark):
    values = ["", " ", "\t", "　", " ", "a", " a ", None]
    assert evaluate(spark, values, not_blank) == [False, False, False, False, True, True, True, False]


def test_utf16_length_counts_astral_characters_twice(spark):
    assert evaluate(spark, ["a", "😀", "汽车", ""], utf16_length) == [1, 2, 2, 0]


def test_log_timestamp_parses_one_exact_format(spark):
    got = evaluate(spark, ["2026-03-02 00:31:06", "2026/03/02 00:31:06", "2026-02-30 00:00:00",
                           "2026-03-02 00:31:06 ", "", None], parse_log_timestamp)
    assert str(got[0]) == "2026-03-02 00:31:06" and got[1:] == [None] * 5


def test_geohash_matches_known_cells(spark):
    df = spark.createDataFrame(
        [(39.991957, 116.310003), (57.64911, 10.40744), (3.0, 73.0), (53.0, 136.0), (45.0, 90.0)], "lat double, long double"
    )
    got = [r[0] for r in df.select(geohash6(F.col("lat"), F.col("long"))).collect()]
    assert got == ["wx4ew8", "u4pruy", "t8ecj4", "z12twb", "y00000"]


def test_box_edges_are_inside(spark):
    df = spark.createDataFrame(
        [(73.0, 3.0), (136.0, 53.0), (72.999, 30.0), (100.0, 53.001), (None, 30.0), (float("nan"), 30.0)],
        "long double, lat double",
    )
    assert [r[0] for r in df.select(in_box(F.col("long"), F.col("lat"))).collect()] == [True, True, False, False, False, False]


def test_reply_names_keep_only_named_objects_of_ok_replies(spark):
    # Geocoder replies made up for the test, including a cut-off body.
    bodies = [
        '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": [{"name": "A"}, {"name": "B"}]}}}',
        '{"status": 1, "regeocode": {"addressComponent": {"businessAreas": [[], {"name": "A"}, "x"]}}}',
        '{"status": "0", "regeocode": {"addressComponent": {"businessAreas": [{"name": "A"}]}}}',
        '{"status": "1"}',
        '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": [[]]}}}',
        '{"status": "1", "regeocode": {"addressComponent": {"businessAreas": [{"name": " "}, {"x": 1}, {"name": " C "}]}}}',
        '{"status": "1", "regeo',
        None,
    ]
    got = evaluate(spark, bodies, reply_area_names)
    assert got == [["A", "B"], ["A"], [], [], [], [" C "], [], []]


def _tags(spark, rows, rule):
    return [[t["tag"] for t in r[0]] for r in ad_rows(spark, rows).select(rule).collect()]


def test_ad_slot_tags(spark):
    rows = [{"adspacetype": 3, "adspacetypename": "banner"}, {"adspacetype": 10}, {"adspacetype": 123},
            {"adspacetype": 0, "adspacetypename": " "}, {"adspacetype": -1, "adspacetypename": "　"}]
    got = _tags(spark, rows, T.ad_slot_tags(F.col("adspacetype"), F.col("adspacetypename")))
    assert got == [["LC:03", "LN:banner"], ["LC:10"], ["LC:123"], [], []]


def test_code_table_tags(spark):
    rows = [{"client": 1, "ispname": "移动", "networkmannername": "WIFI"},
            {"client": 4, "ispname": "中国移动", "networkmannername": "Wifi"},
            {"client": 0, "ispname": "电信", "networkmannername": "5G"}]
    df = ad_rows(spark, rows)
    got = [(r.os[0].tag, r.carrier[0].tag, r.network[0].tag) for r in df.select(
        T.os_tags(F.col("client")).alias("os"), T.carrier_tags(F.col("ispname")).alias("carrier"),
        T.network_tags(F.col("networkmannername")).alias("network")).collect()]
    assert got == [("Android D00010001", "D00030001", "D00020001"),
                   ("其 他 D00010004", "D00030004", "D00020005"),
                   ("其 他 D00010004", "D00030003", "D00020005")]


def test_keyword_tags_keep_repeats_and_bounded_tokens(spark):
    rows = [{"keywords": "a||a| |12345678|123456789"}, {"keywords": " "}, {"keywords": "😀😀😀😀|😀😀😀😀😀"}]
    got = _tags(spark, rows, T.keyword_tags(F.col("keywords")))
    assert got == [["K:a", "K:a", "K: ", "K:12345678"], [], ["K:😀😀😀😀"]]


def test_location_tags_are_independent(spark):
    rows = [{"provincename": "P", "cityname": "C"}, {"provincename": "", "cityname": "C"}, {"provincename": "P"}]
    got = _tags(spark, rows, T.location_tags(F.col("provincename"), F.col("cityname")))
    assert got == [["ZP:P", "ZC:C"], ["ZC:C"], ["ZP:P"]]


def test_strict_ad_slot_tags_fail_on_unknown_codes(spark):
    import pytest

    df = ad_rows(spark, [{"adspacetype": 0}])
    with pytest.raises(Exception):
        df.select(T.ad_slot_tags(F.col("adspacetype"), F.col("adspacetypename"), strict=True)).collect()
