from adpulse.operators.lookups import with_channel_name, with_media_name
from adpulse.sources.dictionary import app_names, channel_names, duplicate_appids
from tests.helpers import ad_rows


def _dict(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no bigint, value string")


def test_last_line_wins_and_spaces_shift_fields(spark):
    lines = _dict(spark, ["1\tOld\tx\ty\tk", "2\tNew\tx\ty\tk", "1\tMy App\tx\ty\tid", "short\tline\tonly\tfour"])
    got = {r.appid: r.name for r in app_names(lines).collect()}
    assert got == {"k": "New", "y": "My"}
    dup = duplicate_appids(lines).first()
    assert (dup.appid, dup.lines, dup.winning_name, dup.names) == ("k", 2, "New", ["Old", "New"])
    assert {r.provider_key: r.name for r in channel_names(lines).collect()} == {"1": "My", "2": "New"}


def test_media_names_replace_present_names_only(spark):
    lines = _dict(spark, ["p\tAlpha\tx\ty\ta"])
    events = ad_rows(spark, [{"appid": "a", "appname": "X"}, {"appid": "b", "appname": "X"}, {"appid": "a", "appname": ""}])
    got = [r.name for r in with_media_name(events, lines).orderBy("appid", "appname").collect()]
    assert sorted(got) == sorted(["Alpha", "unknown", ""])
    filled = [r.name for r in with_media_name(events, lines, fill_missing=True).collect()]
    assert sorted(filled) == sorted(["X", "X", "Alpha"])


def test_channel_lookup_uses_decimal_text(spark):
    lines = _dict(spark, ["007\tSeven\tx\ty\tz", "8\tEight\tx\ty\tz"])
    events = ad_rows(spark, [{"adplatformproviderid": 7}, {"adplatformproviderid": 8}])
    got = sorted(r.name for r in with_channel_name(events, lines).collect())
    assert got == ["Eight", "unknow"]


def test_lookup_keeps_row_count(spark):
    lines = _dict(spark, ["1\tA\tx\ty\ta", "2\tB\tx\ty\ta"])
    events = ad_rows(spark, [{"appid": "a", "appname": "n"}] * 3)
    assert with_media_name(events, lines).count() == 3


def test_separator_is_a_parameter(spark):
    lines = _dict(spark, ["p;My App;x;y;a"])
    assert {r.appid: r.name for r in app_names(lines, separator=";").collect()} == {"a": "My App"}
