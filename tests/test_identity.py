from pyspark.sql import functions as F

from adpulse.functions.identity import id_tokens, user_id, user_id_source
from tests.helpers import ad_rows


def test_user_id_priority_and_fallback(spark):
    rows = [
        {"imei": " ", "mac": "m"},
        {"androidid": "a", "imeimd5": "h"},
        {"idfasha1": "s"},
        {"imei": "　", "mac": "\t"},
        {"imei": " "},
        {"openudidmd5": " x "},
    ]
    df = ad_rows(spark, rows)
    got = [(r[0], r[1]) for r in df.select(user_id(), user_id_source()).collect()]
    assert got == [("MC:m", "mac"), ("AN:a", "androidid"), ("ID:s", "idfasha1"), ("其他", "none"),
                   ("IM: ", "imei"), ("OP: x ", "openudidmd5")]


def test_tokens_are_distinct_and_prefixed_by_family(spark):
    df = ad_rows(spark, [{"imei": "x", "imeimd5": "x", "mac": "y", "macsha1": "z"}, {}])
    got = [sorted(r[0]) for r in df.select(id_tokens()).collect()]
    assert got == [["IM:x", "MC:y", "MC:z"], []]
    assert df.select(F.size(id_tokens())).collect()[0][0] == 3
