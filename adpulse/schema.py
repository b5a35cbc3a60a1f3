"""The typed ad log: 85 positional fields and their Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

# Column names and types of the ingested ad log, in file order (field 0 .. 84).
# "s" is string, "i" 32-bit int, "d" double.
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

_SPARK_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}
_TYPE_NAMES = {"s": "string", "i": "int", "d": "double"}

AD_LOG_COLUMNS: list[str] = [name for name, _ in AD_LOG_FIELDS]
STRING_COLUMNS: list[str] = [n for n, k in AD_LOG_FIELDS if k == "s"]
INT_COLUMNS: list[str] = [n for n, k in AD_LOG_FIELDS if k == "i"]
DOUBLE_COLUMNS: list[str] = [n for n, k in AD_LOG_FIELDS if k == "d"]
NUMERIC_COLUMNS: list[str] = [n for n, k in AD_LOG_FIELDS if k != "s"]

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_FIELDS]
)


def type_name(column: str) -> str:
    """Spark SQL type name ('string', 'int' or 'double') of an ad log column."""
    return _TYPE_NAMES[dict(AD_LOG_FIELDS)[column]]


# Columns a KPI report reads besides its dimensions.
KPI_INPUT_COLUMNS: list[str] = [
    "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin",
    "adorderid", "winprice", "adpayment",
]
