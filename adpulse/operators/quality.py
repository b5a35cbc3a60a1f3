"""Data-quality checks on raw lines and the typed log.

Each check is one aggregate over the whole input that yields a single wide
row of counters, unpivoted only at the end; the input is scanned once and the
shuffle carries one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import parse_log_timestamp
from adpulse.functions.text import is_blank
from adpulse.schema import AD_LOG_FIELDS
from adpulse.sources.raw_log import FIELD_COUNT, field_validity, split_fields

# Codes the reports expect; anything else is out of domain.
EXPECTED_CODES: dict[str, list[int]] = {
    "requestmode": [1, 2, 3],
    "iseffective": [0, 1],
    "isbilling": [0, 1],
    "isbid": [0, 1],
    "iswin": [0, 1],
    "processnode": [0, 1, 2, 3],
    "client": [0, 1, 2, 3, 4],
}


def ad_events_quality_report(events: DataFrame) -> DataFrame:
    """Per column: NULLs, blank strings and values outside the expected codes."""
    aggs, rows = [], []
    for i, (name, kind) in enumerate(AD_LOG_FIELDS):
        c = F.col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        blanks = None
        if kind == "s":
            aggs.append(F.count_if(c.isNotNull() & is_blank(c)).alias(f"b{i}"))
            blanks = F.col(f"b{i}")
        ood = None
        if name in EXPECTED_CODES:
            aggs.append(F.count_if(c.isNotNull() & ~c.isin(EXPECTED_CODES[name])).alias(f"o{i}"))
            ood = F.col(f"o{i}")
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            (blanks if blanks is not None else F.lit(None)).cast("long").alias("blanks"),
            (ood if ood is not None else F.lit(None)).cast("long").alias("out_of_domain"),
        ))
    return events.agg(*aggs).select(F.inline(F.array(*rows)))


def coerced_field_counts(lines: DataFrame) -> DataFrame:
    """Per numeric column of ingestible lines: empty fields and invalid non-empty fields."""
    fields = F.col("_f")
    kept = lines.select(split_fields(F.col("value")).alias("_f")).where(F.size(fields) >= FIELD_COUNT)
    checks = field_validity(fields)
    aggs = []
    for i, (_, _, empty, bad) in enumerate(checks):
        aggs += [F.count_if(empty).alias(f"e{i}"), F.count_if(bad).alias(f"x{i}")]
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("column_type"),
                 F.col(f"e{i}").alias("empty_values"), F.col(f"x{i}").alias("bad_values"))
        for i, (name, kind, _, _) in enumerate(checks)
    ]
    return kept.agg(*aggs).select(F.inline(F.array(*rows)))


# Raw log files are named logs/dt=YYYY-MM-DD/adlog-HH-cNN.log by arrival hour.
_FILE_DAY = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"
_FILE_HOUR = r"adlog-([0-9]{2})-c[0-9]+\.log"
REQUESTDATE_FIELD = 11


def file_day() -> Column:
    """The date in source_file, or NULL if there is none."""
    day = F.regexp_extract(F.col("source_file"), _FILE_DAY, 1)
    return F.when(day != "", day).try_cast("date")


def file_hour() -> Column:
    """The beginning of the hour of arrival in source_file, or NULL if there is none."""
    day = F.regexp_extract(F.col("source_file"), _FILE_DAY, 1)
    hour = F.regexp_extract(F.col("source_file"), _FILE_HOUR, 1)
    return parse_log_timestamp(F.concat(day, F.lit(" "), hour, F.lit(":00:00")))


def late_arrivals_by_day(lines: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per file day: ingestible lines, lines whose event time is more than the
    lateness limit before their file's hour, unparseable event times and the
    largest lag of a late line."""
    arrived = file_hour()
    fields = F.col("_f")
    kept = (
        lines.select("source_file", split_fields(F.col("value")).alias("_f"))
        .where(F.size(fields) >= FIELD_COUNT)
        .select(
            file_day().alias("file_day"),
            arrived.alias("_file_hour"),
            parse_log_timestamp(F.get(fields, REQUESTDATE_FIELD)).alias("_event"),
        )
        .withColumn("_lag", F.timestamp_diff("SECOND", F.col("_event"), F.col("_file_hour")))
    )
    late = F.col("_lag") > lateness_seconds
    return kept.groupBy("file_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.count_if(F.col("_event").isNull()).alias("unparsed_dates"),
        F.max(F.when(late, F.col("_lag"))).cast("long").alias("max_lag_seconds"),
    )
