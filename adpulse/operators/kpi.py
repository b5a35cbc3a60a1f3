"""KPI reports: the nine request, impression, click, bid and spend measures per group.

Every report is one hash aggregate, so Spark combines partial counts and sums
on the map side and shuffles one row per group and task; a hot group costs no
more than any other. Groups use stored values exactly: no trimming or case
folding, and NULL and the empty string are separate groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.kpi import KPI_NAMES, kpi_aggregates, kpi_vector
from adpulse.functions.numbers import parse_log_timestamp, truncate_to_hour

# Report dimensions: name → grouping columns.
DIMENSIONS: dict[str, list[str]] = {
    "location": ["provincename", "cityname"],
    "carrier": ["ispname"],
    "network": ["networkmannername"],
    "device_type": ["devicetype"],
    "os": ["client"],
}

# Output names of the grouping columns in the vector layout.
VECTOR_KEY_NAMES = {"provincename": "province", "cityname": "city", "ispname": "isp"}


def kpi_report(df: DataFrame, keys: list[str | Column], rules: str = "sql", layout: str = "named",
               key_names: dict[str, str] | None = None) -> DataFrame:
    """KPIs per group of keys.

    rules: "sql" (named report rules) or "core" (row-by-row rules).
    layout: "named" gives nine columns; "vector" one array<double> `value`.
    key_names renames grouping columns in the output.
    """
    if layout not in ("named", "vector"):
        raise ValueError(f"layout must be 'named' or 'vector', got {layout!r}")
    aggs = [c.alias(n) for n, c in kpi_aggregates(rules).items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    names = key_names or {}
    key_cols = [c for c in grouped.columns if c not in KPI_NAMES]
    out_keys = [F.col(c).alias(names.get(c, c)) for c in key_cols]
    if layout == "named":
        return grouped.select(*out_keys, *KPI_NAMES)
    return grouped.select(*out_keys, kpi_vector().alias("value"))


def dimension_report(df: DataFrame, dimension: str, rules: str = "sql", layout: str = "named") -> DataFrame:
    """kpi_report for one of DIMENSIONS; the vector layout uses the short key names."""
    names = VECTOR_KEY_NAMES if layout == "vector" else None
    return kpi_report(df, DIMENSIONS[dimension], rules=rules, layout=layout, key_names=names)


def location_row_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("counts"))


def ad_slot_kpis(df: DataFrame) -> DataFrame:
    return kpi_report(df, ["adspacetype", "adspacetypename"])


def hourly_kpis(df: DataFrame) -> DataFrame:
    """Named KPIs per event hour; rows whose requestdate does not parse form the NULL hour."""
    hour = truncate_to_hour(parse_log_timestamp(F.col("requestdate")))
    return kpi_report(df.withColumn("hour", hour), ["hour"])


def daily_kpi_revisions(df: DataFrame) -> DataFrame:
    """The report of each event day as it stood after each day of arrival.

    df has the ad log columns and file_day. Sums per pair of days are added up
    over file_day, so the log is aggregated once. new_lines came on that
    file_day; lines and the KPIs cover all that had come by then. Rows whose
    requestdate does not parse form the NULL event day, and rows without a
    file_day are left out.
    """
    day = F.to_date(parse_log_timestamp(F.col("requestdate")))
    parts = df.where(F.col("file_day").isNotNull()).groupBy(day.alias("event_day"), "file_day").agg(
        F.count(F.lit(1)).alias("new_lines"), *[c.alias(n) for n, c in kpi_aggregates("sql").items()])
    so_far = Window.partitionBy("event_day").orderBy("file_day").rowsBetween(Window.unboundedPreceding, 0)
    return parts.select("event_day", "file_day", "new_lines", F.sum("new_lines").over(so_far).alias("lines"),
                        *[F.sum(n).over(so_far).alias(n) for n in KPI_NAMES])


def all_dimension_kpis(df: DataFrame, dimensions: dict[str, list[str]] | None = None) -> DataFrame:
    """Named KPIs for several dimensions in one scan, as grouping sets.

    Spark expands each row once per dimension and aggregates all of them in a
    single hash aggregate. grouping_id tells which dimension a row belongs to,
    so a NULL stored value is never confused with an unused column.
    """
    dims = dimensions or DIMENSIONS
    columns: list[str] = []
    for cols in dims.values():
        columns += [c for c in cols if c not in columns]
    width = len(columns)
    gid_of = {}
    for name, cols in dims.items():
        gid = 0
        for i, c in enumerate(columns):
            if c not in cols:
                gid |= 1 << (width - 1 - i)
        gid_of[gid] = name
    aggs = [c.alias(n) for n, c in kpi_aggregates("sql").items()]
    grouped = df.groupingSets([[F.col(c) for c in cols] for cols in dims.values()], *columns).agg(
        F.grouping_id().alias("_gid"), *aggs
    )
    dimension = None
    for gid, name in gid_of.items():
        dimension = (F.when(F.col("_gid") == gid, F.lit(name)) if dimension is None
                     else dimension.when(F.col("_gid") == gid, F.lit(name)))
    return grouped.select(dimension.alias("dimension"), *columns, *KPI_NAMES)


def kpi_rollup_by_province(df: DataFrame) -> DataFrame:
    """City rows, province subtotals and a grand total in one rollup aggregate."""
    aggs = [c.alias(n) for n, c in kpi_aggregates("sql").items()]
    rolled = df.rollup("provincename", "cityname").agg(F.grouping_id().alias("_gid"), *aggs)
    level = (F.when(F.col("_gid") == 0, F.lit("city"))
             .when(F.col("_gid") == 1, F.lit("province"))
             .otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "provincename", "cityname", *KPI_NAMES)


def _differs(a: Column, b: Column, rel_tol: float) -> Column:
    either_nan = F.isnan(a) | F.isnan(b)
    close = (a == b) | (F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b)))
    return F.when(either_nan, ~(F.isnan(a) & F.isnan(b))).otherwise(~close)


def rule_set_differences(df: DataFrame, keys: list[str] | None = None, rel_tol: float = 1e-9) -> DataFrame:
    """Groups and KPIs where the two rule sets disagree, with both values.

    Both rule sets are computed in the same aggregate, so the log is read and
    shuffled once.
    """
    keys = keys or DIMENSIONS["location"]
    aggs = [c.alias("sql_" + n) for n, c in kpi_aggregates("sql").items()]
    aggs += [c.alias("core_" + n) for n, c in kpi_aggregates("core").items()]
    both = df.groupBy(*keys).agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(n).alias("kpi"), F.col("sql_" + n).cast("double").alias("sql_value"),
                 F.col("core_" + n).cast("double").alias("core_value"))
        for n in KPI_NAMES
    ])
    return (
        both.select(*keys, F.inline(pairs))
        .where(_differs(F.col("sql_value"), F.col("core_value"), rel_tol))
    )
