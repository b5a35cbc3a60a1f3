"""Publishing reports: JSON folders per dimension value and JDBC tables.

A report is computed once and persisted (it is small: one row per group)
before it goes to several sinks. The jobs publish to state_dir, where each run
replaces the version before it (adpulse.sources.versions finds the current
one); without it they write to a fresh folder. JDBC targets are optional; their settings
come from the caller, or from the session settings adpulse.jdbc.url,
adpulse.jdbc.user and adpulse.jdbc.password.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import kpi
from adpulse.plans import reports
from adpulse.schema import KPI_INPUT_COLUMNS
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.sinks import JdbcTarget, write_jdbc, write_json, write_partitioned_json
from adpulse.sources.versions import commit_version, new_version

# Database tables of each published report: (aggregated report, row-level export).
REPORT_TABLES = {
    "location": ("bylocation", "location"),
    "carrier": ("byisp", "isp"),
    "network": ("bynet", "network"),
    "device_type": ("byclient", "client"),
    "os": ("byos", "os"),
}
ROW_COUNT_TABLE = "groupbylocation"


def jdbc_from_session(spark: SparkSession) -> JdbcTarget | None:
    url = spark.conf.get("adpulse.jdbc.url", None)
    if not url:
        return None
    props = {k: spark.conf.get(f"adpulse.jdbc.{k}", None) for k in ("user", "password", "driver")}
    return JdbcTarget(url=url, properties={k: v for k, v in props.items() if v})


def publish_dimension_report(events: DataFrame, dimension: str, json_dir: str,
                             jdbc: JdbcTarget | None = None, report: DataFrame | None = None) -> DataFrame:
    """Named KPI report of one dimension, written as JSON (one folder per value)
    and, with a JDBC target, to its report table plus a row-level export of
    the dimension and KPI input columns. A precomputed report may be passed."""
    keys = kpi.DIMENSIONS[dimension]
    report = (report if report is not None else kpi.dimension_report(events, dimension)).persist()
    write_partitioned_json(report, json_dir, keys)
    if jdbc is not None:
        report_table, detail_table = REPORT_TABLES[dimension]
        write_jdbc(report, jdbc, report_table)
        write_jdbc(events.select(*keys, *KPI_INPUT_COLUMNS), jdbc, detail_table)
    return report


def publish_row_counts(events: DataFrame, json_dir: str, jdbc: JdbcTarget | None = None) -> DataFrame:
    counts = kpi.location_row_counts(events).persist()
    write_json(counts, json_dir)
    if jdbc is not None:
        write_jdbc(counts, jdbc, ROW_COUNT_TABLE)
    return counts


def publish_vector_report(report: DataFrame, json_dir: str, keys: list[str]) -> DataFrame:
    report = report.persist()
    write_partitioned_json(report, json_dir, keys)
    return report


def _publish(spark: SparkSession, data_dir: str, dimension: str, state_dir: str | None) -> DataFrame:
    folder = state_dir or new_work_dir(spark, f"reports/{dimension}")
    path = new_version(folder)
    report = publish_dimension_report(tables.ad_events(spark, data_dir), dimension, path, jdbc_from_session(spark))
    commit_version(spark, folder, path)
    return report


def location_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Named KPIs per province and city, published to JSON (and JDBC when configured)."""
    return _publish(spark, data_dir, "location", state_dir)


def carrier_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _publish(spark, data_dir, "carrier", state_dir)


def network_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _publish(spark, data_dir, "network", state_dir)


def device_type_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _publish(spark, data_dir, "device_type", state_dir)


def os_kpis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _publish(spark, data_dir, "os", state_dir)


def location_row_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    folder = state_dir or new_work_dir(spark, "reports/row_counts")
    path = new_version(folder)
    counts = publish_row_counts(tables.ad_events(spark, data_dir), path, jdbc_from_session(spark))
    commit_version(spark, folder, path)
    return counts


def _publish_vectors(spark: SparkSession, report: DataFrame, name: str, state_dir: str | None) -> DataFrame:
    folder = state_dir or new_work_dir(spark, f"reports/{name}")
    path = new_version(folder)
    report = publish_vector_report(report, path, ["name"])
    commit_version(spark, folder, path)
    return report


def media_kpi_vectors(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _publish_vectors(spark, reports.media_kpi_vectors(spark, data_dir), "media", state_dir)


def channel_kpi_vectors(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return _publish_vectors(spark, reports.channel_kpi_vectors(spark, data_dir), "channel", state_dir)
