"""KPI report jobs over the typed ad log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import kpi
from adpulse.operators.lookups import with_channel_name, with_media_name
from adpulse.sources import tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ad_events(spark, data_dir)


def location_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per province and city."""
    return kpi.location_row_counts(_events(spark, data_dir))


def location_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "location")


def carrier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "carrier")


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "network")


def device_type_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "device_type")


def os_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "os")


def location_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "location", rules="core", layout="vector")


def carrier_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "carrier", rules="core", layout="vector")


def network_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "network", rules="core", layout="vector")


def device_type_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "device_type", rules="core", layout="vector")


def os_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.dimension_report(_events(spark, data_dir), "os", rules="core", layout="vector")


def media_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI vectors per media name resolved through the app dictionary."""
    named = with_media_name(_events(spark, data_dir), tables.app_dict_lines(spark, data_dir))
    return kpi.kpi_report(named, ["name"], rules="core", layout="vector")


def media_kpis_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """As media_kpi_vectors, but logged names are kept and only empty ones are filled."""
    named = with_media_name(_events(spark, data_dir), tables.app_dict_lines(spark, data_dir), fill_missing=True)
    return kpi.kpi_report(named, ["name"], rules="core", layout="vector")


def channel_kpi_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    named = with_channel_name(_events(spark, data_dir), tables.app_dict_lines(spark, data_dir))
    return kpi.kpi_report(named, ["name"], rules="core", layout="vector")


def ad_slot_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.ad_slot_kpis(_events(spark, data_dir))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.hourly_kpis(_events(spark, data_dir))


def all_dimension_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.all_dimension_kpis(_events(spark, data_dir))


def kpi_rollup_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_rollup_by_province(_events(spark, data_dir))


def rule_set_kpi_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.rule_set_differences(_events(spark, data_dir))
