"""The daily batch: ingest, reports, tagging and area-cache refresh, in order.

One DailyConfig names the inputs, the output folder, the day (the dt= folder
of the raw log files, or None for every file) and an optional JDBC target.
Each run writes a new version in output_dir/<day> (or output_dir/all), which
becomes the current one when all steps are done. The refreshed area cache is
kept in output_dir/area_cache, where the next run goes on from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.kpi import KPI_NAMES
from adpulse.operators import kpi, tagging
from adpulse.operators.lookups import with_channel_name, with_media_name
from adpulse.plans import publish
from adpulse.plans.geo import write_refreshed_cache
from adpulse.plans.ingest import write_ad_log
from adpulse.session import new_work_dir
from adpulse.sources import tables
from adpulse.sources.sinks import JdbcTarget, write_parquet
from adpulse.sources.versions import commit_version, new_version


@dataclass(frozen=True)
class DailyConfig:
    data_dir: str
    output_dir: str
    day: str | None = None
    jdbc: JdbcTarget | None = None


def run_daily_batch(spark: SparkSession, config: DailyConfig) -> DataFrame:
    """Run every step for the configured day; returns (step, path, rows) per output."""
    root = config.output_dir.rstrip("/")
    folder = f"{root}/{config.day or 'all'}"
    out = new_version(folder)
    lines = tables.ad_log_lines(spark, config.data_dir)
    if config.day:
        lines = lines.where(F.col("source_file").contains(f"/dt={config.day}/"))
    dict_lines = tables.app_dict_lines(spark, config.data_dir)
    steps: list[tuple[str, str]] = []

    events_path = f"{out}/ad_events"
    write_ad_log(lines, events_path)
    steps.append(("ingest", events_path))
    events = spark.read.parquet(events_path)

    publish.publish_row_counts(events, f"{out}/reports/row_counts", config.jdbc).unpersist()
    steps.append(("row_counts", f"{out}/reports/row_counts"))
    # All five dimension reports come from one scan (grouping sets); each is a
    # slice of that small persisted result.
    together = kpi.all_dimension_kpis(events).persist()
    for dimension, keys in kpi.DIMENSIONS.items():
        path = f"{out}/reports/{dimension}"
        report = together.where(F.col("dimension") == dimension).select(*keys, *KPI_NAMES)
        publish.publish_dimension_report(events, dimension, path, config.jdbc, report=report).unpersist()
        steps.append((dimension, path))
    together.unpersist()
    media = kpi.kpi_report(with_media_name(events, dict_lines), ["name"], rules="core", layout="vector")
    publish.publish_vector_report(media, f"{out}/reports/media", ["name"]).unpersist()
    steps.append(("media", f"{out}/reports/media"))
    channel = kpi.kpi_report(with_channel_name(events, dict_lines), ["name"], rules="core", layout="vector")
    publish.publish_vector_report(channel, f"{out}/reports/channel", ["name"]).unpersist()
    steps.append(("channel", f"{out}/reports/channel"))

    tags_path = f"{out}/event_tags"
    write_parquet(tagging.event_tags(events, dict_lines, keep=("sessionid",)), tags_path)
    steps.append(("tags", tags_path))

    steps.append(("area_cache", write_refreshed_cache(spark, events, config.data_dir, f"{root}/area_cache")))
    commit_version(spark, folder, out)

    summary = None
    for order, (step, path) in enumerate(steps):
        reader = spark.read.json if "/reports/" in path else spark.read.parquet
        part = reader(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(order).alias("step_order"), F.lit(step).alias("step"), F.lit(path).alias("path"), "rows"
        )
        summary = part if summary is None else summary.unionByName(part)
    return summary


def daily_batch_run(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The daily batch for the last full day of the raw log, into state_dir or a fresh folder.

    Files of the newest day may still arrive, so that is the day before it, if there is one.
    """
    day = F.regexp_extract("source_file", "/dt=([^/]+)/", 1).alias("day")
    days = tables.ad_log_lines(spark, data_dir).select(day).where("day != ''").distinct().orderBy(F.desc("day")).take(2)
    config = DailyConfig(data_dir=data_dir, output_dir=state_dir or new_work_dir(spark, "daily"),
                         day=days[-1]["day"] if days else None, jdbc=publish.jdbc_from_session(spark))
    return run_daily_batch(spark, config)
