"""Command line: run the daily batch or one job and save its result.

    spark-submit --py-files adpulse.zip adpulse/__main__.py daily --data-dir /data/adlog --output-dir /out --day 2026-03-08
    python -m adpulse job location_kpis --data-dir /data/adlog --output /out/location_kpis

The session comes from spark-submit (or a local default); set
spark.checkpoint.dir to a shared folder for jobs that keep state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from adpulse.plans import audience, daily, geo, ingest, profiles, publish, reports
from adpulse.sources.sinks import write_parquet
from adpulse.streaming import attribution
from adpulse.streaming import jobs as streaming

# Later modules win, so publishing versions replace the plain report jobs.
_MODULES = [reports, ingest, audience, geo, profiles, streaming, attribution, publish, daily]


def find_job(name: str):
    job = None
    for module in _MODULES:
        candidate = getattr(module, name, None)
        if callable(candidate) and getattr(candidate, "__module__", "") == module.__name__:
            job = candidate
    if job is None:
        raise SystemExit(f"unknown job: {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="ingest, reports, tagging and area refresh for one day")
    d.add_argument("--data-dir", required=True)
    d.add_argument("--output-dir", required=True)
    d.add_argument("--day")
    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("--data-dir", required=True)
    j.add_argument("--output", required=True)
    j.add_argument("--state-dir", help="folder where the job keeps published output and progress for its next run")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adpulse-{args.command}").getOrCreate()
    if args.command == "daily":
        config = daily.DailyConfig(data_dir=args.data_dir, output_dir=args.output_dir, day=args.day,
                                   jdbc=publish.jdbc_from_session(spark))
        daily.run_daily_batch(spark, config).show(truncate=False)
    else:
        state = {"state_dir": args.state_dir} if args.state_dir else {}
        write_parquet(find_job(args.name)(spark, args.data_dir, **state), args.output)


if __name__ == "__main__":
    main()
