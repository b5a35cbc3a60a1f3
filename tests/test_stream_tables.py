"""Streaming jobs read the raw-line table as one file and as a folder of part files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from adpulse.streaming import attribution, jobs
from tests.test_attribution import made_up_lines


def _tables(spark, folder, parts):
    """The made-up lines and a dictionary line in folder, the lines as that many part files or, for 0, as one file."""
    _, lines = made_up_lines(spark)
    table = pa.table({"source_file": ["x"] * len(lines), "line_no": pa.array(range(len(lines)), pa.int64()), "value": lines})
    path = f"{folder}/ad_log_lines.parquet"
    os.makedirs(path if parts else folder)
    for part in range(parts):
        pq.write_table(table.take(list(range(part, len(lines), parts))), f"{path}/part-{part}.parquet")
    if not parts:
        pq.write_table(table, path)
    names = pa.table({"line_no": pa.array([1], pa.int64()), "value": ["1\tNews\tx\ty\tapp1\tz"]})
    pq.write_table(names, f"{folder}/app_dict_lines.parquet")
    return folder


@pytest.mark.parametrize("job", [
    attribution.streaming_click_attribution,
    jobs.streaming_event_tags,
    jobs.streaming_hourly_kpis_watermarked,
    jobs.streaming_ingest_ad_log,
    jobs.streaming_location_kpis,
])
def test_part_files_give_the_same_rows_as_one_file(spark, scratch, job):
    whole = job(spark, _tables(spark, f"{scratch}/whole", 0)).collect()
    parts = job(spark, _tables(spark, f"{scratch}/parts", 3)).collect()
    assert whole and sorted(map(str, parts)) == sorted(map(str, whole))
