import pytest
from pyspark.sql import types as T

from adpulse.sources.sinks import write_json, write_partitioned_json


def test_partitioned_json_keeps_keys_as_text(spark, scratch):
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("key", T.StringType())])
    path = f"{scratch}/report"
    write_partitioned_json(spark.createDataFrame([(3, "007"), (4, "")], schema), path, ["key"])
    back = spark.read.schema(schema).json(path)
    assert sorted((r.n, r.key) for r in back.collect()) == [(3, "007"), (4, None)]


def test_sinks_never_remove_existing_output(spark, scratch):
    path = f"{scratch}/counts"
    write_json(spark.range(3), path)
    with pytest.raises(Exception):
        write_json(spark.range(2), path)
    assert spark.read.json(path).count() == 3
