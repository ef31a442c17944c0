"""Whole-table copies: types, checksums, and going on after a stop."""

import os

import pytest
from pyspark.sql import functions as F

from ferry.operators import replay
from ferry.operators.sinks import Warehouse
from ferry.plans import migration


@pytest.fixture
def tables(spark):
    vectors = spark.createDataFrame(
        [(1, [0.5, None], 1), (1, [0.5, None], 1), (None, None, None), (25, [], 2)], "id bigint, v array<float>, n int")
    empty = spark.createDataFrame([], "id int, at timestamp_ntz")
    return {"vectors": vectors, "empty": empty}


def stored(wh, name):
    return wh.spark.read.parquet(os.path.join(wh.tables, name))


def test_every_row_and_type_arrives(spark, tables):
    wh = Warehouse.for_run(spark, "migration")
    got = {r.table_name: r for r in migration.migrate(wh, tables, width=10).collect()}
    assert got["vectors"].target_types == ["INT64", "STRING", "INT64"]
    assert got["empty"].target_types == ["INT64", "DATETIME"]
    assert (got["vectors"].rows, got["empty"].rows, got["empty"].content_sum) == (4, 0, 0)
    text = spark.createDataFrame(
        [(1, "[0.5,null]", 1), (1, "[0.5,null]", 1), (None, None, None), (25, "[]", 2)], "id bigint, v string, n bigint")
    want = replay.content_fingerprint(text.withColumn("g", F.lit(1)), ["g"], text.columns).first()
    assert got["vectors"].content_sum == want.content_sum
    assert {r[migration.BATCH] for r in stored(wh, "vectors").collect()} == {1, 3}


def test_a_stopped_copy_goes_on(spark, tables):
    """A batch that was written in part and never committed is replaced; committed ones are not written again."""
    wh = Warehouse.for_run(spark, "migration")
    part = tables["vectors"].where("id = 25")
    migration.migrate(wh, {"vectors": part}, width=10)
    files = set(stored(wh, "vectors").inputFiles())
    half = stored(wh, "vectors").drop(migration.BATCH).withColumn("id", F.lit(1).cast("bigint"))
    half.write.parquet(os.path.join(wh.tables, "vectors", f"{migration.BATCH}=1"))
    assert migration.migrate(wh, {"vectors": tables["vectors"]}, width=10).first().rows == 4
    assert files < set(stored(wh, "vectors").inputFiles())
    assert wh.committed().count() == 2
    migration.migrate(wh, {"vectors": tables["vectors"]}, width=10)
    assert wh.read_log().count() == 2


def test_a_changed_source_fails(spark, tables):
    wh = Warehouse.for_run(spark, "migration")
    migration.migrate(wh, tables, width=10)
    with pytest.raises(migration.ContentMismatch, match="vectors, batch 3"):
        migration.migrate(wh, {"vectors": tables["vectors"].withColumn("n", F.lit(7)).where("id = 25")
                               .unionByName(tables["vectors"].where("id IS NULL OR id = 1"))}, width=10)
