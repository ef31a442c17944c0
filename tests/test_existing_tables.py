"""Loads into tables that already hold rows, and retries after a stop at any point."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.nested import jsonify_nested
from ferry.operators.sinks import Warehouse
from ferry.plans import sync
from ferry.plans.jobs import store_sync
from ferry.plans.loadonce import load_once
from ferry.sources.batches import batch, with_batch_numbers
from ferry.sources.tables import DELIVERIES_SCHEMA, STORED_SCHEMA

from test_sync import T0, _delivery_rows, _frames, _got

BATCH = "target_id long, run_id string, stream_id string, batch_seq long, delivered_at timestamp, k long"
IDENTITY = ["target_id", "run_id", "stream_id", "batch_seq"]


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def numbered(spark, seq, hours=0):
    return spark.createDataFrame([(1, "r", "s", seq, T0 + dt.timedelta(hours=hours), 10 * seq + i % 4) for i in range(5)], BATCH)


def test_a_second_batch_joins_the_first(spark):
    wh = Warehouse(spark, folder())
    load_once(numbered(spark, 1), IDENTITY, "delivered_at", wh)
    load_once(numbered(spark, 2), IDENTITY, "delivered_at", wh)
    assert load_once(numbered(spark, 2, hours=3), IDENTITY, "delivered_at", wh).count() == 10


def test_a_partly_stored_load_is_completed(spark):
    wh = Warehouse(spark, folder())
    load_once(numbered(spark, 1), IDENTITY, "delivered_at", wh)
    want = sorted(r.k for r in wh.read_targets().collect())
    part = wh.read_targets().limit(2)
    torn = Warehouse(spark, folder())
    part.write.partitionBy("target_id").parquet(torn.tables)
    assert sorted(r.k for r in load_once(numbered(spark, 1), IDENTITY, "delivered_at", torn).collect()) == want


def test_retry_after_a_half_finished_first_publish_equals_a_clean_run(spark):
    targets, deliveries, target_rows = _frames(spark)
    p = sync.prepare(deliveries, targets)
    stored = sync.sync_all(p, targets, target_rows)
    clean, torn = Warehouse(spark, folder()), Warehouse(spark, folder())
    store_sync(spark, clean, p, stored, None)
    stored.where("target_id IN (1, 3)").write.partitionBy("target_id").parquet(torn.tables)
    for _ in range(2):
        assert _got(store_sync(spark, torn, p, stored, None)) == _got(clean.read_targets(STORED_SCHEMA))
    assert torn.read_quarantine().count() == clean.read_quarantine().count()
    refreshes = clean.read_log().where("target_id = 2 AND state = 'committed' AND batch_seq = 1")
    assert sorted(r.epoch for r in refreshes.collect()) == [0, 0]  # one per run, each its first


def test_first_refresh_batch_that_comes_again_empties_the_target(spark):
    targets, deliveries, target_rows = _frames(spark)
    wh = Warehouse(spark, folder())
    p = sync.prepare(deliveries, targets)
    store_sync(spark, wh, p, sync.sync_all(p, targets, target_rows), None)
    again = [Row(**{**d, "attempt": 9, "delivered_at": T0 + dt.timedelta(hours=2)})
             for d in _delivery_rows() if (d["target_id"], d["run_id"], d["batch_seq"]) == (2, "r2", 1)]
    p = sync.prepare(deliveries.unionByName(spark.createDataFrame(again, DELIVERIES_SCHEMA)), targets)
    out = store_sync(spark, wh, p, sync.sync_all(p, targets, target_rows), None)
    assert {r.record_key for r in out.where("target_id = 2").collect()} == {20}


def test_batch_numbers_are_exact_for_large_and_negative_keys(spark):
    keys = [90000000000999999, -1, -1000000, 0, 999999, None]
    df = with_batch_numbers(spark.createDataFrame([(k,) for k in keys], "k long"), "k", 1000000)
    assert [r.batch_no for r in df.collect()] == [1 if k is None else k // 1000000 + 1 for k in keys]
    assert [r.k for r in batch(df, "k", 1000000, 90000000001).collect()] == [90000000000999999]


def test_json_text_of_a_required_column_stays_required(spark):
    schema = T.StructType([T.StructField("a", T.ArrayType(T.LongType()), False), T.StructField("b", T.ArrayType(T.LongType()), True)])
    out = jsonify_nested(spark.createDataFrame([([1, 2], None)], schema))
    assert [f.nullable for f in out.schema] == [False, True]
    assert tuple(out.select(F.col("a"), F.col("b")).first()) == ("[1,2]", None)
