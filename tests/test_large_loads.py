"""Loads of large tables keep all cores busy and leave whole rows where they are."""

import threading
import time

from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from ferry.operators.loads import initial_load
from ferry.operators.sinks import Warehouse
from ferry.plans import sync
from ferry.session import spread
from ferry.sources.tables import STORED_SCHEMA

from test_sync import _frames


def test_scan_of_uneven_files_gets_several_splits_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, cores)
    assert spread(rows).rdd.getNumPartitions() == cores
    even = spread(rows, splits_per_core=4)
    assert even.rdd.getNumPartitions() == 4 * cores
    assert even.agg(F.count("id"), F.sum("id")).first()[:] == (1000, 499500)


def test_first_load_fills_several_tables_at_once(spark, monkeypatch):
    targets, deliveries, _ = _frames(spark)
    lock, running, most = threading.Lock(), [], []
    insert = DataFrameWriter.insertInto

    def watched(self, table, *args, **options):
        with lock:
            running.append(table)
            most.append(len(running))
        time.sleep(0.3)
        insert(self, table, *args, **options)
        with lock:
            running.remove(table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", watched)
    got = {r.target_id: r.row_count for r in initial_load(spark, deliveries, targets, Warehouse.for_run(spark, "first")).collect()}
    assert max(most) > 1
    empty = spark.createDataFrame([], STORED_SCHEMA)
    stored = sync.sync_all(sync.prepare(deliveries, targets), targets, empty).groupBy("target_id").count().collect()
    delivered = {r.target_id for r in deliveries.select("target_id").distinct().collect()}
    assert got == dict.fromkeys(delivered, 0) | {r.target_id: r["count"] for r in stored}
