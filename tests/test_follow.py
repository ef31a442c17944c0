"""Copying a table while it changes."""

import os

import pytest

from ferry.operators.loads import create_database
from ferry.operators.sinks import Warehouse
from ferry.plans import follow


def test_a_late_copy_undoes_no_change_and_a_stopped_one_goes_on(spark, monkeypatch):
    monkeypatch.setattr(follow, "RANGES_PER_BATCH", 50)
    wh = Warehouse.for_run(spark, "follow_test")
    table = f"{create_database(spark, wh, 'follow_test')}.t"
    schema = "k long, v string"
    old = spark.createDataFrame([(k, "old") for k in range(1, 101)], schema)
    follow.create_copy(spark, table, old, "k")

    inbox = os.path.join(wh.root, "inbox")
    changes = spark.createDataFrame(
        [(3, "first", 1), (3, "second", 2), (80, None, 2), (500, "new", 3), (7, "stale", 4)], f"{schema}, {follow.POSITION} long")
    changes.write.parquet(inbox)

    def apply_changes():
        stream = spark.readStream.schema(changes.schema).parquet(inbox)
        follow.follow_changes(stream, table, "k", wh, os.path.join(wh.root, "_checkpoint")).awaitTermination()

    apply_changes()
    calls = []

    def read():
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        # The first reads know of no change yet; later ones see the source after its fifth change.
        return (0, old) if len(calls) < 3 else (5, old.replace("old", "newer"))

    with pytest.raises(RuntimeError):
        follow.copy_batches(read, table, "k", wh)
    follow.copy_batches(read, table, "k", Warehouse(spark, wh.root))
    done = len(calls)
    follow.copy_batches(read, table, "k", wh)
    apply_changes()
    assert len(calls) == done
    got = {r.k: r.v for r in spark.table(table).collect()}
    assert spark.table(table).count() == len(got) == 101
    assert (got[3], got[7], got[500], got[1], got[60]) == ("second", "stale", "new", "old", "newer")
    assert got[80] == "newer"  # read after the change of position 2, so it is the later state
