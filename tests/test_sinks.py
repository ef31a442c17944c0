"""Loads into catalog tables: append, full refresh and merge through a stage."""

import os
import tempfile
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import Row

from ferry.operators import conform, sinks


@pytest.fixture()
def table(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (k bigint, a string, b string) USING parquet")
    return name


def rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_append_truncate_and_merge(spark, table):
    b1 = spark.createDataFrame([(1, "x", "x"), (1, "x", "x")], "k int, a string, b string")
    sinks.append(b1, table)
    assert rows(spark, table) == [(1, "x", "x"), (1, "x", "x")]
    sinks.truncate_insert(spark.createDataFrame([(2, "y", "y")], "k bigint, a string, b string"), table, 1)
    assert rows(spark, table) == [(2, "y", "y")]
    sinks.truncate_insert(spark.createDataFrame([(3, "z", "z")], "k bigint, a string, b string"), table, 2)
    assert rows(spark, table) == [(2, "y", "y"), (3, "z", "z")]
    wh = sinks.Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    batch = spark.createDataFrame([(2, "n", "n"), (4, "w", "w")], "k bigint, a string, b string")
    merged = [(2, "n", "y"), (3, "z", "z"), (4, "w", "w")]
    sinks.merge_into(batch, table, ["k"], ["a"], wh, "load-1")
    assert rows(spark, table) == merged
    assert os.listdir(wh.stage_root) == []


def test_merge_finishes_after_a_stop_during_the_overwrite(spark, table):
    wh = sinks.Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    sinks.append(spark.createDataFrame([(1, "x", "x"), (2, "y", "y")], "k bigint, a string, b string"), table)
    batch = spark.createDataFrame([(2, "n", "n"), (None, "w", "w")], "k bigint, a string, b string")
    sinks.stage_merge(batch, table, ["k"], ["a"], wh, "load-1")
    spark.createDataFrame([], "k bigint, a string, b string").write.insertInto(table, overwrite=True)
    for _ in range(2):  # the second call finds the load committed
        sinks.merge_into(batch, table, ["k"], ["a"], wh, "load-1")
        assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, [
            Row(k=1, a="x", b="x"), Row(k=2, a="n", b="y"), Row(k=None, a="w", b="w")]))
    assert os.listdir(wh.stage_root) == []
    assert wh.read_log().where("state = 'committed'").count() == 1


def test_each_load_finds_its_own_stage(spark, table):
    """Similar load ids, and one id on two tables, after a stop; the second attempt is another process."""
    other = f"{table}_other"
    spark.sql(f"CREATE TABLE {other} (k bigint, a string, b string) USING parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = {t: spark.createDataFrame([(1, t[-5:], "x")], "k bigint, a string, b string") for t in (table, other)}
    sinks.stage_merge(batch[other], other, ["k"], None, sinks.Warehouse(spark, root), "day-1-2")
    sinks.stage_merge(batch[other], other, ["k"], None, sinks.Warehouse(spark, root), "day-1")
    for t in (table, other, table):
        sinks.merge_into(batch[t], t, ["k"], None, sinks.Warehouse(spark, root), "day-1")
    assert rows(spark, table) == [(1, table[-5:], "x")] and rows(spark, other) == [(1, other[-5:], "x")]
    log = sinks.Warehouse(spark, root).read_log()
    assert sorted(r.table_name for r in log.where("load_id = 'day-1' AND state = 'committed'").collect()) == sorted([table, other])


def test_empty_first_refresh_batch_empties_the_table(spark, table):
    sinks.append(spark.createDataFrame([(1, "x", "x")], "k bigint, a string, b string"), table)
    sinks.truncate_insert(spark.createDataFrame([], "k bigint, a string, b string"), table, 1)
    assert rows(spark, table) == []


def test_fit_decimals(spark):
    df = spark.createDataFrame([(Decimal("1.50"),), (Decimal("1.005"),), (Decimal("123456.00"),)], "amount decimal(38,9)")
    fitted, rejects = conform.fit_decimals(df, {"amount": (7, 2)})
    assert [r.amount for r in fitted.collect()] == [Decimal("1.50")]
    assert sorted(r.reasons[0] for r in rejects.collect()) == ["amount: does not fit"] * 2
    with pytest.raises(conform.UnloadableType):
        conform.fit_decimals(df, {"amount": (77, 38)})
