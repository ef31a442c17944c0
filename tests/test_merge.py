"""Single-batch upsert and insert-if-absent: the keyed merge rules."""

import pytest

from ferry.operators import merge
from ferry.session import broadcast_if_small

SCHEMA = "k bigint, a string, b string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def run(spark, target, batch, **kw):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    return rows(merge.upsert(t, b, ["k"], **kw))


def test_update_and_insert(spark):
    assert run(spark, [(1, "x", "x")], [(1, "y", "y"), (2, "y", "y")]) == [(1, "y", "y"), (2, "y", "y")]


def test_only_update_cols_change(spark):
    assert run(spark, [(1, "x", "x")], [(1, "y", "y")], update_cols=["a"]) == [(1, "y", "x")]


def test_null_overwrites(spark):
    assert run(spark, [(1, "x", "x")], [(1, None, "y")]) == [(1, None, "y")]


def test_null_key_never_matches(spark):
    got = run(spark, [(None, "x", "x")], [(None, "y", "y")])
    assert sorted(got, key=str) == sorted([(None, "x", "x"), (None, "y", "y")], key=str)


def test_insert_only(spark):
    want = [(1, "x", "x"), (2, "y", "y")]
    assert run(spark, [(1, "x", "x")], [(1, "y", "y"), (2, "y", "y")], update_cols=[]) == want
    t = spark.createDataFrame([(1, "x", "x")], SCHEMA)
    b = spark.createDataFrame([(1, "y", "y"), (2, "y", "y")], SCHEMA)
    assert rows(merge.insert_if_absent(t, b, ["k"])) == want


def test_duplicate_target_keys_each_updated(spark):
    assert run(spark, [(1, "x", "x"), (1, "z", "z")], [(1, "y", "y")]) == [(1, "y", "y"), (1, "y", "y")]


def test_duplicate_batch_key_fails(spark):
    with pytest.raises(merge.DuplicateBatchKey):
        run(spark, [(1, "x", "x")], [(1, "y", "y"), (1, "z", "z")])


def test_empty_batch(spark):
    assert run(spark, [(1, "x", "x")], []) == [(1, "x", "x")]


def test_keyless_insert_dedups_and_treats_nulls_equal(spark):
    t = spark.createDataFrame([(1, None, "x")], SCHEMA)
    b = spark.createDataFrame([(1, None, "x"), (2, "y", None), (2, "y", None)], SCHEMA)
    assert rows(merge.absent_rows(t, b)) == [(2, "y", None)]


def test_merge_counts(spark):
    t = spark.createDataFrame([(1, "x", "x"), (1, "z", "z"), (3, "q", "q")], SCHEMA)
    b = spark.createDataFrame([(1, "y", "y"), (2, "y", "y"), (None, "n", "n")], SCHEMA)
    r = merge.merge_counts(t, b, ["k"]).first()
    assert (r.updated, r.inserted, r.total) == (2, 2, 5)


def test_keyless_rows_are_compared_exactly(spark):
    t = spark.sql("SELECT double('NaN') x, timestamp'2026-03-01 10:00:00.000001' at, 'a' t"
                  " UNION ALL SELECT -0.0D, NULL, NULL")
    b = spark.sql("SELECT double('NaN') x, timestamp'2026-03-01 10:00:00.000001' at, 'a' t"
                  " UNION ALL SELECT NULL, timestamp'2026-03-01 10:00:00.000001', 'a'"
                  " UNION ALL SELECT double('NaN'), timestamp'2026-03-01 10:00:00.000002', 'a'"
                  " UNION ALL SELECT 0.0D, NULL, NULL UNION ALL SELECT 0.0D, NULL, ''")
    got = {(r.x is None, r.at and r.at.microsecond, r.t) for r in merge.absent_rows(t, b).collect()}
    assert got == {(True, 1, "a"), (False, 2, "a"), (False, None, "")}


def test_a_small_batch_leaves_the_target_where_it_is(spark, tmp_path):
    """No row of the target is shuffled or sorted before it has met the batch's keys."""
    path = str(tmp_path / "target")
    spark.range(100_000).selectExpr("id k", "repeat('x', 20) a", "'y' b").write.parquet(path)
    b = spark.createDataFrame([(1, "n", "n"), (200_000, "n", "n")], SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge.upsert(spark.read.parquet(path), b, ["k"])
        assert merged.count() == 100_001
        plan = merged._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and plan.count("BroadcastHashJoin") >= 2


def test_broadcasts_are_bounded_by_bytes(spark):
    wide = spark.range(10).selectExpr("id", "repeat('x', 1000) t")
    assert broadcast_if_small(wide, max_bytes=20_000)._ferry_small
    assert not broadcast_if_small(wide, max_bytes=9_000)._ferry_small
