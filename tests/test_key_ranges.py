"""Tables stored in key ranges: merges and repairs touch only the ranges that they must."""

import math
import os
import tempfile
import uuid

import pytest

from ferry.operators import loads, sinks
from ferry.plans import repair

SCHEMA = "k bigint, a string, x double"


@pytest.fixture()
def ranged(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    rows = [(k, f"v{k}", float(k)) for k in range(0, 3000, 3)] + [(None, "none", None)]
    loads.create_ranged_table(spark, name, spark.createDataFrame(rows, SCHEMA), ["k"])
    return name, rows


@pytest.fixture()
def wh(spark):
    return sinks.Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def stored(spark, table):
    return sorted(map(str, (tuple(r) for r in spark.table(table).drop("key_range").collect())))


def files(spark, table):
    return {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}


def test_a_merge_leaves_other_ranges_as_they_are(spark, ranged, wh):
    table, rows = ranged
    before = files(spark, table)
    assert len(before) >= 50
    batch = [(2997, "new", None), (2998, "added", 1.5), (5000, "far", 2.5)]
    for _ in range(2):
        sinks.merge_into(spark.createDataFrame(batch, SCHEMA), table, ["k"], None, wh, "load")
    assert stored(spark, table) == sorted(map(str, [r for r in rows if r[0] != 2997] + batch))
    assert len(before - files(spark, table)) == 1
    assert wh.read_log().where("state = 'committed'").count() == 1


def test_a_stopped_merge_is_finished_from_its_stage(spark, ranged, wh):
    table, rows = ranged
    batch = spark.createDataFrame([(2997, "new", None), (None, "again", None)], SCHEMA)
    path = sinks.stage_merge(batch, table, ["k"], ["a"], wh, "load")
    spark.read.parquet(path).where("k = 0").write.insertInto(table, overwrite=True)  # as far as the overwrite came
    sinks.merge_into(batch, table, ["k"], ["a"], sinks.Warehouse(spark, wh.root), "load")
    want = [(k, "new" if k == 2997 else a, x) for k, a, x in rows] + [(None, "again", None)]
    assert stored(spark, table) == sorted(map(str, want))


def test_ranges_need_their_key(spark, ranged, wh):
    with pytest.raises(ValueError, match="no key of this merge"):
        sinks.merge_into(spark.createDataFrame([(1, "a", 1.0)], SCHEMA), ranged[0], ["a"], None, wh, "load")


def test_repair_finds_and_mends_single_rows(spark, ranged, wh):
    table, rows = ranged
    rows = [r for r in rows if r[0] is not None]
    source = {k: (k, a, x) for k, a, x in rows} | {9: (9, "v9", math.nan), 12: (12, None, 12.0), 1000: (1000, "only here", 0.0)}
    gone = [k for k in source if 1500 <= k < 1600]  # whole ranges of the table have no rows in the source
    source = [r for k, r in source.items() if k not in gone] + [(None, "none", None)]
    before = files(spark, table)
    found = repair.repair(spark.createDataFrame(source, SCHEMA), table, wh)
    got = {r.k: (r.difference, r.changed_columns) for r in found.collect()}
    assert got == {9: ("changed", ["x"]), 12: ("changed", ["a"]), 1000: ("missing", []), **{k: ("extra", []) for k in gone}}
    assert stored(spark, table) == sorted(map(str, source))
    assert len(before & files(spark, table)) > len(before) // 2
    assert repair.repair(spark.createDataFrame(source, SCHEMA), table, wh).isEmpty()


def test_an_empty_table_can_be_cut_into_ranges(spark, wh):
    name = f"t_{uuid.uuid4().hex[:8]}"
    loads.create_ranged_table(spark, name, spark.createDataFrame([], SCHEMA), ["k"])
    sinks.merge_into(spark.createDataFrame([(5, "a", 1.0)], SCHEMA), name, ["k"], None, wh, "first")
    assert stored(spark, name) == ["(5, 'a', 1.0)"] and os.path.exists(wh.root)
