"""Compaction of target tables, reload of quarantined rows, and nested columns read back from JSON text."""

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ferry.operators.nested import jsonify_nested, restore_nested
from ferry.operators.sinks import Warehouse
from ferry.plans import reload
from ferry.plans.sync import REPORT_COLUMNS
from ferry.sources.tables import STORED_SCHEMA


@pytest.fixture(scope="module")
def append_tables(spark, sf0001):
    """Append targets, their stored rows and their deliveries."""
    targets = spark.read.parquet(os.path.join(sf0001, "targets.parquet")).where("write_mode = 'append'")
    own = targets.select("target_id")
    rows, deliveries = [spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).join(own, "target_id", "left_semi").cache()
                        for t in ("target_rows", "deliveries")]
    return targets, rows, deliveries


def widest(targets):
    return targets.withColumns({
        "amount_precision": F.lit(38), "amount_scale": F.lit(9), "not_null_cols": F.array().cast("array<string>")})


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def stored(wh):
    return wh.read_targets(STORED_SCHEMA).select(*STORED_SCHEMA.fieldNames())


def test_nested_columns_return_with_their_types(spark, tmp_path):
    schema = ("id int, m map<int,array<decimal(9,3)>>, s struct<`a b`:string,d:date,t:timestamp,n:timestamp_ntz,b:binary,f:float>, "
              "l array<struct<x:double,y:bigint>>, plain string")
    at = datetime(2026, 3, 1, 4, 5, 6, 7, tzinfo=timezone.utc)
    rows = [
        (1, {3: [Decimal("1.500"), None], -1: []}, ("q\"\\\n é😀", date(1969, 12, 31), at, datetime(2026, 1, 1, 0, 0, 0, 120), b"\x00\xff", 0.1),
         [(1e-7, 2**63 - 1), None, (None, None)], '{"a": 1}'),
        (2, {}, (None,) * 6, [], "null"), (3, None, None, None, None), (4, {0: None}, ("", None, None, None, b"", -0.0), [(1e300, -1)], "not JSON"),
    ]
    df = spark.createDataFrame(rows, schema)
    jsonify_nested(df, keep_types=True).write.parquet(str(tmp_path / "t"))
    text = spark.read.parquet(str(tmp_path / "t"))
    assert {f.dataType.simpleString() for f in text.schema.fields} == {"int", "string"}
    back = restore_nested(text)
    assert back.schema.simpleString() == df.schema.simpleString()
    assert back.orderBy("id").collect() == df.orderBy("id").collect()
