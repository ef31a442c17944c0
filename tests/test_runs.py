"""Syncs in successive runs: the same tables as one sync of everything, also after a stop."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ferry.functions import jsontext, typemap
from ferry.operators import conform
from ferry.operators.sinks import Warehouse
from ferry.plans import sync
from ferry.sources import tables


class Stop(Exception):
    pass


def split(deliveries):
    times = sorted(r.delivered_at for r in deliveries.select("delivered_at").distinct().collect())
    middle = F.lit(times[len(times) // 2])
    return [deliveries.where(F.col("delivered_at") < middle), deliveries.where(F.col("delivered_at") >= middle)]


@pytest.mark.parametrize("value, source, target, held", [
    ("1.230", "decimal(5,3)", "decimal(5,2)", True), ("1.239", "decimal(5,3)", "decimal(5,2)", False),
    ("2.9", "double", "bigint", False), ("3.0", "double", "bigint", True), ("1.5", "string", "decimal(5,2)", True),
    ("1.239", "string", "decimal(5,2)", False), ("7", "string", "bigint", True), ("x", "string", "bigint", False),
    ("300", "int", "tinyint", False),
])
def test_casts_keep_the_value_or_fail(spark, value, source, target, held):
    df = spark.createDataFrame([(value,), (None,)], "v string").select(F.col("v").cast(source))
    schema = spark.range(0).select(F.lit(None).cast(target).alias("v")).schema
    out = conform.align_to_target(df, schema)
    if held:
        assert sorted(r.v is None for r in out.collect()) == [False, True]
    else:
        with pytest.raises(PySparkException, match="cannot hold"):
            out.collect()


def test_clock_values_by_warehouse_type(spark):
    at = dt.datetime(2024, 5, 1, 3, 4, 5)
    df = spark.createDataFrame([(at, (at, [at.replace(microsecond=70)])), (None, None)],
                               "t timestamp_ntz, s struct<a: timestamp_ntz, b: array<timestamp_ntz>>")
    out = conform.conform_source(df, {"t": "TIME", "s": "STRUCT<a DATETIME, b ARRAY<TIME>>"})
    assert [tuple(r) for r in out.collect()] == [
        ("03:04:05", '{"a":"2024-05-01T03:04:05","b":["03:04:05.000070"]}'), (None, None)]


def test_a_later_file_without_a_column_is_refused(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    schema = spark.range(0).select("id", F.lit("x").alias("v")).schema
    for n in range(2):
        spark.range(n, n + 1).select("id", F.lit("x").alias("v")).write.mode("append").parquet(folder)
    assert tables.read_declared(spark, folder, schema).count() == 2
    spark.range(1).write.mode("append").parquet(folder)
    with pytest.raises(tables.SchemaMismatch, match="missing column v"):
        tables.read_declared(spark, folder, schema)


def test_small_decimals_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([(Decimal("0.000000001"),), (Decimal("0"),), (Decimal("-1234.5"),)], "v decimal(38,9)")
    text = jsontext.json_value(F.col("v"), df.schema["v"].dataType)
    fits = typemap.decimal_fits(F.col("v"), F.lit(5), F.lit(2))
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert [tuple(r) for r in df.select(text, fits).collect()] == [
                ('"0.000000001"', False), ('"0.000000000"', True), ('"-1234.500000000"', False)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
