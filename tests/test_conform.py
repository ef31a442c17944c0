"""Type rules, decimal tiers, interval policies, loadability checks and declared-schema reads."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import typemap
from ferry.operators import conform
from ferry.sources.tables import SchemaMismatch, read_declared, read_deliveries


@pytest.mark.parametrize("p,s,want", [
    (1, 0, ("NUMERIC(1, 0)", None)), (10, 2, ("NUMERIC(10, 2)", None)), (29, 0, ("NUMERIC(29, 0)", None)),
    (38, 9, ("NUMERIC(38, 9)", None)), (30, 0, ("BIGNUMERIC(30, 0)", None)), (10, 10, ("BIGNUMERIC(10, 10)", None)),
    (30, 15, ("BIGNUMERIC(30, 15)", None)), (38, 0, ("BIGNUMERIC(38, 0)", None)), (39, 9, ("BIGNUMERIC(39, 9)", None)),
    (76, 38, ("BIGNUMERIC(76, 38)", None)), (39, 0, (None, "no lossless type")), (76, 37, (None, "no lossless type")),
    (39, 39, (None, "no lossless type")), (77, 38, (None, "no lossless type")), (0, 0, (None, "invalid shape")),
    (3, 5, (None, "invalid shape")),
])
def test_decimal_tiers(spark, p, s, want):
    df = spark.createDataFrame([(p, s)], "p int, s int")
    declared, reason = typemap.decimal_tier(F.col("p"), F.col("s"))
    assert tuple(df.select(declared, reason).first()) == want


@pytest.mark.parametrize("text,want", [
    ("INT64", "bigint"), ("BYTEINT", "bigint"), ("FLOAT", "double"), ("BOOL", "boolean"), ("STRING(64)", "string"),
    ("BYTES( 16 )", "binary"), ("DATE", "date"), ("DATETIME", "timestamp_ntz"), ("TIME", "string"),
    ("TIMESTAMP", "timestamp"), ("NUMERIC", "decimal(38,9)"), ("NUMERIC(10,2)", "decimal(10,2)"),
    ("DECIMAL(12, 4)", "decimal(12,4)"), ("NUMERIC(29)", "decimal(29,0)"), ("BIGNUMERIC", "string"),
    ("BIGNUMERIC(40, 12)", "string"), ("GEOGRAPHY", "string"), ("JSON", "string"), ("INTERVAL", "string"),
    ("ARRAY<STRUCT<a INT64>>", "string"), ("RANGE<DATE>", "string"), ("STRING COLLATE 'und:ci'", None),
    ("int64", None),
])
def test_read_rules(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(typemap.read_type(F.col("t"))).first()[0] == want
    assert conform.python_read_type(text) == want


@pytest.mark.parametrize("text,want", [
    ("INT64", ("INT64", None)), ("TIME", ("TIME", None)), ("JSON", ("STRING", None)),
    ("NUMERIC(10, 2)", ("NUMERIC(10, 2)", None)), ("BIGNUMERIC", ("BIGNUMERIC(76, 38)", None)),
    ("BIGNUMERIC(50)", (None, "no lossless type")), ("NUMERIC(5, 7)", (None, "invalid shape")),
    ("STRING COLLATE 'und:ci'", (None, "unknown type")), ("DATETIME", ("DATETIME", None)),
])
def test_write_rules(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    target, reason = typemap.write_type(F.col("t"))
    assert tuple(df.select(target, reason).first()) == want


def test_decimal_fit_is_exact(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("1.000"),), (Decimal("999.99"),), (Decimal("1000.00"),),
                                (None,)], "a decimal(38,9)")
    got = [r[0] for r in df.select(typemap.decimal_fits(F.col("a"), F.lit(5), F.lit(2))).collect()]
    assert got == [False, True, True, False, None]


def test_intervals_rejected_by_default_and_converted_on_request(spark):
    df = spark.sql("SELECT INTERVAL '1 02:03:04.5' DAY TO SECOND AS dur, INTERVAL '1-2' YEAR TO MONTH AS ym, "
                   "93784500000L AS hold_us")
    with pytest.raises(conform.UnloadableType):
        conform.conform_intervals(df)
    out = conform.conform_intervals(df, "seconds", durations=["hold_us"]).first()
    assert out.dur == Decimal("93784.500000") and out.ym == 14 and out.hold_us == Decimal("93784.500000")
    iso = conform.conform_intervals(df, "iso", durations=["hold_us"]).first()
    assert (iso.dur, iso.ym) == ("PT93784.5S", "P14M")


def test_unsigned_overflow_and_lost_digits_are_rejected(spark):
    df = spark.createDataFrame(
        [(Decimal(18446744073709551615), Decimal("1.005"), 5, 2, []), (Decimal(5), Decimal("1.5"), 5, 2, ["b"])],
        "counter_u64 decimal(20,0), amount decimal(38,9), amount_precision int, amount_scale int, "
        "not_null_cols array<string>",
    ).withColumn("b", F.lit(None).cast("string"))
    got = [r[0] for r in df.select(conform.reasons(df)).collect()]
    assert got == [["amount: does not fit", "counter_u64: overflow"], ["b: not null"]]


def test_accepted_plus_rejected_equal_input(spark, sf01):
    from ferry.plans import jobs

    flagged = jobs._flagged(spark, sf01)
    total = flagged.count()
    accepted = flagged.where(F.size("reasons") == 0).count()
    assert accepted + jobs.check_loadable(spark, sf01).count() == total


def test_declared_schema_refuses_a_differing_file(spark, sf01):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "deliveries.parquet")
    d = read_deliveries(spark, os.path.join(sf01, "deliveries.parquet"))
    d.withColumn("attempt", F.col("attempt").cast("bigint")).limit(5).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="attempt"):
        read_deliveries(spark, path)
    with pytest.raises(SchemaMismatch, match="missing column"):
        read_declared(spark, os.path.join(sf01, "orders.parquet"), T.StructType([T.StructField("x", T.LongType())]),
                      allow_extra=True)


def test_align_to_target_refuses_unknown_columns(spark):
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("load_id", T.StringType())])
    df = spark.createDataFrame([(1, "x", 2)], "a int, run_id string, extra int")
    with pytest.raises(ValueError, match="extra"):
        conform.align_to_target(df, target, droppable=["run_id"], fill_null=["load_id"])
    ok = conform.align_to_target(df.drop("extra"), target, droppable=["run_id"], fill_null=["load_id"])
    assert ok.schema == target or [f.dataType for f in ok.schema.fields] == [T.LongType(), T.StringType()]


def test_conform_target_widens_types(spark):
    df = spark.createDataFrame([(1, 2, 3.5, dt.date(2024, 1, 2), [1], Decimal(7))],
                               "a tinyint, b int, c float, d date, e array<int>, u decimal(20,0)")
    out = conform.conform_target(df, unsigned=["u"])
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "bigint", "double", "date", "string",
                                                                       "bigint"]
    assert out.first().e == "[1]"
