"""Table creation and first loads.

``initial_load`` creates each target table with the conformed schema before any
row is loaded, records its key as an unenforced table property, and fills it in
the target's write mode.  Declared types are checked first: a target whose
declared decimal has no lossless warehouse type fails before any table exists.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import typemap
from ferry.operators.conform import declared_decimal
from ferry.operators.sinks import RANGE_COLUMN, RANGE_KEY_PROPERTY, RANGE_WIDTH_PROPERTY, Warehouse, with_ranges
from ferry.plans import sync
from ferry.sources.tables import STORED_SCHEMA

#: Table property holding a target's declared (unenforced) key columns.
KEY_PROPERTY = "ferry.primary_key"
#: Rows that a key range of a stored table holds, at most.
RANGE_ROWS = 1_000_000
#: Tables that a first load fills at the same time.
TABLES_AT_ONCE = 8


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, wh: Warehouse, prefix: str) -> str:
    db = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{wh.root}/{db}'")
    return db


def create_table(spark: SparkSession, name: str, schema: T.StructType, keys: list[str] | None) -> None:
    """``CREATE TABLE`` from a schema, with the key as a table property."""
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    props = f" TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(keys)}')" if keys else ""
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet{props}")


def create_ranged_table(spark: SparkSession, name: str, rows: DataFrame, keys: list[str], fill: bool = True) -> None:
    """Create a table that is cut into ranges of its first key, a whole number, for ``rows``, and ``fill`` it with them.

    A merge into such a table rewrites only the ranges that it touches (see
    :func:`ferry.operators.sinks.merge_into`).  A range has about a hundredth of the rows, or ``RANGE_ROWS`` if that is less.
    """
    key = _quote(keys[0])
    span = rows.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
    per_range = min(RANGE_ROWS, -(-span.n // 100))
    width = 1 if span.low is None else max(1, -(-(span.high - span.low + 1) * per_range // span.n))
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE {name} ({cols}, {RANGE_COLUMN} bigint) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY ({RANGE_COLUMN}) TBLPROPERTIES ('{KEY_PROPERTY}' = '{','.join(keys)}', "
              f"'{RANGE_KEY_PROPERTY}' = '{keys[0]}', '{RANGE_WIDTH_PROPERTY}' = '{width}')")
    if fill:
        with_ranges(rows, name).hint("rebalance", RANGE_COLUMN).write.insertInto(name)


def append_to_new_table(spark: SparkSession, df: DataFrame, wh: Warehouse, name: str) -> DataFrame:
    """Create an empty table with ``df``'s schema, append ``df``, return the table."""
    db = create_database(spark, wh, "ferry")
    table = f"{db}.{name}"
    create_table(spark, table, df.schema, None)
    df.write.insertInto(table)
    return spark.table(table)


def target_schema(precision: int, scale: int) -> T.StructType:
    """Stored schema of one target, with ``amount`` at its declared decimal tier."""
    fields = []
    for f in STORED_SCHEMA.fields:
        if f.name == "amount":
            fields.append(T.StructField("amount", typemap.spark_decimal_type(precision, scale)))
        else:
            fields.append(f)
    return T.StructType(fields)


def _amount_as(dt: T.DataType, scale: int):
    if isinstance(dt, T.DecimalType):
        return F.col("amount").cast(dt)
    text = F.col("amount").cast("string")
    if scale >= 9:
        return F.concat(text, F.lit("0" * (scale - 9)))
    return F.col("amount").cast(f"decimal(38,{scale})").cast("string")


def initial_load(spark: SparkSession, deliveries: DataFrame, targets: DataFrame, wh: Warehouse) -> DataFrame:
    """Create and fill every target that has deliveries, starting from empty tables.

    Returns one row per created table: ``target_id``, ``table_name`` (the target
    name), ``key_columns`` and ``row_count``.
    """
    empty = spark.createDataFrame([], STORED_SCHEMA)
    p = sync.prepare(deliveries, targets)
    delivered = p.index.select("target_id").distinct()
    configs = targets.join(delivered, "target_id", "left_semi").select(
        "target_id", "target_name", "conflict_keys", "amount_precision", "amount_scale"
    ).collect()
    for c in configs:
        declared_decimal(c.amount_precision, c.amount_scale)
    stored = sync.sync_all(p, targets, empty)
    staged = wh.stage(stored)
    db = create_database(spark, wh, "ferry_targets")
    staged_rows = spark.read.schema(stored.schema).parquet(staged)
    rows = []
    for c in configs:
        table = f"{db}.t_{c.target_id}"
        create_table(spark, table, target_schema(c.amount_precision, c.amount_scale),
                     list(c.conflict_keys) if c.conflict_keys is not None else None)
        rows.append((c.target_id, c.target_name, table))

    def fill(c: Row, table: str) -> None:
        schema = target_schema(c.amount_precision, c.amount_scale)
        cols = [
            _amount_as(schema["amount"].dataType, c.amount_scale).alias("amount") if f.name == "amount"
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        staged_rows.where(F.col("target_id") == c.target_id).select(*cols).write.insertInto(table)

    # One target has too few files to keep a cluster busy, so several are filled at the same time.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        list(pool.map(fill, configs, [table for _, _, table in rows]))
    mapping = spark.createDataFrame(rows, "target_id bigint, target_name string, table string")
    wh.drop_stage(staged)
    stored_ids = [spark.table(table).select("target_id") for _, _, table in rows] or [empty.select("target_id")]
    counts = reduce(DataFrame.unionAll, stored_ids).groupBy("target_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        mapping.join(targets.select("target_id", "conflict_keys"), "target_id")
        .join(counts, "target_id", "left")
        .select(
            "target_id",
            F.col("target_name").alias("table_name"),
            F.col("conflict_keys").alias("key_columns"),
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )
    )
