"""Copy whole tables into warehouse targets and prove that every row arrived.

Each table is cut into key-range batches.  A batch has a folder of its own, which a
retry replaces, and is logged as committed once its rows and checksum equal the
source's, so a stopped migration goes on with the batches that are missing.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import typemap
from ferry.operators import conform, replay
from ferry.operators.sinks import Warehouse
from ferry.session import broadcast_if_small, materialize
from ferry.sources.batches import with_batch_numbers

#: Width of a batch's key range.
BATCH_KEYS = 10_000_000
#: Tables that are copied at the same time.
TABLES_AT_ONCE = 4
#: Partition column of a copied table.
BATCH = "_batch"


class ContentMismatch(ValueError):
    """A stored batch whose rows differ from the source's."""


def target_types(schema: T.StructType) -> list[str]:
    """Warehouse type of each column of a conformed table."""
    by_type = dict(typemap.WRITE_BY_SPARK_TYPE)
    return [conform.declared_decimal(f.dataType.precision, f.dataType.scale) if isinstance(f.dataType, T.DecimalType)
            else by_type[f.dataType.simpleString()] for f in schema.fields]


def _copy(wh: Warehouse, name: str, rows: DataFrame, done: DataFrame, width: int) -> DataFrame:
    """Store the batches that are not ``done``; rows and checksum of every stored batch."""
    path = os.path.join(wh.tables, name)
    numbered = with_batch_numbers(rows, rows.columns[0], width, BATCH)
    pending = numbered.join(broadcast_if_small(done), BATCH, "left_anti").select(*numbered.columns)
    pending.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)
    stored = wh.spark.read.schema(numbered.schema).parquet(path)
    sums = materialize(replay.content_fingerprint(stored, [BATCH], rows.columns))
    sent = replay.content_fingerprint(numbered, [BATCH], rows.columns)
    facts = F.struct("rows", "content_sum")
    both = sent.select(BATCH, facts.alias("sent")).join(sums.select(BATCH, facts.alias("stored")), BATCH, "full")
    wrong = both.where(~F.col("sent").eqNullSafe(F.col("stored"))).first()
    if wrong:
        raise ContentMismatch(f"{name}, batch {wrong[BATCH]}: source has {wrong.sent}, target has {wrong.stored}")
    return sums


def migrate(wh: Warehouse, tables: dict[str, DataFrame], width: int = BATCH_KEYS) -> DataFrame:
    """Copy ``tables`` into ``wh``; per table the column types, stored rows and their checksum.

    The first column of each table is its integer key; rows without a key are in batch 1.
    All target types are settled before any row is written.  Repeated rows are kept.
    Calling again with the same tables stores only batches that are not committed yet.
    """
    spark: SparkSession = wh.spark
    conformed = {name: conform.conform_target(df) for name, df in tables.items()}
    types = {name: target_types(df.schema) for name, df in conformed.items()}
    committed = wh.read_log().where("state = 'committed'")
    report = []
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        copies = {}
        for name, df in conformed.items():
            done = committed.where(F.col("stream_id") == name).select(F.col("batch_seq").alias(BATCH)).distinct()
            copies[pool.submit(inheritable_thread_target(spark)(partial(_copy, wh, name, df, done, width)))] = name
        for copy in as_completed(copies):
            name, sums = copies[copy], copy.result()
            new = sums.join(committed.where(F.col("stream_id") == name), F.col(BATCH) == F.col("batch_seq"), "left_anti")
            wh.log(new.select(
                F.lit(None).alias("target_id"), F.concat_ws("-", F.lit(name), BATCH).alias("load_id"),
                F.lit(None).alias("run_id"), F.lit(name).alias("stream_id"), F.col(BATCH).alias("batch_seq"),
                F.lit(0).alias("epoch"), F.lit("append").alias("mode"), F.col("rows").alias("row_count")), "committed")
            total = sums.agg(F.coalesce(F.sum("rows"), F.lit(0)),
                             F.coalesce(F.sum("content_sum"), F.lit(0)).cast("decimal(38,0)")).first()
            report.append((name, types[name], *total))
    return spark.createDataFrame(
        report, "table_name string, target_types array<string>, rows bigint, content_sum decimal(38,0)")
