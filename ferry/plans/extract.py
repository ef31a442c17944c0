"""Extraction of a table in key-range batches of about equal size, however unevenly its keys are spread."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators.sinks import Warehouse
from ferry.session import materialize

#: Batches that one job writes; a stop costs at most these.
BATCHES_PER_JOB = 16


def even_ranges(df: DataFrame, key: str, batch_rows: int) -> DataFrame:
    """Cut a table into ranges of ``key``: ``batch_no, rows, min_key, max_key``, in key order from 1.

    All rows of a key are in one batch, and NULL is a key below all others.  A key with more than
    ``batch_rows`` rows has a batch of its own.  Any other batch has at most twice as many rows, and two
    neighbours together have more than ``batch_rows``.  The result depends on the rows alone: rows are
    counted for each key, and keys go into batches by the exact number of rows before them.
    """
    counts = df.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n")).repartitionByRange("key")
    large = F.col("n") > batch_rows
    counts = materialize(counts.select("key", "n", large.cast("long").alias("large"), F.when(large, 0).otherwise(F.col("n")).alias("small"),
                                       F.spark_partition_id().alias("part")))
    # Running totals: first over the parts, one row each, then within each part.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("small").alias("small"), F.sum("large").alias("large")).select(
        "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("small", "large")])
    within = Window.partitionBy("part").orderBy("key")
    placed = counts.join(F.broadcast(parts), "part").select(
        "key", "n", "large", (F.col("small_before") + F.sum("small").over(within) - F.col("small")).alias("before"),
        (F.col("large_before") + F.sum("large").over(within)).alias("run"))
    # A run of small keys begins after each large key; there are at most rows / batch_rows of them.
    starts = placed.where("large = 0").groupBy("run").agg(F.min("before").alias("start"))
    step = F.when(F.col("large") == 1, -1).otherwise(F.floor((F.col("before") - F.col("start")) / batch_rows))
    batches = placed.join(F.broadcast(starts), "run", "left").groupBy("run", step.alias("step")).agg(
        F.sum("n").alias("rows"), F.min("key").alias("min_key"), F.max("key").alias("max_key"))
    # What is left at the end of a run joins the batch before it, if both are small.
    in_run = Window.partitionBy("run", F.col("step") < 0).orderBy("step")
    joins = F.lead("step").over(in_run).isNull() & (F.col("rows") + F.lag("rows").over(in_run) <= batch_rows)
    batches = batches.withColumn("step", F.when(joins, F.lag("step").over(in_run)).otherwise(F.col("step"))).groupBy("run", "step").agg(
        F.sum("rows").alias("rows"), F.min("min_key").alias("min_key"), F.max("max_key").alias("max_key"))
    return batches.select(F.row_number().over(Window.orderBy("run", "step")).cast("long").alias("batch_no"), "rows", "min_key", "max_key")


def extract(df: DataFrame, key: str, batch_rows: int, wh: Warehouse) -> DataFrame:
    """Write a table to ``wh`` in even key-range batches and return the stored rows with their ``batch_no``.

    Each batch has a folder of its own, ``batches/batch_no=<n>``.  After a stop only batches that the
    load log does not have are written; each job reads its range of keys alone.
    """
    spark = df.sparkSession
    path = os.path.join(wh.root, "batches")
    ranges = even_ranges(df, key, batch_rows).orderBy("batch_no").collect()  # about rows / batch_rows
    done = {r.load_id for r in wh.read_log().where("state = 'committed'").select("load_id").collect()}
    names = {r.batch_no: f"{r.batch_no}:{r.min_key}:{r.max_key}:{r.rows}" for r in ranges}
    left = [r for r in ranges if names[r.batch_no] not in done]
    for at in range(0, len(left), BATCHES_PER_JOB):
        own = left[at:at + BATCHES_PER_JOB]
        number = F.lit(None).cast("long")
        for r in reversed(own):
            inside = F.col(key).between(r.min_key, r.max_key) if r.min_key is not None else F.lit(False)
            number = F.when(inside | F.col(key).isNull() if r.batch_no == 1 else inside, r.batch_no).otherwise(number)
        keys = [k for r in own for k in (r.min_key, r.max_key) if k is not None]
        span = F.col(key).between(min(keys), max(keys)) if keys else F.lit(False)
        rows = df.where(span | F.col(key).isNull() if own[0].batch_no == 1 else span).withColumn("batch_no", number)
        (rows.where("batch_no IS NOT NULL").hint("rebalance", "batch_no").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_no").parquet(path))
        wh.log(spark.createDataFrame([(names[r.batch_no], r.batch_no, r.rows) for r in own],
                                     "load_id string, batch_seq long, row_count long"), "committed")
    if not ranges:
        return df.withColumn("batch_no", F.lit(None).cast("long"))
    return spark.read.schema(df.schema.add("batch_no", "long")).parquet(path)
