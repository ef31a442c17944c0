"""Paged extraction: cut a table into numbered, repeatable key-range batches.

A batch is a key range ``[(n - 1) * width, n * width)``, so batch numbers need no
global sort, do not depend on file layout, and each batch is a range filter that
the Parquet scan can push down.  Rows with a NULL key go to batch 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_number(key: Column, width: int) -> Column:
    """Batch of a key: ``floor(key / width) + 1``; NULL keys are batch 1."""
    whole = F.call_function("div", key - F.pmod(key, F.lit(width)), F.lit(width))  # exact for large keys, too
    return F.coalesce(whole + 1, F.lit(1)).cast("bigint")


def with_batch_numbers(df: DataFrame, key: str, width: int, name: str = "batch_no") -> DataFrame:
    return df.withColumn(name, batch_number(F.col(key), width))


def batch(df: DataFrame, key: str, width: int, number: int) -> DataFrame:
    """Rows of one batch, as a range filter on the key (pushed down to the scan)."""
    lo, hi = (number - 1) * width, number * width
    cond = (F.col(key) >= lo) & (F.col(key) < hi)
    if number == 1:
        cond = cond | F.col(key).isNull()
    return df.where(cond)


def batch_summary(df: DataFrame, key: str, width: int) -> DataFrame:
    """Per non-empty batch: row count and least and greatest non-null key."""
    return (
        with_batch_numbers(df.select(key), key, width)
        .groupBy("batch_no")
        .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
        .select("batch_no", "rows", F.col("min_key").cast("bigint"), F.col("max_key").cast("bigint"))
    )
