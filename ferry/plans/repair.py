"""Find and mend the rows in which a stored table differs from its source.

The table is stored in key ranges.  Source and table are first compared by one checksum for
each range; single rows are compared, and written anew, only in ranges whose checksums differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.conform import align_to_target
from ferry.operators.sinks import RANGE_COLUMN, Warehouse, range_settings, with_ranges
from ferry.plans.sync import row_digest
from ferry.session import materialize


class StillDifferent(RuntimeError):
    """The stored table differs from its source after the repair."""


def _range_sums(rows: DataFrame, name: str) -> DataFrame:
    """Row count and order-independent checksum of each key range, as one column ``name``."""
    digest = row_digest(rows, [c for c in rows.columns if c != RANGE_COLUMN])
    number = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")
    return rows.select(RANGE_COLUMN, number.alias("h")).groupBy(RANGE_COLUMN).agg(
        F.struct(F.count("h").alias("rows"), F.sum("h").alias("sum")).alias(name))


def differing_ranges(source: DataFrame, stored: DataFrame) -> list[int]:
    """Key ranges in which two frames with range numbers hold different rows."""
    sums = _range_sums(source, "a").join(_range_sums(stored, "b"), RANGE_COLUMN, "full")
    return [r[0] for r in sums.where("NOT (a <=> b)").select(RANGE_COLUMN).collect()]


def row_differences(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Rows that differ, paired by a unique ``key``; NULL is a key like any other.

    ``difference`` is ``missing`` (only the source has the row), ``extra`` (only the table has it) or
    ``changed``, and ``changed_columns`` then names the columns.  NULLs are equal, and so are NaNs.
    """
    columns = [c for c in stored.columns if c not in (RANGE_COLUMN, key)]
    # Maps have no equality, so values are compared as JSON text where there are any.
    value = {c: (lambda v: F.to_json(F.struct(v))) if "map<" in stored.schema[c].dataType.simpleString() else (lambda v: v)
             for c in columns}
    a, b = (df.select(F.col(key).alias(f"key_{side}"), F.struct(F.lit(1).alias("_here"), *columns).alias(side)) for df, side in ((source, "a"), (stored, "b")))
    changed = F.array_compact(F.array(*[
        F.when(~value[c](F.col("a")[c]).eqNullSafe(value[c](F.col("b")[c])), F.lit(c)) for c in columns]))
    kind = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").when(F.size(changed) > 0, "changed")
    return a.join(b, F.col("key_a").eqNullSafe(F.col("key_b")), "full").select(
        F.coalesce("key_a", "key_b").alias(key), kind.alias("difference"),
        F.when(kind == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    ).where("difference IS NOT NULL")


def repair(source: DataFrame, table: str, wh: Warehouse) -> DataFrame:
    """Make a table in key ranges equal to its source; returns the rows that differed before.

    A range is written from the source alone, so a repair that breaks off is finished by another one.
    """
    spark = source.sparkSession
    schema = spark.table(table).schema
    source = align_to_target(with_ranges(source, table), schema)
    with wh.turn():
        ranges = differing_ranges(source, spark.table(table))
        within = F.col(RANGE_COLUMN).isin(ranges)  # a filter on partitions: no other file is read
        right = materialize(source.where(within))
        found = materialize(row_differences(right, spark.table(table).where(within), range_settings(spark, table)[0]))
        filled = {r[0] for r in right.select(RANGE_COLUMN).distinct().collect()}
        right.hint("rebalance", RANGE_COLUMN).write.insertInto(table, overwrite=True)
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in schema if f.name != RANGE_COLUMN)
        for empty in sorted(set(ranges) - filled):  # the source has no rows there
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({RANGE_COLUMN} = {empty}) SELECT {nothing} WHERE false")
        left = differing_ranges(source, spark.table(table))
        if left:
            raise StillDifferent(f"{table} differs from its source in {len(left)} key ranges")
    return found
