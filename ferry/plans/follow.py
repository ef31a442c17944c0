"""Copy a table while it changes, and follow its changes, until the copy equals the source.

Every stored row has the position in the source's change log up to which it is known to be right.  A change
has its own position; a copied row has the last position known *before* it was read.  A row
replaces a stored one only if its position is greater, so copy and changes may run in any order, overlap, stop and start again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.operators.loads import create_ranged_table
from ferry.operators.sinks import Warehouse, merge_into, range_settings

#: Column with the position of a row in the change log: a whole number that grows with every change.
POSITION = "_position"
#: Key ranges of the stored table that one batch of the copy fills.
RANGES_PER_BATCH = 25


def create_copy(spark: SparkSession, table: str, source: DataFrame, key: str) -> None:
    """Create the empty target with the source's types and a position for each row."""
    create_ranged_table(spark, table, source.withColumn(POSITION, F.lit(0).cast("long")), [key], fill=False)


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The row with the greatest position of each key."""
    row = F.max_by(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), POSITION)
    return rows.groupBy(F.col(key).alias("_key")).agg(row.alias("_row")).select("_row.*")


def copy_batches(read: Callable[[], tuple[int, DataFrame]], table: str, key: str, wh: Warehouse) -> None:
    """Copy the source in key-range batches; a repeated call goes on with the batches that the load log lacks.

    ``read`` gives the last known position of the change log and then the source as it is; it is called for every batch.
    Keys must not be NULL.  Rows whose keys lie outside those of the first read have to come as changes.
    """
    spark = wh.spark
    plan = f"{table}:plan:"
    logged = {r.load_id for r in wh.read_log().where(F.col("table_name") == table).select("load_id").distinct().collect()}
    span = next((i for i in logged if i.startswith(plan)), None)
    if span is None:  # batches stay the same after a stop, though the source has other keys by then
        ends = read()[1].agg(F.min(key), F.max(key)).first()
        if ends[0] is None:
            return
        span = f"{plan}{ends[0]}:{ends[1]}"
        wh.log(spark.createDataFrame([(span, table)], "load_id string, table_name string"), "planned")
    low, high = map(int, span.removeprefix(plan).split(":"))
    step = RANGES_PER_BATCH * range_settings(spark, table)[1]
    for start in range(low - low % step, high + 1, step):
        load_id = f"copy:{start}"
        if load_id not in logged:
            position, source = read()
            rows = source.where(F.col(key).between(start, start + step - 1)).withColumn(POSITION, F.lit(position).cast("long"))
            merge_into(_newest(rows, key), table, [key], None, wh, load_id, newer_by=POSITION)


def follow_changes(changes: DataFrame, table: str, key: str, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Apply a stream of changed rows, each whole and with its ``POSITION``, to the copy; ends when all there is has been read."""
    def apply(batch: DataFrame, number: int) -> None:
        merge_into(_newest(batch, key), table, [key], None, wh, f"changes:{checkpoint}:{number}", newer_by=POSITION)

    return changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
