"""Load batches so that a replayed batch lands once.

Each delivery (the rows sharing a batch identity and an arrival) gets a load id
from its identity and an order-independent hash of its content.  A delivery
whose load id is already committed in the load log, or that repeats an earlier
delivery of the same run, is skipped; the others are appended and logged.
The same identity with other content has another load id and loads as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.operators import replay
from ferry.operators.sinks import Warehouse
from ferry.session import broadcast_if_small, materialize


def load_once(deliveries: DataFrame, identity: list[str], arrival: str, wh: Warehouse,
              mode: str = "append") -> DataFrame:
    """Append the deliveries that are not replays to ``wh``'s tables; return the table.

    ``identity`` names the batch identity columns (``target_id`` first), ``arrival``
    orders deliveries of the same identity.  Content is every column except
    ``arrival``.  Committed loads are recorded in the load log, so running the
    same deliveries again adds nothing.
    """
    content = [c for c in deliveries.columns if c != arrival]
    fp = replay.content_fingerprint(deliveries, identity + [arrival], content)
    fp = fp.withColumn(
        "load_id",
        replay.load_id(F.col(identity[1]), F.col(identity[2]), F.col(identity[3]), F.lit(""),
                       F.col("rows"), F.col("content_sum")),
    )
    first = Window.partitionBy(identity[0], "load_id").orderBy(arrival)
    fresh = fp.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")
    fresh = materialize(fresh)
    with wh.turn():  # two runs with the same batch: the second finds it committed
        _append(deliveries, identity, arrival, wh, mode, fresh)
    return wh.read_targets()


def _append(deliveries: DataFrame, identity: list[str], arrival: str, wh: Warehouse, mode: str, fresh: DataFrame) -> None:
    """Append the ``fresh`` loads that the load log does not show as committed."""
    done = wh.committed().select("target_id", "load_id")
    fresh = materialize(fresh.join(done, [identity[0], "load_id"], "left_anti"))
    rows = deliveries.join(broadcast_if_small(fresh.select(*identity, arrival, "load_id")), identity + [arrival])
    loads = fresh.select(
        identity[0], "load_id", F.col(identity[1]).alias("run_id"), F.col(identity[2]).alias("stream_id"),
        F.col(identity[3]).alias("batch_seq"), F.lit(0).cast("bigint").alias("epoch"), F.lit(mode).alias("mode"),
        F.col("rows").alias("row_count"),
    )
    wh.append_loads(rows.drop(arrival), loads)
