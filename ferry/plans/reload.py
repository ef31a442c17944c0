"""Load quarantined rows after their targets' settings were widened, without a new delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators import conform
from ferry.operators.sinks import Warehouse
from ferry.plans import sync
from ferry.session import broadcast_if_small, materialize
from ferry.sources.tables import BATCH_KEY, DELIVERED_PAYLOAD

#: Ending of the load ids of rows that came out of quarantine.
RELOADED = "-reloaded"


def reload_quarantined(wh: Warehouse, targets: DataFrame) -> DataFrame:
    """Append the quarantined rows that fit the settings in ``targets`` now, and return them in stored form.

    Only append targets take part: in the other modes a late row could undo a newer one.  Deliveries of a
    batch with equal content add their rows once, as in a sync, so the targets end up as if they had had these
    settings from the start.  Loaded rows leave the quarantine together with their copies from redeliveries.
    Repeating a reload adds nothing; repeating one that broke off adds what is missing.
    """
    with wh.turn():
        settings = sync.settings_of(targets.where("write_mode = 'append'"))
        rows = wh.read_quarantine().drop("reasons").join(broadcast_if_small(settings), "target_id")
        fit = materialize(rows.where(F.size(conform.reasons(rows, columns=DELIVERED_PAYLOAD)) == 0))
        load = ["target_id", "load_id"]
        first = fit.groupBy(*load).agg(F.min("attempt").alias("attempt"))
        once = fit.join(first, [*load, "attempt"], "left_semi").withColumn("load_id", F.concat("load_id", F.lit(RELOADED)))
        new = materialize(sync.stored_form(once, []))
        if not new.isEmpty():
            loads = once.groupBy(*BATCH_KEY, "load_id").agg(F.count(F.lit(1)).alias("row_count"))
            wh.append_loads(new, materialize(loads.select("*", F.lit(0).alias("epoch"), F.lit("append").alias("mode"))))
            wh.release(fit)
        return new
