"""Replay safety: content fingerprints, load ids, refresh epochs and load decisions.

A retried batch must land once.  Each delivery gets a deterministic load id from
its identity, its refresh epoch and an order-independent hash of its rows; a
delivery whose load id was already loaded is a replay.  Everything here is an
aggregation or a window over one row per delivery, never a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions import jsontext as J
from ferry.sources.tables import BATCH_KEY, DELIVERIES_SCHEMA, DELIVERY_KEY, DELIVERY_ORDER

#: Hex digits of a row's SHA-256 kept as its content hash (60 bits).
ROW_HASH_HEX_DIGITS = 15
#: Hex digits of a load id.
LOAD_ID_HEX_DIGITS = 32
#: Columns of a delivered row that are not part of its content.
NOT_CONTENT = ("attempt", "delivered_at")
#: What later runs need to know of a delivery.
FACTS = [*DELIVERY_KEY, "rows", "content_sum", "delivered_at"]
#: Identity under which the load log records a batch.
LOGGED_BATCH = [*BATCH_KEY, "epoch"]


def row_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Compact JSON array of a row's columns in schema order, maps sorted by key."""
    cols = columns or df.columns
    return J.json_array_of([(F.col(c), df.schema[c].dataType) for c in cols], sort_map_keys=True)


def text_hash(text: Column) -> Column:
    """First 15 hex digits of the UTF-8 SHA-256 of ``text``, as an exact integer."""
    hexd = F.substr(F.sha2(text, 256), F.lit(1), F.lit(ROW_HASH_HEX_DIGITS))
    return F.conv(hexd, 16, 10).cast("decimal(38,0)")


def content_hash(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Per-row content hash used by every fingerprint."""
    return text_hash(row_text(df, columns))


def content_fingerprint(df: DataFrame, group: list[str], columns: list[str] | None = None,
                        first: list[str] = ()) -> DataFrame:
    """Row count and exact sum of row hashes per group (plus the least value of ``first`` columns).

    The sum does not depend on row order or partitioning, counts exact repeats,
    and is computed with map-side partial aggregation (no row moves before it).
    """
    h = content_hash(df, columns).alias("h")
    return df.select(*group, *first, h).groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("h").cast("decimal(38,0)").alias("content_sum"),
        *[F.min(c).alias(c) for c in first],
    )


def delivery_content_columns(df: DataFrame) -> list[str]:
    """Content columns in their declared order: a join may have moved them, and load ids must not change."""
    declared = {c: i for i, c in enumerate(DELIVERIES_SCHEMA.fieldNames())}
    return sorted((c for c in df.columns if c not in NOT_CONTENT), key=lambda c: declared.get(c, len(declared)))


def row_text_with(df: DataFrame, columns: list[str], rendered: dict[str, str]) -> Column:
    """Row text like :func:`row_text`, taking nested values already rendered as JSON.

    ``rendered`` maps a column to the column holding its JSON text (maps with
    sorted entries); a NULL value is written ``null``.
    """
    parts = []
    for c in columns:
        if c in rendered:
            parts.append(F.coalesce(F.col(rendered[c]), F.lit("null")))
        else:
            parts.append(J.json_value(F.col(c), df.schema[c].dataType, sort_map_keys=True))
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def refresh_epochs(index: DataFrame, mode_col: str = "write_mode") -> Column:
    """Epoch of a delivery: batch-1 deliveries of its target, run and stream so far, minus one.

    Only full-refresh (``truncate_insert``) targets have epochs; other modes get 0.
    The window holds one row per delivery of one stream, not rows of data.
    """
    w = Window.partitionBy("target_id", "run_id", "stream_id").orderBy(*DELIVERY_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    starts = F.sum(F.when(F.col("batch_seq") == 1, 1).otherwise(0)).over(w) - 1
    return F.when(F.col(mode_col) == "truncate_insert", starts).otherwise(F.lit(0)).cast("bigint")


def load_id(run_id: Column, stream_id: Column, batch_seq: Column, epoch_text: Column,
            rows: Column, content_sum: Column) -> Column:
    """Load id: 32 hex digits of SHA-256 over ``run|stream|batch|epoch|rows:sum``."""
    text = F.concat_ws(
        "|", run_id, stream_id, batch_seq.cast("string"), epoch_text,
        F.concat(rows.cast("string"), F.lit(":"), content_sum.cast("string")),
    )
    return F.substr(F.sha2(text, 256), F.lit(1), F.lit(LOAD_ID_HEX_DIGITS))


def delivery_index(deliveries: DataFrame, settings: DataFrame, row_hash: str | None = None,
                   earlier: DataFrame | None = None) -> DataFrame:
    """One row per delivery: identity, order, content fingerprint, epoch and load id.

    ``settings`` has ``target_id`` and ``write_mode`` (one row per target).  The
    epoch enters the load id only for full-refresh batches after the first.
    ``row_hash`` names a column that already holds each row's content hash.
    ``earlier`` holds the same facts of deliveries from earlier runs (``FACTS``);
    they count for epochs and replays, and have ``is_new`` false.
    """
    if row_hash is None:
        content = delivery_content_columns(deliveries)
        fp = content_fingerprint(deliveries, DELIVERY_KEY, content, first=["delivered_at"])
    else:
        fp = deliveries.groupBy(*DELIVERY_KEY).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(row_hash).cast("decimal(38,0)").alias("content_sum"),
            F.min("delivered_at").alias("delivered_at"),
        )
    fp = fp.withColumn("is_new", F.lit(True))
    if earlier is not None:
        fp = fp.unionByName(earlier.select(*FACTS).withColumn("is_new", F.lit(False)))
    idx = fp.join(settings.select("target_id", "write_mode"), "target_id", "left")
    idx = idx.withColumn("epoch", refresh_epochs(idx))
    epoch_text = F.when(
        (F.col("write_mode") == "truncate_insert") & (F.col("batch_seq") > 1), F.col("epoch").cast("string")
    ).otherwise(F.lit(""))
    idx = idx.withColumn(
        "load_id", load_id(F.col("run_id"), F.col("stream_id"), F.col("batch_seq"), epoch_text,
                           F.col("rows"), F.col("content_sum"))
    )
    return idx.withColumn("ord", F.struct(*DELIVERY_ORDER))


def first_in_order(index: DataFrame, partition: list[str], flag: str) -> DataFrame:
    """Flag the earliest delivery (by delivery order) of each ``partition`` group."""
    w = Window.partitionBy(*partition).orderBy("ord")
    return index.withColumn(flag, F.row_number().over(w) == 1)


def load_decisions(index: DataFrame) -> DataFrame:
    """``load`` or ``skip`` for every delivery.

    A first full-refresh batch is always redone; otherwise a delivery loads when
    no earlier delivery of the same target carried the same load id.
    """
    flagged = first_in_order(index, ["target_id", "load_id"], "_first")
    action = F.when(
        ((F.col("write_mode") == "truncate_insert") & (F.col("batch_seq") == 1)) | F.col("_first"), F.lit("load")
    ).otherwise(F.lit("skip"))
    return flagged.withColumn("action", action).drop("_first")


def final_load_states(load_log: DataFrame) -> DataFrame:
    """One row per logged load with its final state, despite repeated and late entries.

    Committed wins over failed, failed over staged; ``logged_at`` order is not used.
    """
    rank = F.when(F.col("state") == "committed", 3).when(F.col("state") == "failed", 2).otherwise(1)
    return load_log.groupBy("target_id", "load_id").agg(
        F.first("run_id").alias("run_id"),
        F.first("stream_id").alias("stream_id"),
        F.first("batch_seq").alias("batch_seq"),
        F.first("epoch").alias("epoch"),
        F.first("mode").alias("mode"),
        F.max(rank).alias("_rank"),
        F.max(F.when(F.col("state") == "committed", F.col("row_count"))).alias("row_count"),
        F.count(F.lit(1)).alias("entries"),
    ).select(
        "target_id", "load_id", "run_id", "stream_id", "batch_seq", "epoch", "mode",
        F.when(F.col("_rank") == 3, "committed").when(F.col("_rank") == 2, "failed").otherwise("staged").alias("state"),
        F.when(F.col("_rank") == 3, F.col("row_count")).alias("row_count"),
        F.col("entries").cast("bigint"),
    )


def pending_batches(index: DataFrame, deliveries: DataFrame, load_log: DataFrame) -> DataFrame:
    """Batch identities delivered but not committed in the log of an earlier attempt.

    Identity is (target, run, stream, batch_seq, epoch).  ``deliveries`` counts the
    distinct attempts; ``rows`` is the row count of the latest attempt.
    """
    ident = LOGGED_BATCH
    committed = load_log.where(F.col("state") == "committed").select(*ident).distinct()
    per = index.groupBy(*ident).agg(
        F.countDistinct("attempt").alias("deliveries"),
        F.max_by("rows", "attempt").alias("rows"),
    )
    return per.join(committed, ident, "left_anti").select(
        *ident, F.col("deliveries").cast("bigint"), F.col("rows").cast("bigint")
    )


def redeliveries(index: DataFrame) -> DataFrame:
    """Batches delivered more than once, with how many distinct contents they carried."""
    return (
        index.groupBy(*BATCH_KEY)
        .agg(
            F.countDistinct("attempt").alias("deliveries"),
            F.countDistinct("rows", "content_sum").alias("contents"),
            F.max("rows").alias("rows_max"),
        )
        .where(F.col("deliveries") >= 2)
        .select(*BATCH_KEY, *[F.col(c).cast("bigint") for c in ("deliveries", "contents", "rows_max")])
    )


__all__ = [
    "content_fingerprint", "content_hash", "delivery_index", "final_load_states", "first_in_order",
    "load_decisions", "load_id", "pending_batches", "redeliveries", "refresh_epochs", "row_text", "text_hash",
]
