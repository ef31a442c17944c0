"""Keyed merges of one batch into a target: upsert and insert-if-absent.

Rules:

* keys match with plain equality joined by AND; a NULL key part never matches,
  so such a batch row is always inserted;
* on a match only ``update_cols`` change (NULL overwrites); no ``update_cols``
  means every non-key column, an empty list means insert only;
* unmatched batch rows are inserted whole; nothing is deleted;
* repeated keys in the target are each updated; a key held by two different
  batch rows is refused (pass ``order_by`` to keep the last row per key instead).

The match is a left join of the target to the batch's keys plus an anti-join of
the batch to the target's keys, never a full outer join, so a small batch is
broadcast and the target is not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.session import broadcast_if_small, materialize


class DuplicateBatchKey(ValueError):
    """Two different batch rows share a non-null key."""


def _non_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def one_row_per_key(batch: DataFrame, keys: list[str], order_by: str | None = None) -> DataFrame:
    """Refuse (or, with ``order_by``, resolve) batch keys held by different rows.

    Exact repeated rows count once.  With ``order_by`` the row with the greatest
    value of that column is kept per key.  NULL-key rows are kept as they are.
    """
    distinct = batch.dropDuplicates()
    keyed, null_keyed = distinct.where(_non_null(keys)), distinct.where(~_non_null(keys))
    if order_by is not None:
        row = F.struct(*[F.col(c) for c in batch.columns])
        latest = keyed.groupBy(*keys).agg(F.max_by(row, order_by).alias("_r")).select("_r.*")
        return latest.unionByName(null_keyed)
    dup = keyed.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateBatchKey(f"key {[dup[0][k] for k in keys]} is held by {dup[0]['count']} different batch rows")
    return distinct


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update_cols: list[str] | None = None,
           order_by: str | None = None) -> DataFrame:
    """Target rows after merging ``batch`` on ``keys``."""
    batch = one_row_per_key(materialize(batch.select(*target.columns)), keys, order_by)
    upd = [c for c in target.columns if c not in keys] if update_cols is None else list(update_cols)
    if not upd:
        return insert_if_absent(target, batch, keys)
    keyed = batch.where(_non_null(keys))
    incoming = keyed.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in upd], F.lit(True).alias("_hit"))
    joined = target.join(broadcast_if_small(incoming), keys, "left")
    updated = joined.select(
        *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in upd else F.col(c)
          for c in target.columns]
    )
    new = keyed.join(_present_keys(target, keyed, keys), keys, "left_anti")
    return updated.unionByName(new).unionByName(batch.where(~_non_null(keys)))


def _present_keys(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Keys of ``batch`` that ``target`` has.  Only matching rows move when the batch is small."""
    asked = broadcast_if_small(batch.where(_non_null(keys)).select(*keys).distinct())
    return target.select(*keys).join(asked, keys, "left_semi").distinct()


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Target rows plus the batch rows not yet present.

    With ``keys``, a batch row goes in when no target row has its key (NULL keys
    always go in).  Without keys the identity is the whole row, NULLs equal, and
    equal batch rows go in once.
    """
    return target.unionByName(absent_rows(target, batch, keys))


def absent_rows(target: DataFrame, batch: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The batch rows that :func:`insert_if_absent` inserts."""
    batch = batch.select(*target.columns)
    if keys:
        return batch.where(_non_null(keys)).join(_present_keys(target, batch, keys), keys, "left_anti").unionByName(
            batch.where(~_non_null(keys))
        )
    from ferry.plans.sync import anti_join_rows

    return anti_join_rows(batch.distinct(), target, list(target.columns))


def merge_counts(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows an upsert of ``batch`` updates, batch rows it inserts, and rows afterwards.

    One aggregate over the target (matched or not) and the inserted batch rows.
    """
    keyed = batch.where(_non_null(keys)).select(*keys).distinct().withColumn("_m", F.lit(1))
    t = target.join(broadcast_if_small(keyed), keys, "left").select(
        F.lit(1).alias("is_t"), F.coalesce("_m", F.lit(0)).alias("upd"), F.lit(0).alias("ins")
    )
    ins = absent_rows(target, batch, keys).select(F.lit(0).alias("is_t"), F.lit(0).alias("upd"), F.lit(1).alias("ins"))
    return t.unionByName(ins).agg(
        F.sum("upd").cast("bigint").alias("updated"),
        F.sum("ins").cast("bigint").alias("inserted"),
        (F.sum("is_t") + F.sum("ins")).cast("bigint").alias("total"),
    )
