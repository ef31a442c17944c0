"""Apply ordered deliveries to their targets, in every write mode, as set operations.

Deliveries of one target apply in delivery order, but the effect of a whole
history can be computed at once:

* **append**: every distinct (batch identity, content) once, on top of the
  stored rows;
* **truncate_insert**: the last batch-1 delivery empties the target; it and the
  distinct later deliveries remain;
* **upsert**: per key, the target row takes the update columns of the key's last
  delivery row; a key new to the target is inserted from its first delivery row,
  updated by its last one; NULL keys never match and are always inserted;
* **insert**: per key, only the first delivery that carries a key new to the
  target inserts (all its rows with that key); keyless targets insert each
  distinct row not yet stored.

Keys differ by target (``conflict_keys``), so key values are compared as an
array of their exact text, built per row from the target's settings; one plan
serves every target.  Every step is an aggregation or an equi-join on keys that
include the key value or the delivery, so a hot key or a hot target is spread
over tasks (per-key work is partially aggregated before the shuffle).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import jsontext as J
from ferry.operators import conform, replay, skew
from ferry.operators.nested import jsonify_column
from ferry.session import broadcast_if_small, materialize
from ferry.sources.tables import (
    DELIVERED_PAYLOAD, DELIVERY_KEY, STORED_PAYLOAD, STORED_SCHEMA,
)

#: Columns the sync reports show of each stored row.
REPORT_COLUMNS = ["target_id", "record_key", "region_code", "status", "amount", "counter_u64", "event_time", "note"]
SETTING_COLUMNS = ["write_mode", "conflict_keys", "update_cols", "not_null_cols", "amount_precision", "amount_scale"]
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]
#: Columns identifying an exact repeat of a delivered row (a redelivered row keeps
#: its message id, and a row repeated inside a delivery is a copy).
ROW_IDENTITY = ["target_id", "delivery_id", "attempt"]
MODES = ("append", "truncate_insert", "upsert", "insert")


class DuplicateKeyError(ValueError):
    """A merge key held by differing rows of one delivery."""


def settings_of(targets: DataFrame) -> DataFrame:
    return targets.select("target_id", *SETTING_COLUMNS)


def flag_rows(deliveries: DataFrame, settings: DataFrame) -> DataFrame:
    """Delivered rows with their target's settings and the reasons they cannot load."""
    rows = deliveries.join(broadcast_if_small(settings), "target_id", "left")
    return rows.withColumn("reasons", conform.reasons(rows, columns=DELIVERED_PAYLOAD))


def json_column(name: str) -> str:
    """Column holding the JSON text of a nested delivered column, once rendered."""
    return f"_json_{name}"


def with_rendered_json(rows: DataFrame) -> DataFrame:
    """Render every nested delivered column as JSON text once per row.

    Adds the stored text (map entries in stored order) and, for maps, the text
    with sorted entries that content hashes use.
    """
    out = rows
    for f in rows.schema.fields:
        if J.is_nested(f.dataType) and f.name in DELIVERED_PAYLOAD:
            out = out.withColumn(json_column(f.name), J.to_json_text(F.col(f.name), f.dataType, f.name))
            if _has_map(f.dataType):
                out = out.withColumn(json_column(f.name) + "_sorted",
                                     J.to_json_text(F.col(f.name), f.dataType, f.name, sort_map_keys=True))
    return out


def _has_map(dt) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return False


def stored_form(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Conform delivered rows to the stored schema, keeping ``keep`` columns alongside."""
    conformed = {
        "counter_u64": F.col("counter_u64").try_cast("bigint"),
        "ratio": F.col("ratio").cast("double"),
    }
    cols = []
    for f in STORED_SCHEMA.fields:
        if f.name == "load_id":
            c = F.col("load_id") if "load_id" in rows.columns else F.lit(None)
        elif f.name in conformed:
            c = conformed[f.name]
        elif json_column(f.name) in rows.columns:
            c = F.col(json_column(f.name))
        elif J.is_nested(rows.schema[f.name].dataType):
            c = jsonify_column(rows, f.name)
        else:
            c = F.col(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols, *[F.col(k) for k in keep if k not in STORED_COLUMNS])


def key_parts(df: DataFrame, keys: Column, columns: list[str] | None = None) -> Column:
    """Exact text of each key column named in ``keys`` (an array of names), in order.

    ``columns`` are the names that can occur; fewer names let a scan read fewer columns.
    """
    lookup_cols = [c for c in columns or STORED_PAYLOAD if c not in ("tags", "attrs", "geo", "lines")]
    return F.transform(keys, lambda n: conform.column_lookup(df, n, lookup_cols, as_text=True))


def with_keys(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``key`` (array of key text) and ``null_key`` (some part NULL) from ``conflict_keys``."""
    df = df.withColumn("key", key_parts(df, F.col("conflict_keys"), columns))
    return df.withColumn("null_key", F.exists("key", lambda x: x.isNull()))


def update_columns(update_cols: Column, conflict_keys: Column) -> Column:
    """Columns an upsert changes on a match: NULL means every non-key payload column."""
    every = F.array(*[F.lit(c) for c in STORED_PAYLOAD])
    non_key = F.filter(every, lambda c: ~F.array_contains(F.coalesce(conflict_keys, F.array().cast("array<string>")), c))
    return F.coalesce(update_cols, non_key)


@dataclass
class Prepared:
    """Deliveries made ready for every mode: flagged rows and the delivery index.

    ``settings`` and ``applied`` are small (one row per target, one row per
    applied delivery); they are size-checked once and broadcast when small.
    """

    rows: DataFrame
    index: DataFrame
    applied: DataFrame
    starts: DataFrame
    settings: DataFrame
    loadable: DataFrame | None = None

    def loadable_rows(self) -> DataFrame:
        """Accepted rows of applied deliveries in stored form, computed once for every mode."""
        if self.loadable is None:
            rows = self.rows.where(F.size("reasons") == 0).join(
                self.applied.select(*DELIVERY_KEY, "load_id", "ord"), DELIVERY_KEY
            )
            keep = ["write_mode", "delivery_id", "attempt", "run_id", "stream_id", "batch_seq", "row_num", "ord"]
            self.loadable = materialize(stored_form(rows, keep))
        return self.loadable


def prepare(deliveries: DataFrame, targets: DataFrame, earlier: DataFrame | None = None,
            committed: DataFrame | None = None) -> Prepared:
    """Flag rows, fingerprint deliveries and choose the deliveries each mode applies.

    A delivery applies unless an earlier delivery of the same target carried the
    same batch identity and content.  For full-refresh targets only the last
    batch-1 delivery and the later ones count.  The per-delivery index is small
    (one row per delivery) and is materialized once for all modes.

    What is loaded already does not apply again: deliveries of earlier runs
    (``earlier``, one row each) and batches that a load log shows as committed
    (``committed``).  A new first batch of a refresh empties its target, so that
    everything after it applies, loaded before or not.
    """
    return choose(hashed_rows(deliveries, targets), targets, earlier, committed)


def hashed_rows(deliveries: DataFrame, targets: DataFrame) -> DataFrame:
    """Delivered rows with their target's settings, reasons against loading, JSON text and content hash, computed once."""
    rows = with_rendered_json(flag_rows(deliveries, broadcast_if_small(settings_of(targets))))
    content = replay.delivery_content_columns(deliveries)
    rendered = {}
    for c in content:
        if json_column(c) + "_sorted" in rows.columns:
            rendered[c] = json_column(c) + "_sorted"
        elif json_column(c) in rows.columns:
            rendered[c] = json_column(c)
    rows = rows.withColumn("_row_hash", replay.text_hash(replay.row_text_with(rows, content, rendered)))
    nested = [c for c in rendered if c in rows.columns] + [c for c in rows.columns if c.endswith("_sorted")]
    return materialize(rows.drop(*nested))


def choose(rows: DataFrame, targets: DataFrame, earlier: DataFrame | None = None,
           committed: DataFrame | None = None) -> Prepared:
    """Second half of :func:`prepare`: the deliveries of ``rows`` that apply."""
    settings = broadcast_if_small(settings_of(targets))
    index = replay.delivery_index(rows, settings, row_hash="_row_hash", earlier=earlier)
    if committed is not None:
        done = committed.select(*replay.LOGGED_BATCH).distinct().withColumn("_done", F.lit(True))
        index = index.join(done, replay.LOGGED_BATCH, "left")
        index = index.withColumn("is_new", F.col("is_new") & F.col("_done").isNull()).drop("_done")
    index = materialize(index)
    starts = (
        index.where((F.col("write_mode") == "truncate_insert") & (F.col("batch_seq") == 1))
        .groupBy("target_id")
        .agg(F.max("ord").alias("last_start"), F.max_by("is_new", "ord").alias("emptied"))
    )
    j = index.join(broadcast_if_small(starts), "target_id", "left")
    eligible = j.where(F.col("last_start").isNull() | (F.col("ord") >= F.col("last_start")))
    w = Window.partitionBy("target_id", "run_id", "stream_id", "batch_seq", "rows", "content_sum").orderBy("ord")
    applied = eligible.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    applied = applied.where(F.col("is_new") | F.coalesce("emptied", F.lit(False)))
    applied = materialize(applied.select(*DELIVERY_KEY, "write_mode", "load_id", "ord", "rows", "epoch",
                                         (F.col("ord") == F.col("last_start")).alias("is_start")))
    return Prepared(rows, index, broadcast_if_small(applied), starts.where("emptied"), settings)


def applied_rows(p: Prepared, mode: str, keep: list[str]) -> DataFrame:
    """Accepted rows of the applied deliveries of one mode, in stored form."""
    rows = p.loadable_rows().where(F.col("write_mode") == mode)
    return rows.select(*STORED_COLUMNS, *[k for k in dict.fromkeys(keep + ["ord"]) if k not in STORED_COLUMNS])


def _targets_of(target_rows: DataFrame, settings: DataFrame, mode: str) -> DataFrame:
    ids = settings.where(F.col("write_mode") == mode).select("target_id")
    return target_rows.join(ids, "target_id", "left_semi")


def sync_append(p: Prepared, targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Stored rows of the append targets afterwards."""
    new = applied_rows(p, "append", []).select(*STORED_COLUMNS)
    return _targets_of(target_rows, p.settings, "append").select(*STORED_COLUMNS).unionByName(new)


def sync_full_refresh(p: Prepared, targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Stored rows of the full-refresh targets afterwards.

    A target refreshed at least once holds its last refresh and what followed;
    one never refreshed keeps its rows and gains its deliveries like an append.
    """
    new = applied_rows(p, "truncate_insert", []).select(*STORED_COLUMNS)
    kept = _targets_of(target_rows, p.settings, "truncate_insert").join(
        broadcast_if_small(p.starts.select("target_id")), "target_id", "left_anti"
    )
    return kept.select(*STORED_COLUMNS).unionByName(new)


def delivery_key_conflicts(rows: DataFrame) -> DataFrame:
    """Delivery and key pairs held by two or more distinct rows (NULL keys excepted)."""
    return (
        rows.where(~F.col("null_key"))
        .groupBy(*DELIVERY_KEY, "key")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


@dataclass
class UpsertResult:
    stored: DataFrame
    per_key: DataFrame
    null_key_rows: DataFrame


def sync_upsert(p: Prepared, targets: DataFrame, target_rows: DataFrame,
                row_identity: list[str] | None = ROW_IDENTITY, check_keys: bool = True,
                hot_key_rows: int = skew.HOT_KEY_ROWS) -> UpsertResult:
    """Stored rows of the upsert targets afterwards, with per-key merge facts.

    Exact repeated rows of a delivery count once (``row_identity`` names the
    columns that identify a repeat; ``None`` compares whole rows).  A non-null key
    held by two different rows of one delivery fails the job.
    """
    settings = p.settings.where(F.col("write_mode") == "upsert")
    u = with_keys(applied_rows(p, "upsert", ["delivery_id", "attempt", "run_id", "stream_id", "batch_seq", "row_num"])
                  .join(settings, "target_id"))
    if check_keys:
        facts = u.select(*dict.fromkeys([*DELIVERY_KEY, *row_identity, "key", "null_key"])) if row_identity else u
        bad = delivery_key_conflicts(facts.distinct()).limit(1).collect()
        if bad:
            b = bad[0]
            raise DuplicateKeyError(f"target {b.target_id}: key {b.key} held by {b.rows} rows of one delivery")
    payload = STORED_PAYLOAD + ["load_id"]
    row = F.struct(*[F.col(c) for c in payload])
    # Copies of a row within a delivery have the same order and content, so they change neither end.
    per_key = (
        u.where(~F.col("null_key"))
        .groupBy("target_id", "key")
        .agg(F.min_by(row, "ord").alias("first"), F.max_by(row, "ord").alias("last"),
             F.count_distinct("ord").alias("n_deliveries"))
    )
    t = with_keys(_targets_of(target_rows, p.settings, "upsert").select(*STORED_COLUMNS).join(settings, "target_id"))
    t = t.select(*STORED_COLUMNS, "key", "null_key")
    t_counts = t.where(~F.col("null_key")).groupBy("target_id", "key").agg(F.count(F.lit(1)).alias("n_target"))
    updates = settings.select("target_id", update_columns(F.col("update_cols"), F.col("conflict_keys")).alias("upd"))
    per_key = per_key.join(t_counts, ["target_id", "key"], "left").join(updates, "target_id")

    # One join gives both the stored rows, changed or not, and the keys that are new.
    hot = skew.hot_keys(t_counts, ["target_id", "key"], "n_target", hot_key_rows)
    merged = skew.salted_join(t.withColumn("_stored", F.lit(True)), per_key.drop("n_deliveries"), ["target_id", "key"], "full", hot)
    merged = merged.where(F.col("_stored").isNotNull() | F.col("n_target").isNull())

    def value(c: str, updated: Column) -> Column:
        return F.when(F.col("last").isNotNull() & updated, F.col("last")[c]).when(
            F.col("_stored").isNotNull(), F.col(c)).otherwise(F.col("first")[c]).alias(c)

    changed = merged.select("target_id", *[value(c, F.array_contains("upd", c)) for c in STORED_PAYLOAD],
                            value("load_id", F.size("upd") > 0))
    null_rows = u.where(F.col("null_key"))
    null_rows = null_rows.dropDuplicates(row_identity) if row_identity else null_rows.dropDuplicates()
    stored = changed.unionByName(null_rows.select(*STORED_COLUMNS))
    return UpsertResult(stored.select(*STORED_COLUMNS), per_key, null_rows)


def sync_insert_if_absent(p: Prepared, targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Stored rows of the insert targets afterwards.

    Keyed targets: a non-null key new to the target is inserted by the first
    delivery that carries it (all of that delivery's rows with the key); NULL-key
    rows always go in.  Keyless targets: each distinct stored row not yet present
    goes in once.  Existing rows never change.
    """
    existing = _targets_of(target_rows, p.settings, "insert").select(*STORED_COLUMNS)
    return existing.unionByName(inserted_rows(p, target_rows))


def inserted_rows(p: Prepared, target_rows: DataFrame) -> DataFrame:
    """Rows that the insert targets gain (see :func:`sync_insert_if_absent`)."""
    settings = p.settings.where(F.col("write_mode") == "insert").select("target_id", "conflict_keys")
    rows = applied_rows(p, "insert", []).join(settings, "target_id")
    existing = _targets_of(target_rows, p.settings, "insert").select(*STORED_COLUMNS).join(settings, "target_id")

    keyed = with_keys(rows.where(F.col("conflict_keys").isNotNull()))
    have = with_keys(existing.where(F.col("conflict_keys").isNotNull()))
    have_keys = have.where(~F.col("null_key")).select("target_id", "key").distinct()
    first = (
        keyed.where(~F.col("null_key"))
        .groupBy("target_id", "key")
        .agg(F.min("ord").alias("ord"))
        .join(have_keys, ["target_id", "key"], "left_anti")
    )
    new_keyed = keyed.join(first, ["target_id", "key", "ord"], "left_semi")
    null_keyed = keyed.where(F.col("null_key"))

    identity = [c for c in STORED_COLUMNS if c != "load_id"]
    keyless = rows.where(F.col("conflict_keys").isNull())
    distinct_new = keyless.groupBy(*identity).agg(F.min_by("load_id", "ord").alias("load_id"))
    stored_rows = existing.where(F.col("conflict_keys").isNull()).select(*identity)
    new_keyless = anti_join_rows(distinct_new, stored_rows, identity)

    out = new_keyed.select(*STORED_COLUMNS)
    for part in (null_keyed, new_keyless):
        out = out.unionByName(part.select(*STORED_COLUMNS))
    return out


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 over all values of a row.  NULLs are alike, NaNs are alike, and so are both zeros."""
    values = [(F.col(c) + F.lit(0.0).cast(df.schema[c].dataType)).alias(c)
              if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)) else F.col(c) for c in columns]
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*values), exact), 256)


def anti_join_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` with no equal row in ``right`` (all ``columns``, NULLs equal).

    Of ``right`` only a digest per row is moved, never its text.
    """
    stored = right.select(row_digest(right, columns).alias("_digest")).distinct()
    return left.withColumn("_digest", row_digest(left, columns)).join(stored, "_digest", "left_anti").drop("_digest")


def sync_all(p: Prepared, targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Stored rows of every target afterwards, each in its own write mode."""
    parts = [
        sync_append(p, targets, target_rows),
        sync_full_refresh(p, targets, target_rows),
        sync_upsert(p, targets, target_rows).stored,
        sync_insert_if_absent(p, targets, target_rows),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def delivery_summary(p: Prepared) -> DataFrame:
    """Per target: distinct batches, distinct deliveries and rejected rows."""
    per = p.index.groupBy("target_id").agg(
        F.countDistinct("run_id", "stream_id", "batch_seq").alias("batches"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    rejected = p.rows.where(F.size("reasons") > 0).groupBy("target_id").agg(F.count(F.lit(1)).alias("rejected"))
    return per.join(rejected, "target_id", "left")


def sync_report(p: Prepared, targets: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts per target before and after a sync, with delivery counts."""
    b = before.groupBy("target_id").agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.groupBy("target_id").agg(F.count(F.lit(1)).alias("rows_after"))
    s = delivery_summary(p)
    return (
        targets.select("target_id", "write_mode")
        .join(b, "target_id", "left")
        .join(a, "target_id", "left")
        .join(s, "target_id", "left")
        .select(
            "target_id", "write_mode",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("rows_before", "rows_after", "batches", "deliveries", "rejected")],
        )
    )


def merge_outcomes(p: Prepared, targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Per upsert target: deliveries applied and skipped, rows inserted and updated, rows after."""
    res = sync_upsert(p, targets, target_rows)
    upsert_ids = targets.where(F.col("write_mode") == "upsert").select("target_id")
    deliv = p.index.where(F.col("write_mode") == "upsert").groupBy("target_id").agg(
        F.count(F.lit(1)).alias("total")
    )
    applied = p.applied.where(F.col("write_mode") == "upsert").groupBy("target_id").agg(
        F.count(F.lit(1)).alias("applied")
    )
    k = res.per_key
    has_upd = F.size("upd") > 0
    per_key = k.select(
        "target_id",
        F.when(F.col("n_target").isNull(), 1).otherwise(0).alias("ins"),
        F.when(~has_upd, 0)
        .when(F.col("n_target").isNull(), F.col("n_deliveries") - 1)
        .otherwise(F.col("n_deliveries") * F.col("n_target"))
        .alias("upd_rows"),
    ).groupBy("target_id").agg(F.sum("ins").alias("ins"), F.sum("upd_rows").alias("updated"))
    nulls = res.null_key_rows.groupBy("target_id").agg(F.count(F.lit(1)).alias("null_ins"))
    after = res.stored.groupBy("target_id").agg(F.count(F.lit(1)).alias("rows_after"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (
        upsert_ids.join(deliv, "target_id", "left").join(applied, "target_id", "left")
        .join(per_key, "target_id", "left").join(nulls, "target_id", "left").join(after, "target_id", "left")
        .select(
            "target_id", z("applied").alias("applied"),
            (z("total") - z("applied")).alias("skipped"),
            (z("ins") + z("null_ins")).alias("inserted"),
            z("updated").alias("updated"),
            z("rows_after").alias("rows_after"),
        )
    )


def refresh_report(p: Prepared, targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Per full-refresh target: truncations, the last one's time, rows of the final refresh."""
    ids = targets.where(F.col("write_mode") == "truncate_insert").select("target_id")
    starts = p.index.where((F.col("write_mode") == "truncate_insert") & (F.col("batch_seq") == 1))
    per = starts.groupBy("target_id").agg(
        F.countDistinct("run_id", "stream_id", "attempt").alias("truncates"),
        F.max("ord")["delivered_at"].alias("last_truncate"),
    )
    rows = sync_full_refresh(p, targets, target_rows).groupBy("target_id").agg(F.count(F.lit(1)).alias("rows_final"))
    return ids.join(per, "target_id", "left").join(rows, "target_id", "left").select(
        "target_id",
        F.coalesce("truncates", F.lit(0)).cast("bigint").alias("truncates"),
        "last_truncate",
        F.coalesce("rows_final", F.lit(0)).cast("bigint").alias("rows_final"),
    )
