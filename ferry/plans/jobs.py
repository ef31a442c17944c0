"""Jobs over a folder of source tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``<name>.parquet``): the loading
service's inputs (``deliveries``, ``targets``, ``target_rows``, ``load_log``, the
``catalog_*`` views) and reference tables (``orders``, ``lineitem``, ...).  Jobs
that load data write their tables to a fresh warehouse folder under the
session's shared folder and return what they stored, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import jsontext as J
from ferry.functions import typemap
from ferry.operators import compact, conform, replay
from ferry.operators.nested import jsonify_nested, normalize_nested, restore_nested, stringify_map_keys
from ferry.operators.sinks import Warehouse
from ferry.plans import extract, migration, reload, runs, sync
from ferry.session import broadcast_if_small, materialize, spread
from ferry.sources import batches, catalog
from ferry.sources.tables import (
    DELIVERED_PAYLOAD, DELIVERY_KEY, ENVELOPE, STORED_SCHEMA, read_deliveries, table_path,
)


#: Tables whose rows feed per-row text and hash work; their scans are spread over all cores.
TEXT_HEAVY_TABLES = {"target_rows", "conversations", "embeddings"}


def _t(spark: SparkSession, data_dir: str, name: str, heavy: bool = False) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return spread(df) if heavy or name in TEXT_HEAVY_TABLES else df


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_deliveries(spark, table_path(data_dir, "deliveries")))


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.flag_rows(_deliveries(spark, data_dir), sync.settings_of(_t(spark, data_dir, "targets")))


# ---------------------------------------------------------------------------
# Checks and conformance of delivered rows.
# ---------------------------------------------------------------------------

def check_loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected delivered rows with their reasons; accepted rows are written for loading.

    Writes the accepted rows (stored form) and the rejects (with reasons) to a
    fresh warehouse folder and returns the quarantine read back.
    """
    flagged = _flagged(spark, data_dir)
    wh = Warehouse.for_run(spark, "check_loadable")
    accepted = flagged.where(F.size("reasons") == 0)
    sync.stored_form(accepted, []).write.mode("overwrite").partitionBy("target_id").parquet(os.path.join(wh.root, "accepted"))
    rejects = flagged.where(F.size("reasons") > 0).select("target_id", "delivery_id", "attempt", "row_num", "reasons")
    wh.write_quarantine(rejects)
    return wh.read_quarantine().select("target_id", "delivery_id", "attempt", "row_num", "reasons")


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per target, column and reason, counted from the stored quarantine table."""
    rejects = _flagged(spark, data_dir).where(F.size("reasons") > 0)
    wh = Warehouse.for_run(spark, "quarantine")
    wh.write_quarantine(rejects.select("target_id", "delivery_id", "attempt", "row_num", "reasons"))
    reason = F.split("r", ": ", 2)
    return wh.read_quarantine().select("target_id", F.explode("reasons").alias("r")).groupBy(
        "target_id", reason[0].alias("column_path"), reason[1].alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per target and reason (a row with two reasons counts under each)."""
    rejects = _flagged(spark, data_dir).where(F.size("reasons") > 0)
    return rejects.select("target_id", F.explode("reasons").alias("reason")).groupBy("target_id", "reason").agg(
        F.count(F.lit(1)).alias("rows")
    )


def _accepted_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged(spark, data_dir).where(F.size("reasons") == 0)
    keep = [c for c in flagged.columns if c not in STORED_SCHEMA.fieldNames()]
    return sync.stored_form(flagged, keep)


def conform_target_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted delivered rows widened to loadable types, nested columns as JSON text."""
    return _accepted_conformed(spark, data_dir).select(
        "delivery_id", "attempt", "row_num", "counter_u64", "ratio", "tags", "attrs", "geo", "lines"
    )


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, conformed delivered rows given exactly the stored target schema."""
    target_schema = _t(spark, data_dir, "target_rows").schema
    rows = _accepted_conformed(spark, data_dir).drop("load_id")
    settings = [c for c in sync.SETTING_COLUMNS + ["reasons"] if c in rows.columns]
    return conform.align_to_target(rows.drop(*settings), target_schema, droppable=ENVELOPE, fill_null=["load_id"])


def fit_decimal_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each target's lossless decimal type for ``amount`` and how many delivered values fit it."""
    targets = _t(spark, data_dir, "targets")
    d = _deliveries(spark, data_dir).where(F.col("amount").isNotNull()).select("target_id", "amount")
    s = broadcast_if_small(targets.select("target_id", "amount_precision", "amount_scale"))
    fits = typemap.decimal_fits(F.col("amount"), F.col("amount_precision"), F.col("amount_scale"))
    counts = d.join(s, "target_id").groupBy("target_id").agg(
        F.sum(F.when(fits, 1).otherwise(0)).alias("rows_fit"), F.sum(F.when(fits, 0).otherwise(1)).alias("rows_lost")
    )
    declared, reason = typemap.decimal_tier(F.col("amount_precision"), F.col("amount_scale"))
    return targets.join(counts, "target_id", "left").select(
        "target_id", declared.alias("declared_type"), reason.alias("reason"),
        F.coalesce("rows_fit", F.lit(0)).cast("bigint").alias("rows_fit"),
        F.coalesce("rows_lost", F.lit(0)).cast("bigint").alias("rows_lost"),
    )


def conform_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered duration ``hold_us`` as exact seconds (the ``seconds`` policy)."""
    d = _deliveries(spark, data_dir).select("delivery_id", "attempt", "row_num", "hold_us")
    out = conform.conform_intervals(d, policy="seconds", durations=["hold_us"])
    return out.select("delivery_id", "attempt", "row_num", F.col("hold_us").alias("hold_seconds"))


def orders_totalprice_decimal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose total price overflows a ``decimal(7,2)`` column once rounded to cents."""
    o = _t(spark, data_dir, "orders").select("o_totalprice")
    rounded = F.round(F.col("o_totalprice"), 2)
    return o.agg(
        F.count(F.lit(1)).alias("rows_total"),
        F.sum(F.when(F.abs(rounded) >= 100000, 1).otherwise(0)).cast("bigint").alias("rows_overflow"),
        F.sum(F.when(F.col("o_totalprice").isNull(), 1).otherwise(0)).cast("bigint").alias("rows_null"),
    )


def _named_columns(targets: DataFrame, setting: str) -> list[str]:
    """Delivered columns that a setting of any target names (at most the columns there are)."""
    named = {r.c for r in targets.select(F.explode(setting).alias("c")).distinct().collect()}
    return [c for c in DELIVERED_PAYLOAD if c in named]


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows with NULL in a column the target declares NOT NULL, per target and column."""
    targets = _t(spark, data_dir, "targets")
    d = _deliveries(spark, data_dir)
    cols = _named_columns(targets, "not_null_cols")
    if not cols:
        return targets.limit(0).select("target_id", F.lit("").alias("column_name"), F.lit(0).cast("bigint").alias("null_rows"))
    nulls = d.groupBy("target_id").agg(
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(c) for c in cols]
    )
    stacked = nulls.select(
        "target_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])).alias("n"),
    ).select("target_id", "n.column_name", "n.null_rows")
    wanted = targets.select("target_id", F.explode("not_null_cols").alias("column_name")).distinct()
    return wanted.join(stacked, ["target_id", "column_name"], "left").select(
        "target_id", "column_name", F.coalesce("null_rows", F.lit(0)).cast("bigint").alias("null_rows")
    )


def read_deliveries_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """What arrived per target, read with the declared schema (a differing file is refused)."""
    batch = ["target_id", "run_id", "stream_id", "batch_seq"]
    span = [F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last")]
    per_delivery = _deliveries(spark, data_dir).groupBy(*batch, "attempt").agg(
        F.count(F.lit(1)).alias("rows"), F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last")
    )
    per_batch = per_delivery.groupBy(*batch).agg(F.count(F.lit(1)).alias("deliveries"), *span)
    return per_batch.groupBy("target_id").agg(
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("batches"), *span
    ).select("target_id", "rows", "deliveries", "batches", F.col("first").alias("first_delivered"),
             F.col("last").alias("last_delivered"))


def _keyed_deliveries(spark: SparkSession, data_dir: str, modes: tuple[str, ...] | None) -> DataFrame:
    targets = _t(spark, data_dir, "targets").where(F.col("conflict_keys").isNotNull())
    if modes:
        targets = targets.where(F.col("write_mode").isin(*modes))
    d = _deliveries(spark, data_dir).join(
        broadcast_if_small(targets.select("target_id", "conflict_keys")), "target_id"
    )
    return sync.with_keys(d, _named_columns(targets, "conflict_keys"))


def batch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of merge targets held by differing rows inside one delivery."""
    d = _keyed_deliveries(spark, data_dir, ("upsert", "insert")).dropDuplicates(sync.ROW_IDENTITY)
    return sync.delivery_key_conflicts(d).select(
        *DELIVERY_KEY, F.array_join("key", "|").alias("key_text"), F.col("rows").cast("bigint")
    )


def keep_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key and delivery (greatest ``row_num``); rows with a NULL key part all stay."""
    cols = ["row_num", "delivery_id", "record_key", "region_code"]
    d = _keyed_deliveries(spark, data_dir, None)
    latest = d.where(~F.col("null_key")).groupBy(*DELIVERY_KEY, "key").agg(
        F.max_by(F.struct(*cols), "row_num").alias("r")
    ).select(*DELIVERY_KEY, "r.*")
    return latest.unionByName(d.where(F.col("null_key")).select(*DELIVERY_KEY, *cols))


# ---------------------------------------------------------------------------
# Paged extraction.
# ---------------------------------------------------------------------------

def extract_key_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-range batches of width 1,000,000 over the stored target rows."""
    return batches.batch_summary(_t(spark, data_dir, "target_rows"), "record_key", 1_000_000)


def extract_in_even_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries written in about fifty batches of neighbouring record keys; rows and keys of each stored batch."""
    deliveries = _t(spark, data_dir, "deliveries")
    stored = extract.extract(deliveries, "record_key", max(1, -(-deliveries.count() // 50)), Warehouse.for_run(spark, "even_batches"))
    return stored.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.min("record_key").alias("min_key"), F.max("record_key").alias("max_key"))


def orders_key_range_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-range batches of width 4000 over orders."""
    return batches.batch_summary(_t(spark, data_dir, "orders"), "o_orderkey", 4000)


# ---------------------------------------------------------------------------
# Catalog discovery and migration planning.
# ---------------------------------------------------------------------------

def _catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return catalog.catalog_frames(spark, data_dir)


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets, tables and views of the catalog, without the system schema."""
    c = _catalog(spark, data_dir)
    return catalog.discover_tables(c["catalog_schemata"], c["catalog_tables"])


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the discovered tables with nullability and primary-key position."""
    c = _catalog(spark, data_dir)
    return catalog.discover_columns(c["catalog_schemata"], c["catalog_tables"], c["catalog_columns"],
                                    c["catalog_constraints"], c["catalog_key_usage"])


def _discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _catalog(spark, data_dir)
    return catalog.columns_of_discovered(c["catalog_schemata"], c["catalog_tables"], c["catalog_columns"])


def source_type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark read type of every discovered column, by the warehouse read rules."""
    return catalog.source_type_map(_discovered(spark, data_dir))


def plan_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse type each discovered column would be created with on load, or why it cannot load."""
    return catalog.plan_migration(_discovered(spark, data_dir))


def type_inventory_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column and table counts per dataset and read type, to size a migration."""
    return catalog.type_inventory(source_type_map(spark, data_dir))


def keyless_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base tables without a declared primary key (synced by whole-row dedup or append)."""
    c = _catalog(spark, data_dir)
    return catalog.keyless_base_tables(c["catalog_schemata"], c["catalog_tables"], c["catalog_columns"],
                                       c["catalog_constraints"])


def primary_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key columns of each keyed table in key order, for use as merge keys."""
    c = _catalog(spark, data_dir)
    return catalog.primary_key_columns(c["catalog_constraints"], c["catalog_key_usage"])


def unloadable_columns_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the columns that cannot load and the distinct reasons."""
    return catalog.unloadable_columns(_discovered(spark, data_dir))


# ---------------------------------------------------------------------------
# Nested values as JSON text.
# ---------------------------------------------------------------------------

def jsonify_nested_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with its list, map and struct columns as compact JSON text."""
    d = _deliveries(spark, data_dir).select("delivery_id", "attempt", "row_num", "tags", "attrs", "geo", "lines")
    return jsonify_nested(d)


def normalize_nested_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered ``geo`` and ``lines`` with JSON-safe leaves and their nesting kept."""
    d = _deliveries(spark, data_dir).select("delivery_id", "attempt", "row_num", "geo", "lines")
    return normalize_nested(d)


def daily_counts_map_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, a JSON object from event date to row count, dates ascending."""
    per_day = _deliveries(spark, data_dir).groupBy(*DELIVERY_KEY, "event_date").agg(F.count(F.lit(1)).alias("n"))
    dated = F.when(F.col("event_date").isNotNull(), F.struct("event_date", "n"))  # lists leave out NULLs
    maps = per_day.groupBy(*DELIVERY_KEY).agg(F.map_from_entries(F.sort_array(F.collect_list(dated))).alias("counts"))
    mt = T.MapType(T.DateType(), T.LongType())
    return maps.select(*DELIVERY_KEY, J.to_json_text(F.col("counts"), mt, "counts").alias("counts_json"))


def _map_in_order(key: str, value: str) -> Column:
    """Aggregate a group's values into a map whose entries ascend by key."""
    by_key = F.array_sort(F.collect_list(F.struct(key, value)), lambda a, b: F.when(a[key] < b[key], -1).otherwise(1))
    return F.map_from_entries(by_key)


def customer_calendar_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's number of orders by year, day and urgency as one JSON document, ``{}`` without orders."""
    orders = _t(spark, data_dir, "orders").where("o_orderdate IS NOT NULL").groupBy(
        F.col("o_custkey").alias("c_custkey"), F.to_date("o_orderdate").alias("day"),
        F.coalesce(F.col("o_orderpriority") == "1-URGENT", F.lit(False)).alias("urgent")).agg(F.count(F.lit(1)).alias("n"))
    days = orders.groupBy("c_custkey", "day").agg(_map_in_order("urgent", "n").alias("per_day"))
    years = days.groupBy("c_custkey", F.year("day").alias("year")).agg(_map_in_order("day", "per_day").alias("days"))
    calendars = jsonify_nested(stringify_map_keys(
        years.groupBy("c_custkey").agg(_map_in_order("year", "days").alias("calendar"))))
    return _t(spark, data_dir, "customer").select("c_custkey").join(calendars, "c_custkey", "left").select(
        "c_custkey", F.coalesce("calendar", F.lit("{}")).alias("calendar_json"))


def conversations_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation's turns as one JSON array, ascending by turn.

    Each turn is rendered as JSON text on its own row first; grouping then only
    orders and joins texts.
    """
    c = _t(spark, data_dir, "conversations")
    fields = ["turn", "role", "text"]
    st = T.StructType([c.schema[f] for f in fields])
    obj = J.to_json_text(F.struct(*fields), st)
    return c.select("conv_id", *fields, obj.alias("obj")).groupBy("conv_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_turns"),
        F.sort_array(F.collect_list(F.struct(*fields, "obj"))).alias("turns"),
    ).select("conv_id", "n_turns", F.concat(F.lit("["), F.array_join(F.transform("turns", lambda t: t["obj"]), ","),
                                            F.lit("]")).alias("turns_json"))


def conversations_role_map_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations whose role-to-text map would repeat a key (or hold a NULL key)."""
    c = _t(spark, data_dir, "conversations")
    per = c.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("role").alias("n_roles"))
    return per.where(F.col("n_rows") > F.col("n_roles")).select(
        "conv_id", F.col("n_rows").cast("bigint"), F.col("n_roles").cast("bigint")
    )


def embeddings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding vectors as JSON arrays of exactly widened doubles."""
    e = _t(spark, data_dir, "embeddings")
    return e.select("vec_id", J.to_json_text(F.col("embedding"), e.schema["embedding"].dataType, "embedding")
                    .alias("embedding_json"), "label")


def orders_with_lineitems_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its line items nested as one JSON array.

    Each line item is rendered as JSON text on its own row (plain projections),
    then grouped per order, sorted and joined; an order without lines gets ``[]``.
    """
    o = _t(spark, data_dir, "orders").select("o_orderkey")
    li = _t(spark, data_dir, "lineitem", heavy=True)
    fields = ["l_linenumber", "l_partkey", "l_quantity", "l_extendedprice", "l_shipdate"]
    st = T.StructType([li.schema[f] for f in fields])
    obj = J.to_json_text(F.struct(*fields), st)
    lines = li.select("l_orderkey", *fields, obj.alias("obj")).groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list(F.struct(*fields, "obj"))).alias("lines")
    )
    text = F.concat(F.lit("["), F.array_join(F.transform("lines", lambda x: x["obj"]), ","), F.lit("]"))
    return o.join(lines, o.o_orderkey == lines.l_orderkey, "left").select(
        "o_orderkey",
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(text, F.lit("[]")).alias("lines_json"),
    )


# ---------------------------------------------------------------------------
# Fingerprints, replay and the load log.
# ---------------------------------------------------------------------------

def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.delivery_index(_deliveries(spark, data_dir), sync.settings_of(_t(spark, data_dir, "targets")))


def fingerprint_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic load id of every delivery from identity, epoch and content."""
    return _index(spark, data_dir).select(*DELIVERY_KEY, "epoch", F.col("rows").cast("bigint"), "content_sum", "load_id")


def load_once_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load`` or ``skip`` for every delivery, so that a retried batch lands once."""
    return replay.load_decisions(_index(spark, data_dir)).select(*DELIVERY_KEY, "load_id", "action")


def target_content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent checksum of each stored target's rows."""
    tr = _t(spark, data_dir, "target_rows")
    cols = [c for c in tr.columns if c != "load_id"]
    return replay.content_fingerprint(tr, ["target_id"], cols).select(
        "target_id", F.col("rows").cast("bigint"), "content_sum"
    )


def orders_content_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent checksum of orders' (order key, status) content."""
    o = _t(spark, data_dir, "orders")
    text = F.concat(F.col("o_orderkey").cast("string"), F.lit("|"), F.coalesce("o_orderstatus", F.lit("")))
    return o.select(replay.text_hash(text).alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("h").cast("decimal(38,0)").alias("content_sum")
    )


def load_final_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of every logged load despite repeated and late entries."""
    return replay.final_load_states(_t(spark, data_dir, "load_log"))


def load_history_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads committed, failed and left staged per target, and rows committed."""
    states = load_final_state(spark, data_dir)
    per = states.groupBy("target_id").agg(
        *[F.sum(F.when(F.col("state") == s, 1).otherwise(0)).alias(s) for s in ("committed", "failed", "staged")],
        F.sum(F.when(F.col("state") == "committed", F.col("row_count"))).alias("rows_committed"),
    )
    return _t(spark, data_dir, "targets").select("target_id").join(per, "target_id", "left").select(
        "target_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                       for c in ("committed", "failed", "staged", "rows_committed")]
    )


def target_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each target's committed loads lag behind its deliveries."""
    d = _deliveries(spark, data_dir).groupBy("target_id").agg(F.max("delivered_at").alias("last_delivered"))
    log = _t(spark, data_dir, "load_log").where(F.col("state") == "committed").groupBy("target_id").agg(
        F.max("logged_at").alias("last_committed")
    )
    lag = F.floor((F.unix_micros("last_delivered") - F.unix_micros("last_committed")) / F.lit(1_000_000))
    return (
        _t(spark, data_dir, "targets").select("target_id")
        .join(d, "target_id", "left").join(log, "target_id", "left")
        .select("target_id", "last_delivered", "last_committed", lag.cast("bigint").alias("lag_seconds"))
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches delivered more than once and how many distinct contents they carried."""
    return replay.redeliveries(_index(spark, data_dir))


def pending_batches_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered batch identities without a committed entry in the earlier attempt's log."""
    return replay.pending_batches(_index(spark, data_dir), _deliveries(spark, data_dir), _t(spark, data_dir, "load_log"))


# ---------------------------------------------------------------------------
# Syncs.
# ---------------------------------------------------------------------------

def _sync_inputs(spark: SparkSession, data_dir: str, mode: str | None = None):
    """Targets, their stored rows and their prepared deliveries; with ``mode``, only that mode's."""
    targets = _t(spark, data_dir, "targets")
    target_rows = _t(spark, data_dir, "target_rows")
    deliveries = _deliveries(spark, data_dir)
    if mode is not None:
        targets = targets.where(F.col("write_mode") == mode)
        own = broadcast_if_small(targets.select("target_id"))
        deliveries, target_rows = [df.join(own, "target_id", "left_semi") for df in (deliveries, target_rows)]
    return targets, target_rows, sync.prepare(deliveries, targets)


def store_sync(spark: SparkSession, wh: Warehouse, p: sync.Prepared, stored: DataFrame, mode: str | None) -> DataFrame:
    """Quarantine rejects, then publish the targets that have loads not yet committed in ``wh``.

    Loads already committed in the warehouse's log are skipped, so running the
    same deliveries again changes no table.  A target whose first contents were not
    published to the end is written as a whole.  Returns the stored rows read back.
    """
    pending = materialize(runs.loads_of(p, mode).join(wh.committed(), ["target_id", "load_id", "epoch"], "left_anti"))
    settings = p.settings if mode is None else p.settings.where(F.col("write_mode") == mode)
    rejects = runs.rejected_rows(p)
    if mode is not None:
        rejects = rejects.join(broadcast_if_small(settings.select("target_id")), "target_id", "left_semi")
    known = wh.created()
    missing = settings.select("target_id").where(~F.col("target_id").isin(known))
    new = [r.target_id for r in missing.collect()]
    if new:
        own = F.col("target_id").isin(new)
        wh.write_quarantine(rejects.where(own))
        wh.write_targets(stored if not known else stored.where(own), pending.where(own), replaced=new if known or wh.has_tables() else None)
        wh.log(missing.select("target_id", *[F.lit(None).alias(c) for c in (
            "load_id", "run_id", "stream_id", "batch_seq", "epoch", "mode")]), "created")
        pending, stored = pending.where(~own), stored.where(~own)
    if known:
        touched = broadcast_if_small(pending.select("target_id").distinct())
        if touched.limit(1).count() > 0:
            wh.write_quarantine(rejects.join(touched, "target_id", "left_semi"))
            # Appends, inserts and never-refreshed full-refresh targets only add rows.
            adds = p.settings.where(F.col("write_mode").isin("append", "insert")).select("target_id").unionByName(
                p.settings.where(F.col("write_mode") == "truncate_insert").select("target_id")
                .join(p.starts.select("target_id"), "target_id", "left_anti")
            )
            add_loads = pending.join(adds, "target_id", "left_semi")
            wh.append_loads(stored.join(touched, "target_id", "left_semi"), add_loads)
            rewrite = pending.join(adds, "target_id", "left_anti")
            ids = [r.target_id for r in rewrite.select("target_id").distinct().collect()]
            if ids:
                wh.write_targets(stored.where(F.col("target_id").isin(ids)), rewrite, replaced=ids)
    return wh.read_targets(STORED_SCHEMA)


def _store(spark: SparkSession, name: str, p: sync.Prepared, stored: DataFrame, mode: str | None) -> DataFrame:
    return store_sync(spark, Warehouse.for_run(spark, name), p, stored, mode)


def sync_append_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append targets after loading each distinct batch content once; stored rows read back."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "append")
    stored = _store(spark, "sync_append", p, sync.sync_append(p, targets, target_rows), "append")
    return stored.select(*sync.REPORT_COLUMNS)


def sync_full_refresh_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-refresh targets after their latest refresh and the batches that followed it."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "truncate_insert")
    stored = _store(spark, "sync_full_refresh", p, sync.sync_full_refresh(p, targets, target_rows), "truncate_insert")
    return stored.select(*sync.REPORT_COLUMNS)


def sync_upsert_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert targets after merging their deliveries in order on the conflict keys."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "upsert")
    stored = _store(spark, "sync_upsert", p, sync.sync_upsert(p, targets, target_rows).stored, "upsert")
    return stored.select(*sync.REPORT_COLUMNS)


def sync_insert_if_absent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert targets after adding only rows whose key (or whole row, when keyless) is new."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "insert")
    stored = _store(spark, "sync_insert", p, sync.sync_insert_if_absent(p, targets, target_rows), "insert")
    return stored.select(*sync.REPORT_COLUMNS)


def sync_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target synced in its own write mode; row counts per target."""
    targets, target_rows, p = _sync_inputs(spark, data_dir)
    stored = _store(spark, "sync_all", p, sync.sync_all(p, targets, target_rows), None)
    return sync.sync_report(p, targets, target_rows, stored)


def sync_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a full sync adds to and removes from each target, with their number of copies."""
    targets, before, p = _sync_inputs(spark, data_dir)
    after = _store(spark, "change_feed", p, sync.sync_all(p, targets, before), None)
    columns = sync.REPORT_COLUMNS
    moves = after.select(*columns, F.lit(1).alias("n")).unionByName(before.select(*columns, F.lit(-1).alias("n")))
    net = moves.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")
    return net.select("target_id", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"),
                      *columns[1:], F.abs("n").alias("copies"))


def sync_in_weekly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sync a week (from Monday, UTC) into the same tables; each target's growth per run."""
    targets = _t(spark, data_dir, "targets")
    wh = runs.warehouse_with(spark, "weekly", _t(spark, data_dir, "target_rows"))
    monday = F.floor((F.unix_seconds("delivered_at") - 4 * 86400) / (7 * 86400)) * 7 + 4
    deliveries = _deliveries(spark, data_dir).withColumn("week_start", F.date_from_unix_date(monday.cast("int")))
    weeks = sorted(r.week_start for r in deliveries.select("week_start").distinct().collect())
    growth = None
    before = runs.row_counts(wh, "rows_before")
    for week in weeks:
        own = materialize(deliveries.where(F.col("week_start") == week).drop("week_start"))
        p = runs.sync_run(wh, own, targets)
        after = runs.row_counts(wh, "rows_after")
        per = p.index.where("is_new").groupBy("target_id").agg(F.count(F.lit(1)).alias("deliveries"))
        run = per.join(before, "target_id", "left").join(after, "target_id", "left").select(
            F.lit(week).alias("week_start"), "target_id", "deliveries",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after")])
        growth = run if growth is None else growth.unionByName(run)
        before = after.withColumnRenamed("rows_after", "rows_before")
    return growth


def resume_stopped_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load what the log of a stopped sync does not show as committed; the stored rows afterwards."""
    wh = runs.warehouse_with(spark, "resume", _t(spark, data_dir, "target_rows"))
    committed = _t(spark, data_dir, "load_log").where("state = 'committed'")
    runs.sync_run(wh, _deliveries(spark, data_dir), _t(spark, data_dir, "targets"), committed)
    return wh.read_targets(STORED_SCHEMA).select(*sync.REPORT_COLUMNS)


#: Tasks that write loads at the same time; with more loads, some share a file.
LOADS_AT_ONCE = 10_000


def _with_own_files(spark: SparkSession, name: str, target_rows: DataFrame, p: sync.Prepared) -> Warehouse:
    """A warehouse in which each load of the append targets has left a file of its own, as after many small appends."""
    wh = runs.warehouse_with(spark, name, target_rows)
    loads = materialize(runs.loads_of(p, "append"))
    number = F.row_number().over(Window.orderBy("target_id", "load_id")) % LOADS_AT_ONCE
    numbered = materialize(loads.select("target_id", "load_id", number.alias("_load")))
    rows = sync.applied_rows(p, "append", []).select(*STORED_SCHEMA.fieldNames()).join(
        broadcast_if_small(numbered), ["target_id", "load_id"])
    wh.log(loads, "staged")
    tasks = min(LOADS_AT_ONCE, numbered.count() + 1)
    # Each task moves its own files into the tables, instead of all being moved one by one at the end.
    (rows.repartitionById(tasks, F.col("_load")).drop("_load").write.mode("append")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("target_id").parquet(wh.tables))
    wh.log(loads, "committed")
    wh.add_delivered(p.index.select(*replay.FACTS))
    return wh


def compact_append_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small files of the append targets merged; per target its rows, their checksum, and its files before and after."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "append")
    wh = _with_own_files(spark, "compact", target_rows, p)
    columns = [c for c in sync.REPORT_COLUMNS if c != "target_id"]

    def contents() -> DataFrame:
        return materialize(replay.content_fingerprint(wh.read_targets(STORED_SCHEMA), ["target_id"], columns))

    def files(name: str) -> DataFrame:
        return materialize(compact.data_files(wh).groupBy("target_id").agg(F.count(F.lit(1)).alias(name)))

    before, files_before = contents(), files("files_before")
    compact.compact(wh)
    after = contents()
    if not before.exceptAll(after).isEmpty() or not after.exceptAll(before).isEmpty():
        raise compact.ContentChanged("a compacted target has other rows than before")
    out = targets.select("target_id")
    for part in (after, files_before, files("files_after")):
        out = out.join(part, "target_id", "left")
    return out.select("target_id", *[F.coalesce(c, F.lit(0)).cast(out.schema[c].dataType).alias(c)
                                     for c in ("rows", "content_sum", "files_before", "files_after")])


def reload_quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that the append targets take from quarantine once their amounts are widest and no column is NOT NULL."""
    targets = _t(spark, data_dir, "targets").where("write_mode = 'append'")
    own = broadcast_if_small(targets.select("target_id"))
    wh = runs.warehouse_with(spark, "reload", _t(spark, data_dir, "target_rows").join(own, "target_id", "left_semi"))
    runs.sync_run(wh, _deliveries(spark, data_dir).join(own, "target_id", "left_semi"), targets)
    widened = targets.withColumns({"amount_precision": F.lit(38), "amount_scale": F.lit(9), "not_null_cols": F.array().cast("array<string>")})
    return reload.reload_quarantined(wh, widened).select(*sync.REPORT_COLUMNS)


def restore_nested_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries stored with their nested columns as JSON text, and read back with the columns nested again."""
    wh = Warehouse.for_run(spark, "restore_nested")
    path = os.path.join(wh.tables, "deliveries")
    jsonify_nested(_deliveries(spark, data_dir), keep_types=True).write.parquet(path)
    rows = restore_nested(spark.read.parquet(path))
    return rows.select("delivery_id", "attempt", "row_num", "tags", F.map_entries("attrs").alias("attrs"), "geo", "lines", "props", "note")


def compaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads, data files and rows of each append target, each load having added its own files."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "append")
    wh = _with_own_files(spark, "compaction_report", target_rows, p)
    stored = compact.data_files(wh).groupBy("target_id").agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"))
    loads = p.applied.groupBy("target_id").agg(F.count(F.lit(1)).alias("loads"))
    return targets.select("target_id").join(loads, "target_id", "left").join(stored, "target_id", "left").select(
        "target_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("loads", "files", "rows")])


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upsert target: deliveries applied and skipped, rows inserted and updated, rows after."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "upsert")
    return sync.merge_outcomes(p, targets, target_rows)


def refresh_restart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per full-refresh target: truncations, the last one, and the rows of the final refresh."""
    targets, target_rows, p = _sync_inputs(spark, data_dir, "truncate_insert")
    return sync.refresh_report(p, targets, target_rows)


def initial_load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every target fresh from the conformed schema and fill it from its deliveries."""
    from ferry.operators.loads import initial_load

    targets = _t(spark, data_dir, "targets")
    deliveries = _deliveries(spark, data_dir)
    return initial_load(spark, deliveries, targets, Warehouse.for_run(spark, "initial_load"))


def conform_and_append_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineitem conformed to loadable types, appended to a new empty table, read back."""
    from ferry.operators.loads import append_to_new_table

    li = conform.conform_target(_t(spark, data_dir, "lineitem"))
    return append_to_new_table(spark, li, Warehouse.for_run(spark, "lineitem"), "lineitem")

#: Tables that a migration of the whole dataset copies.
DATASET = ["customer", "supplier", "part", "orders", "lineitem", "nation", "region", "events",
           "documents", "embeddings", "pages", "labels", "conversations"]


def migrate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the dataset copied to a new target; stored rows and checksum of each, equal to the source's."""
    tables = {name: _t(spark, data_dir, name, heavy=True) for name in DATASET}
    return migration.migrate(Warehouse.for_run(spark, "migrate_dataset"), tables)


def stream_sync_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries read as a stream and applied to every target; the stored rows afterwards."""
    from ferry.streaming.stream_sync import stream_table, sync_stream

    wh = Warehouse.for_run(spark, "stream_sync")
    stream = stream_table(spark, data_dir, "deliveries", read_deliveries(spark, table_path(data_dir, "deliveries")).schema)
    query, wh = sync_stream(stream, _t(spark, data_dir, "targets"), _t(spark, data_dir, "target_rows"),
                            wh.root, os.path.join(wh.root, "_checkpoint"))
    query.awaitTermination()
    return wh.read_targets(STORED_SCHEMA).select(*sync.REPORT_COLUMNS)


def sync_rerun_is_noop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sync twice into one warehouse; per target, what the second run changed.

    ``loads_second`` counts loads the second run published (0 when every load was
    already committed); ``same_content`` compares order-independent checksums of
    the stored rows after each run.
    """
    targets, target_rows, p = _sync_inputs(spark, data_dir)
    wh = Warehouse.for_run(spark, "sync_rerun")
    stored = sync.sync_all(p, targets, target_rows)
    cols = [c for c in STORED_SCHEMA.fieldNames() if c != "load_id"]

    def run() -> DataFrame:
        rows = spread(store_sync(spark, wh, p, stored, None), splits_per_core=4)
        return materialize(replay.content_fingerprint(rows, ["target_id"], cols))

    first = run()
    committed_before = wh.committed().count()
    second = run()
    loads_second = wh.committed().count() - committed_before
    return (
        targets.select("target_id")
        .join(first.select("target_id", F.col("rows").alias("rows_first"), F.col("content_sum").alias("c1")),
              "target_id", "left")
        .join(second.select("target_id", F.col("rows").alias("rows_second"), F.col("content_sum").alias("c2")),
              "target_id", "left")
        .select(
            "target_id",
            F.coalesce("rows_first", F.lit(0)).cast("bigint").alias("rows_first"),
            F.coalesce("rows_second", F.lit(0)).cast("bigint").alias("rows_second"),
            F.lit(loads_second).cast("bigint").alias("loads_second"),
            F.col("c1").eqNullSafe(F.col("c2")).alias("same_content"),
        )
    )
