"""Sinks: target tables, stage, load log and quarantine in one warehouse folder.

Layout under ``root``:

* ``tables/target_id=<id>/``: the stored rows of each target (Parquet, one
  partition per target);
* ``stage/<token>/``: a merged result waiting to be published, and ``stage_log/``: what each one is for;
* ``turns/``: which run writes now (see :mod:`ferry.operators.turns`);
* ``load_log/``: one entry per load and state (``staged``, ``committed``), and one per
  target once its first contents are published (``created``);
* ``quarantine/``: rejected rows with their reasons, and ``released/``: those that were loaded since;
* ``compactions/``: compacted targets that wait to be published (see :mod:`ferry.operators.compact`).

Publishing overwrites exactly the partitions of the targets in the stage
(dynamic partition overwrite), so a table is never read and overwritten by the
same job.  The stage is logged once it is whole and stays until the publish has
ended, so a retry finds it by its exact purpose and finishes the publish from it.  A stage is then
dropped by the process that wrote it; one left by a process that died stays in
``stage/`` after the retry.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators import turns
from ferry.session import checkpoint_dir, materialize, remove_folder
from ferry.sources.batches import batch_number

LOG_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("table_name", T.StringType()),
])
STAGE_LOG_SCHEMA = "name string, path string"
COMPACTION_SCHEMA = "path string, state string"
DELIVERED_SCHEMA = ("target_id long, run_id string, stream_id string, batch_seq long, attempt int, rows long, "
                    "content_sum decimal(38,0), delivered_at timestamp")

#: What identifies a quarantined row; copies of it from redeliveries have the same.
QUARANTINED_ROW = ["target_id", "load_id", "delivery_id", "row_num"]
#: Column of a compaction's stage with the number of the file that a row goes to.
FILE_NUMBER = "_file_number"

#: Partition column of tables that are cut into key ranges, and the table properties that say how.
RANGE_COLUMN = "key_range"
RANGE_KEY_PROPERTY = "ferry.range_key"
RANGE_WIDTH_PROPERTY = "ferry.range_width"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system it lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


def shared_root(spark: SparkSession) -> str:
    """Shared folder for the tables a job writes: the checkpoint folder, else the warehouse folder."""
    return checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")


class Warehouse:
    """Target tables, stage, load log and quarantine under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = os.path.join(root, "tables")
        self.log_path = os.path.join(root, "load_log")
        self.quarantine_path = os.path.join(root, "quarantine")
        self.stage_root = os.path.join(root, "stage")
        self.stage_log_path = os.path.join(root, "stage_log")
        self.delivered_path = os.path.join(root, "delivered")
        self.released_path = os.path.join(root, "released")
        self.compactions_path = os.path.join(root, "compactions")
        self.own_stages: set[str] = set()

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A fresh warehouse folder for one run, under the session's shared folder."""
        return cls(spark, os.path.join(shared_root(spark), "ferry", f"{name}-{uuid.uuid4().hex}"))

    @contextmanager
    def turn(self, lease: float = turns.LEASE) -> Iterator[int]:
        """The right to write to this warehouse, which one run at a time has.

        A compaction that broke off is finished first, so nobody reads or changes half-replaced tables.
        """
        with turns.turn(self.spark, os.path.join(self.root, "turns"), lease) as number:
            self.publish_compaction()
            yield number

    def log_compaction(self, path: str, state: str) -> None:
        self.spark.createDataFrame([(path, state)], COMPACTION_SCHEMA).write.mode("append").parquet(self.compactions_path)

    def publish_compaction(self) -> None:
        """Replace the targets of a staged compaction by its rows, each file number as one file."""
        if not path_exists(self.spark, self.compactions_path):
            return
        log = self.spark.read.schema(COMPACTION_SCHEMA).parquet(self.compactions_path)
        for r in log.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n = 1").collect():  # staged, not published
            staged = self.spark.read.parquet(r.path)
            files = staged.agg(F.max(FILE_NUMBER)).first()[0] + 1
            (staged.repartitionById(files, F.col(FILE_NUMBER)).drop(FILE_NUMBER).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("target_id").parquet(self.tables))
            self.log_compaction(r.path, "published")
            self.drop_stage(r.path)

    def has_tables(self) -> bool:
        """Whether target tables were published here before."""
        return path_exists(self.spark, self.tables)

    def write_quarantine(self, rejects: DataFrame) -> None:
        """Add rejected rows that are not there yet, so that a retry repeats none."""
        if path_exists(self.spark, self.quarantine_path):
            keys = ["target_id", "delivery_id", "attempt", "row_num"]
            known = self.spark.read.parquet(self.quarantine_path).select(*keys).distinct()
            rejects = rejects.join(known, keys, "left_anti")
        rejects.write.mode("append").parquet(self.quarantine_path)

    def read_quarantine(self) -> DataFrame:
        """Rejected rows that have not been released."""
        rejects = self.spark.read.parquet(self.quarantine_path)
        if not path_exists(self.spark, self.released_path):
            return rejects
        return rejects.join(self.spark.read.parquet(self.released_path).distinct(), QUARANTINED_ROW, "left_anti")

    def release(self, rows: DataFrame) -> None:
        """Take rows out of quarantine, with their copies from redeliveries, past and future."""
        rows.select(*QUARANTINED_ROW).distinct().write.mode("append").parquet(self.released_path)

    def log(self, entries: DataFrame, state: str) -> None:
        """Append load-log entries (one per load) in ``state``; columns that ``entries`` lacks are NULL."""
        out = entries.withColumn("state", F.lit(state)).withColumn("logged_at", F.current_timestamp())
        if state != "committed":
            out = out.drop("row_count")
        out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                     for f in LOG_SCHEMA.fields]).write.mode("append").parquet(
            self.log_path
        )

    def read_log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def committed(self) -> DataFrame:
        """Loads already committed (a rerun skips them).

        A first full-refresh batch that comes again has the same load id and a new epoch.
        """
        return self.read_log().where(F.col("state") == "committed").select("target_id", "load_id", "epoch").distinct()

    def created(self) -> list[int]:
        """Targets whose first contents are published as a whole."""
        return [r.target_id for r in self.read_log().where(F.col("state") == "created").select("target_id").distinct().collect()]

    def stage(self, stored: DataFrame, name: str | None = None, partition_by: tuple[str, ...] = ("target_id",)) -> str:
        """Write a result to a fresh stage folder and return its path.

        A ``name`` says what the stage is for.  It is logged after the last row is written, so a
        named stage that the log has is whole.
        """
        path = os.path.join(self.stage_root, uuid.uuid4().hex)
        self.own_stages.add(path)
        stored.write.partitionBy(*partition_by).parquet(path)
        if name is not None:
            self.spark.createDataFrame([(name, path)], STAGE_LOG_SCHEMA).write.mode("append").parquet(self.stage_log_path)
        return path

    def finished_stage(self, name: str) -> str | None:
        """The wholly written stage of exactly this ``name`` that an interrupted publish has left."""
        if not path_exists(self.spark, self.stage_log_path):
            return None
        log = self.spark.read.schema(STAGE_LOG_SCHEMA).parquet(self.stage_log_path)
        left = [r.path for r in log.where(F.col("name") == name).collect() if path_exists(self.spark, r.path)]
        return left[0] if left else None

    def drop_stage(self, path: str) -> None:
        """Delete a stage that this object wrote."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        own = {p for p in self.own_stages if os.path.basename(p) == hpath.getName()}
        if own:
            remove_folder(self.spark, path)
            self.own_stages -= own

    def read_delivered(self) -> DataFrame | None:
        """One row per delivery that earlier runs have applied or skipped.

        A delivery that came in parts has an entry for each state; the fullest counts.
        """
        if not path_exists(self.spark, self.delivered_path):
            return None
        entries = self.spark.read.schema(DELIVERED_SCHEMA).parquet(self.delivered_path)
        content = ["rows", "content_sum"]
        known = [c for c in entries.columns if c not in content]
        return entries.groupBy(*known).agg(F.max(F.struct(*content)).alias("_last")).select(*known, "_last.*")

    def add_delivered(self, index: DataFrame) -> None:
        index.write.mode("append").parquet(self.delivered_path)

    def publish(self, stage_path: str, schema: T.StructType | None = None) -> None:
        """Replace the partitions of the targets present in the stage with its rows."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        staged = reader.parquet(stage_path)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("target_id").parquet(self.tables))

    def write_targets(self, stored: DataFrame, loads: DataFrame | None = None,
                      replaced: list[int] | None = None, name: str | None = None) -> str:
        """Stage, log as staged, publish, log as committed, drop the stage.

        ``replaced`` lists targets whose whole contents the result replaces; one that
        has no rows left is emptied (its partition is overwritten with no rows).
        With a ``name``, a retry publishes the stage that an interrupted attempt of
        that name has left instead of computing the result from half-changed tables;
        the stage then stays until the caller drops it.  Returns the stage's path.
        """
        path = (name and self.finished_stage(name)) or self.stage(stored, name)
        if loads is not None:
            self.log(loads, "staged")
        self.publish(path, stored.schema)
        if replaced:
            staged = self.spark.read.schema(stored.schema).parquet(path)
            staged_ids = {r.target_id for r in staged.select("target_id").distinct().collect()}
            empty = self.spark.createDataFrame([], stored.drop("target_id").schema)
            for tid in sorted(set(replaced) - staged_ids):
                empty.write.mode("overwrite").parquet(os.path.join(self.tables, f"target_id={tid}"))
        if loads is not None:
            self.log(loads, "committed")
        if name is None:
            self.drop_stage(path)
        return path

    def append_loads(self, rows: DataFrame, loads: DataFrame) -> None:
        """Add the rows of ``loads`` that are not in the tables yet (appends and inserts).

        Rows carry their ``load_id``.  After a crash before the log entry, a load may be in
        the tables wholly or in part: only its missing rows are added, so nothing
        lands twice and no existing file is rewritten.
        """
        key = ["target_id", "load_id"]
        new = rows.join(loads.select(*key).distinct(), key, "left_semi")
        if self.has_tables():
            stored = self.read_targets(rows.schema).select(*rows.columns)
            present = stored.join(loads.select(*key).distinct(), key, "left_semi")
            begun = materialize(present.select(*key).distinct())
            if not begun.isEmpty():
                new = new.join(begun, key, "left_anti").unionByName(
                    new.join(begun, key, "left_semi").select(*rows.columns).exceptAll(present.select(*rows.columns)))
        self.log(loads, "staged")
        new.write.mode("append").partitionBy("target_id").parquet(self.tables)
        self.log(loads, "committed")

    def read_targets(self, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.tables)


# ---------------------------------------------------------------------------
# Loads into catalog tables (one table per target).
# ---------------------------------------------------------------------------

def _aligned(df: DataFrame, table: str) -> DataFrame:
    from ferry.operators.conform import align_to_target

    schema = df.sparkSession.table(table).schema
    return align_to_target(df, schema)


def range_settings(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """Key column and width of the key ranges that a table is stored in, if it is."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return (props[RANGE_KEY_PROPERTY], int(props[RANGE_WIDTH_PROPERTY])) if RANGE_KEY_PROPERTY in props else None


def with_ranges(rows: DataFrame, table: str) -> DataFrame:
    """Rows with the number of the key range that they have in ``table``; unchanged if it has no ranges."""
    settings = range_settings(rows.sparkSession, table)
    if settings is None:
        return rows
    key, width = settings
    return rows.withColumn(RANGE_COLUMN, batch_number(F.col(f"`{key}`"), width))


def append(df: DataFrame, table: str) -> None:
    """Append a batch to an existing table (fails when the table is missing); keys are not checked."""
    _aligned(with_ranges(df, table), table).write.insertInto(table)


def truncate_insert(df: DataFrame, table: str, batch_seq: int) -> None:
    """Full refresh: batch 1 replaces the table's contents (even when empty), later batches append."""
    _aligned(df, table).write.insertInto(table, overwrite=batch_seq == 1)


def merge_into(batch: DataFrame, table: str, keys: list[str], update_cols: list[str] | None,
               wh: Warehouse, load_id: str, newer_by: str | None = None) -> None:
    """Upsert a batch into a stored table, once for each ``load_id`` of that table.

    The merged result is written to a stage first (a table cannot be overwritten by
    a query that reads it), then the table is overwritten from the stage.  When that
    breaks off, the table may be empty or torn: calling again with the same
    ``load_id`` publishes the stage and never reads the table.  A load that ``wh``
    logs as committed for the table changes nothing.

    Of a table in key ranges (:func:`ferry.operators.loads.create_ranged_table`) only the
    ranges with keys of the batch are read and written; all other files stay as they are.

    With ``newer_by``, a column of batch and table, a row changes a stored one only if its value there is
    greater, so batches may come in any order.
    """
    spark = batch.sparkSession
    with wh.turn():
        spark.catalog.refreshTable(table)  # another session may have written since
        own = wh.read_log().where((F.col("load_id") == load_id) & F.col("table_name").eqNullSafe(table))
        if not own.where("state = 'committed'").isEmpty():
            return
        path = wh.finished_stage(_merge_name(table, load_id)) or stage_merge(
            batch, table, keys, update_cols, wh, load_id, newer_by)
        staged = spark.read.schema(spark.table(table).schema).parquet(path)
        if RANGE_COLUMN in staged.columns:
            staged = staged.hint("rebalance", RANGE_COLUMN)
        staged.write.insertInto(table, overwrite=True)
        wh.log(spark.createDataFrame([(load_id, table, "upsert", staged.count())],
                                     "load_id string, table_name string, mode string, row_count long"), "committed")
        wh.drop_stage(path)


def _merge_name(table: str, load_id: str) -> str:
    return json.dumps(["merge", table, load_id])


def stage_merge(batch: DataFrame, table: str, keys: list[str], update_cols: list[str] | None,
                wh: Warehouse, load_id: str, newer_by: str | None = None) -> str:
    """First half of :func:`merge_into`: write the merged rows to a stage and return its path."""
    from ferry.operators.merge import upsert

    target, settings = batch.sparkSession.table(table), range_settings(batch.sparkSession, table)
    if settings:
        if settings[0] not in keys:
            raise ValueError(f"{table} is stored in ranges of {settings[0]}, which is no key of this merge")
        batch = materialize(with_ranges(batch, table))
        touched = [r[0] for r in batch.select(RANGE_COLUMN).distinct().collect()]  # at most one number for each range
        target = target.where(F.col(RANGE_COLUMN).isin(touched))
    if newer_by:
        stored = target.select(*keys, F.col(newer_by).alias("_stored"))
        newer = F.col("_stored").isNull() | (F.col(newer_by) > F.col("_stored"))
        batch = batch.join(stored, keys, "left").where(newer).select(*batch.columns)
    merged = upsert(target, _aligned(batch, table), keys, update_cols)
    return wh.stage(merged, _merge_name(table, load_id), partition_by=())
