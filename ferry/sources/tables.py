"""Scans: tables by name or path, and files read against a declared schema."""

from __future__ import annotations

import os

import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Declared schema of delivered source rows: the batch envelope, then the payload.
DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("target_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("stream_id", T.StringType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("record_key", T.LongType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 9)),
    T.StructField("counter_u64", T.DecimalType(20, 0)),
    T.StructField("score", T.DoubleType()),
    T.StructField("ratio", T.FloatType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("local_time", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("hold_us", T.LongType()),
    T.StructField("blob", T.BinaryType()),
    T.StructField("note", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geo", T.StructType([
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ])),
    T.StructField("lines", T.ArrayType(T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("shipped_at", T.TimestampType()),
    ]))),
])

#: Columns that identify a delivery (one delivered attempt of one batch).
DELIVERY_KEY = ["target_id", "run_id", "stream_id", "batch_seq", "attempt"]
#: Columns that identify a batch; its deliveries differ in ``attempt``.
BATCH_KEY = ["target_id", "run_id", "stream_id", "batch_seq"]
#: Envelope columns: delivery bookkeeping that is not stored in a target.
ENVELOPE = ["delivery_id", "run_id", "stream_id", "batch_seq", "attempt", "row_num", "delivered_at"]
#: Order in which a target's deliveries are applied.
DELIVERY_ORDER = ["delivered_at", "run_id", "stream_id", "batch_seq", "attempt"]


class SchemaMismatch(ValueError):
    """A file's schema differs from the declared one."""


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, source: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a table by catalog name (``catalog.db.table``) or by path.

    A path is any source containing ``/`` or ``:``; Parquet is assumed.  Column
    selection is a projection on the scan, so only those columns are read.
    """
    if "/" in source or ":" in source:
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, key: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None, **options: str) -> DataFrame:
    """Scan a table over JDBC, split into ``partitions`` key ranges when ``key`` is given.

    Each partition is one range query on ``key`` (a numeric column), so the
    source is read in parallel and filters and column selections on the frame
    are pushed into the queries.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if key is not None:
        reader = (reader.option("partitionColumn", key).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions or 1)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def schema_differences(found: T.StructType, declared: T.StructType, allow_extra: bool = False) -> list[str]:
    """Human-readable differences between a file schema and a declared schema."""
    got = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif _strip_nullability(got[f.name]) != _strip_nullability(f.dataType):
            problems.append(
                f"column {f.name}: found {got[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if not allow_extra:
        names = {f.name for f in declared.fields}
        problems.extend(f"undeclared column {n}" for n in got if n not in names)
    return problems


def read_declared(spark: SparkSession, path: str, schema: T.StructType, allow_extra: bool = False) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, refusing a file that differs.

    File schemas come from the Parquet footers (no rows are read) and every
    distinct one is compared with ``schema`` before any row is scanned; nothing
    is inferred.
    """
    for file in one_file_per_schema(spark, path):
        problems = schema_differences(spark.read.parquet(file).schema, schema, allow_extra)
        if problems:
            raise SchemaMismatch(f"{file}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def one_file_per_schema(spark: SparkSession, path: str) -> list[str]:
    """One file for each distinct Parquet schema in a table; tasks read the footers."""
    files = spark.read.parquet(path).inputFiles()
    if len(files) < 2:
        return files or [path]

    def footers(batches):
        for names in batches:
            found = []
            for uri in names["file"]:
                fs, name = pafs.FileSystem.from_uri(uri)
                found.append(str(pq.read_schema(name, filesystem=fs).remove_metadata()))
            yield names.assign(columns=found)

    listed = spark.createDataFrame([(f,) for f in files], "file string")
    listed = listed.repartition(min(len(files), spark.sparkContext.defaultParallelism))
    seen = listed.mapInPandas(footers, "file string, columns string").groupBy("columns").agg(F.min("file").alias("file"))
    return [r.file for r in seen.collect()]


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Delivered source rows, validated against :data:`DELIVERIES_SCHEMA`."""
    return read_declared(spark, path, DELIVERIES_SCHEMA)


#: Stored schema of a target table: delivered payload conformed to warehouse
#: types (unsigned counter as bigint, float as double, nested values as JSON
#: text) plus the load that wrote the row.  Fixed before the first load and never
#: inferred from a batch.
STORED_SCHEMA = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("record_key", T.LongType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 9)),
    T.StructField("counter_u64", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("local_time", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("hold_us", T.LongType()),
    T.StructField("blob", T.BinaryType()),
    T.StructField("note", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("attrs", T.StringType()),
    T.StructField("geo", T.StringType()),
    T.StructField("lines", T.StringType()),
    T.StructField("load_id", T.StringType()),
])

#: Stored columns that carry payload (everything but the target and the load).
STORED_PAYLOAD = [f.name for f in STORED_SCHEMA.fields if f.name not in ("target_id", "load_id")]
#: Delivered payload columns, as declared.
DELIVERED_PAYLOAD = [f.name for f in DELIVERIES_SCHEMA.fields if f.name not in ENVELOPE and f.name != "target_id"]
#: Settings of a target that drive loading.
SETTINGS = ["target_id", "target_name", "write_mode", "conflict_keys", "update_cols", "not_null_cols",
            "amount_precision", "amount_scale"]
