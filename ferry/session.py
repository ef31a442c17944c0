"""Session helpers: recommended settings and lineage cuts.

Jobs never create their own session; they take the caller's.  ``materialize``
writes an intermediate result to the cluster's checkpoint folder
(``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which is shared
storage, so a lost executor does not force a recomputation from the sources.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Settings the jobs are designed for.  ``session_settings`` only reports them;
#: the caller decides.  Adaptive execution re-plans joins from runtime sizes and
#: splits skewed join partitions (one record key may hold a large share of rows).
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "EXCEPTION",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def session_settings(spark: SparkSession) -> dict[str, str | None]:
    """Current values of the recommended settings (for run reports)."""
    return {k: spark.conf.get(k, None) for k in RECOMMENDED_SETTINGS}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    return None


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder configured the result is written there (reliable
    checkpoint, survives executor loss).  Without one it is persisted to memory
    and disk, which is still correct, only recomputed after a loss.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


#: Size under which a frame is broadcast to every task instead of shuffled.
BROADCAST_MAX_BYTES = 64 << 20


def _row_bytes(df: DataFrame) -> Column:
    """About the bytes that a row takes: the length of text, binary and nested values, and 16 for every column."""
    size = F.lit(16 * len(df.columns))
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType)):
            value = F.col(f"`{f.name}`")
            text = value if isinstance(f.dataType, (T.StringType, T.BinaryType)) else value.cast("string")
            size = size + F.coalesce(F.octet_length(text), F.lit(0))
    return size.cast("bigint")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast-hint ``df`` only after measuring that it has at most ``max_bytes``.

    Beyond the bound the frame is returned as is and the join shuffles both sides
    (sort-merge, with adaptive skew splitting).  Use it on frames that are cheap
    to read: configuration tables or materialized batches and summaries.
    """
    if getattr(df, "_ferry_small", None) is not None:
        return df
    small = (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= max_bytes
    out = F.broadcast(df) if small else df
    out._ferry_small = small
    return out


#: Splits from which a scan counts as parallel enough, however many cores there are.
ENOUGH_SPLITS = 64


def spread(df: DataFrame, splits_per_core: int = 1) -> DataFrame:
    """Repartition a scan of few splits that leaves cores idle.

    A single unsplittable file (one Parquet row group) would otherwise run its whole
    CPU-heavy plan in one task.  A scan of ``ENOUGH_SPLITS`` or more is returned
    unchanged, so no more than a few GB are ever moved for this.  Ask for more
    ``splits_per_core`` where files differ much in size, as those of target tables do.
    """
    splits = splits_per_core * df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(splits, ENOUGH_SPLITS):
        return df.repartition(splits)
    return df
