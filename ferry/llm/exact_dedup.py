"""Exact duplicates by a distributed content sort.

Rows are dealt out by sampled range splitters over (first characters, hash,
identifier) of the normalised text and sorted on disk where needed, so equal
texts stand next to each other.  Each task compares whole neighbouring texts.  A
group of copies may span many tasks: only the runs at a task's borders are then
summed up, a few rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import text_slices
from ferry.session import materialize

_RUNS = pa.schema([("doc_id", pa.int64()), ("text_sha256", pa.string()), ("low_id", pa.int64()),
                   ("size", pa.int64()), ("first", pa.bool_()), ("border", pa.bool_()), ("task", pa.int64())])


def normalised(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _rows(runs: list[tuple], border: bool, task: int) -> Iterator[pa.RecordBatch]:
    for digest, parts in runs:
        ids = pa.concat_arrays(parts)
        n = len(ids)
        first = np.zeros(n, bool)
        first[0] = True
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([digest]).take(pa.array(np.zeros(n, np.int64))),
             pa.array([ids[0].as_py()], pa.int64()).take(pa.array(np.zeros(n, np.int64))),
             pa.array(np.full(n, n)), pa.array(first), pa.array(np.full(n, border)), pa.array(np.full(n, task))],
            schema=_RUNS)


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for b in batches:
        held.append(b)
        n += b.num_rows
        if n >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse a sorted partition into runs of equal texts."""
    task = TaskContext.get().partitionId()

    def runs() -> Iterator[pa.RecordBatch]:
        last_text, last_key, first_key = None, None, None
        held: list[tuple] = []  # runs that share the current range key
        for part in text_slices(batches, "norm"):
            ids, norm = part.column("doc_id"), part.column("norm").cast(pa.binary())
            keys = list(zip(part.column("head").to_pylist(), part.column("tag").to_pylist()))
            new = np.ones(len(norm), bool)
            if len(norm) > 1:
                new[1:] = ~pc.equal(norm.slice(1), norm.slice(0, len(norm) - 1)).to_numpy(zero_copy_only=False)
            new[0] = last_text is None or norm[0].as_py() != last_text
            starts = np.flatnonzero(new).tolist()
            if not new[0]:
                starts = [0, *starts]
            for lo, hi in zip(starts, [*starts[1:], len(norm)]):
                if new[lo]:
                    if keys[lo] != last_key:
                        if held:
                            yield from _rows(held, last_key == first_key, task)
                            held = []
                        last_key = keys[lo]
                        first_key = first_key or last_key
                    held.append((hashlib.sha256(norm[lo].as_buffer()).hexdigest(), []))
                held[-1][1].append(ids.slice(lo, hi - lo))
            last_text = norm[len(norm) - 1].as_py()
        if held:
            yield from _rows(held, True, task)

    return _joined(runs())


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are equal; the smallest ``doc_id`` stays.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    Null and empty texts form one group.  Of repeated rows with one ``doc_id`` the first
    stays.  A null ``doc_id`` stays only in a group without any identifier.  Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("norm"))
    keyed = keyed.select("doc_id", F.substring("norm", 1, 32).alias("head"), F.xxhash64("norm").alias("tag"), "norm")
    by_id = F.col("doc_id").asc_nulls_last()
    ranged = keyed.repartitionByRange("head", "tag", by_id).sortWithinPartitions("head", "tag", "norm", by_id)
    runs = materialize(ranged.mapInArrow(
        _compare_neighbours,
        "doc_id long, text_sha256 string, low_id long, size long, first boolean, border boolean, task long"))
    # At most the runs of two range keys per task: small whatever the input.
    border = (
        runs.where("border AND first").groupBy("text_sha256")
        .agg(F.min(F.struct(F.col("low_id").isNull().alias("none"), "low_id", "task")).alias("low"),
             F.sum("size").alias("total"))
        .select(F.col("text_sha256").alias("sha"), "low", "total")
    )
    out = runs.join(F.broadcast(border), runs.border & (runs.text_sha256 == border.sha), "left")
    return out.select(
        "doc_id",
        F.when(F.col("border"), F.col("low.low_id")).otherwise(F.col("low_id")).alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        (F.col("first") & (~F.col("border") | (F.col("low.task") == F.col("task")))).alias("kept"),
        "text_sha256",
    )
