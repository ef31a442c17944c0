"""Exact nearest vectors by inner product, with a vector-approximation scan.

Each vector is rounded down to a grid of cells that fit in one byte per dimension.  A
product with the cells gives a lower and an upper bound of the true score.  Exact vectors
are then read in the order of their bounds, until no unread one can enter the result.
Rows and queries meet in blocks of bounded size, so neither side has to fit anywhere whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_BLOCK = 4096
QUERY_BLOCK = 4096
_BLOCK = "dim int, ids binary, vectors binary"


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of up to ``size`` vectors of one length; vectors with null or non-finite components are left out."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(dim: int, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"dim": pa.array([dim], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()),
             "vectors": pa.array([np.ascontiguousarray(vectors).tobytes()], pa.binary())})

    for batch in batches:
        lists = batch.column("embedding")
        lengths = np.diff(lists.offsets.to_numpy())
        lengths[lists.is_null().to_numpy(zero_copy_only=False)] = 0
        flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        own = np.repeat(np.arange(len(lengths)), lengths)
        bad = np.zeros(len(lengths), bool)
        bad[own[~np.isfinite(flat)]] = True
        bad |= batch.column("vec_id").is_null().to_numpy(zero_copy_only=False)
        whole = np.floor(256 * np.where(np.isfinite(flat), flat, 0)).astype(np.int64)
        ids = np.array(batch.column("vec_id").fill_null(0), np.int64)
        for dim in np.unique(lengths[lengths > 0]).tolist():
            some = (lengths == dim) & ~bad
            if some.any():
                waiting.setdefault(dim, []).append((ids[some], whole[some[own]].reshape(-1, dim)))
                ready = waiting[dim]
                if sum(len(i) for i, _ in ready) >= size:
                    i, v = np.concatenate([x for x, _ in ready]), np.concatenate([x for _, x in ready])
                    full = len(i) // size * size
                    for lo in range(0, full, size):
                        yield block(dim, i[lo:lo + size], v[lo:lo + size])
                    waiting[dim] = [(i[full:], v[full:])]
    for dim, ready in waiting.items():
        i, v = np.concatenate([x for x, _ in ready]), np.concatenate([x for _, x in ready])
        if len(i):
            yield block(dim, i, v)


def best_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ``k`` rows with the highest inner product, ties to smaller ids."""
    shift = max(0, int(np.abs(vectors).max(initial=0)).bit_length() - 7)
    cells = (vectors >> shift).astype(np.int8)
    step = 1 << shift
    largest = float(np.abs(queries).max(initial=0)) * 128 * vectors.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64
    grid = cells.astype(kind).T
    for lo in range(0, len(queries), 512):
        some = queries[lo:lo + 512]
        # A component is the cell's lower edge plus 0 to step - 1.
        low = (some.astype(kind) @ grid).astype(np.float64) * step
        below = np.minimum(some, 0).sum(1) * (step - 1.0)
        above = np.maximum(some, 0).sum(1) * (step - 1.0) + (0 if kind is np.float32 else largest * step * 1e-12)
        for n, q in enumerate(some):
            upper = low[n] + above[n]
            upper[ids == query_ids[lo + n]] = -np.inf
            if len(ids) > k:
                kth = np.partition(low[n] + below[n], -k - 1)[-k - 1]  # one of them may be the query itself
                near = np.flatnonzero((upper >= kth) & (upper > -np.inf))
            else:
                near = np.flatnonzero(upper > -np.inf)
            near = near[np.argsort(-upper[near])]
            got_ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for at in range(0, len(near), 32):
                if len(scores) == k and upper[near[at]] < scores[-1]:
                    break
                read = near[at:at + 32]
                got_ids, scores = np.concatenate((got_ids, ids[read])), np.concatenate((scores, vectors[read] @ q))
                order = np.lexsort((got_ids, -scores))[:k]
                got_ids, scores = got_ids[order], scores[order]
            yield int(query_ids[lo + n]), got_ids, scores


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            dim = row["dim"]
            parts = [np.frombuffer(row[c], np.int64) for c in ("ids", "vectors", "query_ids", "queries")]
            found = list(best_in_block(parts[0], parts[1].reshape(-1, dim), parts[2], parts[3].reshape(-1, dim), k))
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64),
                "vec_id": np.concatenate([i for _, i, _ in found]), "score": np.concatenate([s for _, _, s in found])})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both frames have ``vec_id`` and ``embedding``.  Components are compared as
    floor(256 x).  Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller ``vec_id``, and rows with the query's own id are passed over.  Vectors that are
    null, empty or hold null or non-finite components take no part; vectors of different
    lengths are not compared.  Other columns are ignored.
    """
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    parts = -(-max(1, queries.count()) // QUERY_BLOCK)
    rows = vectors.select(*columns).mapInArrow(lambda b: _blocks(b, ROW_BLOCK), _BLOCK)
    asked = queries.select(*columns).repartition(parts).mapInArrow(lambda b: _blocks(b, QUERY_BLOCK), _BLOCK).select(
        "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.spark_partition_id().alias("part"))
    pairs = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(asked, ["dim", "part"])
    found = pairs.select("dim", "ids", "vectors", "query_ids", "queries").mapInArrow(
        lambda b: _search(b, k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
