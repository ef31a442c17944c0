"""Whitening of embeddings by their principal components.

The components are singular vectors of the centred vectors, found by Golub-Kahan-Lanczos
bidiagonalisation.  Every step takes one pass over the vectors, in which each task multiplies
its centred rows by a vector and their transpose by the product; only sums as long as one
vector leave the tasks.  The small bidiagonal matrix is decomposed at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ferry.session import materialize

#: Vectors in a block, which a task works on at a time.
BLOCK_ROWS = 4096
#: Task results that go straight to the driver; more are added up in tasks first.
DIRECT_SUMS = 64
#: Share of the largest deviation below which a direction has none.
NO_DEVIATION = 1e-12
#: Error of a component, relative to the largest deviation, at which the search for it ends.
TOLERANCE = 1e-13


@dataclass
class Centre:
    """Number of vectors, exact sum of each dimension, and the largest size of an entry."""

    n: int
    sums: np.ndarray
    largest: int

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` in whole numbers: the centred rows times ``n``."""
        return self.n * x.astype(np.int64 if 2 * self.n * self.largest < 1 << 63 else object) - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x).astype(np.float64) / self.n


def scaled(vectors: DataFrame, scale: int, shift: int) -> DataFrame:
    """Vectors as integers ``floor(scale * entry) + shift``.

    Left out are vectors that are null or empty, and those with an entry that is null, not finite
    or beyond the range of long integers.
    """
    limit = float((1 << 62) // scale)
    value = F.transform("embedding", lambda c: F.try_add(F.floor(F.lit(scale) * c.cast("double")), F.lit(shift)))
    whole = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < limit), F.lit(False)))
    return vectors.where(whole & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("x"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matrices of up to ``BLOCK_ROWS`` vectors of one length, in the smaller integer type that holds them."""
    for batch in batches:
        lists = batch.column("x")
        dims, flat = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        starts = np.cumsum(dims) - dims
        for length in np.unique(dims).tolist():
            own = np.flatnonzero(dims == length)
            for lo in range(0, len(own), BLOCK_ROWS):
                rows = own[lo:lo + BLOCK_ROWS]
                x = flat[starts[rows][:, None] + np.arange(length)]
                kind = "<i4" if np.abs(x).max() < 1 << 31 else "<i8"
                ids = pa.ListArray.from_arrays([0, len(rows)], batch.column("vec_id").take(pa.array(rows)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length], pa.int32()), ids, pa.array([kind]), pa.array([x.astype(kind).tobytes()], pa.binary())],
                    ["dims", "ids", "kind", "x"])


def _total(blocks: RDD, work: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """Sum over all blocks of ``work``, which turns a matrix into an array of numbers of fixed size.

    Each task adds up its own blocks; where there are many tasks, others add up their sums.
    """
    def add_up(rows: Iterator[Row]) -> Iterator[np.ndarray]:
        own = [work(np.frombuffer(r.x, r.kind).reshape(-1, dims)) for r in rows]
        return iter([np.sum(own, axis=0)] if own else [])

    sums = blocks.mapPartitions(add_up)
    return sums.treeReduce(np.add, depth=2 if sums.getNumPartitions() > DIRECT_SUMS else 1)


def _square_sum(x: np.ndarray, centre: Centre) -> np.ndarray:
    return np.array([(centre.centred(x) ** 2).sum()])


def _products(x: np.ndarray, centre: Centre, v: np.ndarray) -> np.ndarray:
    """For centred rows X: the entries of Xᵀ(Xv), and the squared length of Xv."""
    rows = centre.centred(x)
    u = rows @ v
    return np.append(rows.T @ u, u @ u)


def _covariance(x: np.ndarray, centre: Centre, factors: np.ndarray) -> np.ndarray:
    values = centre.centred(x) @ factors
    return (values.T @ values).ravel() / centre.n


def _orthogonal(v: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """``v`` without its parts along ``others``; twice, since the first time leaves rounding errors."""
    for _ in range(2):
        for o in others:
            v = v - (o @ v) * o
    return v


def singular_vectors(multiply: Callable[[np.ndarray], np.ndarray], dims: int, square_sum: float,
                     count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a matrix X of ``dims`` columns, and their right vectors.

    ``multiply(p)`` gives the entries of Xᵀ(Xp) and the squared length of Xp; ``square_sum`` is the
    sum of all squared entries of X.  A left vector u is as long as X, so it is kept as the
    short vector p with u = Xp, together with Xᵀu; both sides are then fully
    reorthogonalised without another pass.  The search ends when the vectors are exact and
    everything not yet found together is smaller than the last of them, so values that occur several times are found as often.
    """
    rng = np.random.default_rng(0)
    size = np.sqrt(square_sum)
    right: list[np.ndarray] = []
    left: list[tuple[np.ndarray, np.ndarray]] = []  # p and Xᵀu
    upper = np.zeros((dims, dims))
    v, beta = _orthogonal(rng.normal(size=dims), right), 0.0
    while True:
        k = len(right)
        v = _orthogonal(v / np.linalg.norm(v), right)
        right.append(v / np.linalg.norm(v))
        p = right[k]
        if k:
            upper[k - 1, k] = beta
            p = p - beta * left[k - 1][0]
        for _ in range(2):
            for q, back in left:
                p = p - (back @ p) * q
        *back, length = multiply(p)
        alpha = np.sqrt(max(0.0, length))
        if alpha > NO_DEVIATION * size:
            upper[k, k] = alpha
            left.append((p / alpha, np.array(back) / alpha))
        else:  # X adds nothing in this direction
            left.append((np.zeros(dims), np.zeros(dims)))
        v = _orthogonal(left[k][1], right)
        beta = float(np.linalg.norm(v))
        small, values, turns = np.linalg.svd(upper[:k + 1, :k + 1])
        found = min(count, k + 1)
        exact = beta * np.abs(small[k, :found]).max() <= TOLERANCE * values[0]
        missing = square_sum - float((upper ** 2).sum())
        if k + 1 == dims or (found == count and exact and missing < values[found - 1] ** 2):
            return values[:found], turns[:found] @ np.array(right)
        if beta <= NO_DEVIATION * size:  # nothing left on this side: go on in a new direction
            v, beta = _orthogonal(rng.normal(size=dims), right), 0.0


def _whitened(batches: Iterator[pa.RecordBatch], centre: Centre, factors: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per vector: its exact squared distance from the mean times n², and its place along each component."""
    dims, count = factors.shape
    for batch in batches:
        for ids, kind, matrix in zip(*map(batch.column, ("ids", "kind", "x"))):
            x = np.frombuffer(matrix.as_buffer(), kind.as_py()).reshape(-1, dims)
            offsets = centre.offsets(x)
            exact = offsets if int(np.abs(offsets).max()) ** 2 * dims < 1 << 63 else offsets.astype(object)
            values = pa.array((centre.centred(x) @ factors).ravel())
            yield pa.RecordBatch.from_arrays(
                [ids.values, pa.array([str(s) for s in (exact ** 2).sum(1)]),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count, values)],
                ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """Vectors along their principal components, each with variance 1.

    Entries become integers first, so that sums are exact; :func:`scaled` says which vectors are
    left out.  If lengths differ, only vectors of the most frequent length take part (the greater one on a tie).
    Returns one row per vector and component: ``vec_id``; ``component``, from 1 by falling
    variance; ``n``, the number of vectors; ``deviation``, the exact squared distance from the
    mean times n² (null beyond 38 digits); ``whitened``; ``explained``, the component's share of
    all variance; and ``identity_error``, how far the covariance of all results is from the identity.

    Directions without variance are no components, so equal vectors or a single one give no
    rows, as does an empty table.  Repeated rows count as often as they occur; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = scaled(vectors, scale, shift)
    blocks = materialize(rows.mapInArrow(_blocks, "dims int, ids array<long>, kind string, x binary"))
    usual = blocks.groupBy("dims").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    result = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if usual is None:
        return spark.createDataFrame([], result)
    dims, blocks = usual.dims, blocks.where(F.col("dims") == usual.dims)
    entries = rows.where(F.size("x") == dims).select(F.posexplode("x").alias("slot", "x"))
    sums = entries.groupBy("slot").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("sum"), F.min("x").alias("low"),
                                       F.max("x").alias("high")).orderBy("slot").collect()
    whole = [int(r["sum"]) for r in sums]
    centre = Centre(usual.n, np.array(whole, np.int64 if max(map(abs, whole)) < 1 << 62 else object),
                    max(max(-r.low, r.high) for r in sums))
    matrices = blocks.select("kind", "x").rdd
    square_sum = float(_total(matrices, partial(_square_sum, centre=centre), dims)[0])
    if not square_sum:
        return spark.createDataFrame([], result)
    values, found = singular_vectors(lambda v: _total(matrices, partial(_products, centre=centre, v=v), dims),
                                     dims, square_sum, min(components, dims))
    real = values > np.sqrt(NO_DEVIATION) * values[0]
    values, found = values[real], found[real]
    factors = found.T * (np.sqrt(centre.n) / values)
    covariance = _total(matrices, partial(_covariance, centre=centre, factors=factors), dims)
    error = float(np.abs(covariance - np.eye(len(values)).ravel()).max())
    explained = F.array(*[F.lit(float(v)) for v in values ** 2 / square_sum])
    out = blocks.select("kind", "ids", "x").mapInArrow(
        partial(_whitened, centre=centre, factors=factors), "vec_id long, deviation string, whitened array<double>")
    return out.select("vec_id", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
                      F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(centre.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
