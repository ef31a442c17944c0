"""Mixing a corpus to target shares of tokens per domain.

Documents belong to domains in part: a classifier fitted on a labelled table gives each
document a posterior over domains.  Projected gradient steps then find nonnegative rates,
one per document, whose expected domain totals match the targets.  Each step needs only
the totals per domain, so rates never leave their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import text_slices, word_hashes
from ferry.llm.language_id import learning_sample
from ferry.session import materialize

SLOT_BITS = 16
#: Labelled documents that the classifier is fitted on, about; more are thinned out by a hash of their id.
TRAINING_DOCS = 8_000
STEPS = 60
#: Relative error of the domain totals at which the steps end.
CLOSE_ENOUGH = 1e-3


@dataclass
class DomainModel:
    domains: list[str]
    words: np.ndarray  # [1 << SLOT_BITS, domains]
    signs: np.ndarray  # [257, domains]: for the share of each byte value, and for repetition
    bias: np.ndarray


def _features(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Word slots, byte shares with the share of repeated words, and the number of tokens (words)."""
    data = (text or "").encode("utf-8", "replace")
    words = word_hashes(text)
    slots = np.unique(words & np.uint32((1 << SLOT_BITS) - 1)).astype(np.int64)
    signs = np.append(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(1, len(data)),
                      1 - len(slots) / max(1, len(words)))
    return slots, np.sqrt(signs), len(data.split())


def _posterior(model: DomainModel, slots: np.ndarray, signs: np.ndarray) -> np.ndarray:
    x = model.words[slots].sum(0) / np.sqrt(max(1, len(slots))) + signs @ model.signs + model.bias
    e = np.exp(x - x.max(initial=-np.inf))
    return e / e.sum()


def fit_domains(labelled: DataFrame, max_docs: int = TRAINING_DOCS, epochs: int = 8, seed: int = 0) -> DomainModel:
    """Logistic regression of ``domain`` on ``text``; rows with a null in either are left out."""
    rows = learning_sample(labelled.select("doc_id", "text", "domain"), max_docs).where("text IS NOT NULL AND domain IS NOT NULL")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            slots, signs, _ = zip(*map(_features, part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("domain"), pa.array([s.astype(np.int32) for s in slots], pa.list_(pa.int32())),
                 pa.array(signs, pa.list_(pa.float64()))], ["doc_id", "domain", "slots", "signs"])

    got = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "domain", "text").mapInArrow(
        features, "doc_id long, domain string, slots array<int>, signs array<double>").toArrow().sort_by("doc_id")
    names = sorted(set(got.column("domain").to_pylist()))
    y = [names.index(d) for d in got.column("domain").to_pylist()]
    lists = got.column("slots").combine_chunks()
    ends, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    signs = got.column("signs").combine_chunks().flatten().to_numpy().reshape(-1, 257)
    model = DomainModel(names, np.zeros((1 << SLOT_BITS, len(names))), np.zeros((257, len(names))), np.zeros(len(names)))
    squares = [np.full_like(p, 1e-3) for p in (model.words, model.signs)]
    rng = np.random.default_rng(seed)
    for _ in range(epochs if len(names) > 1 else 0):
        for n in rng.permutation(len(y)):
            own = flat[ends[n]:ends[n + 1]]
            grad = _posterior(model, own, signs[n])
            grad[y[n]] -= 1
            g = grad / np.sqrt(max(1, len(own)))
            squares[0][own] += g * g
            model.words[own] -= 0.1 * g / np.sqrt(squares[0][own])
            g = signs[n][:, None] * grad
            squares[1] += g * g
            model.signs -= 0.1 * g / np.sqrt(squares[1])
            model.bias -= 0.01 * grad
    model.words = model.words.astype(np.float32)
    return model


def _classify(batches: Iterator[pa.RecordBatch], shared: Broadcast[DomainModel]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        rows = [(n, _posterior(shared.value, slots, signs)) for slots, signs, n in map(_features, part.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("chance"), pa.array([n for n, _ in rows], pa.int64()),
             pa.array([p for _, p in rows], pa.list_(pa.float64()))], ["doc_id", "chance", "tokens", "posterior"])


def _rates(posterior: np.ndarray, moves: list[np.ndarray]) -> np.ndarray:
    """Rates after the given moves: all start at 1 and never fall below 0."""
    rate = np.ones(len(posterior))
    for move in moves:
        rate = np.maximum(0, rate + posterior @ move)
    return rate


def _matrix(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch.column("posterior").flatten().to_numpy().reshape(batch.num_rows, domains)


def _totals(batches: Iterator[pa.RecordBatch], moves: list[np.ndarray], domains: int) -> Iterator[pa.RecordBatch]:
    """Expected tokens per domain, and how they change with each domain's move, summed over the partition."""
    now, change = np.zeros(domains), np.zeros((domains, domains))
    for batch in batches:
        p, tokens = _matrix(batch, domains), batch.column("tokens").to_numpy()
        rate = _rates(p, moves)
        now += (rate * tokens) @ p
        change += (p * (tokens * (rate > 0))[:, None]).T @ p
    yield pa.RecordBatch.from_pydict({"k": np.arange(domains * (domains + 1)), "v": np.concatenate((now, change.ravel()))})


def domain_goals(now: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Tokens to aim for per domain, given those there are and the target shares (sum 1).

    The domain with the largest share is kept whole.  The shares of the others are upper limits, so
    a domain with less text than its share is kept whole too and does not shrink the rest.
    """
    main = max(range(len(now)), key=lambda k: (wanted[k], now[k]))
    rest = np.array([k for k in range(len(now)) if k != main and wanted[k] > 0], np.int64)
    rest = rest[np.argsort(now[rest] / wanted[rest])]
    # The total if the first n of the others, those with least text for their share, are below their limits.
    totals = (now[main] + np.append(0, np.cumsum(now[rest]))) / (1 - np.append(np.cumsum(wanted[rest][::-1])[::-1], 0))
    goal = np.minimum(now, wanted * totals.min())
    goal[main] = now[main]
    return goal


def fit_rates(classified: DataFrame, shares: dict[str, float], domains: list[str]) -> list[np.ndarray]:
    """Moves of projected gradient descent on the squared error of the domain totals.

    The totals to reach are those of ``domain_goals``.  A step is the gradient in the
    metric of the documents' own posteriors.  A step that makes the error larger is taken back and tried at half its size.
    """
    share = np.array([max(0.0, shares.get(d, 0.0)) for d in domains])
    if not share.sum():
        return []
    wanted = share / share.sum()
    moves: list[np.ndarray] = []
    goal, best, size, step = None, np.inf, 1.0, np.zeros(len(domains))
    for _ in range(STEPS):
        rows = classified.select("tokens", "posterior").mapInArrow(
            partial(_totals, moves=[*moves, size * step], domains=len(domains)), "k long, v double").groupBy("k").agg(
            F.sum("v").alias("v")).collect()
        flat = np.array([r.v for r in sorted(rows, key=lambda r: r.k)])
        if not flat.any():
            return []
        now, change = flat[: len(domains)], flat[len(domains):].reshape(len(domains), -1)
        if goal is None:
            goal = domain_goals(now, wanted)
        error = np.abs(goal - now).sum() / max(1.0, goal.sum())
        if error < best * 0.999:
            moves.append(size * step)
            best, size = error, min(1.0, 2 * size)
            step = np.linalg.solve(change + 1e-9 * np.trace(change) * np.eye(len(domains)), goal - now)
        else:
            size /= 2
        if best <= CLOSE_ENOUGH or size < 1e-3:
            break
    return moves


def _apply(batches: Iterator[pa.RecordBatch], moves: list[np.ndarray], domains: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_matrix(batch, domains), moves))], [*batch.schema.names, "rate"])


def _chance() -> Column:
    """A number from 0 to 1 that depends on ``doc_id`` alone."""
    return F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 20)) / float(1 << 20)


def _classified(docs: DataFrame, shared: Broadcast[DomainModel]) -> DataFrame:
    return materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), _chance().alias("chance"), "text").mapInArrow(
        partial(_classify, shared=shared), "doc_id long, chance double, tokens long, posterior array<double>"))


def document_rates(docs: DataFrame, model: DomainModel, shares: dict[str, float]) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` for each row of ``docs``.

    ``shares`` are target shares of tokens per domain, 0 for those not named.  The domain with the largest
    share is kept whole; the other shares are upper limits where a domain has too little text.  ``copies`` is the
    rate rounded up or down by a hash of ``doc_id``, so that totals are right on average.
    Null and empty texts have no tokens; they are classified too.  Other columns are ignored.
    """
    classified = _classified(docs, docs.sparkSession.sparkContext.broadcast(model))
    moves = fit_rates(classified, shares, model.domains)
    rated = classified.mapInArrow(partial(_apply, moves=moves, domains=len(model.domains)),
                                  "doc_id long, chance double, tokens long, posterior array<double>, rate double")
    return rated.select("doc_id", "tokens", "posterior", "rate", F.floor(F.col("rate") + F.col("chance")).cast("int").alias("copies"))


def _repeat(batches: Iterator[pa.RecordBatch], shared: Broadcast[DomainModel], moves: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        p = np.array([_posterior(shared.value, *_features(t)[:2]) for t in part.column("text").to_pylist()])
        copies = np.floor(_rates(p, moves) + part.column(part.num_columns - 1).to_numpy()).astype(np.int64)
        yield part.select(range(part.num_columns - 1)).take(pa.array(np.repeat(np.arange(len(copies)), copies)))


def mix(docs: DataFrame, model: DomainModel, shares: dict[str, float]) -> DataFrame:
    """Rows of ``docs``, all columns, each as often as ``document_rates`` says.

    Texts are classified again where they lie, so that they need not be moved.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    moves = fit_rates(_classified(docs, shared), shares, model.domains)
    return docs.select("*", _chance().alias("__chance")).mapInArrow(partial(_repeat, shared=shared, moves=moves), docs.schema)
