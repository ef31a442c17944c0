"""Toxicity scores from a convolutional text classifier trained in numpy.

Words are hashed to embeddings, whole and by their beginnings, so that inflected forms are alike.  Filters over one, two and three neighbouring words
are max-pooled over the whole text, so one insulting phrase counts in a text of any
length.  Thresholds are set per language, which is itself guessed from the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import segment_starts, text_slices, words_of
from ferry.llm.language_id import learning_sample

WORD_BITS = 16
#: A word's embedding is the sum of those of the whole word and of its first bytes.
BEGINNINGS = (5, 7)
PARTS = 1 + len(BEGINNINGS)
WIDTHS = (1, 2, 3)
FILTERS = 6
DIMENSIONS = 8
#: Labelled documents that the classifier is fitted on, about; more are thinned out by a hash of their id.
TRAINING_DOCS = 12_000
#: Documents with a score from here on are taken as toxic, in every language.
DECISION = 0.3


def _logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


@dataclass
class ToxicityModel:
    """Trained parameters.  Slot 0 of the embeddings stands for "no word"."""

    embeddings: np.ndarray  # [1 << WORD_BITS, DIMENSIONS]
    filters: list[np.ndarray]  # per width [width, DIMENSIONS, FILTERS]
    bias: np.ndarray  # [widths * FILTERS]
    output: np.ndarray  # [widths * FILTERS + 1], the last being the intercept
    languages: np.ndarray  # [1 << WORD_BITS, languages]: log-likelihood of words
    thresholds: np.ndarray  # per language, as logits

    def tables(self) -> list[np.ndarray]:
        """What each word adds to each filter at each place in it: scoring then needs no products."""
        return [np.einsum("vd,wdf->wvf", self.embeddings, f).astype(np.float32) for f in self.filters]


def word_slots(text: str | None) -> np.ndarray:
    """Embedding slots [words, PARTS], then two rows for "no word"; a text without words has one more."""
    words = words_of(text)
    out = np.zeros((len(words) + 2 + (not words), PARTS), np.int64)
    parts = [words, *(map(itemgetter(slice(n)), words) for n in BEGINNINGS)]
    for k, part in enumerate(parts):
        out[:len(words), k] = np.fromiter(map(crc32, part, repeat(k)), np.uint32, len(words)) % ((1 << WORD_BITS) - 1) + 1
    return out


def _word_odds(docs: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much each word raises the log-odds of a toxic text, drawn towards 0 for rare words."""
    seen = np.zeros((2, 1 << WORD_BITS))
    for words, y in zip(docs, toxic):
        seen[int(y), np.unique(words)] += 1
    rate = toxic.mean()
    share = (seen[1] + 4 * rate) / (seen.sum(0) + 4)
    odds = np.log(share / (1 - share)) - _logit(rate)
    odds[0] = 0
    return odds


def train(docs: list[np.ndarray], toxic: np.ndarray, epochs: int = 6, rate: float = 0.05, seed: int = 0) -> ToxicityModel:
    """Fit embeddings, filters and output by AdaGrad on the log loss, one document at a time.

    The first embedding dimension starts at the word's log-odds, so filters look for telling
    words from the first step on.  Only the winning windows of the pooling have gradients.
    """
    rng = np.random.default_rng(seed)
    e = rng.normal(0, 0.1, (1 << WORD_BITS, DIMENSIONS))
    e[:, 0] = _word_odds(docs, toxic)
    e[0] = 0
    filters = [rng.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0] += 1 / PARTS / len(f)
    bias = np.zeros(len(WIDTHS) * FILTERS)
    output = np.full(len(bias) + 1, 0.1)
    output[-1] = -1.0
    params = [e, *filters, bias, output]
    squares = [np.full_like(p, 1e-2) for p in params]
    weight = np.where(toxic == 1, min(10.0, (toxic == 0).sum() / max(1, toxic.sum())), 1.0)

    def step(k: int, at: tuple | slice, grad: np.ndarray) -> None:
        squares[k][at] += grad * grad
        params[k][at] -= rate * grad / np.sqrt(squares[k][at])

    for _ in range(epochs):
        for n in rng.permutation(len(docs)):
            words = docs[n]
            x, starts = e[words].sum(1), len(words) - 2
            pooled, best = [], []
            for f in filters:
                z = sum(x[j:j + starts] @ f[j] for j in range(len(f)))
                best.append(z.argmax(0))
                pooled.append(z[best[-1], np.arange(FILTERS)])
            raw = np.concatenate(pooled) + bias
            h = np.maximum(raw, 0)
            d = (_sigmoid(h @ output[:-1] + output[-1]) - toxic[n]) * weight[n]
            dh = d * output[:-1] * (raw > 0)
            step(-1, slice(None), np.append(d * h, d) + 1e-4 * output)
            step(-2, slice(None), dh)
            for k, f in enumerate(filters):
                own = dh[k * FILTERS:(k + 1) * FILTERS]
                if not own.any():
                    continue
                at = best[k][None, :] + np.arange(len(f))[:, None]  # [width, FILTERS]
                de = f.transpose(0, 2, 1) * own[None, :, None]
                step(k + 1, slice(None), np.einsum("wfd,f->wdf", x[at], own))
                slots = words[at].ravel()
                real = slots > 0
                some = np.unique(slots[real])
                if len(some):
                    grad = np.zeros((len(some), DIMENSIONS))
                    np.add.at(grad, np.searchsorted(some, slots[real]), np.repeat(de.reshape(-1, DIMENSIONS), PARTS, 0)[real])
                    step(0, some, grad)
    return ToxicityModel(e, filters, bias, output, np.zeros((1 << WORD_BITS, 1)), np.zeros(1))


def logits(docs: list[np.ndarray], model: ToxicityModel, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Raw output and guessed language of each document."""
    words, counts = np.concatenate(docs), np.array([len(d) for d in docs])
    starts = segment_starts(counts)
    edges = np.stack([starts, starts + counts - 2], 1).ravel()
    pooled = []
    for table in tables:
        z = sum(table[0][words[:, k]] for k in range(PARTS))
        for j in range(1, len(table)):
            for k in range(PARTS):
                z[:-j] += table[j][words[j:, k]]
        pooled.append(np.maximum.reduceat(z, edges, axis=0)[::2])
    h = np.maximum(np.concatenate(pooled, 1) + model.bias, 0)
    language = np.add.reduceat(model.languages[words[:, 0]], starts, axis=0).argmax(1)
    return h @ model.output[:-1] + model.output[-1], language


def _calibrate(model: ToxicityModel, docs: list[np.ndarray], toxic: np.ndarray, lang: list[str | None]) -> None:
    """Per language, put the threshold where F1 is best on documents kept from training."""
    names = sorted({x for x in lang if x is not None})
    own = np.array([names.index(x) if x is not None else -1 for x in lang])
    table = np.full((1 << WORD_BITS, max(1, len(names))), 0.1)
    for words, k in zip(docs, own):
        if k >= 0:
            np.add.at(table[:, k], words[:-2, 0], 1)
    model.languages = np.log(table / table.sum(0)).astype(np.float32)
    model.languages[0] = 0
    raw = np.concatenate([logits(docs[i:i + 500], model, model.tables())[0] for i in range(0, len(docs), 500)])

    def best(some: np.ndarray) -> float:
        order = np.argsort(-raw[some])
        y, s = toxic[some][order], raw[some][order]
        f1 = 2 * np.cumsum(y) / (np.arange(len(y)) + 1 + y.sum())
        k = int(f1.argmax())
        return float((s[k] + s[min(k + 1, len(s) - 1)]) / 2)

    every = best(np.ones(len(raw), bool))
    model.thresholds = np.array([best(own == k) if toxic[own == k].sum() >= 20 else every for k in range(len(names))] or [every])


def fit(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel | None:
    """Learn from ``doc_id, text, toxic, lang``; None if there are no examples of both classes.

    ``lang`` only serves to set thresholds.  Rows with a null text or label are left out.
    """
    rows = learning_sample(labelled.select("doc_id", "text", "toxic", "lang"), max_docs).where(
        "text IS NOT NULL AND toxic IN (0, 1)")

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = [word_slots(t).astype(np.int32).ravel() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), part.column("lang"),
                                              pa.array(words, pa.list_(pa.int32()))], ["doc_id", "toxic", "lang", "words"])

    got = rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), "lang", "text").mapInArrow(
        slots, "doc_id long, toxic int, lang string, words array<int>").toArrow().sort_by("doc_id")
    toxic = got.column("toxic").to_numpy().astype(float)
    if not 0 < toxic.sum() < len(toxic):
        return None
    words = got.column("words").combine_chunks()
    ends = words.offsets.to_numpy()
    flat = words.values.to_numpy()
    docs = [flat[a:b].astype(np.int64).reshape(-1, PARTS) for a, b in zip(ends, ends[1:])]
    lang = got.column("lang").to_pylist()
    own = np.arange(len(docs)) % 4 == 3 if toxic.sum() >= 40 else np.ones(len(docs), bool)
    learn = ~own if not own.all() else own
    model = train([d for d, x in zip(docs, learn) if x], toxic[learn])
    _calibrate(model, [d for d, x in zip(docs, own) if x], toxic[own], [x for x, y in zip(lang, own) if y])
    return model


def _score_batches(batches: Iterator[pa.RecordBatch], shared: Broadcast[ToxicityModel | None]) -> Iterator[pa.RecordBatch]:
    model = shared.value
    tables = model.tables() if model else []
    for part in text_slices(batches):
        score = np.zeros(part.num_rows)
        if model:
            raw, language = logits([word_slots(t) for t in part.column("text").to_pylist()], model, tables)
            score = _sigmoid(raw - model.thresholds[language] + _logit(DECISION))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score``: 0 to 1 for each row, from the whole text alone; toxic from ``DECISION`` on.

    Null and empty texts are scored as texts without words.  Without a model every score
    is 0.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score_batches, shared=shared), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
