"""Language identification with spans for mixed-language text.

Each word gets a score per language from the letter triples in it.  The script of its
letters rules languages out that do not use that script.  The best path through the words, where each change of
language costs a fixed penalty, labels spans; the language with most letters names the
document.  Languages and triples are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import text_slices

#: Ranges of code points by script: first code point and name; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "common"), (0x0041, "latin"), (0x02B0, "common"), (0x0370, "greek"), (0x0400, "cyrillic"),
    (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "common"), (0x3040, "kana"), (0x3100, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "common"), (0x20000, "han"), (0x30000, "common"),
]
_NAMES = sorted({name for _, name in SCRIPTS} - {"common"})
_STARTS = np.array([start for start, _ in SCRIPTS])
_KINDS = np.array([_NAMES.index(name) + 1 if name != "common" else 0 for _, name in SCRIPTS], np.int8)
_LETTER = regex.compile(r"\p{L}")

TRIPLE_BITS = 16
#: Labelled documents that the model is fitted on, about; more are thinned out by a hash of their id.
TRAINING_DOCS = 20_000
#: What a change of language costs, in units of log-likelihood.
SWITCH_PENALTY = 12.0
UNKNOWN = "und"
#: Characters scored at a time, so that memory does not depend on a text's length.
PIECE_CHARS = 1 << 17


@dataclass
class LanguageModel:
    """Log-likelihood of each hashed letter triple per language, and which language uses which script."""

    languages: list[str]
    triples: np.ndarray  # [2 ** TRIPLE_BITS, languages]
    scripts: np.ndarray  # [scripts + 1, languages]: 0, or a large loss where a language lacks the script


def _points(text: str) -> Iterator[np.ndarray]:
    """Code points of the lower-case words, single blanks around each; long texts in pieces cut at blanks."""
    flat = f" {' '.join(text.lower().split())} "
    while flat:
        cut = len(flat) if len(flat) <= PIECE_CHARS else flat.find(" ", PIECE_CHARS) + 1 or len(flat)
        yield np.frombuffer(flat[:cut].encode("utf-32-le", "replace"), np.uint32)
        flat = flat[cut - 1:] if cut < len(flat) else ""


def _triples(points: np.ndarray) -> np.ndarray:
    """Hash of the three code points around each position; the first and last position have none."""
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - TRIPLE_BITS)


def _script_of(points: np.ndarray) -> np.ndarray:
    return _KINDS[np.searchsorted(_STARTS, points, "right") - 1]


def learning_sample(docs: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``doc_id``; all if there are fewer."""
    share = min(1.0, most / max(1, docs.count()))
    tag = F.xxhash64("doc_id", F.lit(7))
    fine = F.pmod(tag, F.lit(1 << 20)) * (1 << 20) + F.pmod(F.shiftright(tag, 20), F.lit(1 << 20))
    return docs.where(fine < max(1, int(share * (1 << 40))) + (share == 1.0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    triples: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for part in text_slices(batches):
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            t = triples.setdefault(lang, np.zeros(1 << TRIPLE_BITS, np.int64))
            s = scripts.setdefault(lang, np.zeros(len(_NAMES) + 1, np.int64))
            for points in _points(text):
                if len(points) > 2:
                    t += np.bincount(_triples(points), minlength=len(t))
                s += np.bincount(_script_of(points), minlength=len(s))
    for lang, t in triples.items():
        at, own = np.flatnonzero(t), np.flatnonzero(scripts[lang])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(at) + len(own))), pa.array(np.concatenate((at, -1 - own))),
             pa.array(np.concatenate((t[at], scripts[lang][own])))], ["lang", "slot", "n"])


def fit(labelled: DataFrame, max_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn a model from ``doc_id, text, lang``; rows with a null text or language are left out."""
    rows = learning_sample(labelled.select("doc_id", "text", "lang"), max_docs).where("text IS NOT NULL AND lang IS NOT NULL")
    sums = (rows.select("lang", "text").repartition(8).mapInArrow(_count, "lang string, slot long, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sums["lang"].unique())
    triples = np.zeros((1 << TRIPLE_BITS, len(languages)))
    letters = np.zeros((len(_NAMES) + 1, len(languages)))
    own = sums["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    slot, n = sums["slot"].to_numpy(np.int64), sums["n"].to_numpy(np.int64)
    np.add.at(triples, (slot[slot >= 0], own[slot >= 0]), n[slot >= 0])
    np.add.at(letters, (-1 - slot[slot < 0], own[slot < 0]), n[slot < 0])
    triples = np.log((triples + 0.1) / (triples.sum(0) + 0.1 * len(triples)))
    uses = letters >= 0.01 * np.maximum(1, letters[1:].sum(0))
    uses[0] = True
    uses[~uses.any(1)] = True  # a script of no learned language rules nothing out
    return LanguageModel(languages, triples.astype(np.float32), np.where(uses, 0, -1e3).astype(np.float32))


def word_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Score per word and language, and the letters of each word."""
    scores, sizes = [], []
    for points in _points(text):
        blanks = np.flatnonzero(points == 32)
        if len(blanks) < 2:
            continue
        starts = blanks[:-1]
        own = model.triples[_triples(points)]
        scores.append(np.add.reduceat(own, starts, axis=0)
                      + model.scripts[np.maximum.reduceat(_script_of(points), starts)])
        sizes.append(np.diff(blanks) - 1)
    if not scores:
        return np.zeros((0, len(model.languages))), np.zeros(0, np.int64)
    return np.concatenate(scores), np.concatenate(sizes)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Language of each word on the path with the highest sum of scores less penalties (Viterbi).

    Most texts need no search.  A path of m languages has m - 1 changes, so it cannot win if no run
    of words gains more than half the penalty by leaving the best single language.
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    main = int(scores.sum(0).argmax())
    gain = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, main:main + 1], axis=0, dtype=np.float64)))
    if (gain - np.minimum.accumulate(gain, axis=0)).max() <= penalty / 2:
        return np.full(len(scores), main)
    state, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(state)), key=state.__getitem__)
        jump = state[top] - penalty
        back.append([i if s >= jump else top for i, s in enumerate(state)])
        state = [max(s, jump) + x for s, x in zip(state, row)]
    path = [max(range(len(state)), key=state.__getitem__)]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label(text: str | None, model: LanguageModel, penalty: float) -> tuple[str, float, list[dict]]:
    """Language, its share of the letters, and spans of words (``first``, ``words``, ``lang``)."""
    if not text or not model.languages or not _LETTER.search(text):
        return UNKNOWN, 0.0, []
    scores, sizes = word_scores(text, model)
    path = best_path(scores, penalty)
    share = np.bincount(path, sizes, len(model.languages))
    top = int(share.argmax())
    cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    spans = [{"first": a, "words": b - a, "lang": model.languages[path[a]]} for a, b in zip(cuts, cuts[1:])]
    return model.languages[top], float(share[top] / share.sum()), spans


def _label_batches(batches: Iterator[pa.RecordBatch], model: Broadcast[LanguageModel],
                   penalty: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))
    for part in text_slices(batches):
        lang, score, spans = zip(*(label(t, model.value, penalty) for t in part.column("text").to_pylist()))
        names = [n for n in part.schema.names if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(n) for n in names), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, kind)],
            [*names, "lang_pred", "score", "spans"])


def identify(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` for each row, from the whole text alone.

    A null, empty or letterless text gets the language ``und``, score 0 and no spans.
    Otherwise the score is the share of letters in the named language.  Word numbers in spans count from 0.
    Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(
        partial(_label_batches, model=shared, penalty=penalty),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
        "spans array<struct<first: int, words: int, lang: string>>")


def keep_identified(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Rows of ``docs``, all columns, whose text has a language; texts without letters go.

    A null ``lang`` becomes the language found.  A model that knows no language rejects nothing else.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = list(docs.columns)
    fields = docs.select(*[F.col(f"`{n}`") for n in names])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            found = [label(t, shared.value, penalty)[0] for t in texts]
            known = found if shared.value.languages else [t if _LETTER.search(t or "") else UNKNOWN for t in texts]
            if "lang" in names and shared.value.languages:
                at = names.index("lang")
                part = part.set_column(at, "lang", pc.coalesce(part.column(at), pa.array(found, part.column(at).type)))
            yield part.filter(pa.array([k != UNKNOWN for k in known], pa.bool_()))

    return fields.mapInArrow(keep, docs.schema)


def held_out(part: int, of: int) -> Column:
    """Whether the CRC-32 of ``doc_id`` as text has the remainder ``part``; such rows are not learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of)) == part, F.lit(False))
