"""Audit of how much the vocabularies of text sources differ within a language.

Terms are counted in numpy without ever becoming Python objects: up to 8 bytes make one unsigned
64-bit word and up to 16 bytes two, which are radix-sorted so that equal terms form runs;
longer terms are sorted as bytes, in buckets of similar length.  Spark adds up the counts.
All shares and divergences are whole numbers, so results do not depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.batches import text_slices
from ferry.session import broadcast_if_small, materialize

#: Sources whose divergences a task adds up at a time; languages with more are shared out.
SOURCE_BLOCK = 256
#: Cells of terms by sources that a task compares at a time.
CELLS = 1 << 20
#: What a share of 1 is counted as.
PARTS = 1_000_000_000

#: Each byte as it stands in a term: letters and bytes beyond ASCII, A-Z in lower case; 0 separates terms.
_IN_TERM = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 0 for b in range(256)], np.uint8)


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Order of the rows by one or more unsigned 64-bit words, the first counting most; equal rows stay in order.

    Sorts by 16 bits at a time, from the lowest up; digits that are alike everywhere are skipped.
    """
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _term_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of each term; ``offsets`` are the texts' borders in ``data``."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[:-1] = data != 0
    starts = inside[:-1].astype(bool)
    starts[1:] &= inside[:-2] == 0
    ends = inside[:-1] > inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts] > 0  # a new text begins a new term
    ends[cuts - 1] = inside[cuts - 1] > 0
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1 - first, np.searchsorted(offsets, first, "right") - 1


def _runs(changes: np.ndarray, group: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted terms: where each run of one term and group begins, its length, and its number of texts."""
    changes[1:] |= group[1:] != group[:-1]
    starts = np.flatnonzero(changes)
    other_text = changes.copy()
    other_text[1:] |= text[1:] != text[:-1]
    return starts, np.diff(np.append(starts, len(changes))), np.add.reduceat(other_text.astype(np.int64), starts)


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Group, term, occurrences and texts of each distinct term and group.

    ``data`` holds the UTF-8 bytes of all texts and ``offsets`` their borders.  Texts of one
    ``group`` must stand together.
    """
    data = _IN_TERM[data]
    start, length, text = _term_spans(data, offsets)
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))  # the 8 bytes from each position on
    size = np.maximum(length, 9)  # one and two words, then doubling widths
    bucket = np.where(length <= 8, 3, np.ceil(np.log2(size)).astype(np.int64))
    for b in np.unique(bucket).tolist():
        own = np.flatnonzero(bucket == b)
        at, n, doc = start[own], length[own], text[own]
        if b <= 4:
            keys = []
            for k in range(b - 2):
                used = np.clip(n - 8 * k, 0, 8)
                mask = np.where(used > 0, ~np.uint64(0) << (64 - 8 * np.maximum(used, 1)).astype(np.uint64), np.uint64(0))
                keys.append(words[at + 8 * k].astype(np.uint64) & mask)
            order = radix_order(keys)
            keys = [k[order] for k in keys]
            changes = np.ones(len(order), bool)
            changes[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
        else:
            terms = np.array([data[a:a + m].tobytes() for a, m in zip(at.tolist(), n.tolist())])
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            changes = np.ones(len(order), bool)
            changes[1:] = terms[1:] != terms[:-1]
        runs, times, texts = _runs(changes, group[doc[order]], doc[order])
        if b <= 4:
            raw = np.stack([k[runs] for k in keys], 1).astype(">u8").view(f"S{8 * len(keys)}").ravel()
        else:
            raw = terms[runs]
        yield group[doc[order[runs]]], pa.array(raw.tolist(), pa.binary()).cast(pa.string()), times, texts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        pairs = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
        names = sorted(set(pairs))
        number = {name: k for k, name in enumerate(names)}
        group = np.array([number[p] for p in pairs])
        by_group = np.argsort(group, kind="stable")
        texts = part.column("text").take(pa.array(by_group))
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        lang, source = (pa.array([name[i] for name in names], pa.string()) for i in (0, 1))
        for own, term, n, docs in count_terms(data, offsets - offsets[0], group[by_group]):
            own = pa.array(own)
            yield pa.RecordBatch.from_arrays([lang.take(own), source.take(own), term, pa.array(n), pa.array(docs)],
                                             ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents that have it, by ``lang`` and ``source``.

    A term is a run of letters A-Z and characters beyond ASCII; A-Z count as lower case.
    """
    counted = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")]).mapInArrow(
        _count_batches, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column) -> Column:
    """Smoothed share of a term with ``n`` occurrences, in billionths from 1 on; null where a language keeps no term."""
    parts = F.lit(PARTS).cast("decimal(10,0)") * (n + F.lit(2)).cast("decimal(20,0)")
    whole = (F.col("total") + 2 * F.col("kept_terms")).cast("decimal(20,0)")
    return F.call_function("div", parts, F.nullif(whole, F.lit(0).cast("decimal(20,0)"))) + 1


def _whole_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in batches that split no term."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        key = [[held.column(c)[n].as_py() for c in ("lang", "block", "term")] for n in (0, held.num_rows - 1)]
        n = held.num_rows - 1
        while key[0] != key[1] and [held.column(c)[n - 1].as_py() for c in ("lang", "block", "term")] == key[1]:
            n -= 1
        if key[0] != key[1]:
            yield held.slice(0, n)
            held = held.slice(n)
    if held is not None:
        yield held


def _changes(column: pa.Array) -> np.ndarray:
    """Whether each row but the first differs from the one before."""
    return ~pc.equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False).astype(bool)


def _add_up(batches: Iterator[pa.RecordBatch], bases: Broadcast[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """For each pair of sources, the sum of the divergences of a task's terms.

    Rows come sorted by language, block of sources and term.
    """
    sums: dict[tuple[str, int], np.ndarray] = {}
    for rows in _whole_terms(batches):
        new_block = _changes(rows.column("lang")) | _changes(rows.column("block"))
        term = np.append(0, np.cumsum(new_block | _changes(rows.column("term"))))
        source, share = rows.column("number").to_numpy(), rows.column("share").to_numpy()
        cuts = [0, *(np.flatnonzero(new_block) + 1).tolist(), rows.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            lang, block = rows.column("lang")[lo].as_py(), rows.column("block")[lo].as_py()
            base = bases.value[lang]  # what a source without the term has
            own = slice(block * SOURCE_BLOCK, (block + 1) * SOURCE_BLOCK)
            total = sums.setdefault((lang, block), np.zeros((len(base[own]), len(base)), np.int64))
            step = max(1, CELLS // len(base))
            for first in range(term[lo], term[hi - 1] + 1, step):
                a, b = lo + np.searchsorted(term[lo:hi], [first, first + step])
                p = np.tile(base, (term[b - 1] + 1 - first, 1))
                p[term[a:b] - first, source[a:b]] = share[a:b]
                for k, q in enumerate(p.T[own]):
                    q = q[:, None]
                    total[k] += ((q - p) ** 2 // (q + p)).sum(0)
    for (lang, block), total in sums.items():
        for k, own in enumerate(total):
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(own)), "number": pa.array(np.full(len(own), block * SOURCE_BLOCK + k)),
                "other": pa.array(np.arange(len(own))), "value": pa.array(own)})


def _divergence(p: Column, q: Column) -> Column:
    square = (p - q).cast("decimal(18,0)") * (p - q).cast("decimal(18,0)")
    return F.call_function("div", square, (p + q).cast("decimal(20,0)"))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each one off.

    ``docs`` has ``text, lang, source``; nulls count as empty.  Only terms in at least ``min_docs``
    documents of a language are kept.  A source's share of a term is smoothed by two occurrences.  With shares
    p and q, a term contributes (p - q)² / (p + q), rounded down.  Returns ``lang, source, part, item, value, rank``:

    * ``pair``: every other source of the language, with the sum over all kept terms;
    * ``term``: the ``top`` terms that the source uses more than its language does.

    Ranks go by falling value, then by item.  A source without kept terms, even one without any
    text, has pairs but no terms; where a language keeps no term its pairs have the value 0.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    counts = materialize(term_counts(docs))
    kept = materialize(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(
        F.col("docs") >= min_docs).drop("docs"))
    counts = materialize(counts.drop("docs").join(broadcast_if_small(kept), ["lang", "term"]))

    languages = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(
        0, ["total", "kept_terms", "lang_total"])
    groups = materialize(groups.select("*", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"),
                                       _share(F.lit(0)).alias("base")))
    # The result has a row for each pair of sources, so a list of the sources is always far smaller.
    bases: dict[str, np.ndarray] = {
        r.lang: np.array(r.bases, np.int64) for r in groups.where("kept_terms > 0").groupBy("lang").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("number", "base"))), lambda g: g.base).alias("bases")).collect()}

    shares = counts.join(broadcast_if_small(groups), ["lang", "source"]).select(
        "lang", "source", "term", "lang_n", "kept_terms", "lang_total", "number", _share(F.col("n")).alias("share"))
    return _pairs(shares, groups, spark.sparkContext.broadcast(bases)).unionByName(_terms(shares, top))


def _pairs(shares: DataFrame, groups: DataFrame, bases: Broadcast[dict[str, np.ndarray]]) -> DataFrame:
    sizes = groups.groupBy("lang").agg(F.max("number").alias("last"))
    blocks = F.explode(F.sequence(F.lit(0), F.floor(F.col("last") / SOURCE_BLOCK))).alias("block")
    dealt = shares.join(broadcast_if_small(sizes), "lang").select("lang", "term", "number", "share", blocks)
    sums = dealt.repartition("lang", "block", "term").sortWithinPartitions("lang", "block", "term").mapInArrow(
        partial(_add_up, bases=bases), "lang string, number long, other long, value long")
    sums = sums.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = groups.select("lang", "source", "number").join(others, "lang").where("number <> other")
    return _ranked(pairs.join(sums, ["lang", "number", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))


def _terms(shares: DataFrame, top: int) -> DataFrame:
    usual = shares.withColumn("total", F.col("lang_total")).select("lang", "source", "term", "share", _share(F.col("lang_n")).alias("usual"))
    more = usual.where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("share"), F.col("usual")).alias("value"))
    return _ranked(more).where(F.col("rank") <= top)


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
