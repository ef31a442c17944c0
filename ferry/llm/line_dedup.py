"""Removal of passages that a document shares with an earlier one.

Two documents overlap when they share a rare line hash: the hash of neighbouring
lines that have ``min_words`` words together, which hardly repeats by chance.  Each
such hash leads to the first document that has it, so even a passage found in a
third of all documents gives one pair per document.  Each pair is aligned with a
patience diff over line hashes, and the aligned blocks go from the later document.
Passages that no alignment reaches, as they moved or repeat, are looked up by their lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.jsontext import let
from ferry.llm.batches import text_slices
from ferry.session import materialize

MIN_WORDS = 30


def _spans(words: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """For each line with words, the fewest lines from there on that have ``min_words`` words."""
    total = np.concatenate(([0], np.cumsum(words)))
    ends = np.searchsorted(total, total[:-1] + min_words)
    for i in np.flatnonzero((ends <= len(words)) & (words > 0)).tolist():
        yield i, int(ends[i])


def _outline(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        lines, counts, keys = [], [], []
        for text in part.column("text").to_pylist():
            own = [" ".join(line.split()) for line in text.split("\n")]
            codes = np.array([xxhash.xxh3_64_intdigest(line) if line else 0 for line in own], np.uint64)
            words = np.array([line.count(" ") + 1 if line else 0 for line in own])
            lines.append(codes.view(np.int64))
            counts.append(words)
            keys.append([xxhash.xxh3_64_intdigest(codes[i:j][words[i:j] > 0].tobytes()) - (1 << 63)
                         for i, j in _spans(words, min_words)])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("tag"), pa.array(lines, pa.list_(pa.int64())),
             pa.array(counts, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "tag", "lines", "words", "keys"])


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of pairs, sorted by their first value, whose second values rise."""
    tops, ends, back = [], [], []
    for k, (_, b) in enumerate(pairs):
        at = bisect_left(tops, b)
        back.append(ends[at - 1] if at else -1)
        tops[at:at + 1], ends[at:at + 1] = [b], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def patience_matches(old: list[int], new: list[int]) -> dict[int, int]:
    """Aligned positions, new to old: lines unique on both sides anchor the rest."""
    found, todo = {}, [(0, len(old), 0, len(new))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and old[a] == new[b]:
            found[b] = a
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found[b_end] = a_end
        if a == a_end or b == b_end:
            continue
        once = Counter(old[a:a_end])
        place = {x: i for i, x in enumerate(old[a:a_end], a) if once[x] == 1}
        again = Counter(new[b:b_end])
        anchors = _longest_rising(sorted((place[x], j) for j, x in enumerate(new[b:b_end], b)
                                         if again[x] == 1 and x in place))
        if anchors:
            found.update((j, i) for i, j in anchors)
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(i + 1, i2, j + 1, j2) for (i, j), (i2, j2) in zip(edges, edges[1:])]
    return found


def _common_passages(old: list[int], new: list[int], words: list[int], min_words: int) -> set[int]:
    """Positions in ``new`` of every run of lines with ``min_words`` words that stands anywhere in ``old``.

    Shortest runs from each line on and up to each line cover any longer one.
    """
    weight = dict(zip(new, words))

    def runs(lines: list[int]) -> Iterator[tuple[int, int, bytes]]:
        codes = np.array(lines, np.int64)
        sizes = np.array([weight.get(x, min_words) for x in lines], np.int64)
        for i, j in _spans(sizes, min_words):
            yield i, j, codes[i:j].tobytes()
        for i, j in _spans(sizes[::-1], min_words):
            yield len(lines) - j, len(lines) - i, codes[len(lines) - j:len(lines) - i].tobytes()

    known = {run for _, _, run in runs(old)}
    return {k for i, j, run in runs(new) if run in known for k in range(i, j)}


def shared_lines(old: list[int], new: list[int], words: list[int], min_words: int) -> list[int]:
    """Positions in ``new`` of blocks of at least ``min_words`` words that ``old`` has too.

    Passages may stand in another order or more than once.  So if the alignment leaves known
    lines, their passages are looked up, and what is left is aligned again until the two
    share no block.  Blank lines (hash 0) carry no weight.
    """
    old = [x for x in old if x]
    known = set(old)
    rest = [j for j, x in enumerate(new) if x]
    gone: list[int] = []
    while rest:
        match = patience_matches(old, [new[j] for j in rest])
        blocks, last = [], None
        for k in sorted(match):
            if last is None or k != last + 1 or match[k] != match[last] + 1:
                blocks.append([])
            blocks[-1].append(k)
            last = k
        cut = {k for block in blocks if sum(words[rest[k]] for k in block) >= min_words for k in block}
        if any(new[j] in known for k, j in enumerate(rest) if k not in cut):
            cut |= _common_passages(old, [new[j] for j in rest], [words[j] for j in rest], min_words)
        if not cut:
            break
        gone += [rest[k] for k in cut]
        rest = [j for k, j in enumerate(rest) if k not in cut]
    return sorted(gone)


def _align(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("old_lines", "lines", "words")))
        cut = pa.array([shared_lines(*row, min_words) for row in rows], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "tag", "old_id")), cut],
                                         ["doc_id", "tag", "old_id", "cut"])


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that repeat a passage of an earlier document: ``doc_id, tag, cut, sources``.

    ``tag`` is a hash of the text, ``cut`` the line numbers from 0, ``sources`` the
    earlier documents.  "Earlier" means a smaller ``doc_id``.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tag"), "text")
    outline = materialize(texts.mapInArrow(
        partial(_outline, min_words=min_words),
        "doc_id long, tag long, lines array<long>, words array<int>, keys array<long>"))
    keys = outline.select("doc_id", F.explode("keys").alias("key"))
    first = (keys.groupBy("key").agg(F.min("doc_id").alias("old_id"), F.max("doc_id").alias("last_id"))
             .where("old_id < last_id").select("key", "old_id"))
    pairs = keys.join(first, "key").where("doc_id > old_id").select("doc_id", "old_id").distinct()
    old = outline.select(F.col("doc_id").alias("old_id"), F.col("lines").alias("old_lines"))
    both = pairs.join(outline.select("doc_id", "tag", "lines", "words"), "doc_id").join(old, "old_id")
    cuts = both.select("doc_id", "tag", "old_id", "old_lines", "lines", "words").mapInArrow(
        partial(_align, min_words=min_words), "doc_id long, tag long, old_id long, cut array<int>")
    return (cuts.where(F.size("cut") > 0).groupBy("doc_id", "tag")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("cut")))).alias("cut"),
                 F.array_sort(F.collect_set("old_id")).alias("sources")))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document has.

    Keeps every row and column and adds ``removed_lines`` (count) and ``removed_from``
    (earlier documents that still have, or had, the passages).  A copy of a whole
    document ends with the text ``''``.  Single lines and blocks under ``min_words``
    words stay.  Rows with a null ``doc_id`` or text, and rows that repeat one
    ``doc_id``, stay as they are to each other.
    """
    cuts = repeated_passages(docs, min_words).select(
        F.col("doc_id").alias("__id"), F.col("tag").alias("__tag"), F.col("cut").alias("__cut"),
        F.col("sources").alias("__from"))
    out = docs.join(cuts, (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__tag")), "left")
    before, after = F.concat(F.array(F.lit(-1)), F.col("__cut")), lambda lines: F.concat(F.col("__cut"), F.array(F.size(lines)))
    kept = let(F.split("text", "\n", -1), lambda lines: F.array_join(F.flatten(F.zip_with(
        before, after(lines), lambda a, b: F.slice(lines, a + 2, b - a - 1))), "\n"))  # what stands between cut lines
    return out.select(
        *[F.when(F.col("__cut").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else F.col(f"`{c}`")
          for c in docs.columns if c not in ("removed_lines", "removed_from")],
        F.coalesce(F.size("__cut"), F.lit(0)).alias("removed_lines"),
        F.coalesce("__from", F.array().cast("array<long>")).alias("removed_from"),
    )
