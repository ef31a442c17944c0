"""Near duplicates by 64-bit SimHash fingerprints and a binary trie self-join.

Fingerprints that differ in at most ``k`` bits agree on at least ``m - k`` of ``m``
blocks of bits.  For each choice of agreeing blocks the fingerprints are dealt out
by those blocks, and each task joins a binary trie with itself: it follows pairs of
nodes, counts the bits in which they differ and gives a pair up once it is over
the budget.  A task returns a spanning forest of the links it found, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import segment_starts, text_slices
from ferry.llm.components import components
from ferry.session import materialize

BITS = 64
#: Fingerprints that one task group should hold on average.
GROUP_ROWS = 2000


def _shingle_hashes(text: str | None, width: int) -> np.ndarray:
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 42)] if words else [], np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - width + 1)


def _majority(hashes: list[np.ndarray]) -> np.ndarray:
    """One fingerprint per array: the bits set in more than half of its hashes."""
    counts = np.array([len(h) for h in hashes])
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    every, counts = np.concatenate(hashes), counts[full]
    # Eight 8-bit counters share a word, so a partial sum takes 255 hashes at most.
    pieces = -(-counts // 255)
    first = segment_starts(pieces)
    at = np.repeat(segment_starts(counts), pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    for j in range(8):
        lanes = np.add.reduceat((every >> np.uint64(j)) & np.uint64(0x0101010101010101), at)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for b in range(8):
            out[full] |= (2 * ones[:, b] > counts).astype(np.uint64) << np.uint64(8 * b + j)
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        codes = _majority([_shingle_hashes(t, width) for t in part.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(codes.view(np.int64))], ["doc_id", "code"])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, code``: the SimHash of each whole text as a signed 64-bit number.

    Words are separated by ASCII white space and lower-cased in A-Z; shorter texts are
    one shingle, and null, empty and blank texts have the code 0.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_fingerprint_batches, width=shingle_words), "doc_id long, code long")


def _block_choices(rows: int, max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each table: bits that must agree, and the order of bit ranges (start, length), those first.

    More fingerprints get longer agreeing keys, so that groups stay small.
    """
    for blocks in range(max_bits + 1, 2 * max_bits + 5):
        edges = [BITS * i // blocks for i in range(blocks + 1)]
        ranges = [(a, b - a) for a, b in zip(edges, edges[1:])]
        picks = list(combinations(range(blocks), blocks - max_bits))
        fixed = min(sum(ranges[i][1] for i in p) for p in picks)
        if rows >> fixed <= 4096:
            break
    return [(sum(ranges[i][1] for i in p), [ranges[i] for i in (*p, *(i for i in range(blocks) if i not in p))])
            for p in picks]


def _deal(batches: Iterator[pa.RecordBatch], tables: list, group_bits: int) -> Iterator[pa.RecordBatch]:
    """A row for each fingerprint and table, the agreeing blocks moved to the front."""
    for batch in batches:
        code = batch.column("code").to_numpy().view(np.uint64)
        for t, (fixed, ranges) in enumerate(tables):
            turned = np.zeros(len(code), np.uint64)
            for start, length in ranges:
                part = (code >> np.uint64(BITS - start - length)) & np.uint64((1 << length) - 1)
                turned = (turned << np.uint64(length)) | part
            top = min(fixed, group_bits)
            group = (turned >> np.uint64(BITS - top)).astype(np.int64) if top else np.zeros(len(code), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(code), t, np.int32)), pa.array(group), pa.array(turned.view(np.int64)),
                 batch.column("node")], ["t", "part", "turned", "node"])


def trie_links(codes: np.ndarray, fixed: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of sorted distinct codes that agree on the first ``fixed`` bits and differ in at most ``max_bits``.

    A trie node is a range of the sorted codes.  Pairs of nodes are kept as arrays and
    followed depth first in bounded portions.
    """
    n = len(codes)
    zeros = {}
    stack = [(0, np.zeros((1, 4), np.int64) + [0, n, 0, n], np.zeros(1, np.int64))]
    while stack:
        depth, pairs, differ = stack.pop()
        a, a_end, b, b_end = pairs.T
        work = (a_end - a) * (b_end - b)
        few = (work <= 64) | (depth == BITS)
        if few.any():
            a1, b1, m = a[few], b[few], (b_end - b)[few]
            own = np.repeat(np.arange(len(a1)), work[few])
            k = np.arange(len(own)) - np.repeat(segment_starts(work[few]), work[few])
            i, j = a1[own] + k // m[own], b1[own] + k % m[own]
            x = codes[i] ^ codes[j]
            near = (i < j) & (np.bitwise_count(x) <= max_bits)
            if fixed:
                near &= (x >> np.uint64(BITS - fixed)) == 0
            if near.any():
                yield i[near], j[near]
        pairs, differ = pairs[~few], differ[~few]
        if not len(pairs):
            continue
        if depth not in zeros:
            zeros[depth] = np.concatenate(([0], np.cumsum((codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1) == 0)))
        z = zeros[depth]
        a, a_end, b, b_end = pairs.T
        a_mid, b_mid = a + z[a_end] - z[a], b + z[b_end] - z[b]
        children = [np.stack([a, a_mid, b, b_mid], 1), np.stack([a_mid, a_end, b_mid, b_end], 1)]
        counts = [differ, differ]
        if depth >= fixed:
            apart = a != b
            children += [np.stack([a, a_mid, b_mid, b_end], 1), np.stack([a_mid, a_end, b, b_mid], 1)[apart]]
            counts += [differ + 1, differ[apart] + 1]
        pairs, differ = np.concatenate(children), np.concatenate(counts)
        keep = (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3]) & (differ <= max_bits)
        pairs, differ = pairs[keep], differ[keep]
        for lo in range(0, len(pairs), 100_000):
            stack.append((depth + 1, pairs[lo:lo + 100_000], differ[lo:lo + 100_000]))


def _merge(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the trees of linked entries; every entry ends at its tree's smallest."""
    while True:
        a, b = root[i], root[j]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def _join_group(key: tuple, table: pa.Table, tables: list, max_bits: int) -> pa.Table:
    fixed = tables[key[0].as_py()][0]
    codes = table.column("turned").to_numpy().view(np.uint64)
    order = np.argsort(codes)
    codes, nodes = codes[order], table.column("node").to_numpy()[order]
    root = np.arange(len(codes))
    for i, j in trie_links(codes, fixed, max_bits):
        root = _merge(root, i, j)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"u": nodes[linked], "v": nodes[root[linked]]})


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents linked by fingerprints at most ``max_bits`` bits apart.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links.  Null, empty and
    blank texts have the fingerprint zero and are linked like any other.  Rows with a
    null ``doc_id`` take part and get their group's id.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(prints.groupBy("code").agg(F.min("doc_id").alias("node")))
    named = nodes.where("node IS NOT NULL")
    count = named.count()
    tables = _block_choices(count, max_bits)
    group_bits = max(0, math.ceil(math.log2(max(1, count) / GROUP_ROWS)))
    dealt = named.mapInArrow(partial(_deal, tables=tables, group_bits=group_bits),
                             "t int, part long, turned long, node long")

    def join(key: tuple, table: pa.Table) -> pa.Table:
        return _join_group(key, table, tables, max_bits)

    roots = components(dealt.groupBy("t", "part").applyInArrow(join, "u long, v long"))
    groups = nodes.join(roots, "node", "left").select("code", F.coalesce("root", "node").alias("component_id"))
    return prints.join(groups, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
