"""Packing without padding: each document is cut into pieces whose lengths are powers of two.

A piece is a sequence of its own, so no sequence crosses documents, and sequences of
one length form a bucket from which batches can be drawn.  Every document is cut by
itself: nothing is shuffled, however large one document or one bucket is.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import text_slices

#: How byte-level tokenizers of this family cut a text before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_loaded: dict[int, tiktoken.Encoding] = {}


def byte_encoding(spec: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file as a faster encoding that gives the same ids.

    Such a file writes every byte as one printable character: visible Latin-1 characters as
    themselves, the other bytes by characters from 256 on.
    """
    rules = json.loads(spec)
    cut, vocab = rules["pre_tokenizer"], rules["model"]["vocab"]
    if rules["normalizer"] or (cut["type"], cut["add_prefix_space"], cut["use_regex"]) != ("ByteLevel", False, True):
        raise ValueError("not a plain byte-level tokenizer file")
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): n for token, n in vocab.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encoding(spec: str) -> tiktoken.Encoding:
    """One encoding for all tasks of a Python worker."""
    key = zlib.crc32(spec.encode())
    if key not in _loaded:
        _loaded[key] = byte_encoding(spec)
    return _loaded[key]


def piece_lengths(length: int, capacity: int) -> list[int]:
    """Full pieces, then the powers of two that make up the rest, largest first."""
    full, rest = divmod(length, capacity)
    return [capacity] * full + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def _cut(batches: Iterator[pa.RecordBatch], spec: Broadcast[str], end_id: int, capacity: int,
         keep_ids: bool) -> Iterator[pa.RecordBatch]:
    encoding, sequence = _encoding(spec.value), TaskContext.get().partitionId() << 40
    for part in text_slices(batches):
        lengths, totals, crcs, cuts = [], [], [], []
        for text in part.column("text").to_pylist():
            ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4").tobytes()
            own, at = piece_lengths(len(ids) // 4, capacity), 0
            lengths.append(own)
            totals.append(len(ids) // 4)
            for n in own:
                piece = ids[at:at + 4 * n]
                at += 4 * n
                crcs.append(zlib.crc32(piece))
                if keep_ids:
                    cuts.append(piece)
        pieces = np.array([len(own) for own in lengths])
        doc = np.repeat(np.arange(len(lengths)), pieces)
        length = np.concatenate([np.array(own, np.int64) for own in lengths])
        before = np.cumsum(length) - length
        first = np.cumsum(pieces) - pieces
        columns = {
            "doc_id": part.column("doc_id").take(pa.array(doc)), "start": pa.array(before - before[first][doc]),
            "length": pa.array(length), "ids_crc32": pa.array(crcs, pa.int64()),
            "doc_tokens": pa.array(np.array(totals, np.int64)[doc]),
            "sequence_id": pa.array(np.arange(sequence, sequence + len(length))),
            "offset": pa.array(np.zeros(len(length), np.int64)),
        }
        if keep_ids:
            columns["ids"] = pa.array(cuts, pa.binary())
        sequence += len(length)
        yield pa.RecordBatch.from_pydict(columns)


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1,
                  keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut each into sequences of 1, 2, 4 … ``capacity`` tokens.

    A document is its token ids and then ``end_id``; null text counts as empty.  ``capacity`` must be
    a power of two.  Returns one row per sequence, in the document's order: ``doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``, and ``ids`` (little-endian unsigned 32-bit
    numbers) with ``keep_ids``.  ``length`` names the bucket; the offset is always 0.
    Repeated rows are cut as often as they occur, other columns are ignored, and an empty table gives no rows.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError(f"capacity {capacity} is not a power of two")
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
              + ", ids binary" * keep_ids)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_cut, spec=spec, end_id=end_id, capacity=capacity, keep_ids=keep_ids), schema)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences with their ids, one folder for each length."""
    sequences.write.partitionBy("length").parquet(path)
