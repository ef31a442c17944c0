"""Arrow batches in tasks: bounded slices of text, and words as hashed numbers."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of a task works on; only a single longer text exceeds it.
SLICE_BYTES = 2 << 20

#: Everything in ASCII that is neither a letter nor a digit separates words.
_SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``SLICE_BYTES`` of text, whole texts each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words in UTF-8; ASCII punctuation and blanks separate them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def word_hashes(text: str | None) -> np.ndarray:
    """CRC-32 of each word."""
    words = words_of(text)
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def segment_starts(counts: np.ndarray) -> np.ndarray:
    """Start of each segment, given the segments' lengths."""
    return np.concatenate(([0], np.cumsum(counts)[:-1])).astype(np.int64)
