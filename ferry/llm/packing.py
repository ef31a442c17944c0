"""Packing of tokenised documents into sequences of fixed size.

Only lengths matter for packing, and there are at most ``capacity`` of them.  So
Spark counts pieces per length, bin completion plans on that table of counts, and the
plan, a list of fillings with their numbers of uses, is joined back to the pieces by
their rank within a length.  The plan's size depends on the capacity, not on the input.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferry.llm.batches import text_slices
from ferry.session import materialize

#: Words, and words with their punctuation, whose ids a Python worker remembers; beyond that it starts anew.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_CHUNKS = 400_000
#: Ranks within a length are counted in this many parts, so that a very common length is shared out.
RANK_PARTS = 64
#: Beyond Latin letters, or a control character that libraries disagree on as white space.
_BEYOND_LATIN = re.compile(r"[^\x00-\x1b\x20-\u024f]")
_loaded: dict[int, WordTokenizer] = {}


class WordTokenizer:
    """Token ids of whole texts, with the ids of each distinct word worked out once.

    Gives the same ids as the tokenizer file.  It takes the short way for Latin text if
    the file normalises by NFC, white space and lower case and then cuts words out by a
    pattern; all else goes through the tokenizer as it is.
    """

    def __init__(self, spec: str) -> None:
        self.whole = Tokenizer.from_str(spec)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.pattern = None
        rules = json.loads(spec)
        self.special = [t["content"] for t in rules.get("added_tokens", [])]
        steps = [s.get("type") for s in (rules.get("normalizer") or {}).get("normalizers", [])]
        cuts = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        end = rules["model"].get("end_of_word_suffix")
        if end and steps == ["NFC", "Replace", "Lowercase"] and [c.get("type") for c in cuts] == ["Split", "ByteLevel"] \
                and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]:
            self.pattern = regex.compile(cuts[0]["pattern"]["Regex"])
            blanks = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, cuts[1]]}
            self.listed = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": blanks, "added_tokens": []}))
            self.ends = np.zeros(max(rules["model"]["vocab"].values()) + 1, bool)
            self.ends[[i for token, i in rules["model"]["vocab"].items() if token.endswith(end)]] = True

    def _learn_words(self, new: list[str]) -> None:
        """Encode a list of words at once; each word's ids end with an end-of-word token."""
        ids = np.array(self.listed.encode(" ".join(new), add_special_tokens=False).ids, "<u4")
        data, ends = ids.tobytes(), (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        if len(ends) != len(new):
            raise ValueError("the tokenizer joined or dropped words")
        self.words.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends))))

    def _learn_chunks(self, new: set[str]) -> None:
        parts = {chunk: self.pattern.findall(chunk) for chunk in new}
        words = {w for p in parts.values() for w in p}
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        if unknown := list(words.difference(self.words)):
            self._learn_words(unknown)
        for chunk, p in parts.items():
            self.chunks[chunk] = b"".join(map(self.words.__getitem__, p))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        out: list[bytes | None] = [None] * len(texts)
        plain = {}
        for n, text in enumerate(texts):
            if self.pattern is None or _BEYOND_LATIN.search(text) or any(s in text for s in self.special):
                out[n] = np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                plain[n] = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower().split()
        chunks = set().union(*plain.values())
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self.chunks.clear()
        if new := chunks.difference(self.chunks):
            self._learn_chunks(new)
        for n, own in plain.items():
            out[n] = b"".join(map(self.chunks.__getitem__, own))
        return out


def _tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that its words are kept."""
    key = zlib.crc32(spec.encode())
    if key not in _loaded:
        _loaded[key] = WordTokenizer(spec)
    return _loaded[key]


def _pieces(batches: Iterator[pa.RecordBatch], spec: Broadcast[str], end_id: int, capacity: int,
            keep_ids: bool) -> Iterator[pa.RecordBatch]:
    tokenizer, row = _tokenizer(spec.value), TaskContext.get().partitionId() << 33
    for part in text_slices(batches):
        own = {k: [] for k in ("row", "doc", "piece", "start", "length", "crc", "ids")}
        for at, ids in enumerate(tokenizer.encode([t or "" for t in part.column("text").to_pylist()])):
            ids += end_id.to_bytes(4, "little")
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                cut = ids[start:start + 4 * capacity]
                for k, v in zip(own, (row, at, piece, start // 4, len(cut) // 4, zlib.crc32(cut), cut)):
                    own[k].append(v)
            row += 1
        arrays = [pa.array(own["row"]), part.column("doc_id").take(pa.array(own["doc"])),
                  pa.array(own["piece"], pa.int32()), *(pa.array(own[k], pa.int64()) for k in ("start", "length", "crc"))]
        names = ["row", "doc_id", "piece", "start", "length", "ids_crc32"]
        if keep_ids:
            arrays, names = [*arrays, pa.array(own["ids"], pa.binary())], [*names, "ids"]
        yield pa.RecordBatch.from_arrays(arrays, names)


def fillings(left: np.ndarray, room: int, branches: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the lengths left, least waste first.

    One length that fills the room dominates everything, and two or three that fill it
    dominate all that leaves waste.  Otherwise the fillings around the largest lengths
    are completed as fully as they can be.
    """
    free = np.flatnonzero(left[1:room + 1]) + 1
    if not len(free):
        return [()]
    largest = int(free[-1])
    if largest == room:
        return [(room,)]
    if 2 * largest >= room and (two := _exact_pairs(left, free, room, branches)):
        return two
    if 3 * largest < room:
        times = min(int(left[largest]), (room - 2 * largest) // largest)
        return [(largest,) * times + rest for rest in _less(left, largest, times, room, branches)]
    for a in free[::-1][:32].tolist():
        left[a] -= 1
        rest = free[free <= min(a, room - a)]
        two = _exact_pairs(left, rest, room - a, branches)
        left[a] += 1
        if two:
            return [(a, *f) for f in two]
    found = [(a, *_less(left, a, 1, room, 1)[0]) for a in free[::-1][:branches].tolist()]
    return sorted(found, key=sum, reverse=True)


def _exact_pairs(left: np.ndarray, free: np.ndarray, room: int, most: int) -> list[tuple[int, int]]:
    other = room - free
    ok = (other > 0) & (other <= free)
    free, other = free[ok], other[ok]
    good = (left[free] > 0) & (left[other] > (other == free))
    return [(a, room - a) for a in free[good][::-1][:most].tolist()]


def _less(left: np.ndarray, length: int, times: int, room: int, branches: int) -> list[tuple[int, ...]]:
    left[length] -= times
    rest = fillings(left, room - times * length, branches)
    left[length] += times
    return rest


def plan_fillings(counts: dict[int, int], capacity: int, more_steps: int = 5_000,
                  branches: int = 4) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often to use each, so that all lengths are packed in few sequences.

    Depth-first branch and bound: complete the sequence around the largest length left, and
    give a branch up once it wastes too much to beat the best plan so far.  The first
    descent, by best fit, is the first plan.  A filling is used in bulk, as often as its
    lengths allow.  The search ends at the bound that the total length gives, or
    ``more_steps`` fillings after the first plan, with the best plan found.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    total = int((left * np.arange(capacity + 1)).sum())
    bound = -(-total // capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    best_size, steps = 0, 0
    plan: list[tuple[tuple[int, ...], int]] = []
    wasted = [0]
    options: list[list[tuple[int, ...]]] = []

    def spare() -> int:
        """Waste that a plan better than the best may still add."""
        return capacity * (best_size - 1) - total - wasted[-1] if best else total * capacity

    def choices() -> list[tuple[int, ...]]:
        largest = int(np.flatnonzero(left)[-1])
        return [(largest, *f) for f in _less(left, largest, 1, capacity, branches)][::-1]

    if total:
        options.append(choices())
    while options and best_size != bound:
        if not options[-1] or (best and steps >= more_steps):
            options.pop()
            if plan:
                filling, times = plan.pop()
                np.add.at(left, list(filling), times)
                wasted.pop()
            continue
        filling = options[-1].pop()
        sizes, need = np.unique(filling, return_counts=True)
        waste = capacity - sum(filling)
        times = int((left[sizes] // need).min())
        if waste:
            times = min(times, max(0, spare() // waste))
        if not times:
            continue
        steps += bool(best)
        np.subtract.at(left, list(filling), times)
        plan.append((filling, times))
        wasted.append(wasted[-1] + waste * times)
        if left.any():
            options.append(choices())
        else:
            best, best_size = list(plan), sum(n for _, n in plan)
            options.append([])
    return best if best_size == bound else repack(best, capacity)


def repack(plan: list[tuple[tuple[int, ...], int]], capacity: int, most: int = 12) -> list[tuple[tuple[int, ...], int]]:
    """Replace the fillings that waste most, up to ``most`` pieces in all, by the fewest that hold them."""
    loose: list[int] = []
    rest = []
    for filling, times in sorted(plan, key=lambda p: sum(p[0])):
        own = min(times, (most - len(loose)) // len(filling))
        loose += filling * own
        rest += [(filling, times - own)] * (times > own)
    before = sum(n for _, n in plan) - sum(n for _, n in rest)
    bins = fewest_bins(sorted(loose, reverse=True), capacity, before)
    return [*rest, *((tuple(b), 1) for b in bins)] if bins else plan


def fewest_bins(lengths: list[int], capacity: int, most: int) -> list[list[int]] | None:
    """The fewest bins for a few lengths, found by trying every placement; none if that takes ``most`` or more."""
    best, size = None, most
    bins: list[list[int]] = []

    def place(k: int, left: int) -> None:
        nonlocal best, size
        if len(bins) + max(0, -(-(left - sum(capacity - sum(b) for b in bins)) // capacity)) >= size:
            return
        if k == len(lengths):
            best, size = [list(b) for b in bins], len(bins)
            return
        for own in {sum(b): b for b in bins if sum(b) + lengths[k] <= capacity}.values():
            own.append(lengths[k])
            place(k + 1, left - lengths[k])
            own.pop()
        bins.append([lengths[k]])
        place(k + 1, left - lengths[k])
        bins.pop()

    place(0, sum(lengths))
    return best


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
         keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; null text counts as empty.  Only
    documents over ``capacity`` are cut, into full pieces and a rest.  Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and ``ids``
    (little-endian unsigned 32-bit numbers) with ``keep_ids``.  Sequences have no gaps.
    Repeated rows are packed as often as they occur.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    schema = "row long, doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    pieces = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_pieces, spec=spec, end_id=end_id, capacity=capacity, keep_ids=keep_ids), schema))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(RANK_PARTS)))
    # At most RANK_PARTS rows for each of at most ``capacity`` lengths.
    sizes = materialize(pieces.groupBy("length", "part").count())
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = spark.createDataFrame(_slots(plan_fillings(counts, capacity)),
                                   "length long, slots array<struct<low long, high long, sequence long, offset long>>")

    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece")) - 1
    ranked = pieces.join(F.broadcast(bases), ["length", "part"]).withColumn("rank", F.col("base") + rank)
    slot = F.filter("slots", lambda s: (s.low <= F.col("rank")) & (F.col("rank") < s.high))[0]
    return ranked.join(F.broadcast(places), "length").withColumn("slot", slot).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("slot.sequence") + F.col("rank") - F.col("slot.low")).alias("sequence_id"),
        F.col("slot.offset").alias("offset"), *["ids"] * keep_ids)


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, list[tuple[int, int, int, int]]]]:
    """For each length, which ranks go to which sequences and where in them."""
    out: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            own = out.setdefault(length, [])
            low = own[-1][1] if own else 0
            own.append((low, low + times, sequence, offset))
            offset += length
        sequence += times
    return list(out.items())
