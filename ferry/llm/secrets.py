"""Secrets in text: known patterns, and strings that look random.

Everything is a column expression.  Random strings are found by a battery of tests on
each long string of encoded characters: a chi-squared test of how evenly it uses its
alphabet, a test of runs of one character class, and a test of serial correlation.  Long
strings give stronger evidence, and a false-discovery rate per class of lengths sets how
strong it must be.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.jsontext import let
from ferry.session import materialize

#: Kind, pattern, the group whose length counts, and the least length.  Runs of access and hex
#: characters end where they must, so their least length can stand in the pattern.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Strings that are tested for randomness.
ENCODED = r"[A-Za-z0-9+/_-]{20,}"
#: Encodings, narrowest first: pattern, alphabet size, and the chance that two characters of
#: ordinary text in that encoding are equal (for letters that of English prose, for hex that of decimal digits).
ENCODINGS = [(r"^([0-9a-f]+|[0-9A-F]+)$", 16, 0.100), (r"^[A-Z2-7]+$", 32, 0.066), (r"^", 64, 0.066)]
FALSE_DISCOVERIES = 0.01
#: Standard deviations by which runs or serial correlation may depart from chance.
TOLERANCE = 3.0

#: Values that a running total adds up at a time.
BLOCK = 256
_SPAN = "array<struct<start:long,kind_no:int,end:long,kind:string>>"


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def _running(values: Column, join: Callable[[Column], Column]) -> Column:
    """``join`` (a sum or a maximum) of each value and all before it.

    Whole blocks are joined first, so the work grows with the number of values, not with its square.
    """
    def of_blocks(v: Column) -> Column:
        each = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / BLOCK)), lambda b: join(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))
        return let(each, lambda e: F.transform(e, lambda _, b: join(F.slice(e, F.lit(1), b))))

    def up_to(v: Column, before: Column) -> Column:
        return F.transform(v, lambda _, i: join(F.array(
            F.get(before, F.floor(i / BLOCK).cast("int")), join(F.slice(v, i - i % BLOCK + 1, i % BLOCK + 1)))))

    return F.when(F.size(values) > 0, let(values, lambda v: let(of_blocks(v), lambda before: up_to(v, before)))).otherwise(values)


def _greatest(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(-1).cast("long"))


def _places(text: Column, pattern: str) -> tuple[Column, Column]:
    """Matched strings and their starts in code points.

    Starts follow from the lengths of the matches and of the stretches between them.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: (F.length(gap) + F.coalesce(F.length(hit), F.lit(0))).cast("long"))
    ends = F.slice(_running(steps, _total), F.lit(1), F.size(hits))
    return hits, F.zip_with(ends, hits, lambda end, hit: end - F.length(hit))


def _of_kind(text: Column, no: int) -> Column:
    kind, pattern, group, least = PATTERNS[no]
    hits, starts = _places(text, pattern)
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.filter(F.arrays_zip(hits.alias("hit"), starts.alias("start"), values.alias("value")),
                     lambda s: F.length(s["value"]) >= least)
    spans = F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(no).alias("kind_no"), (s["start"] + F.length(s["hit"])).alias("end"),
        F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), spans.cast(_SPAN)).otherwise(F.array().cast(_SPAN))


def pattern_spans(text: Column) -> Column:
    """Spans of the known patterns, leftmost and non-overlapping within a kind."""
    return F.array_sort(F.concat(*[_of_kind(text, no) for no in range(len(PATTERNS))]))


def _upper_tail(z: Column) -> Column:
    """-log10 of the chance that a standard normal value exceeds ``z`` (0 for negative ``z``), within 1 %."""
    z = F.greatest(z, F.lit(0.0))
    return (z * z / 2 + F.log(0.661 * z + 0.339 * F.sqrt(z * z + 5.51)) + 0.5 * math.log(2 * math.pi)) / math.log(10)


def _evidence(s: Column) -> Column:
    """How strongly a string speaks against ordinary text, as -log10 of a chance; null if another test fails."""
    n = F.length(s).cast("double")
    chars = F.split(s, "(?!^)")
    squares = _total(F.transform(F.array_distinct(chars), lambda c: F.pow(
        F.length(s) - F.length(F.replace(s, c, F.lit(""))), F.lit(2)).cast("long")))
    evenness = None
    for pattern, size, same in reversed(ENCODINGS):
        excess = n * (size * same - 1)  # of the chi-squared value, in ordinary text
        chi = squares * size / n - n
        z = (excess + size - 1 - chi) / F.sqrt(2 * (size - 1) + 4 * excess)
        evenness = z if evenness is None else F.when(s.rlike(pattern), z).otherwise(evenness)
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(s, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    share = sum(F.pow((n - F.length(F.replace(classes, F.lit(c), F.lit("")))) / n, F.lit(2)) for c in "aA0")
    runs = F.length(F.regexp_replace(classes, r"(.)\1+", "$1"))
    few_runs = (1 + (n - 1) * (1 - share) - runs) / F.sqrt(F.greatest(n * share * (1 - share), F.lit(1.0)))
    codes = F.transform(chars, lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, x: a + x) / n
    off = let(mean, lambda m: F.transform(codes, lambda x: x - m))
    serial = let(off, lambda o: _correlation(o, n))
    return F.when((few_runs <= TOLERANCE) & (serial <= TOLERANCE), _upper_tail(evenness))


def _correlation(off: Column, n: Column) -> Column:
    """Serial correlation of deviations from their mean, in standard deviations."""
    spread = F.aggregate(off, F.lit(0.0), lambda a, x: a + x * x)
    pairs = F.zip_with(F.slice(off, F.lit(2), F.size(off) - 1), F.slice(off, F.lit(1), F.size(off) - 1), lambda a, b: a * b)
    return F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, x: a + x)) / F.greatest(spread, F.lit(1.0)) * F.sqrt(n)


def _mixed(s: Column) -> Column:
    return s.rlike("[0-9]") & s.rlike("[A-Za-z]") | s.rlike("[a-z]") & s.rlike("[A-Z].*[A-Z]")


def encoded_strings(text: Column) -> Column:
    """Strings that may be random: ``start, end, size`` (class of lengths) and ``evidence``.

    They mix at least two of upper case, lower case and digits.
    """
    kind = "array<struct<start:long,end:long,size:int,evidence:double>>"
    hits, starts = _places(text, ENCODED)
    spans = F.filter(F.arrays_zip(hits.alias("hit"), starts.alias("start")), lambda s: _mixed(s["hit"]))
    spans = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (s["start"] + F.length(s["hit"])).alias("end"),
        F.floor(F.log2(F.length(s["hit"]).cast("double")) * 2).cast("int").alias("size"), _evidence(s["hit"]).alias("evidence")))
    return F.when(text.rlike(ENCODED), spans.cast(kind)).otherwise(F.array().cast(kind))


def _thresholds(found: DataFrame) -> Column:
    """Least evidence per class of lengths that keeps false discoveries under the rate (Benjamini-Hochberg).

    Works on counts per hundredth of evidence, and the result has an entry for each class that
    has findings, a few dozen at most.
    """
    each = found.select(F.explode("encoded").alias("e")).select(
        F.col("e.size").alias("size"), F.floor(F.coalesce("e.evidence", F.lit(0.0)) * 100).alias("step"))
    steps = each.groupBy("size", "step").count()
    by_size = Window.partitionBy("size")
    stronger = by_size.orderBy(F.desc("step"))
    ranked = steps.select("size", "step", F.sum("count").over(stronger).alias("rank"), F.sum("count").over(by_size).alias("all"))
    chance = F.pow(F.lit(10.0), -F.col("step") / 100)
    least = (ranked.where(chance * F.col("all") <= FALSE_DISCOVERIES * F.col("rank"))
             .groupBy("size").agg((F.min("step") / 100).alias("least")).collect())
    return F.create_map(*[F.lit(x) for row in least for x in row]).cast("map<int,double>")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, base_spans, random_spans`` for each row, from its whole text.

    A span has ``start`` and ``end`` in code points (end exclusive) and ``kind``.  Random spans
    (kind ``random``) do not overlap base spans.  Null and empty texts have no spans.  Other
    columns are ignored; repeated rows are reported as often as they occur.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = materialize(docs.select("doc_id", text.alias("text")).select(
        "doc_id", pattern_spans(F.col("text")).alias("base_spans"), encoded_strings(F.col("text")).alias("encoded")))
    least = _thresholds(found)
    random = F.transform(F.filter("encoded", lambda e: e["evidence"] >= least[e["size"]]), lambda e: F.struct(
        e["start"].alias("start"), F.lit(len(PATTERNS)).alias("kind_no"), e["end"].alias("end"), F.lit("random").alias("kind")))
    return found.select("doc_id", "base_spans", _apart(random.cast(_SPAN), F.col("base_spans")).alias("random_spans"))


def _apart(spans: Column, base: Column) -> Column:
    """The random ``spans`` that overlap no ``base`` span."""
    def free(every: Column) -> Column:
        def is_base(s: Column) -> Column:
            return s["kind_no"] < len(PATTERNS)

        ends = _running(F.transform(every, lambda s: F.when(is_base(s), s["end"]).otherwise(-1).cast("long")), _greatest)
        # From the right: the nearest base span that begins at or after this one.
        starts = F.reverse(_running(F.reverse(F.transform(
            every, lambda s: F.when(is_base(s), -s["start"]).otherwise(-(1 << 62)).cast("long"))), F.array_max))
        placed = F.arrays_zip(every.alias("span"), ends.alias("before"), starts.alias("after"))
        kept = F.filter(placed, lambda p: ~is_base(p["span"]) & (p["before"] <= p["span"]["start"]) & (-p["after"] >= p["span"]["end"]))
        return F.transform(kept, lambda p: p["span"])

    together = let(F.array_sort(F.concat(spans, base)), free)
    return F.when((F.size(spans) > 0) & (F.size(base) > 0), together).otherwise(spans).cast(_SPAN)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
