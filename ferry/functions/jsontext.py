"""Compact JSON text built from Spark columns with built-in expressions only.

The warehouse loads nested values as JSON text, and load ids hash row text, so the
text must be byte-stable across engines.  The rules are those of a compact
``json.dumps(..., ensure_ascii=False, separators=(",", ":"))`` over JSON-safe values:

* strings: non-ASCII kept; quote, backslash and control characters escaped
  (``\\b \\f \\n \\r \\t`` short forms, other control characters ``\\u00xx``);
* integers as digits, booleans ``true`` / ``false``;
* finite doubles as the shortest decimal that reads back to the same double, with
  ``.0`` when integral and exponent form only below 1e-4 or from 1e16
  (``1e-05``, ``1e+16``); NaN and +-Infinity as ``null``; floats widened exactly first;
* decimals as strings with every scale digit (``"1.50"``);
* dates ``"YYYY-MM-DD"``; timestamps ``"YYYY-MM-DDTHH:MM:SS[.ffffff]"`` plus
  ``+00:00`` when the type carries a time zone;
* binary as base64 without line breaks;
* structs as objects with every field in schema order, arrays as arrays, maps as
  objects whose keys are the text of the key (map keys that collide as text,
  or NULL / non-finite keys, fail the job).

* times of day ``"HH:MM:SS[.ffffff]"``; variants as :mod:`ferry.functions.variants` writes them.

Everything but variants stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.variants import has_variant, variants_as_text

# JSON short escapes for control characters, in the order they are applied.
_SHORT_ESCAPES = [("\b", "\\b"), ("\f", "\\f"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]
_NEEDS_ESCAPE = r'[\x00-\x1f"\\]'
# Control characters without a short escape.
_NEEDS_LONG_ESCAPE = r'[\x00-\x07\x0b\x0e-\x1f]'


class JsonEncodingError(ValueError):
    """A column type that has no faithful JSON text form."""


def _lit(s: str) -> Column:
    return F.lit(s)


def escape_json_string(c: Column) -> Column:
    """Body of a JSON string literal for text ``c`` (without the surrounding quotes)."""
    usual = F.replace(c, _lit("\\"), _lit("\\\\"))
    usual = F.replace(usual, _lit('"'), _lit('\\"'))
    for raw, esc in _SHORT_ESCAPES:
        usual = F.replace(usual, _lit(raw), _lit(esc))
    full = usual
    short = {raw for raw, _ in _SHORT_ESCAPES}
    for code in range(0x20):
        ch = chr(code)
        if ch in short:
            continue
        full = F.replace(full, _lit(ch), _lit("\\u%04x" % code))
    # Each replacement reads the whole text, so only a text with a rare control character pays for all of them.
    return F.when(~c.rlike(_NEEDS_ESCAPE), c).when(~c.rlike(_NEEDS_LONG_ESCAPE), usual).otherwise(full)


def json_string(c: Column) -> Column:
    """JSON string literal for text ``c``; NULL in, NULL out."""
    return _quoted(escape_json_string(c))


def _quoted(c: Column) -> Column:
    """JSON string literal for text that has nothing to escape, such as digits, dates and base64."""
    return F.concat(_lit('"'), c, _lit('"'))


# ---------------------------------------------------------------------------
# Doubles: shortest round-trip decimal in the common JSON spelling.
# ---------------------------------------------------------------------------

def let(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (a lambda over columns).

    Column expressions are trees, so a sub-expression used in several places is
    evaluated in each.  Binding it through a one-element ``transform`` computes it
    once per row.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def _sci_digits(text: Column) -> Column:
    """Significant digits (no dot, no sign) of ``[-]d.ddde[+-]XX`` text."""
    return F.replace(F.regexp_extract(text, r"^-?([0-9.]+)e", 1), _lit("."), _lit(""))


def _sci_exp(text: Column) -> Column:
    """Decimal exponent of ``[-]d.ddde[+-]XX`` text."""
    return F.regexp_extract(text, r"e([+-][0-9]+)$", 1).cast("int")


def _python_spelling(neg: Column, digits: Column, exp: Column) -> Column:
    """Render sign, significant digits and exponent the way ``repr(float)`` does."""
    trimmed = F.regexp_replace(digits, "0+$", "")
    parts = F.struct(
        neg.alias("neg"),
        F.when(trimmed == "", _lit("0")).otherwise(trimmed).alias("d"),
        F.when(trimmed == "", F.lit(0)).otherwise(exp).alias("e"),
    )

    def render(t: Column) -> Column:
        d, e = t["d"], t["e"]
        n = F.length(d)
        scientific = F.concat(
            F.substr(d, F.lit(1), F.lit(1)),
            F.when(n > 1, F.concat(_lit("."), F.substr(d, F.lit(2)))).otherwise(_lit("")),
            _lit("e"),
            F.when(e < 0, _lit("-")).otherwise(_lit("+")),
            F.when(F.abs(e) < 10, _lit("0")).otherwise(_lit("")),
            F.abs(e).cast("string"),
        )
        whole = F.concat(d, F.repeat(_lit("0"), e + 1 - n), _lit(".0"))
        split = F.concat(F.substr(d, F.lit(1), e + 1), _lit("."), F.substr(d, e + 2))
        small = F.concat(_lit("0."), F.repeat(_lit("0"), -e - 1), d)
        body = (
            F.when((e >= 16) | (e < -4), scientific)
            .when(e >= 0, F.when(n <= e + 1, whole).otherwise(split))
            .otherwise(small)
        )
        return F.concat(F.when(t["neg"], _lit("-")).otherwise(_lit("")), body)

    return let(parts, render)


def _candidate(b: Column, p: int) -> Column:
    """The ``p``-digit neighbours of the expansion ``b`` and which one to use.

    ``b`` holds the double ``v``, its sign, significant digits ``d``, exponent ``e``
    and whether ``d`` is exact.  Returns ``struct(found, d, e)``.
    """
    sign = F.when(b["neg"], _lit("-")).otherwise(_lit(""))
    first = F.struct(
        b["v"].alias("v"), sign.alias("sign"), b["e"].alias("e"), b["exact"].alias("exact"),
        F.substr(b["d"], F.lit(1), F.lit(p)).alias("down"),
        F.substr(b["d"], F.lit(p + 1)).alias("rem"),
    )

    def neighbours(c: Column) -> Column:
        up_raw = (c["down"].cast("bigint") + F.lit(1)).cast("string")
        return F.struct(
            c["v"].alias("v"), c["sign"].alias("sign"), c["e"].alias("e"), c["exact"].alias("exact"),
            c["down"].alias("down"), c["rem"].alias("rem"), up_raw.alias("up_raw"),
        )

    def decide(c: Column) -> Column:
        carry = F.length(c["up_raw"]) > F.lit(p)
        up = F.when(carry, F.substr(c["up_raw"], F.lit(1), F.lit(p))).otherwise(c["up_raw"])
        e_up = F.when(carry, c["e"] + 1).otherwise(c["e"])
        shift = F.lit(p - 1)
        up_ok = F.concat(c["sign"], up, _lit("e"), (e_up - shift).cast("string")).cast("double") == c["v"]
        down_ok = F.concat(c["sign"], c["down"], _lit("e"), (c["e"] - shift).cast("string")).cast("double") == c["v"]
        half = F.rpad(_lit("5"), F.length(c["rem"]), "0")
        last_even = (F.substr(c["down"], F.lit(p), F.lit(1)).cast("int") % 2) == 0
        up_first = (c["rem"] > half) | ((c["rem"] == half) & (F.length(c["rem"]) > 0) & c["exact"] & ~last_even)
        use_up = F.when(up_first, up_ok).otherwise(up_ok & ~down_ok)
        return F.struct(
            (up_ok | down_ok).alias("found"),
            F.when(use_up, up).otherwise(c["down"]).alias("d"),
            F.when(use_up, e_up).otherwise(c["e"]).alias("e"),
        )

    return let(let(first, neighbours), decide)


def _shortest_by_rounding(v: Column) -> Column:
    """Digits and exponent of the shortest round-trip form, found by rounding.

    The decimal expansion ``D`` is exact for integral doubles below 2^63 (their
    digits come from a ``bigint`` cast) and otherwise the 18 significant digits of
    ``%.17e``.  For 15, 16 and 17 digits the two neighbours of ``D`` are tried,
    nearer one first; the first that reads back to the same double wins.
    """
    a = F.struct(v.alias("v"), F.format_string("%.17e", v).alias("s18"),
                 ((F.abs(v) >= F.lit(2.0 ** 53)) & (F.abs(v) < F.lit(2.0 ** 63))).alias("exact"))

    def expand(t: Column) -> Column:
        exact_digits = F.abs(t["v"]).cast("bigint").cast("string")
        return F.struct(
            t["v"].alias("v"),
            F.startswith(t["s18"], _lit("-")).alias("neg"),
            F.when(t["exact"], exact_digits).otherwise(_sci_digits(t["s18"])).alias("d"),
            F.when(t["exact"], F.length(exact_digits) - 1).otherwise(_sci_exp(t["s18"])).alias("e"),
            t["exact"].alias("exact"),
        )

    def pick(b: Column) -> Column:
        cands = F.array(_candidate(b, 15), _candidate(b, 16), _candidate(b, 17))
        found = F.filter(cands, lambda c: c["found"])
        fallback = F.struct(F.lit(True).alias("found"), b["d"].alias("d"), b["e"].alias("e"))
        return F.struct(b["neg"].alias("neg"), F.coalesce(F.element_at(found, 1), fallback).alias("c"))

    return let(let(a, expand), pick)


def _exact_double_text(c: Column) -> Column:
    """Shortest round-trip text found with built-in string functions only (slower)."""
    java = c.cast("string")
    parts = F.struct(
        c.alias("v"),
        F.startswith(java, _lit("-")).alias("neg"),
        F.regexp_extract(java, r"([0-9]+)\.", 1).alias("ip"),
        F.regexp_extract(java, r"\.([0-9]+)", 1).alias("fp"),
        F.coalesce(F.regexp_extract(java, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0)).alias("ex"),
    )

    def parse(t: Column) -> Column:
        all_digits = F.concat(t["ip"], t["fp"])
        lead_trimmed = F.regexp_replace(all_digits, "^0+", "")
        zeros = F.length(all_digits) - F.length(lead_trimmed)
        return F.struct(
            t["v"].alias("v"), t["neg"].alias("neg"),
            F.regexp_replace(lead_trimmed, "0+$", "").alias("d"),
            (F.length(t["ip"]) - 1 - zeros + t["ex"]).alias("e"),
        )

    def render(t: Column) -> Column:
        fast = F.length(t["d"]) <= 15
        return F.when(fast, _python_spelling(t["neg"], t["d"], t["e"])).otherwise(
            let(_shortest_by_rounding(t["v"]), lambda r: _python_spelling(r["neg"], r["c"]["d"], r["c"]["e"]))
        )

    return let(let(parts, parse), render)


#: JVM class (bundled with Spark's Jackson) whose static ``toString(double)``
#: renders the shortest decimal that reads back to the same double (Schubfach).
SHORTEST_DOUBLE_CLASS = "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal"
_HAS_SHORTEST: list[bool] = []


def _shortest_available() -> bool:
    if not _HAS_SHORTEST:
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        ok = False
        if sc is not None:
            try:
                sc._jvm.java.lang.Class.forName(SHORTEST_DOUBLE_CLASS)
                ok = True
            except Exception:
                ok = False
        _HAS_SHORTEST.append(ok)
    return _HAS_SHORTEST[0]


def double_text(c: Column) -> Column:
    """Shortest round-trip text of a finite double, spelled as ``repr(float)``.

    The shortest digits come from one reflective call per value to the bundled
    shortest-decimal formatter, which writes positional text for magnitudes in
    [1e-3, 1e7) and ``d.dddE±n`` otherwise.  The common JSON spelling is
    positional in [1e-4, 1e16) and ``d.ddde±nn`` otherwise, so only those two
    bands are re-spelled, with a short chain of string functions.  Without the
    formatter a slower exact method built from string functions is used.
    NaN and infinities are the caller's business (they have no JSON number form).
    """
    if not _shortest_available():
        return _exact_double_text(c)
    d = c.cast("double")
    safe = F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d).otherwise(F.lit(0.0))
    s = F.call_function("reflect", F.lit(SHORTEST_DOUBLE_CLASS), F.lit("toString"), F.coalesce(safe, F.lit(0.0)))
    return F.when(~F.contains(s, _lit("E")), s).otherwise(let(s, _respell_scientific))


def _respell_scientific(s: Column) -> Column:
    """``d.dddE±n`` (shortest digits) in the common JSON spelling."""
    sign = F.when(F.startswith(s, _lit("-")), _lit("-")).otherwise(_lit(""))
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.replace(F.regexp_extract(s, r"^-?([0-9.]+)E", 1), _lit("."), _lit("")), "0+$", "")
    n = F.length(digits)
    positional_big = F.when(
        n <= exp + 1, F.concat(sign, digits, F.repeat(_lit("0"), exp + 1 - n), _lit(".0"))
    ).otherwise(F.concat(sign, F.substr(digits, F.lit(1), exp + 1), _lit("."), F.substr(digits, exp + 2)))
    positional_small = F.concat(sign, _lit("0.000"), digits)
    sci = F.regexp_replace(s, r"\.0E", "E")
    sci = F.regexp_replace(sci, r"E([0-9])$", "e+0$1")
    sci = F.regexp_replace(sci, r"E([0-9][0-9]+)$", "e+$1")
    sci = F.regexp_replace(sci, r"E-([0-9])$", "e-0$1")
    sci = F.regexp_replace(sci, r"E-([0-9][0-9]+)$", "e-$1")
    return (
        F.when((exp >= 7) & (exp <= 15), positional_big)
        .when(exp == -4, positional_small)
        .otherwise(sci)
    )


def json_double(c: Column) -> Column:
    """JSON number text of a double (or float, widened exactly); non-finite gives ``null``."""
    d = c.cast("double")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return F.when(d.isNull(), F.lit(None).cast("string")).when(finite, double_text(d)).otherwise(_lit("null"))


# ---------------------------------------------------------------------------
# Temporal and binary leaves.
# ---------------------------------------------------------------------------

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _utc_wall_clock(c: Column) -> Column:
    """UTC wall-clock time of an instant as a timestamp without time zone.

    Independent of ``spark.sql.session.timeZone``.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ))


def iso_timestamp(c: Column, zoned: bool) -> Column:
    """ISO-8601 text: seconds, ``.ffffff`` only when non-zero, ``+00:00`` when zoned."""
    wall = _utc_wall_clock(c) if zoned else c
    text = F.replace(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), _lit(".000000"), _lit(""))
    return F.concat(text, _lit("+00:00")) if zoned else text


def iso_date(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def clock_text(c: Column) -> Column:
    """Time of day of a timestamp without zone: ``HH:MM:SS``, ``.ffffff`` only when non-zero."""
    return F.substring(iso_timestamp(c, zoned=False), 12, 15)


def time_text(c: Column) -> Column:
    """ISO-8601 text of a time of day: ``HH:MM:SS``, ``.ffffff`` only when non-zero."""
    text = c.cast("string")
    return F.when(text.contains("."), F.rpad(text, 15, "0")).otherwise(text)


def decimal_text(c: Column, scale: int = 38) -> Column:
    """Plain digits of a decimal, never an exponent, whatever ``spark.sql.ansi.enabled`` is."""
    text = c.cast("string")
    return F.when(text.contains("E"), F.replace(F.format_number(c, scale), _lit(","), _lit(""))).otherwise(text)


def base64_text(c: Column) -> Column:
    """Base64 of binary without the line breaks Spark may insert every 76 characters."""
    return F.replace(F.replace(F.base64(c), _lit("\r"), _lit("")), _lit("\n"), _lit(""))


# ---------------------------------------------------------------------------
# Type checks, done on the schema before any row is read.
# ---------------------------------------------------------------------------

_INTERVALS = (T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType)
_KEY_LEAVES = (
    T.StringType, T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
    T.FloatType, T.DoubleType, T.DecimalType, T.DateType, T.TimestampType,
    T.TimestampNTZType, T.TimeType, T.BinaryType,
)


def is_nested(dt: T.DataType) -> bool:
    """Whether the warehouse stores values of the type as JSON text."""
    return isinstance(dt, (T.StructType, T.ArrayType, T.MapType, T.VariantType))


def check_json_encodable(dt: T.DataType, path: str) -> None:
    """Raise :class:`JsonEncodingError` for leaves that JSON text would corrupt.

    Intervals and durations anywhere in a nested value, map keys that are
    themselves nested, and types with no text form are refused, with the column
    path written ``col.field``, ``col[]``, ``col<key>``, ``col<item>``.
    """
    if isinstance(dt, _INTERVALS):
        raise JsonEncodingError(f"{path}: interval or duration has no JSON form ({dt.simpleString()})")
    if isinstance(dt, T.StructType):
        for f in dt.fields:
            check_json_encodable(f.dataType, f"{path}.{f.name}")
    elif isinstance(dt, T.ArrayType):
        check_json_encodable(dt.elementType, f"{path}[]")
    elif isinstance(dt, T.MapType):
        if not isinstance(dt.keyType, _KEY_LEAVES):
            raise JsonEncodingError(f"{path}<key>: map key of type {dt.keyType.simpleString()} has no text form")
        check_json_encodable(dt.valueType, f"{path}<item>")
    elif isinstance(dt, T.NullType):
        raise JsonEncodingError(f"{path}: type {dt.simpleString()} has no JSON encoding rule")


# ---------------------------------------------------------------------------
# Values.
# ---------------------------------------------------------------------------

def map_key_text(k: Column, dt: T.DataType) -> Column:
    """Text of a map key, as the JSON object key it becomes.

    Strings stay as they are; other leaves use their JSON-safe text (booleans
    ``True`` / ``False``, dates ``YYYY-MM-DD``).  A NaN or infinite key fails.
    """
    if isinstance(dt, T.StringType):
        return k
    if isinstance(dt, T.BooleanType):
        return F.when(k, _lit("True")).otherwise(_lit("False"))
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        d = k.cast("double")
        bad = F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
        return F.when(bad, F.raise_error(_lit("map key NaN or Infinity cannot become a JSON object key"))) \
            .otherwise(double_text(d))
    if isinstance(dt, T.DateType):
        return iso_date(k)
    if isinstance(dt, T.TimestampType):
        return iso_timestamp(k, zoned=True)
    if isinstance(dt, T.TimestampNTZType):
        return iso_timestamp(k, zoned=False)
    if isinstance(dt, T.TimeType):
        return time_text(k)
    if isinstance(dt, T.BinaryType):
        return base64_text(k)
    if isinstance(dt, T.DecimalType):
        return decimal_text(k, dt.scale)
    return k.cast("string")


def json_value(c: Column, dt: T.DataType, sort_map_keys: bool = False, path: str = "value") -> Column:
    """JSON text of a value of type ``dt``; a NULL value gives the text ``null``.

    With ``sort_map_keys`` map entries are written in ascending key-text order
    (used for content hashes, which must not depend on entry order).  ``path``
    names the value in error messages.
    """
    return F.coalesce(_json_non_null(c, dt, sort_map_keys, path), _lit("null"))


def _json_non_null(c: Column, dt: T.DataType, sort_map_keys: bool, path: str) -> Column:
    if isinstance(dt, T.StringType):
        return json_string(c)
    if isinstance(dt, T.BooleanType):
        return F.when(c, _lit("true")).when(~c, _lit("false"))
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return json_double(c)
    if isinstance(dt, T.DecimalType):
        return _quoted(decimal_text(c, dt.scale))
    if isinstance(dt, T.DateType):
        return _quoted(iso_date(c))
    if isinstance(dt, T.TimestampType):
        return _quoted(iso_timestamp(c, zoned=True))
    if isinstance(dt, T.TimestampNTZType):
        return _quoted(iso_timestamp(c, zoned=False))
    if isinstance(dt, T.TimeType):
        return _quoted(time_text(c))
    if isinstance(dt, T.BinaryType):
        return _quoted(base64_text(c))
    if isinstance(dt, T.VariantType):
        return c  # JSON text already, see readable()
    if isinstance(dt, T.StructType):
        parts = []
        for i, f in enumerate(dt.fields):
            prefix = ("," if i else "") + '"' + _escape_name(f.name) + '":'
            parts.append(_lit(prefix))
            parts.append(json_value(c.getField(f.name), f.dataType, sort_map_keys, f"{path}.{f.name}"))
        body = F.concat(_lit("{"), *parts, _lit("}")) if parts else _lit("{}")
        return F.when(c.isNotNull(), body)
    if isinstance(dt, T.ArrayType):
        items = F.transform(c, lambda x: json_value(x, dt.elementType, sort_map_keys, f"{path}[]"))
        return F.concat(_lit("["), F.array_join(items, ","), _lit("]"))
    if isinstance(dt, T.MapType):
        return _json_map(c, dt, sort_map_keys, path)
    raise JsonEncodingError(f"no JSON encoding rule for {dt.simpleString()}")


def _escape_name(name: str) -> str:
    out = []
    for ch in name:
        if ch == "\\":
            out.append("\\\\")
        elif ch == '"':
            out.append('\\"')
        elif ord(ch) < 0x20:
            out.append(dict(_SHORT_ESCAPES).get(ch, "\\u%04x" % ord(ch)))
        else:
            out.append(ch)
    return "".join(out)


def _json_map(c: Column, dt: T.MapType, sort_map_keys: bool, path: str) -> Column:
    entries = F.transform(
        F.map_entries(c),
        lambda e: F.struct(
            map_key_text(e["key"], dt.keyType).alias("k"),
            json_value(e["value"], dt.valueType, sort_map_keys, f"{path}<item>").alias("v"),
        ),
    )
    if sort_map_keys:
        entries = F.array_sort(entries)
    return F.when(c.isNotNull(), let(entries, lambda own: _json_entries(own, path)))


def _json_entries(entries: Column, path: str) -> Column:
    """JSON object of entries ``k, v`` that are text already; equal keys fail the job."""
    texts = F.transform(entries, lambda e: F.concat(json_string(e["k"]), _lit(":"), e["v"]))

    def checked(keys: Column) -> Column:
        repeated = F.filter(keys, lambda k, i: F.array_position(keys, k) <= i)[0]
        return F.when(F.size(F.array_distinct(keys)) != F.size(keys), F.raise_error(
            F.concat(_lit(f"{path}: several map keys have the text "), json_string(repeated))).cast("string")
        ).otherwise(F.concat(_lit("{"), F.array_join(texts, ","), _lit("}")))

    return let(F.transform(entries, lambda e: e["k"]), checked)


def readable(c: Column, dt: T.DataType, fn: Callable[[Column], Column]) -> Column:
    """``fn`` of the value, with its variants, if any, replaced by their JSON text."""
    return let(variants_as_text(c, dt), fn) if has_variant(dt) else fn(c)


def to_json_text(c: Column, dt: T.DataType, path: str = "value", sort_map_keys: bool = False) -> Column:
    """Top-level JSON text of a column: SQL NULL stays NULL, anything else is text."""
    check_json_encodable(dt, path)
    return F.when(c.isNotNull(), readable(c, dt, lambda v: _json_non_null(v, dt, sort_map_keys, path)))


def json_array_of(cols: list[tuple[Column, T.DataType]], sort_map_keys: bool = True) -> Column:
    """Compact JSON array of several values (nested values embedded as JSON)."""
    parts = [readable(c, dt, lambda v, dt=dt: json_value(v, dt, sort_map_keys)) for c, dt in cols]
    return F.concat(_lit("["), F.concat_ws(",", *parts), _lit("]"))
