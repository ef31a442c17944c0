"""Type conformance: make source rows loadable and check them before loading.

* ``conform_source``: cast extracted columns to the Spark types their warehouse
  types are read as;
* ``conform_target``: widen columns to the loadable warehouse types (nested
  values become JSON text);
* ``conform_intervals``: reject duration columns unless a conversion is chosen;
* ``align_to_target``: give a batch exactly the stored schema of its target;
* ``split_loadable``: divide rows into loadable rows and rejects with reasons.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import jsontext as J
from ferry.functions import typemap
from ferry.operators.nested import jsonify_column

#: Largest value of a signed 64-bit integer plus one: unsigned counters at or
#: above it have no loadable value.
INT64_LIMIT = 2 ** 63


class UnloadableType(ValueError):
    """A column whose type has no lossless warehouse type (raised before writing)."""


def python_read_type(text: str) -> str | None:
    """Spark type text a warehouse type text is read as (the same rules as the column form)."""
    for name, st in typemap.READ_EXACT:
        if text == name:
            return st
    for pattern, st in typemap.READ_PATTERNS:
        if re.search(pattern, text):
            return st
    m = re.search(typemap.DECIMAL_PARAMS, text)
    p = s = None
    if m:
        p, s = int(m.group(2)), int(m.group(4) or 0)
    for name, dp, ds in typemap.DECIMAL_DEFAULTS:
        if text == name:
            p, s = dp, ds
    if p is None:
        return None
    return f"decimal({p},{s})" if p <= typemap.SPARK_MAX_PRECISION else "string"


def conform_source(df: DataFrame, native_types: dict[str, str]) -> DataFrame:
    """Cast extracted columns to the Spark types of their warehouse types.

    ``native_types`` maps column names to warehouse type text.  Nested values and
    JSON-family types become JSON text; unknown types fail before any row is read.
    """
    cols = []
    for f in df.schema.fields:
        native = native_types.get(f.name)
        if native is None:
            cols.append(F.col(f.name))
            continue
        st = python_read_type(native)
        if st is None:
            raise UnloadableType(f"{f.name}: no read rule for warehouse type {native!r}")
        value, dt = _clocks_as_text(F.col(f.name), f.dataType, native)
        if J.is_nested(dt):
            text = J.to_json_text(value, dt, f.name)
            cols.append((text if f.nullable else F.coalesce(text, F.lit("null"))).alias(f.name, metadata=f.metadata))
        elif st == "string" and not isinstance(dt, T.StringType):
            cols.append(_as_text(value, dt).alias(f.name, metadata=f.metadata))
        else:
            cols.append(exact_cast(value, dt, T.DataType.fromDDL(st), f.name).alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def _type_members(native: str) -> list[str]:
    """Member texts of ``ARRAY<...>`` or ``STRUCT<...>``, split at its own commas."""
    members, depth = [""], 0
    for ch in native[native.index("<") + 1:native.rindex(">")]:
        depth += (ch in "<(") - (ch in ">)")
        if ch == "," and depth == 0:
            members.append("")
        else:
            members[-1] += ch
    return [m.strip() for m in members]


def _clocks_as_text(c: Column, dt: T.DataType, native: str) -> tuple[Column, T.DataType]:
    """Replace ``TIME`` values, which arrive as timestamps without zone, by their clock text."""
    if native == "TIME" and isinstance(dt, T.TimestampNTZType):
        return J.clock_text(c), T.StringType()
    if isinstance(dt, T.StructType) and native.startswith("STRUCT<"):
        natives = [m.split(" ", 1)[-1] for m in _type_members(native)]
        parts = [(f, *_clocks_as_text(c.getField(f.name), f.dataType, n)) for f, n in zip(dt.fields, natives, strict=True)]
        st = T.StructType([T.StructField(f.name, t, f.nullable) for f, _, t in parts])
        return (c, dt) if st == dt else (F.when(c.isNotNull(), F.struct(*[v.alias(f.name) for f, v, _ in parts])), st)
    if isinstance(dt, T.ArrayType) and native.startswith("ARRAY<"):
        inner = _type_members(native)[0]
        _, et = _clocks_as_text(F.lit(None), dt.elementType, inner)
        if et == dt.elementType:
            return c, dt
        return F.transform(c, lambda x: _clocks_as_text(x, dt.elementType, inner)[0]), T.ArrayType(et, dt.containsNull)
    return c, dt


def exact_cast(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Cast that fails the job, naming the column, where the target type cannot hold a value.

    A value is held when casting it back gives it again.  Text counts by the
    number it spells (``1.5`` is held by ``decimal(5,2)``).
    """
    if source == target:
        return c
    out = c.try_cast(target)
    if not isinstance(source, T.StringType):
        held = out.try_cast(source).eqNullSafe(c)
    elif isinstance(target, (*_INTEGRALS, T.DecimalType)):
        wide = T.DecimalType(38, min(38, getattr(target, "scale", 0) + 9))
        held = out.isNotNull() & out.try_cast(wide).eqNullSafe(c.try_cast(wide))
    else:
        held = out.isNotNull()
    failure = F.raise_error(F.concat(F.lit(f"{name}: {target.simpleString()} cannot hold "), c.cast("string")))
    return F.when(c.isNull() | held, out).otherwise(failure.cast(target))


def _as_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.BinaryType):
        return J.base64_text(c)
    if isinstance(dt, T.TimestampType):
        return J.iso_timestamp(c, zoned=True)
    if isinstance(dt, T.TimestampNTZType):
        return J.iso_timestamp(c, zoned=False)
    if isinstance(dt, T.DecimalType):
        return J.decimal_text(c, dt.scale)
    return c.cast("string")


_INTEGRALS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_INTERVALS = (T.DayTimeIntervalType, T.YearMonthIntervalType, T.CalendarIntervalType)


def conform_target(
    df: DataFrame,
    unsigned: list[str] | tuple[str, ...] = (),
    durations: list[str] | tuple[str, ...] = (),
    interval_policy: str = "reject",
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Widen every column to its loadable warehouse type.

    Integers become ``bigint``; ``unsigned`` columns (unsigned 64-bit integers,
    which Parquet hands over as ``decimal(20,0)``) become ``bigint`` too, with
    values of 2^63 or more left NULL here and reported by :func:`split_loadable`;
    floats become ``double`` holding the exact value; struct, list, map and variant columns
    become JSON text; times of day become ISO-8601 text; decimals must fit a warehouse tier; text, binary, dates and
    both timestamp kinds keep their type.  Interval and ``durations`` columns go
    through :func:`conform_intervals`.  Columns in ``keep`` pass unchanged.
    """
    df = conform_intervals(df, interval_policy, durations)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        dt = f.dataType
        if f.name in keep:
            out = c
        elif f.name in unsigned:
            out = c.try_cast("bigint")
        elif isinstance(dt, _INTEGRALS):
            out = c.cast("bigint")
        elif isinstance(dt, (T.FloatType, T.DoubleType)):
            out = c.cast("double")
        elif isinstance(dt, T.DecimalType):
            declared, _ = _tier_of(dt.precision, dt.scale)
            if declared is None:
                raise UnloadableType(f"{f.name}: decimal({dt.precision},{dt.scale}) has no lossless warehouse type")
            out = c
        elif J.is_nested(dt):
            out = jsonify_column(df, f.name)
        elif isinstance(dt, (T.StringType, T.CharType, T.VarcharType)):
            out = c.cast("string")
        elif isinstance(dt, (T.BinaryType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)):
            out = c
        elif isinstance(dt, T.TimeType):
            out = J.time_text(c)
        else:
            raise UnloadableType(f"{f.name}: no write rule for {dt.simpleString()}")
        cols.append(out.alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def _tier_of(p: int, s: int) -> tuple[str | None, str | None]:
    if p < 1 or s > p:
        return None, "invalid shape"
    if p <= 38 and s <= 9 and p - s <= 29:
        return f"NUMERIC({p}, {s})", None
    if p <= 76 and s <= 38 and p - s <= 38:
        return f"BIGNUMERIC({p}, {s})", None
    return None, "no lossless type"


def declared_decimal(p: int, s: int) -> str:
    """Warehouse decimal type for a declared (precision, scale), or raise."""
    declared, reason = _tier_of(p, s)
    if declared is None:
        raise UnloadableType(f"decimal({p},{s}): {reason}")
    return declared


def conform_intervals(
    df: DataFrame, policy: str = "reject", durations: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Handle interval and duration columns, which no warehouse type holds.

    ``durations`` names integer columns that hold microsecond durations.  Policies:

    * ``reject`` (default): fail before anything is written;
    * ``seconds``: day-time intervals and durations become ``decimal(38,6)``
      seconds, year-month intervals a count of months;
    * ``iso``: ISO-8601 duration text (``PT93784.5S``, ``P14M``).
    """
    targets = [f for f in df.schema.fields if isinstance(f.dataType, _INTERVALS) or f.name in durations]
    if not targets:
        return df
    if policy == "reject":
        names = ", ".join(f.name for f in targets)
        raise UnloadableType(f"interval or duration columns cannot load: {names}; choose a conversion policy")
    if policy not in ("seconds", "iso"):
        raise ValueError(f"unknown interval policy {policy!r}")
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f not in targets:
            out.append(c)
            continue
        if isinstance(f.dataType, T.YearMonthIntervalType):
            months = c.cast("int")
            v = months.cast("bigint") if policy == "seconds" else F.concat(F.lit("P"), months.cast("string"), F.lit("M"))
        elif isinstance(f.dataType, T.CalendarIntervalType):
            raise UnloadableType(f"{f.name}: calendar intervals mix months and days and have no fixed length")
        else:
            if isinstance(f.dataType, T.DayTimeIntervalType):
                micros = _interval_micros(c)
            else:
                micros = c.cast("bigint")
            seconds = (micros.cast("decimal(38,0)") / F.lit(1000000)).cast("decimal(38,6)")
            v = seconds if policy == "seconds" else F.concat(
                F.lit("PT"), F.regexp_replace(F.regexp_replace(seconds.cast("string"), r"0+$", ""), r"\.$", ""), F.lit("S")
            )
        out.append(v.alias(f.name))
    return df.select(*out)


def _interval_micros(c: Column) -> Column:
    """Microseconds of a day-time interval."""
    return (c.cast("decimal(38,6)") * F.lit(1000000)).cast("bigint")


def align_to_target(
    df: DataFrame, target_schema: T.StructType, droppable: list[str] | tuple[str, ...] = (),
    fill_null: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Give a conformed batch exactly the target's columns, in order and type.

    Same-named columns are cast to the target type, and a value that it cannot
    hold fails the job; ``droppable`` columns the
    target lacks are dropped by name; ``fill_null`` target columns missing from
    the batch are NULL.  Any other extra or missing column fails.
    """
    have = set(df.columns)
    want = [f.name for f in target_schema.fields]
    extra = [c for c in df.columns if c not in want and c not in droppable]
    missing = [c for c in want if c not in have and c not in fill_null]
    if extra or missing:
        raise ValueError(f"batch does not match target schema: extra {extra}, missing {missing}")
    cols = []
    for f in target_schema.fields:
        if f.name in have:
            cols.append(exact_cast(F.col(f.name), df.schema[f.name].dataType, f.dataType, f.name).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def column_lookup(df: DataFrame, name: Column, columns: list[str] | None = None,
                  as_text: bool = False) -> Column:
    """Value of the column whose name is held in ``name`` (a per-row column name).

    Lets one plan serve many targets whose settings name different columns.
    With ``as_text`` the value is rendered as exact text (for key comparison).
    """
    names = columns or df.columns
    expr = None
    for n in names:
        dt = df.schema[n].dataType
        v = F.col(n)
        if as_text:
            if J.is_nested(dt):
                continue
            v = _as_text(v, dt) if not isinstance(dt, T.StringType) else v
        cond = name == F.lit(n)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return F.lit(None).cast("string") if expr is None else expr


def reasons(df: DataFrame, unsigned: str = "counter_u64", amount: str = "amount",
            precision: str = "amount_precision", scale: str = "amount_scale",
            not_null: str = "not_null_cols", columns: list[str] | None = None) -> Column:
    """Sorted distinct reasons why a row cannot load, written ``path: reason``.

    ``unsigned`` overflows at 2^63; ``amount`` must be exact at the target's
    declared (``precision``, ``scale``); every column named in ``not_null`` must
    hold a value.
    """
    limit = F.lit(str(INT64_LIMIT)).cast("decimal(20,0)")
    overflow = F.when(F.col(unsigned) >= limit, F.lit(f"{unsigned}: overflow"))
    fits = typemap.decimal_fits(F.col(amount), F.col(precision), F.col(scale))
    lost = F.when(F.col(amount).isNotNull() & ~fits, F.lit(f"{amount}: does not fit"))
    missing = [F.when(F.col(c).isNull() & F.array_contains(not_null, c), F.lit(f"{c}: not null")) for c in columns or df.columns]
    return F.sort_array(F.array_except(F.array(overflow, lost, *missing), F.array(F.lit(None).cast("string"))))


def split_loadable(rows_with_settings: DataFrame, payload: list[str]) -> tuple[DataFrame, DataFrame]:
    """Loadable rows and rejects of rows joined to their target's settings.

    Adds ``reasons`` (array of ``path: reason``) to both frames; accepted rows
    have none.  Accepted plus rejected rows equal the input rows.
    """
    flagged = rows_with_settings.withColumn("reasons", reasons(rows_with_settings, columns=payload))
    return flagged.where(F.size("reasons") == 0), flagged.where(F.size("reasons") > 0)


def fit_decimals(df: DataFrame, specs: dict[str, tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """Store decimal columns at declared (precision, scale) without loss.

    Returns the rows whose values all fit (cast to ``decimal(p, s)``, or exact text
    above 38 digits) and the rows that do not, with ``reasons``.  A declared shape
    without a lossless warehouse type fails before any row is read.
    """
    for name, (p, s) in specs.items():
        declared_decimal(p, s)
    checks = [
        F.when(F.col(n).isNotNull() & ~typemap.decimal_fits(F.col(n), F.lit(p), F.lit(s)), F.lit(f"{n}: does not fit"))
        for n, (p, s) in specs.items()
    ]
    flagged = df.withColumn("reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))
    fitted = flagged.where(F.size("reasons") == 0).drop("reasons")
    for n, (p, s) in specs.items():
        dt = typemap.spark_decimal_type(p, s)
        if isinstance(dt, T.DecimalType):
            fitted = fitted.withColumn(n, F.col(n).cast(dt))
        else:
            text = F.col(n).cast("string")
            fitted = fitted.withColumn(n, text)
    return fitted, flagged.where(F.size("reasons") > 0)
