"""JSON text of variant values, whose types differ from row to row.

No column expression can tell a decimal from a double inside a variant, so variants are decoded
in Arrow batches.  The values follow the rules of :mod:`ferry.functions.jsontext`, but for decimals,
which have no declared scale here and are written without needless zeros, and for the
keys of objects, which ascend.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def variant_json(value: object) -> str:
    """Compact JSON text of one decoded variant value."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{variant_json(value[k])}" for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(variant_json, value)) + "]"
    if isinstance(value, float) and not math.isfinite(value):
        return "null"
    if isinstance(value, Decimal):
        text = format(value, "f")
        value = text.rstrip("0").rstrip(".") if "." in text else text
    elif isinstance(value, dt.datetime):
        value = (value.astimezone(dt.timezone.utc) if value.tzinfo else value).isoformat()
    elif isinstance(value, dt.date):
        value = value.isoformat()
    elif isinstance(value, bytes):
        value = base64.b64encode(value).decode()
    elif not isinstance(value, (str, bool, int, float, type(None))):
        raise ValueError(f"a variant holds a {type(value).__name__}, which has no JSON form")
    return json.dumps(value, ensure_ascii=False)


def has_variant(kind: T.DataType) -> bool:
    """Whether a type is a variant or holds one at any depth."""
    if isinstance(kind, T.StructType):
        return any(has_variant(f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return has_variant(kind.elementType)
    if isinstance(kind, T.MapType):
        return has_variant(kind.valueType)
    return isinstance(kind, T.VariantType)


def _text_type(kind: T.DataType) -> T.DataType:
    """The type with text in the place of every variant."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _text_type(f.dataType), True) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_text_type(kind.elementType), True)
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, _text_type(kind.valueType), True)
    return T.StringType() if isinstance(kind, T.VariantType) else kind


def _decode(values: pa.Array, kind: T.DataType) -> pa.Array:
    if not has_variant(kind):
        return values
    if isinstance(kind, T.VariantType):
        return pa.array([None if v is None else variant_json(T.VariantVal(v["value"], v["metadata"]).toPython())
                         for v in values.to_pylist()], pa.string())
    missing = values.is_null()
    if isinstance(kind, T.StructType):
        return pa.StructArray.from_arrays([_decode(v, f.dataType) for v, f in zip(values.flatten(), kind.fields)],
                                          kind.names, mask=missing)
    if isinstance(kind, T.ArrayType):
        return pa.ListArray.from_arrays(values.offsets, _decode(values.values, kind.elementType), mask=missing)
    return pa.MapArray.from_arrays(values.offsets, values.keys, _decode(values.items, kind.valueType), mask=missing)


def variants_as_text(value: Column, kind: T.DataType) -> Column:
    """A value with the JSON text of every variant in it, at any depth, in the variant's place."""
    @F.arrow_udf(_text_type(kind))
    def decode(values: pa.Array) -> pa.Array:
        return _decode(values, kind)

    return decode(value)
