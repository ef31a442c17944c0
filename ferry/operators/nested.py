"""Nested columns to JSON text (structs, lists and maps), as the warehouse loads them.

``jsonify_nested`` replaces each nested column by compact JSON text;
``normalize_nested`` keeps the nesting but makes every leaf JSON-safe;
``stringify_map_keys`` gives maps text keys.  All three validate the column
types on the schema first, so a column that cannot be encoded fails before any
row is read.  ``restore_nested`` turns the JSON text of a stored table back into nested columns.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import jsontext as J


#: Column metadata of JSON text: the type that its values had before.  Parquet files and tables keep it.
JSON_TYPE = "ferry.json_type"


def nested_columns(schema: T.StructType) -> list[str]:
    """Top-level columns holding a struct, list or map."""
    return [f.name for f in schema.fields if J.is_nested(f.dataType)]


def jsonify_column(df: DataFrame, name: str, sort_map_keys: bool = False, keep_type: bool = False) -> Column:
    """One nested column as JSON text, keeping its name, nullability and metadata; with ``keep_type`` also its type."""
    field = df.schema[name]
    J.check_json_encodable(field.dataType, name)
    text = J.to_json_text(F.col(name), field.dataType, name, sort_map_keys)
    if not field.nullable:
        text = F.coalesce(text, F.lit("null"))  # never needed; keeps the column NOT NULL
    return text.alias(name, metadata=field.metadata | ({JSON_TYPE: field.dataType.json()} if keep_type else {}))


def jsonify_nested(df: DataFrame, sort_map_keys: bool = False, keep_types: bool = False) -> DataFrame:
    """Replace every struct, list and map column with compact JSON text.

    A NULL value stays SQL NULL.  Flat frames are returned unchanged.  Map entries
    keep their stored order unless ``sort_map_keys``.  With ``keep_types`` the metadata of each
    text column names the type it had, so that :func:`restore_nested` can undo this.
    """
    nested = set(nested_columns(df.schema))
    if not nested:
        return df
    for f in df.schema.fields:
        if f.name in nested:
            J.check_json_encodable(f.dataType, f.name)
    cols = [jsonify_column(df, f.name, sort_map_keys, keep_types) if f.name in nested else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def _safe_leaf(c: Column, dt: T.DataType, path: str) -> tuple[Column, T.DataType]:
    """JSON-safe version of a value and the type it becomes."""
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
        return F.when(finite, d), T.DoubleType()
    if isinstance(dt, T.DecimalType):
        return J.decimal_text(c, dt.scale), T.StringType()
    if isinstance(dt, T.TimestampType):
        return J.iso_timestamp(c, zoned=True), T.StringType()
    if isinstance(dt, T.TimestampNTZType):
        return J.iso_timestamp(c, zoned=False), T.StringType()
    if isinstance(dt, T.DateType):
        return J.iso_date(c), T.StringType()
    if isinstance(dt, T.TimeType):
        return J.time_text(c), T.StringType()
    if isinstance(dt, T.VariantType):
        return c, T.StringType()  # JSON text already
    if isinstance(dt, T.BinaryType):
        return J.base64_text(c), T.StringType()
    if isinstance(dt, T.StructType):
        fields, types = [], []
        for f in dt.fields:
            v, t = _safe_leaf(c.getField(f.name), f.dataType, f"{path}.{f.name}")
            fields.append(v.alias(f.name))
            types.append(T.StructField(f.name, t, f.nullable))
        return F.when(c.isNotNull(), F.struct(*fields)), T.StructType(types)
    if isinstance(dt, T.ArrayType):
        _, et = _safe_leaf(F.lit(None).cast(dt.elementType), dt.elementType, f"{path}[]")
        return F.transform(c, lambda x: _safe_leaf(x, dt.elementType, f"{path}[]")[0]), T.ArrayType(et, True)
    if isinstance(dt, T.MapType):
        _, vt = _safe_leaf(F.lit(None).cast(dt.valueType), dt.valueType, f"{path}<item>")
        keyed = F.transform_keys(c, lambda k, v: J.map_key_text(k, dt.keyType))
        return F.transform_values(keyed, lambda k, v: _safe_leaf(v, dt.valueType, f"{path}<item>")[0]), \
            T.MapType(T.StringType(), vt, True)
    return c, dt


def normalize_column(df: DataFrame, name: str) -> Column:
    """A nested column with JSON-safe leaves, same nesting and field names."""
    field = df.schema[name]
    J.check_json_encodable(field.dataType, name)
    value = J.readable(F.col(name), field.dataType, lambda v: _safe_leaf(v, field.dataType, name)[0])
    return value.alias(name, metadata=field.metadata)


def normalize_nested(df: DataFrame) -> DataFrame:
    """Rewrite the leaves of every nested column to JSON-safe values.

    Non-finite doubles become NULL, decimals their text with every scale digit,
    timestamps, dates and times ISO-8601 text, binary base64, variants JSON text; map keys become text.
    Top-level scalar columns are untouched.
    """
    nested = set(nested_columns(df.schema))
    return df.select(*[normalize_column(df, f.name) if f.name in nested else F.col(f.name) for f in df.schema.fields])


def _has_map(dt: T.DataType) -> bool:
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    return isinstance(dt, T.MapType) or isinstance(dt, T.ArrayType) and _has_map(dt.elementType)


def _text_keys(c: Column, dt: T.DataType) -> Column:
    if not _has_map(dt):
        return c
    if isinstance(dt, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_text_keys(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]))
    if isinstance(dt, T.ArrayType):
        return F.transform(c, lambda x: _text_keys(x, dt.elementType))
    keyed = F.transform_keys(c, lambda k, v: J.map_key_text(k, dt.keyType))
    return F.transform_values(keyed, lambda k, v: _text_keys(v, dt.valueType))


def stringify_map_keys(df: DataFrame) -> DataFrame:
    """Give maps text keys, at any depth; keys that collide as text fail the job."""
    cols = []
    for f in df.schema.fields:
        if _has_map(f.dataType):
            J.check_json_encodable(f.dataType, f.name)
        cols.append(_text_keys(F.col(f.name), f.dataType).alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def _parsed_type(dt: T.DataType) -> T.DataType:
    """Type in which Spark parses JSON text that is then cast to ``dt``: map keys and times are text."""
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _parsed_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_parsed_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(T.StringType(), _parsed_type(dt.valueType))
    return T.StringType() if isinstance(dt, T.TimeType) else dt


def restore_nested(df: DataFrame) -> DataFrame:
    """Turn JSON text columns that :func:`jsonify_nested` made with ``keep_types`` back into nested columns of their old types.

    The types come from the metadata of ``df``, as a stored table has it; text columns without it stay as they are, also
    if they hold JSON.  Values return exactly, but for NaN and infinite numbers, which JSON lacks: they are NULL.
    """
    cols = []
    for f in df.schema.fields:
        if JSON_TYPE not in f.metadata:
            cols.append(F.col(f"`{f.name}`"))
            continue
        saved = json.loads(f.metadata[JSON_TYPE])
        dt = T.StructType([]).fromJson({"fields": [{"name": "v", "type": saved, "nullable": True, "metadata": {}}]})["v"].dataType
        value = F.parse_json(f"`{f.name}`") if isinstance(dt, T.VariantType) else F.from_json(f"`{f.name}`", _parsed_type(dt)).cast(dt)
        cols.append(value.alias(f.name, metadata={k: v for k, v in f.metadata.items() if k != JSON_TYPE}))
    return df.select(*cols)
