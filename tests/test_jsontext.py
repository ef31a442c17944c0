"""JSON text of nested values: golden cases and properties against Python's json module."""

import base64
import datetime as dt
import json
import math
import struct
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions import jsontext as J
from ferry.operators.nested import jsonify_nested


def encode(spark, schema: str, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in jsonify_nested(df).collect()]


def test_struct_with_null_field_and_unicode(spark):
    assert encode(spark, "v struct<a:int,b:string>", [((None, "é"),)]) == ['{"a":null,"b":"é"}']


def test_null_struct_stays_sql_null(spark):
    assert encode(spark, "v struct<a:int>", [(None,)]) == [None]


def test_array_of_structs_with_null_element(spark):
    assert encode(spark, "v array<struct<a:int>>", [([None, (1,)],)]) == ['[null,{"a":1}]']


def test_empty_array_and_map(spark):
    assert encode(spark, "v array<int>", [([],)]) == ["[]"]
    assert encode(spark, "v map<string,int>", [({},)]) == ["{}"]


def test_non_finite_doubles_are_null(spark):
    assert encode(spark, "v array<double>", [([1.5, float("nan"), float("inf")],)]) == ["[1.5,null,null]"]


def test_float_is_widened_exactly(spark):
    assert encode(spark, "v array<float>", [([0.1],)]) == ["[0.10000000149011612]"]


def test_decimal_keeps_scale_digits(spark):
    assert encode(spark, "v array<decimal(5,2)>", [([Decimal("1.50")],)]) == ['["1.50"]']


def test_binary_is_base64_without_line_breaks(spark):
    assert encode(spark, "v array<binary>", [([bytearray(b"\x00\xff")],)]) == ['["AP8="]']
    long = bytes(range(100))
    assert encode(spark, "v array<binary>", [([bytearray(long)],)]) == [json.dumps([base64.b64encode(long).decode()])
                                                                         .replace(" ", "")]


def test_timestamps(spark):
    ntz = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert encode(spark, "v array<timestamp_ntz>", [([ntz],)]) == ['["2024-01-02T03:04:05"]']
    zoned = dt.datetime(2024, 1, 2, 3, 4, 5, 120000, tzinfo=dt.timezone.utc)
    assert encode(spark, "v array<timestamp>", [([zoned],)]) == ['["2024-01-02T03:04:05.120000+00:00"]']


def test_map_keys_become_text(spark):
    assert encode(spark, "v map<date,int>", [({dt.date(2024, 1, 2): 1},)]) == ['{"2024-01-02":1}']
    assert encode(spark, "v map<boolean,int>", [({True: 1},)]) == ['{"True":1}']


def test_non_finite_map_key_fails(spark):
    with pytest.raises(Exception):
        encode(spark, "v map<double,int>", [({float("nan"): 1},)])


def test_nested_map_key_fails_before_running(spark):
    df = spark.createDataFrame([], "v map<array<int>,int>")
    with pytest.raises(J.JsonEncodingError):
        jsonify_nested(df)


def test_nested_interval_fails_with_path(spark):
    schema = T.StructType([T.StructField("col", T.StructType([T.StructField("d", T.DayTimeIntervalType())]))])
    df = spark.createDataFrame([], schema)
    with pytest.raises(J.JsonEncodingError, match=r"col\.d"):
        jsonify_nested(df)


def test_flat_frame_unchanged(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    assert jsonify_nested(df) is df


def test_names_and_metadata_kept(spark):
    schema = T.StructType([T.StructField("v", T.ArrayType(T.IntegerType()), True, {"comment": "kept"})])
    out = jsonify_nested(spark.createDataFrame([([1],)], schema))
    assert out.schema["v"].metadata == {"comment": "kept"}
    assert out.schema["v"].dataType == T.StringType()


def _python(v):
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_strings_match_python_json(spark, texts):
    got = encode(spark, "v array<string>", [(texts,)])[0]
    assert got == _python(texts)
    assert json.loads(got) == texts


def _double_cases():
    import random

    rnd = random.Random(7)
    vals = [0.0, -0.0, 1.0, 1e16, 1e-5, 1e-4, 0.001, 1e7, 123456789.125, 9999999999999998.0, 5e-310 * 0,
            1.7976931348623157e308, 2e23, 0.30000000000000004, -12.5, 100.0]
    for _ in range(3000):
        bits = rnd.getrandbits(64)
        v = struct.unpack("d", struct.pack("Q", bits))[0]
        if math.isfinite(v) and (v == 0 or abs(v) > 1e-300):
            vals.append(v)
        vals.append(struct.unpack("f", struct.pack("f", rnd.uniform(-1e6, 1e6)))[0])
        vals.append(round(rnd.uniform(-1e4, 1e4), rnd.randint(0, 8)))
    return vals


def test_doubles_match_python_repr(spark):
    vals = _double_cases()
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(J.json_double(F.col("v"))).collect()]
    assert got == [repr(v) for v in vals]


def test_exact_fallback_matches_python_repr(spark):
    vals = _double_cases()[:2000]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(J._exact_double_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in vals]


def test_control_characters_escaped_like_python(spark):
    # Made-up text with every control character, quotes and backslashes.
    text = "".join(chr(i) for i in range(32)) + '"\\é中😀'
    assert encode(spark, "v array<string>", [([text],)]) == [_python([text])]


def test_every_text_parses(spark, sf01):
    from ferry.sources.tables import read_deliveries

    d = read_deliveries(spark, f"{sf01}/deliveries.parquet").select("tags", "attrs", "geo", "lines")
    for row in jsonify_nested(d).collect():
        for v in row:
            if v is not None:
                json.loads(v)
