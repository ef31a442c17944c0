"""Variants, times of day and nested map keys as JSON text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ferry.functions import variants
from ferry.operators import conform
from ferry.operators.nested import jsonify_nested, normalize_nested, stringify_map_keys

OBJECT = """to_variant_object(named_struct(
    'z', unhex('00ff'), 'b', CAST(1.50 AS decimal(10,3)), 'at', timestamp'2024-01-02 03:04:05.12', 'local', timestamp_ntz'2024-01-02 03:04:05',
    'day', date'2024-01-02', 'x', double('NaN'), 'none', CAST(NULL AS int), 'list', array(1, NULL), 'text', 'é"\\n'))"""
OBJECT_TEXT = ('{"at":"2024-01-02T03:04:05.120000+00:00","b":"1.5","day":"2024-01-02","list":[1,null],'
               '"local":"2024-01-02T03:04:05","none":null,"text":"é\\"\\n","x":null,"z":"AP8="}')


@pytest.mark.parametrize("value, text", [
    (OBJECT, OBJECT_TEXT), ("CAST(CAST(-3 AS decimal(38,9)) AS variant)", '"-3"'), ("CAST(CAST(1e-9 AS decimal(38,9)) AS variant)", '"0.000000001"'),
    ("CAST(CAST(0 AS decimal(38,9)) AS variant)", '"0"'), ("CAST(100 AS variant)", "100"), ("CAST(double(1e7) AS variant)", "10000000.0"),
    ("CAST(double('-Infinity') AS variant)", "null"), ("CAST('a' AS variant)", '"a"'), ("CAST(true AS variant)", "true"),
    ("parse_json('null')", "null"), ("CAST(NULL AS variant)", None),
])
def test_variants_at_every_depth(spark, value, text):
    inner = "null" if text is None else text
    df = spark.sql(f"SELECT v, struct(1 AS a, v) AS s, array(v, NULL) AS l, map('k', struct(v)) AS m, array(map(1, array(v))) AS d FROM (SELECT {value} AS v)")
    want = (text, f'{{"a":1,"v":{inner}}}', f"[{inner},null]", f'{{"k":{{"v":{inner}}}}}', f'[{{"1":[{inner}]}}]')
    assert tuple(jsonify_nested(df).first()) == want
    assert tuple(conform.conform_target(df).first()) == want
    assert normalize_nested(df).first().s.v == text


def test_null_containers_of_variants_stay_null(spark):
    df = spark.sql("SELECT * FROM VALUES (1, CAST(2 AS variant)), (2, NULL) AS t(id, v)").repartition(1).sortWithinPartitions("id")
    df = df.select(F.when(F.col("id") == 1, F.struct("v")).alias("s"), F.when(F.col("id") == 1, F.array("v")).alias("l"),
                   F.when(F.col("id") == 1, F.create_map(F.lit("k"), "v")).alias("m"))
    assert [tuple(r) for r in jsonify_nested(df).collect()] == [('{"v":2}', "[2]", '{"k":2}'), (None, None, None)]


def test_a_duration_in_a_variant_is_refused(spark):
    with pytest.raises(ValueError, match="no JSON form"):
        variants.variant_json(dt.timedelta(1))
    assert variants.variant_json(Decimal("1" * 38)) == f'"{"1" * 38}"'


def test_times_of_day(spark):
    before = spark.conf.get("spark.sql.timeType.enabled", None)
    spark.conf.set("spark.sql.timeType.enabled", "true")
    try:
        df = spark.sql("SELECT t, struct(t) AS s, map(t, t) AS m FROM (SELECT explode(array(time'01:02:03', time'01:02:03.5', NULL)) AS t) WHERE t IS NOT NULL")
        got = [tuple(r) for r in conform.conform_target(df).collect()]
    finally:
        spark.conf.unset("spark.sql.timeType.enabled") if before is None else spark.conf.set("spark.sql.timeType.enabled", before)
    assert got == [(t, f'{{"t":"{t}"}}', f'{{"{t}":"{t}"}}') for t in ("01:02:03", "01:02:03.500000")]


def test_map_keys_at_every_depth(spark):
    df = spark.sql("SELECT map(2024, map(date'2024-03-02', map(false, 2, true, 1))) AS m, array(struct(map(1.50, 'x') AS k)) AS l, 7 AS n")
    keyed = stringify_map_keys(df)
    assert keyed.dtypes[0][1] == "map<string,map<string,map<string,int>>>" and keyed.first().l[0].k == {"1.50": "x"}
    assert jsonify_nested(keyed).first().m == '{"2024":{"2024-03-02":{"False":2,"True":1}}}'
    for bad in ("map('a', map(double('NaN'), 1))", "map(1, map('1', 1))"):
        frame = spark.sql(f"SELECT {bad} AS m")
        if "NaN" in bad:
            with pytest.raises(PySparkException):
                stringify_map_keys(frame).collect()
        else:
            assert stringify_map_keys(frame).first().m == {"1": {"1": 1}}


def test_tiny_decimals_in_nested_values_do_not_depend_on_ansi_mode(spark):
    df = spark.createDataFrame([((Decimal("0.000000001"), [Decimal("0")]),)], "s struct<a: decimal(38,9), l: array<decimal(38,9)>>")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            row = normalize_nested(df).first().s
            assert (row.a, row.l) == ("0.000000001", ["0.000000000"])
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
