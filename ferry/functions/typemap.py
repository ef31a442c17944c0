"""Warehouse type rules as column expressions.

Two directions:

* **read**: a warehouse type text (as the catalog lists it) to the Spark type a
  column is read as;
* **write**: a Spark (canonical) type to the warehouse type a loaded column is
  created with, including the choice between the two decimal tiers.

The rules run over whole catalogs as ordinary projections, so a migration plan
for thousands of tables is one Spark job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.jsontext import decimal_text

# Read rules: exact, case-sensitive warehouse type names and the Spark type they
# are read as.  Listed in the order of the warehouse's own type map.
READ_EXACT = [
    ("INT64", "bigint"),
    ("INT", "bigint"),
    ("SMALLINT", "bigint"),
    ("INTEGER", "bigint"),
    ("BIGINT", "bigint"),
    ("TINYINT", "bigint"),
    ("BYTEINT", "bigint"),
    ("FLOAT64", "double"),
    ("FLOAT", "double"),
    ("BOOL", "boolean"),
    ("BOOLEAN", "boolean"),
    ("STRING", "string"),
    ("BYTES", "binary"),
    ("DATE", "date"),
    ("DATETIME", "timestamp_ntz"),
    ("TIME", "string"),
    ("TIMESTAMP", "timestamp"),
    ("GEOGRAPHY", "string"),
    ("JSON", "string"),
    ("INTERVAL", "string"),
]

# Read rules by pattern (Java regular expressions over the whole type text).
READ_PATTERNS = [
    (r"^STRING\(\s*[0-9]+\s*\)$", "string"),
    (r"^BYTES\(\s*[0-9]+\s*\)$", "binary"),
    (r"^ARRAY<.*>$", "string"),
    (r"^STRUCT<.*>$", "string"),
    (r"^RANGE<.*>$", "string"),
]

# Decimal families: unparameterised names and their default (precision, scale).
DECIMAL_DEFAULTS = [
    ("NUMERIC", 38, 9),
    ("DECIMAL", 38, 9),
    ("BIGNUMERIC", 76, 38),
    ("BIGDECIMAL", 76, 38),
]
DECIMAL_PARAMS = r"^(NUMERIC|DECIMAL|BIGNUMERIC|BIGDECIMAL)\(\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?\)$"

#: Largest precision Spark's DecimalType can hold; wider decimals travel as text.
SPARK_MAX_PRECISION = 38

# Write rules by read type: the warehouse type a column of that Spark type is
# created with.  Decimals go through ``decimal_tier``.
WRITE_BY_SPARK_TYPE = [
    ("bigint", "INT64"),
    ("double", "FLOAT64"),
    ("boolean", "BOOL"),
    ("binary", "BYTES"),
    ("date", "DATE"),
    ("timestamp_ntz", "DATETIME"),
    ("timestamp", "TIMESTAMP"),
    ("string", "STRING"),
]


def decimal_params(data_type: Column) -> tuple[Column, Column]:
    """Precision and scale of a warehouse decimal type text, NULL for non-decimals."""
    p = F.regexp_extract(data_type, DECIMAL_PARAMS, 2)
    s = F.regexp_extract(data_type, DECIMAL_PARAMS, 4)
    is_param = data_type.rlike(DECIMAL_PARAMS)
    precision = F.when(is_param, p.cast("int"))
    scale = F.when(is_param, F.when(s == "", F.lit(0)).otherwise(s.cast("int")))
    for name, dp, ds in DECIMAL_DEFAULTS:
        precision = F.when(data_type == name, F.lit(dp)).otherwise(precision)
        scale = F.when(data_type == name, F.lit(ds)).otherwise(scale)
    return precision, scale


def read_type(data_type: Column) -> Column:
    """Spark type text a warehouse column is read as; NULL when no rule knows it."""
    p, s = decimal_params(data_type)
    decimal = F.when(
        p <= SPARK_MAX_PRECISION,
        F.concat(F.lit("decimal("), p.cast("string"), F.lit(","), s.cast("string"), F.lit(")")),
    ).otherwise(F.lit("string"))
    out = F.when(p.isNotNull(), decimal)
    for name, spark_type in READ_EXACT:
        out = F.when(data_type == name, F.lit(spark_type)).otherwise(out)
    for pattern, spark_type in READ_PATTERNS:
        out = F.when(data_type.rlike(pattern), F.lit(spark_type)).otherwise(out)
    return out


def decimal_tier(p: Column, s: Column) -> tuple[Column, Column]:
    """Warehouse decimal type for (precision, scale) and the reason when there is none.

    First match wins: invalid shape (p < 1 or s > p); ``NUMERIC(p, s)`` when p <= 38,
    s <= 9 and p - s <= 29; ``BIGNUMERIC(p, s)`` when p <= 76, s <= 38 and
    p - s <= 38; otherwise no lossless type.
    """
    shape = F.concat(F.lit("("), p.cast("string"), F.lit(", "), s.cast("string"), F.lit(")"))
    invalid = (p < 1) | (s > p)
    numeric = (p <= 38) & (s <= 9) & ((p - s) <= 29)
    bignumeric = (p <= 76) & (s <= 38) & ((p - s) <= 38)
    declared = (
        F.when(invalid, F.lit(None).cast("string"))
        .when(numeric, F.concat(F.lit("NUMERIC"), shape))
        .when(bignumeric, F.concat(F.lit("BIGNUMERIC"), shape))
    )
    reason = (
        F.when(invalid, F.lit("invalid shape"))
        .when(numeric | bignumeric, F.lit(None).cast("string"))
        .otherwise(F.lit("no lossless type"))
    )
    return declared, reason


def write_type(data_type: Column) -> tuple[Column, Column]:
    """Warehouse type a discovered column would be created with, and why not.

    ``TIME`` keeps its type; decimals use their tier; other known read types map
    by ``WRITE_BY_SPARK_TYPE``; unknown types give the reason ``unknown type``.
    """
    spark_type = read_type(data_type)
    p, s = decimal_params(data_type)
    dec_type, dec_reason = decimal_tier(p, s)
    by_type = F.lit(None).cast("string")
    for st, wt in WRITE_BY_SPARK_TYPE:
        by_type = F.when(spark_type == st, F.lit(wt)).otherwise(by_type)
    target = (
        F.when(spark_type.isNull(), F.lit(None).cast("string"))
        .when(data_type == "TIME", F.lit("TIME"))
        .when(p.isNotNull(), dec_type)
        .otherwise(by_type)
    )
    reason = (
        F.when(spark_type.isNull(), F.lit("unknown type"))
        .when(data_type == "TIME", F.lit(None).cast("string"))
        .when(p.isNotNull(), dec_reason)
    )
    return target, reason


def integer_digits(text: Column) -> Column:
    """Number of integer digits of a plain decimal text (0 for ``0.x``)."""
    ip = F.regexp_extract(text, r"^-?([0-9]*)", 1)
    return F.length(F.regexp_replace(ip, "^0+", ""))


def decimal_fits(value: Column, precision: Column, scale: Column) -> Column:
    """Whether a decimal value can be written exactly as ``decimal(precision, scale)``.

    Exactly means: no non-zero digit beyond ``scale`` fraction digits and at most
    ``precision - scale`` integer digits.  Works on the plain text of the value,
    so it holds for any precision, including the wide tier Spark cannot declare.
    NULL for a NULL value.
    """
    text = decimal_text(value)
    frac = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    lost = F.substr(frac, scale + 1)
    exact_fraction = F.coalesce(lost, F.lit("")).rlike("^0*$")
    return F.when(value.isNotNull(), exact_fraction & (integer_digits(text) <= precision - scale))


def spark_decimal_type(precision: int, scale: int) -> T.DataType:
    """Storage type of a declared decimal: ``DecimalType`` up to 38 digits, else text."""
    if precision <= SPARK_MAX_PRECISION and 0 <= scale <= precision:
        return T.DecimalType(precision, scale)
    return T.StringType()
