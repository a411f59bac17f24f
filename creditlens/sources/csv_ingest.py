"""Typed reading of headered CSV exports of the raw tables.

Fields are read as text (splittable, one pass), the usual missing-value
tokens become NULL, and each column's type is decided from its present
values in a single aggregate over all columns: long when every value is an
integer literal that a long can hold, else double when every value is a number, else boolean
only for true/false spellings, else string. ``Y``/``N`` stay text. With an
explicit schema that pass is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values read as missing (besides an empty field).
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
               "<NA>", "#N/A", "#NA"]

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = (r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
           r"|inf|Inf|INF|infinity|Infinity)$")
_BOOLEAN = r"^(true|false|True|False|TRUE|FALSE)$"


def read_raw_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """All fields as text with missing tokens turned into NULL."""
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multiline).option("inferSchema", False).csv(path))
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS + [""]])
    return raw.select(*[F.when(~F.array_contains(tokens, F.col(f"`{c}`")), F.col(f"`{c}`"))
                        .alias(c) for c in raw.columns])


def infer_types(text: DataFrame) -> dict[str, T.DataType]:
    """Column types from one aggregate over the present text values."""
    aggs = []
    for c in text.columns:
        x = F.col(f"`{c}`")
        for kind, pattern in (("i", _INTEGER), ("n", _NUMBER), ("b", _BOOLEAN)):
            fits = x.rlike(pattern) & (x.try_cast("long").isNotNull() if kind == "i" else F.lit(True))
            aggs.append(F.coalesce(F.bool_and(x.isNull() | fits), F.lit(True))
                        .alias(f"{kind}::{c}"))
        aggs.append(F.count(x).alias(f"c::{c}"))
    row = text.agg(*aggs).first().asDict()
    types: dict[str, T.DataType] = {}
    for c in text.columns:
        if row[f"c::{c}"] == 0:
            types[c] = T.StringType()
        elif row[f"i::{c}"]:
            types[c] = T.LongType()
        elif row[f"n::{c}"]:
            types[c] = T.DoubleType()
        elif row[f"b::{c}"]:
            types[c] = T.BooleanType()
        else:
            types[c] = T.StringType()
    return types


def _cast(c: str, dtype: T.DataType):
    x = F.col(f"`{c}`")
    if isinstance(dtype, T.BooleanType):
        return F.lower(x).cast("boolean").alias(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        lowered = F.lower(F.regexp_replace(x, r"^\+", ""))
        return (F.when(lowered.isin("inf", "infinity"), F.lit(float("inf")))
                .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
                .otherwise(x.cast("double")).cast(dtype).alias(c))
    return x.cast(dtype).alias(c)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   multiline: bool = False) -> DataFrame:
    """Read a headered CSV into typed columns, in the header's order."""
    text = read_raw_text(spark, path, multiline)
    if schema is not None:
        types = {f.name: f.dataType for f in schema.fields}
    else:
        types = infer_types(text)
    return text.select(*[_cast(c, types.get(c, T.StringType())) for c in text.columns])
