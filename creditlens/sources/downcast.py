"""Numeric type narrowing and logical table size.

One aggregate pass per table gives each non-text column's minimum and
maximum (NaN counted as missing) and each text column's UTF-8 byte total;
the narrowest type per column follows from those bounds alone:

* integers take the first of tinyint, smallint, int, bigint whose range
  strictly contains both bounds (a maximum of 127 needs smallint);
* floating, decimal and boolean columns become float when both bounds lie
  strictly inside the finite float range, else keep their type;
* an all-missing column keeps its type; text is never touched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Narrowing candidates for integer columns with their exclusive bounds.
INTEGER_TYPES = [
    (T.ByteType(), -128, 127),
    (T.ShortType(), -32768, 32767),
    (T.IntegerType(), -2147483648, 2147483647),
    (T.LongType(), -9223372036854775808, 9223372036854775807),
]

# Largest finite single-precision float.
FLOAT_MAX = 3.4028234663852886e38

# Bytes per value of fixed-width types in the logical size.
TYPE_WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8,
              "boolean": 1}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


@dataclass
class ColumnBounds:
    name: str
    dtype: T.DataType
    low: float | None
    high: float | None


@dataclass
class TableProfile:
    rows: int
    columns: list[str]
    bounds: list[ColumnBounds]          # non-text columns, schema order
    text_bytes: dict[str, int]          # text columns -> UTF-8 bytes of present values
    dtypes: dict[str, T.DataType]


def _is_numeric_like(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.NumericType, T.BooleanType))


def profile_table(df: DataFrame) -> TableProfile:
    """Rows, per-column bounds and text byte totals in one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if _is_numeric_like(f.dataType):
            x = c.cast("int") if isinstance(f.dataType, T.BooleanType) else c
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
                x = F.when(~F.isnan(x), x)
            aggs += [F.min(x).alias(f"lo::{f.name}"), F.max(x).alias(f"hi::{f.name}")]
        elif isinstance(f.dataType, T.StringType):
            aggs.append(F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).alias(f"tb::{f.name}"))
    row = df.agg(*aggs).first().asDict()
    bounds, text_bytes = [], {}
    for f in df.schema.fields:
        if _is_numeric_like(f.dataType):
            lo, hi = row[f"lo::{f.name}"], row[f"hi::{f.name}"]
            bounds.append(ColumnBounds(f.name, f.dataType,
                                       None if lo is None else lo, None if hi is None else hi))
        elif isinstance(f.dataType, T.StringType):
            text_bytes[f.name] = int(row[f"tb::{f.name}"])
    return TableProfile(int(row["__rows"]), list(df.columns), bounds, text_bytes,
                        {f.name: f.dataType for f in df.schema.fields})


def narrowest_type(b: ColumnBounds) -> T.DataType:
    """The narrowed type of one column from its bounds."""
    if b.low is None or b.high is None:
        return b.dtype
    if isinstance(b.dtype, _INTEGRAL):
        for dtype, lo, hi in INTEGER_TYPES:
            if b.low > lo and b.high < hi:
                return dtype
        return b.dtype
    if -FLOAT_MAX < float(b.low) and float(b.high) < FLOAT_MAX:
        return T.FloatType()
    return b.dtype


def narrowed_types(profile: TableProfile) -> dict[str, T.DataType]:
    return {b.name: narrowest_type(b) for b in profile.bounds}


def narrow(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast columns to their narrowed types; all rows and NULLs are kept."""
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types
                       else F.col(f"`{c}`") for c in df.columns])


def logical_bytes(profile: TableProfile, types: dict[str, T.DataType] | None = None) -> int:
    """Sum over columns: rows x width for fixed-width types, text bytes otherwise."""
    total = 0
    for c in profile.columns:
        dtype = (types or {}).get(c, profile.dtypes[c])
        if c in profile.text_bytes:
            total += profile.text_bytes[c]
        else:
            total += profile.rows * TYPE_WIDTH.get(dtype.simpleString(), 8)
    return total


def downcast_report(table: str, profile: TableProfile) -> list[tuple]:
    """(TABLE_NAME, COLUMN_NAME, COLUMN_MIN, COLUMN_MAX, NARROWED_TYPE) rows."""
    types = narrowed_types(profile)
    return [(table, b.name, None if b.low is None else float(b.low),
             None if b.high is None else float(b.high), types[b.name].simpleString())
            for b in profile.bounds]


def footprint_row(table: str, profile: TableProfile) -> tuple:
    """(TABLE_NAME, ROW_COUNT, COLUMN_COUNT, BYTES_BEFORE, BYTES_AFTER, PERCENT_SAVED)."""
    before = logical_bytes(profile)
    after = logical_bytes(profile, narrowed_types(profile))
    saved = 100.0 * (before - after) / before if before else 0.0
    return (table, profile.rows, len(profile.columns), before, after, saved)


DOWNCAST_SCHEMA = ("TABLE_NAME string, COLUMN_NAME string, COLUMN_MIN double, "
                   "COLUMN_MAX double, NARROWED_TYPE string")
FOOTPRINT_SCHEMA = ("TABLE_NAME string, ROW_COUNT long, COLUMN_COUNT int, BYTES_BEFORE long, "
                    "BYTES_AFTER long, PERCENT_SAVED double")
