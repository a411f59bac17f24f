"""Order-independent comparison of two tables as multisets of rows.

Each row is hashed with two independent hash functions over all its values
and a NULL mask (so moving a NULL between columns changes the hash); the
row count and the exact DECIMAL sums of both hashes are compared. One scan
per table, no shuffle, and the result does not depend on row order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> tuple:
    """(row count, sum of xxhash64, sum of murmur3) over all rows."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    mask = F.concat_ws("", *[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    h1 = F.xxhash64(*cols, mask).cast("decimal(20,0)")
    h2 = F.hash(mask, *cols).cast("decimal(20,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("a"), F.sum(h2).alias("b")).first()
    return (row["n"], row["a"], row["b"])


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows (repeats included) under the same
    column names in the same order."""
    if a.columns != b.columns:
        return False
    return fingerprint(a) == fingerprint(b)
