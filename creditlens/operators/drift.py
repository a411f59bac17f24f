"""How far features have moved between the applicants a model learnt from and new ones.

Values fall into bins: each distinct value of a text feature, tenths of the
training values of a numeric one, and one more bin for missing values. The
drift sums (q - p) ln(q / p) over the bins, p and q being the shares of both
tables in a bin. It is 0 for equal shares and grows as they part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions import missing_as_null
from creditlens.operators.ordering import running_totals
from creditlens.operators.statistics import long_values

TENTHS = 10


def tenth_edges(df: DataFrame, columns: Sequence[str]) -> dict[str, list[float]]:
    """Nine edges per column: edge k is the smallest value that at least k tenths of the present ones don't exceed.

    A column without values has none. The edges of a frequent value are equal.
    """
    if not columns:
        return {}
    counts = long_values(df, columns).groupBy("COLUMN_NAME", "VALUE").agg(F.count("*").alias("ROWS"))
    sizes = counts.groupBy("COLUMN_NAME").agg(F.sum("ROWS").alias("PRESENT"))
    ranked = running_totals(counts, ["COLUMN_NAME"], "VALUE", ["ROWS"]).join(F.broadcast(sizes), "COLUMN_NAME")
    reached = F.floor((F.col("ROWS_before") + F.col("ROWS")) * TENTHS / F.col("PRESENT"))
    passed = F.floor(F.col("ROWS_before") * TENTHS / F.col("PRESENT"))
    equal = F.least(reached, F.lit(TENTHS - 1)) - passed
    edges = ranked.select("COLUMN_NAME", "VALUE", equal.alias("EQUAL")).where("EQUAL > 0")
    found: dict[str, list[float]] = {}
    for row in edges.orderBy("COLUMN_NAME", "VALUE").collect():
        found.setdefault(row["COLUMN_NAME"], []).extend([row["VALUE"]] * row["EQUAL"])
    return found


def feature_drift(train: DataFrame, new: DataFrame, text: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """(FEATURE_NAME, BIN_COUNT, DRIFT) for every text and numeric column of ``train``.

    A column that ``new`` lacks counts as missing there. Half a row is added
    to every bin, so that a bin which only one table fills has a finite drift.
    """
    edges = tenth_edges(train, numeric)

    def tenth(name: str) -> Column:
        value = missing_as_null(F.col(name).cast("double"))
        below = sum(((value > F.lit(edge)).cast("int") for edge in edges.get(name, [])), F.lit(0))
        return F.when(value.isNotNull(), below.cast("string"))

    columns = [*text, *numeric]
    both = train.select(*columns, F.lit(1).alias("__old")).unionByName(
        new.select(*[c for c in columns if c in new.columns], F.lit(0).alias("__old")), allowMissingColumns=True)
    binned = [F.struct(F.lit(c).alias("FEATURE_NAME"), (F.col(c) if c in text else tenth(c)).alias("BIN"))
              for c in columns]
    bins = both.select("__old", F.inline(F.array(*binned))).groupBy("FEATURE_NAME", "BIN").agg(
        F.sum("__old").alias("OLD"), F.sum(1 - F.col("__old")).alias("NEW"))
    totals = bins.groupBy("FEATURE_NAME").agg(
        F.count("*").alias("BINS"), F.sum("OLD").alias("ALL_OLD"), F.sum("NEW").alias("ALL_NEW"))
    p = (F.col("OLD") + 0.5) / (F.col("ALL_OLD") + 0.5 * F.col("BINS"))
    q = (F.col("NEW") + 0.5) / (F.col("ALL_NEW") + 0.5 * F.col("BINS"))
    return bins.join(F.broadcast(totals), "FEATURE_NAME").groupBy("FEATURE_NAME").agg(
        F.first("BINS").cast("int").alias("BIN_COUNT"), F.sum((q - p) * F.log(q / p)).alias("DRIFT"))
