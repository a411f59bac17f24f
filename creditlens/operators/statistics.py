"""Exact and approximate column statistics: quantiles, imputation, scaling.

Exact quantiles interpolate linearly between order statistics (the median
of [1, 2, 3, 10] is 2.5). Spark's ``percentile`` is exact but merges every
distinct value of a column into one aggregation buffer. Here a sketch brackets
each requested rank first. A second pass counts what lies below the bracket and
orders only the values inside, about one in a thousand, with bucketed running
counts (:mod:`creditlens.operators.ordering`). So few values are shuffled, and no
task holds a whole column.
The approximate variants use ``percentile_approx`` (a bounded sketch) for
when rank error is acceptable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.functions import missing_as_null
from creditlens.operators.ordering import running_totals
from creditlens.session import work_root

# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 10000


def long_values(df: DataFrame, columns: Sequence[str], name_col: str = "COLUMN_NAME",
                value_col: str = "VALUE") -> DataFrame:
    """Unpivot numeric columns to (name, value) rows of present values."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias(name_col),
                 missing_as_null(F.col(c).cast("double")).alias(value_col))
        for c in columns])
    return (df.select(F.explode(pairs).alias("p"))
            .select(f"p.{name_col}", f"p.{value_col}")
            .where(F.col(value_col).isNotNull()))


def _stored(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint()


def _rank_brackets(long: DataFrame, group_col: str, value_col: str, probs: Sequence[float],
                   accuracy: int) -> DataFrame:
    """(group, PRESENT_COUNT, PROB, __frac, __lo, __low, __high): ranks to look up and values around them.

    ``__lo`` is the 1-based rank of the lower order statistic. The sketch errs by
    n / accuracy ranks, so a bracket three times as wide on either side holds
    both order statistics of all but small groups, which are taken whole.
    """
    slack = 3 / accuracy
    edges = [p for q in probs for p in (max(q - slack, 0.0), min(q + slack, 1.0))]
    sizes = long.groupBy(group_col).agg(F.count(value_col).alias("PRESENT_COUNT"),
                                        F.percentile_approx(value_col, edges, accuracy).alias("__edges"))
    wanted = F.explode(F.array(*[
        F.struct(F.lit(float(q)).alias("PROB"), F.col("__edges")[2 * i].alias("__low"),
                 F.col("__edges")[2 * i + 1].alias("__high")) for i, q in enumerate(probs)]))
    h, small = F.col("PROB") * (F.col("PRESENT_COUNT") - 1), F.col("PRESENT_COUNT") <= accuracy
    return sizes.select(group_col, "PRESENT_COUNT", wanted.alias("w")).select(group_col, "PRESENT_COUNT", "w.*").select(
        group_col, "PRESENT_COUNT", "PROB", (h - F.floor(h)).alias("__frac"), (F.floor(h).cast("long") + 1).alias("__lo"),
        F.when(small, -math.inf).otherwise(F.col("__low")).alias("__low"),
        F.when(small, math.inf).otherwise(F.col("__high")).alias("__high"))


def _inside_counts(long: DataFrame, group_col: str, value_col: str, targets: DataFrame) -> DataFrame:
    """(group, PROB, value, __cnt): rows per value inside the bracket; all values below it count as -infinity."""
    value = F.col(value_col)
    return (long.join(F.broadcast(targets.select(group_col, "PROB", "__low", "__high")), group_col)
            .where(value <= F.col("__high"))
            .groupBy(group_col, "PROB", F.when(value < F.col("__low"), -math.inf).otherwise(value).alias(value_col))
            .agg(F.count(F.lit(1)).alias("__cnt")))


def _missed(counts: DataFrame, targets: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Ranks that lie outside their bracket."""
    found = counts.join(F.broadcast(targets), [group_col, "PROB"]).groupBy(
        group_col, "PROB", "__lo", "PRESENT_COUNT").agg(
        F.sum("__cnt").alias("__upto"),
        F.sum(F.when(F.col(value_col) < F.col("__low"), F.col("__cnt")).otherwise(0)).alias("__below"))
    return found.where((F.col("__lo") <= F.col("__below"))
                       | (F.least(F.col("__lo") + 1, "PRESENT_COUNT") > F.col("__upto")))


def exact_quantiles(long: DataFrame, group_col: str, value_col: str,
                    probs: Sequence[float], accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Interpolated quantiles of ``value_col`` per ``group_col``.

    Returns (group, PROB, QUANTILE, PRESENT_COUNT) for groups with at least
    one value. For n values sorted x_0..x_{n-1} and h = q (n - 1), the
    quantile is x_floor(h) + (h - floor(h)) (x_floor(h)+1 - x_floor(h)).
    The sketch saves work only: where a rank lies outside its bracket after
    all, all values are ordered.
    """
    targets = _stored(_rank_brackets(long, group_col, value_col, probs, accuracy))
    counts = _stored(_inside_counts(long, group_col, value_col, targets))
    if not _missed(counts, targets, group_col, value_col).isEmpty():
        targets = targets.withColumns({"__low": F.lit(-math.inf), "__high": F.lit(math.inf)})
        counts = _stored(_inside_counts(long, group_col, value_col, targets))
    cum = running_totals(counts, [group_col, "PROB"], value_col, ["__cnt"])
    sides = targets.withColumn("__side", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "__rank", F.least(F.col("__lo") + F.col("__side"), F.col("PRESENT_COUNT")))
    hits = cum.join(F.broadcast(sides), [group_col, "PROB"]).where(
        (F.col("__cnt_before") < F.col("__rank")) & (F.col("__rank") <= F.col("__cnt_before") + F.col("__cnt"))
    ).withColumnRenamed(value_col, "__x")
    picked = hits.groupBy(group_col, "PROB", "PRESENT_COUNT", "__frac").agg(
        F.max(F.when(F.col("__side") == 0, F.col("__x"))).alias("__x0"),
        F.max(F.when(F.col("__side") == 1, F.col("__x"))).alias("__x1"))
    value = F.when(F.col("__frac") == 0, F.col("__x0")).otherwise(
        F.col("__x0") + F.col("__frac") * (F.col("__x1") - F.col("__x0")))
    return picked.select(group_col, "PROB", value.alias("QUANTILE"), "PRESENT_COUNT")


def fit_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median and present count per column; all-NULL columns left out.

    Returns (COLUMN_NAME, MEDIAN, PRESENT_COUNT).
    """
    q = exact_quantiles(long_values(df, columns), "COLUMN_NAME", "VALUE", [0.5])
    return q.select("COLUMN_NAME", F.col("QUANTILE").alias("MEDIAN"), "PRESENT_COUNT")


def fit_approx_medians(df: DataFrame, columns: Sequence[str],
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate medians (a present value within n/accuracy ranks of n/2).

    Returns (COLUMN_NAME, MEDIAN_APPROX, PRESENT_COUNT) in one aggregate
    pass; the sketch per column has bounded size.
    """
    aggs = []
    for c in columns:
        x = missing_as_null(F.col(c).cast("double"))
        aggs += [F.percentile_approx(x, 0.5, accuracy).alias(f"m::{c}"),
                 F.count(x).alias(f"n::{c}")]
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("COLUMN_NAME"),
                               F.col(f"`m::{c}`").alias("MEDIAN_APPROX"),
                               F.col(f"`n::{c}`").alias("PRESENT_COUNT")) for c in columns])
    return (row.select(F.explode(pairs).alias("p")).select("p.*")
            .where(F.col("PRESENT_COUNT") > 0))


def collect_fill_values(fitted: DataFrame, value_col: str) -> dict[str, float]:
    """Fitted per-column values as a dict (one row per feature column)."""
    return {r["COLUMN_NAME"]: float(r[value_col]) for r in fitted.collect()}


def apply_fill(df: DataFrame, fill_values: dict[str, float],
               keep: Sequence[str] | None = None) -> DataFrame:
    """Fill each column's NULLs with its fitted value.

    Columns without a fitted value (all-NULL when fitted) are dropped from
    ``keep``-listed feature columns; other columns pass through.
    """
    out = []
    for c in df.columns:
        if c in fill_values:
            out.append(F.coalesce(missing_as_null(F.col(c).cast("double")),
                                  F.lit(fill_values[c])).alias(c))
        elif keep is not None and c in keep:
            continue
        else:
            out.append(F.col(c))
    return df.select(*out)


def fit_standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and population standard deviation per column (1 when it is 0).

    Returns (COLUMN_NAME, MEAN, SCALE) from one aggregate pass.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m::{c}"), F.stddev_pop(x).alias(f"s::{c}")]
    row = df.agg(*aggs)
    pairs = F.array(*[F.struct(
        F.lit(c).alias("COLUMN_NAME"), F.col(f"`m::{c}`").alias("MEAN"),
        F.when(F.col(f"`s::{c}`") == 0, F.lit(1.0)).otherwise(F.col(f"`s::{c}`")).alias("SCALE"))
        for c in columns])
    return row.select(F.explode(pairs).alias("p")).select("p.*")


def apply_standard_scale(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / scale for every fitted column; others pass through."""
    return df.select(*[
        ((F.col(c).cast("double") - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c)
        if c in params else F.col(c) for c in df.columns])


def describe_column(df: DataFrame, column: str, exact: bool = True,
                    accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of one column.

    Exact quartiles interpolate; with ``exact=False`` they come from a
    bounded sketch (rank error at most n/accuracy). NULLs are skipped.
    """
    x = missing_as_null(F.col(column).cast("double"))
    base = df.select(x.alias("__x"))
    moments = base.agg(
        F.count("__x").alias("SCORE_COUNT"), F.avg("__x").alias("MEAN"),
        F.stddev_samp("__x").alias("STD"), F.min("__x").alias("MIN"),
        F.max("__x").alias("MAX"),
        *([] if exact else [F.percentile_approx("__x", [0.25, 0.5, 0.75], accuracy)
                            .alias("__q")]))
    if exact:
        q = exact_quantiles(base.where(F.col("__x").isNotNull())
                            .select(F.lit("x").alias("__g"), "__x"), "__g", "__x",
                            [0.25, 0.5, 0.75])
        quart = q.groupBy(F.lit(0).alias("__k")).agg(
            *[F.max(F.when(F.col("PROB") == p, F.col("QUANTILE"))).alias(n)
              for p, n in [(0.25, "P25"), (0.5, "P50"), (0.75, "P75")]])
        joined = moments.withColumn("__k", F.lit(0)).join(F.broadcast(quart), "__k", "left")
    else:
        joined = moments.select("*", F.col("__q")[0].alias("P25"), F.col("__q")[1].alias("P50"),
                                F.col("__q")[2].alias("P75"))
    return joined.select(
        F.col("SCORE_COUNT").cast("long"), "MEAN", "STD", "MIN", "P25", "P50", "P75", "MAX")


def infinite_counts(matrix: DataFrame, features: list[str]) -> DataFrame:
    """(FEATURE_NAME, INFINITE_COUNT) of +/-infinity per feature, one pass."""
    inf = float("inf")
    aggs = []
    for c in features:
        dtype = matrix.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.abs(F.col(c)) == F.lit(inf)).alias(c))
        else:
            aggs.append(F.lit(0).cast("long").alias(c))
    row = matrix.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("FEATURE_NAME"),
                               F.col(f"`{c}`").cast("long").alias("INFINITE_COUNT"))
                      for c in features])
    return row.select(F.explode(pairs).alias("p")).select("p.*")


class InfiniteFeatureError(ValueError):
    """A feature holds +/-infinity; models are not fitted on it."""


def require_finite(matrix: DataFrame, features: list[str]) -> None:
    """Refuse to go on while any feature holds an infinite value."""
    bad = [(r["FEATURE_NAME"], r["INFINITE_COUNT"])
           for r in infinite_counts(matrix, features).collect() if r["INFINITE_COUNT"] > 0]
    if bad:
        raise InfiniteFeatureError(
            "infinite values in features: " + ", ".join(f"{c} ({n} rows)" for c, n in bad))
