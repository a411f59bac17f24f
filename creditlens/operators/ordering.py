"""Running totals and positions in a global order, without a single-task window.

An ordered running sum over a whole table is the core of exact AUC, ROC
curves, exact quantiles and stratified ranks. The obvious window
(``Window.orderBy(x)``, or one partitioned only by a label or a model name)
moves every row into one or two tasks. Instead:

1. every row gets an ordered *bucket* (by approximate quantiles of the order
   column, or a caller-supplied bucket such as a hash prefix), so that
   bucket order agrees with row order; the quantiles are stored once, as
   every branch of the plan must see the same ones;
2. per-bucket totals form a small table (groups x buckets), whose running
   offsets are computed there and broadcast back;
3. the fine-grained running sum is a window inside each (group, bucket),
   i.e. over about 1/buckets of the rows.

The number of distinct groups must be bounded by the caller's shape (score
series, feature columns, classes), which is what bounds the broadcast
tables: at most ``groups x buckets`` rows. With a single group the constant
group key is folded away by the optimizer, so the offsets of step 2 are a
window over one table of at most ``buckets`` rows (Spark logs that window
as unpartitioned); the row-level window of step 3 stays partitioned by
bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import work_root

DEFAULT_BUCKETS = 512
QUANTILE_ACCURACY = 10000
_STEP = 16


def quantile_buckets(df: DataFrame, group_cols: Sequence[str], order_col: str,
                     n_buckets: int = DEFAULT_BUCKETS, bucket_col: str = "__bucket",
                     edges_apart: bool = False) -> DataFrame:
    """Add an ordered bucket number 0..n_buckets-1 from approximate quantiles.

    Bucket = number of quantile edges strictly below the value, so equal
    values share a bucket and a larger value never gets a smaller bucket.
    With ``edges_apart``, numbers are doubled and a value that equals an edge
    has an odd one to itself. Every value that fills a bucket is an edge.
    The count is found in two steps - every 16th edge first, then the at
    most 15 edges of the segment that holds the value - so a row costs about
    n_buckets / 16 + 15 comparisons instead of n_buckets.
    """
    keys = list(group_cols)
    if not keys:
        keys = ["__one_group"]
        df = df.withColumn("__one_group", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = df.groupBy(*keys).agg(
        F.percentile_approx(F.col(order_col), probs, QUANTILE_ACCURACY).alias("__edges"))
    edges = edges.withColumn(
        "__coarse", F.filter(F.col("__edges"), lambda e, i: i % _STEP == _STEP - 1))
    work_root(df.sparkSession)
    edges = edges.checkpoint()
    joined = df.join(F.broadcast(edges), keys, "inner")
    x = F.col(order_col)
    coarse = F.size(F.filter(F.col("__coarse"), lambda e: e < x))
    segment = F.slice(F.col("__edges"), coarse * _STEP + 1, F.lit(_STEP - 1))
    fine = F.coalesce(F.size(F.filter(segment, lambda e: e < x)), F.lit(0))
    bucket = coarse * _STEP + fine
    if edges_apart:
        on_edge = F.coalesce(F.get(F.col("__edges"), bucket) == x, F.lit(False))
        bucket = 2 * bucket + on_edge.cast("int")
    out = joined.withColumn(bucket_col, bucket).drop("__edges", "__coarse")
    return out.drop("__one_group") if not group_cols else out


def _bucket_offsets(df: DataFrame, keys: list[str], bucket_col: str,
                    sum_cols: Sequence[str]) -> DataFrame:
    totals = df.groupBy(*keys, bucket_col).agg(
        *[F.sum(c).alias(f"__tot_{c}") for c in sum_cols])
    w = Window.partitionBy(*keys).orderBy(bucket_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *keys, bucket_col,
        *[F.coalesce(F.sum(f"__tot_{c}").over(w), F.lit(0)).alias(f"__off_{c}")
          for c in sum_cols])


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   sum_cols: Sequence[str], n_buckets: int = DEFAULT_BUCKETS,
                   bucket_col: str | None = None, suffix: str = "_before") -> DataFrame:
    """For each row, the sums of ``sum_cols`` over earlier rows of its group.

    Rows are ordered by ``order_col`` ascending within ``group_cols``; the
    order values must be distinct within a group (aggregate ties first).
    Adds ``<c><suffix>`` = sum of ``c`` over rows with a smaller order value
    (0 for the first row). If ``bucket_col`` is given it must already hold an
    ordered bucket; otherwise buckets come from approximate quantiles.
    """
    keys = list(group_cols)
    if not keys:
        keyed = df.withColumn("__one_group", F.lit(0))
        out = running_totals(keyed, ["__one_group"], order_col, sum_cols, n_buckets,
                             bucket_col, suffix)
        return out.drop("__one_group")
    if bucket_col is None:
        bucket_col = "__bucket"
        df = quantile_buckets(df, keys, order_col, n_buckets, bucket_col)
        drop_bucket = True
    else:
        drop_bucket = False
    offsets = _bucket_offsets(df, keys, bucket_col, sum_cols)
    w = Window.partitionBy(*keys, bucket_col).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(F.broadcast(offsets), keys + [bucket_col], "inner")
    out = out.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"__off_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0))).alias(f"{c}{suffix}")
          for c in sum_cols])
    return out.drop(bucket_col) if drop_bucket else out


def positions(df: DataFrame, group_cols: Sequence[str], bucket: Column,
              order_cols: Sequence[str], position_col: str = "POSITION") -> DataFrame:
    """1-based position of each row within its group.

    Rows are ordered by (``bucket``, ``order_cols``), where ``bucket`` is an
    integer expression that agrees with that order (e.g. a hash prefix when
    ordering by the hash). Ties in ``order_cols`` get distinct positions in
    an arbitrary but fixed order only if ``order_cols`` are unique.
    """
    keys = list(group_cols)
    if not keys:
        keyed = df.withColumn("__one_group", F.lit(0))
        return positions(keyed, ["__one_group"], bucket, order_cols,
                         position_col).drop("__one_group")
    with_b = df.withColumn("__pb", bucket).withColumn("__one", F.lit(1))
    offsets = _bucket_offsets(with_b, keys, "__pb", ["__one"])
    w = Window.partitionBy(*keys, "__pb").orderBy(*order_cols)
    out = with_b.join(F.broadcast(offsets), keys + ["__pb"], "inner")
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("__off___one") + F.row_number().over(w)).alias(position_col))
