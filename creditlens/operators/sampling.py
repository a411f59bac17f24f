"""Seeded stratified splits and folds, and class weights.

Membership depends only on the seed, the row ids and the labels: rows are
ranked within their class by ``md5("<seed>:<id>")`` (ties broken by id), so
the same seed gives the same split however the data is ordered or
partitioned. Ranks come from hash-prefix buckets with broadcast offsets
(:func:`creditlens.operators.ordering.positions`), so no window holds a
whole class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.ordering import positions
from creditlens.sources.tables import KEY, LABEL

# Hex digits of the hash used as the ordered bucket (16^3 = 4096 buckets).
_PREFIX_DIGITS = 3


class StratificationError(ValueError):
    """A class is too small for the requested split or folds."""


def _class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    return {r[label]: int(r["n"]) for r in rows}


def class_ranks(df: DataFrame, key: str = KEY, label: str = LABEL, seed: int = 42,
                rank_col: str = "__rank") -> DataFrame:
    """1-based rank of each row within its class in seeded hash order."""
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    with_h = df.withColumn("__h", h)
    bucket = F.conv(F.substring("__h", 1, _PREFIX_DIGITS), 16, 10).cast("int")
    return positions(with_h, [label], bucket, ["__h", key], rank_col).drop("__h")


def holdout_quotas(counts: dict, share: float) -> dict:
    """Holdout rows per class: ceil(share x n) in all, shared by largest remainder."""
    n = sum(counts.values())
    total = math.ceil(share * n)
    exact = {c: share * k for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), str(c)))
    for c in order[: total - sum(quota.values())]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, key: str = KEY, label: str = LABEL,
                     holdout: float = 0.2, seed: int = 42,
                     out_col: str = "IN_HOLDOUT") -> DataFrame:
    """Mark a seeded, class-balanced holdout of ceil(holdout x n) rows.

    Each class's holdout count is within 1 of holdout x its row count.
    """
    quotas = holdout_quotas(_class_counts(df, label), holdout)
    ranked = class_ranks(df, key, label, seed)
    quota_col = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(q))
                             for c, q in quotas.items()], F.lit(0))
    return ranked.withColumn(out_col, F.col("__rank") <= quota_col).drop("__rank")


def stratified_folds(df: DataFrame, key: str = KEY, label: str = LABEL, k: int = 5,
                     seed: int = 42, out_col: str = "FOLD") -> DataFrame:
    """Assign folds 1..k so that each class's fold counts differ by at most 1."""
    counts = _class_counts(df, label)
    small = {c: n for c, n in counts.items() if n < k}
    if small:
        raise StratificationError(
            f"cannot make {k} stratified folds: classes with fewer rows than folds: "
            + ", ".join(f"{c} ({n} rows)" for c, n in sorted(small.items(), key=str)))
    ranked = class_ranks(df, key, label, seed)
    return ranked.withColumn(out_col, ((F.col("__rank") - 1) % k + 1).cast("int")).drop("__rank")


def stratified_assignments(df: DataFrame, key: str = KEY, label: str = LABEL,
                           holdout: float = 0.2, k: int = 5, seed: int = 42) -> DataFrame:
    """IN_HOLDOUT and FOLD from one seeded rank (one shuffle instead of two).

    Same guarantees as :func:`stratified_split` and :func:`stratified_folds`.
    """
    counts = _class_counts(df, label)
    small = {c: n for c, n in counts.items() if n < k}
    if small:
        raise StratificationError(
            f"cannot make {k} stratified folds: classes with fewer rows than folds: "
            + ", ".join(f"{c} ({n} rows)" for c, n in sorted(small.items(), key=str)))
    quotas = holdout_quotas(counts, holdout)
    quota_col = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(q))
                             for c, q in quotas.items()], F.lit(0))
    ranked = class_ranks(df, key, label, seed)
    return ranked.withColumns({
        "IN_HOLDOUT": F.col("__rank") <= quota_col,
        "FOLD": ((F.col("__rank") - 1) % k + 1).cast("int"),
    }).drop("__rank")


def balanced_weights(df: DataFrame, label: str = LABEL, out_col: str = "WEIGHT") -> DataFrame:
    """Row weight n / (classes x class count): each class weighs n / classes."""
    counts = _class_counts(df, label)
    n = sum(counts.values())
    weight = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(n / (len(counts) * m)))
                          for c, m in counts.items()])
    return df.withColumn(out_col, weight.cast("double"))


def positive_weight(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(NEGATIVES, POSITIVES, POSITIVE_WEIGHT = negatives / positives)."""
    y = F.col(label)
    counts = df.agg(F.count_if(y == 0).alias("NEGATIVES"), F.count_if(y == 1).alias("POSITIVES"))
    return counts.select(
        "NEGATIVES", "POSITIVES",
        F.when(F.col("POSITIVES") > 0, F.col("NEGATIVES") / F.col("POSITIVES").cast("double"))
        .alias("POSITIVE_WEIGHT"))


def positive_weight_value(df: DataFrame, label: str = LABEL,
                          override: float | None = None) -> float:
    """The positive-row weight to use: the caller's value, else negatives/positives."""
    if override is not None:
        return float(override)
    w = positive_weight(df, label).first()["POSITIVE_WEIGHT"]
    if w is None:
        raise StratificationError("no positive rows to weight")
    return float(w)
