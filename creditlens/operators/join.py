"""Key-based joins: enrichment with rollups and attaching rows by id."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.tables import KEY

log = logging.getLogger(__name__)


class ColumnClashError(ValueError):
    """Two joined tables carry a column with the same name."""


class KeyMismatchError(ValueError):
    """Rows that should pair up one-to-one by id do not."""


def left_enrich(base: DataFrame, tables: Sequence[tuple[str, DataFrame]],
                key: str = KEY) -> DataFrame:
    """Left-join keyed tables onto ``base``; every base row survives once.

    Each joined table must have at most one row per key (rollups do). A
    column name that already exists raises instead of being renamed. No
    broadcast is forced: rollups grow with the number of applicants, so the
    planner (with adaptive execution) picks the strategy; rollups leave
    their aggregation hash-partitioned on the key, so the sort-merge chain
    shuffles the base once and reuses that partitioning.
    """
    seen = {c: "base" for c in base.columns}
    out = base
    for name, table in tables:
        for c in table.columns:
            if c == key:
                continue
            if c in seen:
                raise ColumnClashError(
                    f"column {c} of {name} clashes with the same column of {seen[c]}")
            seen[c] = name
        out = out.join(table, on=key, how="left")
        log.info("joined %s: +%d columns", name, len(table.columns) - 1)
    return out


def attach_by_key(base: DataFrame, other: DataFrame, key: str = KEY,
                  base_name: str = "base", other_name: str = "other") -> DataFrame:
    """Pair each ``base`` row with the ``other`` row of the same id.

    Fails, returning nothing, unless ids are non-NULL on both sides and
    pair up exactly one-to-one. Validation and pairing share one shuffle:
    both sides are unioned and grouped by id, so row order never matters.
    """
    base_cols = [c for c in base.columns if c != key]
    other_cols = [c for c in other.columns if c != key]
    clash = set(base_cols) & set(other_cols)
    if clash:
        raise ColumnClashError("columns on both sides: " + ", ".join(sorted(clash)))
    tagged = (base.withColumn("__side", F.lit(0))
              .unionByName(other.withColumn("__side", F.lit(1)), allowMissingColumns=True))
    grouped = tagged.groupBy(key).agg(
        F.count(F.when(F.col("__side") == 0, 1)).alias("__n_base"),
        F.count(F.when(F.col("__side") == 1, 1)).alias("__n_other"),
        *[F.first(F.when(F.col("__side") == 0, F.col(c)), ignorenulls=True).alias(c)
          for c in base_cols],
        *[F.first(F.when(F.col("__side") == 1, F.col(c)), ignorenulls=True).alias(c)
          for c in other_cols])
    check = grouped.agg(
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_if(F.col("__n_base") > 1).alias("repeated_base"),
        F.count_if(F.col("__n_other") > 1).alias("repeated_other"),
        F.count_if(F.col("__n_other") == 0).alias("unmatched_base"),
        F.count_if(F.col("__n_base") == 0).alias("unmatched_other"),
    ).first()
    problems = [f"{n} {what}" for what, n in [
        ("NULL ids", check["null_keys"]),
        (f"ids repeated in {base_name}", check["repeated_base"]),
        (f"ids repeated in {other_name}", check["repeated_other"]),
        (f"{base_name} rows without a match", check["unmatched_base"]),
        (f"{other_name} rows without a match", check["unmatched_other"]),
    ] if n]
    if problems:
        raise KeyMismatchError("rows do not pair up by id: " + ", ".join(problems))
    return grouped.select(key, *base_cols, *other_cols)
