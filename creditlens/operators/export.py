"""Choosing, validating, describing, merging and exporting predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions import missing_as_null
from creditlens.operators.join import attach_by_key
from creditlens.operators.statistics import describe_column
from creditlens.sources import checkpoint
from creditlens.sources.tables import KEY

log = logging.getLogger(__name__)

# Stored test score series a submission can be made from.
PREDICTION_SOURCES = ("ensemble", "lgb", "xgb")


class BlendWeightError(ValueError):
    """Blend weights that do not sum to one."""


def check_blend_weights(weights: dict[str, float]) -> None:
    """Weights must sum to 1 within 1e-6 (negative weights are allowed)."""
    total = sum(weights.values())
    if abs(total - 1.0) >= 1e-6:
        raise BlendWeightError(f"blend weights must sum to 1, got {total!r}")


class ExportCheckError(ValueError):
    """An export check failed; nothing was written."""


def check_source_name(use: str, allowed: tuple[str, ...] = PREDICTION_SOURCES) -> None:
    """Reject an unknown series name (exact match, case included)."""
    if use not in allowed:
        raise ValueError(f"use must be one of {list(allowed)}, got {use!r}")


def select_predictions(scores: DataFrame, use: str, series: dict[str, str],
                       key: str = KEY) -> DataFrame:
    """(key, TARGET) from the stored series named ``use``.

    ``series`` maps allowed names to columns of ``scores``; any other name
    fails before a row is produced.
    """
    check_source_name(use, tuple(series))
    return scores.select(F.col(key), F.col(series[use]).cast("double").alias("TARGET"))


def probability_check(df: DataFrame, col: str = "TARGET") -> DataFrame:
    """(ROW_COUNT, BAD_COUNT, PASSED): scores NULL, NaN or outside [0, 1] are bad."""
    x = F.col(col).cast("double")
    bad = x.isNull() | F.isnan(x) | (x < 0) | (x > 1)
    return df.agg(F.count(F.lit(1)).alias("ROW_COUNT"), F.count_if(bad).alias("BAD_COUNT")) \
        .withColumn("PASSED", F.col("BAD_COUNT") == 0)


def unique_id_check(df: DataFrame, key: str = KEY, name: str | None = None) -> DataFrame:
    """(CHECKED, ROW_COUNT, DISTINCT_IDS, NULL_IDS, PASSED), counted exactly.

    ``count_distinct`` is planned as a two-phase aggregate shuffled on the
    id, so the distinct set is spread over tasks.
    """
    agg = df.agg(F.count(F.lit(1)).alias("ROW_COUNT"),
                 F.count_distinct(F.col(key)).alias("DISTINCT_IDS"),
                 F.count_if(F.col(key).isNull()).alias("NULL_IDS"))
    return agg.select(F.lit(name).cast("string").alias("CHECKED"), "ROW_COUNT", "DISTINCT_IDS",
                      "NULL_IDS",
                      ((F.col("NULL_IDS") == 0) & (F.col("DISTINCT_IDS") == F.col("ROW_COUNT")))
                      .alias("PASSED"))


def export_checks(df: DataFrame, col: str = "TARGET", key: str = KEY) -> dict:
    """Both export checks in one aggregate pass; returns the counts."""
    x = F.col(col).cast("double")
    bad = x.isNull() | F.isnan(x) | (x < 0) | (x > 1)
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"),
                 F.count_distinct(F.col(key)).alias("distinct"),
                 F.count_if(F.col(key).isNull()).alias("null_ids")).first()
    return row.asDict()


def require_export_checks(df: DataFrame, col: str = "TARGET", key: str = KEY) -> dict:
    """Raise naming each failed check; return the counts when all pass."""
    c = export_checks(df, col, key)
    failed = []
    if c["bad"]:
        failed.append(f"probability check: {c['bad']} scores missing or outside [0, 1]")
    if c["null_ids"] or c["distinct"] != c["rows"]:
        failed.append(f"unique id check: {c['null_ids']} missing ids, "
                      f"{c['rows'] - c['distinct'] - (1 if c['null_ids'] else 0)} repeats")
    if failed:
        raise ExportCheckError("; ".join(failed))
    return c


def write_submission(df: DataFrame, root: str, name: str = "submission", col: str = "TARGET",
                     key: str = KEY, single_file: bool = False) -> str:
    """Validate, then write (key, TARGET) as headered CSV ordered by key.

    Nothing is written when a check fails. The sort is a range-partitioned
    global sort, so part files are in key order; ``single_file`` funnels the
    output into one file for small exports. The export is a new version
    folder, complete once Spark has written its ``_SUCCESS`` marker.
    """
    counts = require_export_checks(df, col, key)
    out = df.select(key, col).orderBy(key)
    if single_file:
        out = out.coalesce(1)
    path = checkpoint.new_version_dir(df.sparkSession, f"{root}/{name}")
    out.write.option("header", True).csv(path)
    stats = describe_column(df, col).first().asDict()
    log.info("submission of %d rows written to %s; %s", counts["rows"], path, stats)
    return path


def latest_submission(spark, root: str, name: str = "submission") -> str | None:
    return checkpoint.latest_marked(spark, f"{root}/{name}", "_SUCCESS")


class UpsertError(ValueError):
    """A batch that cannot be merged; the stored table is left unchanged."""


def upsert_predictions(batch: DataFrame, root: str, name: str, key: str = KEY) -> DataFrame:
    """Merge a batch into the stored table ``name`` by id, all or nothing.

    New ids are inserted, ids in the batch replace their stored rows, the
    rest are kept. A batch repeating an id (or with a NULL id) fails before
    anything is written. The merged table is written as a new version, so a
    failed write leaves the old table current; applying the same batch
    twice gives the same table.
    """
    spark = batch.sparkSession
    c = batch.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(key)).alias("distinct"),
                  F.count_if(F.col(key).isNull()).alias("nulls")).first()
    if c["nulls"] or c["distinct"] != c["rows"]:
        raise UpsertError(f"batch has {c['nulls']} NULL ids and "
                          f"{c['rows'] - c['distinct'] - (1 if c['nulls'] else 0)} repeated ids")
    stored = checkpoint.read_checkpoint(spark, root, name)
    if stored is None:
        merged = batch
    else:
        kept = stored.join(batch.select(key), key, "left_anti")
        merged = kept.unionByName(batch.select(*stored.columns))
    checkpoint.write_checkpoint(merged, root, name)
    return checkpoint.read_checkpoint(spark, root, name)


def describe_scores(df: DataFrame, col: str = "TARGET", exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of a score column."""
    return describe_column(df.select(missing_as_null(F.col(col).cast("double")).alias(col)), col,
                           exact=exact)


def read_submission(spark, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(f"{KEY} long, TARGET double").csv(path)



def blend_tables(first: DataFrame, second: DataFrame, first_weight: float, second_weight: float,
                 first_col: str = "SCORE_A", second_col: str = "SCORE_B", out: str = "BLEND",
                 key: str = KEY) -> DataFrame:
    """Weighted sum of two keyed score tables, matched by id.

    The weights must sum to 1 within 1e-6 (negative weights are allowed);
    an id present in only one table, NULL or repeated, fails the job.
    """
    check_blend_weights({"first": first_weight, "second": second_weight})
    paired = attach_by_key(first.select(key, first_col), second.select(key, second_col), key,
                           "first table", "second table")
    return paired.select(key, (F.lit(float(first_weight)) * F.col(first_col)
                               + F.lit(float(second_weight)) * F.col(second_col)).alias(out))
