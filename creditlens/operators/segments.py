"""How scores serve groups of applicants, and what a lender accepts at each score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.operators.drift import TENTHS, tenth_edges
from creditlens.operators.encoding import NULL_TOKEN
from creditlens.operators.ordering import quantile_buckets
from creditlens.sources.checkpoint import read_checkpoint, write_checkpoint
from creditlens.sources.tables import KEY, LABEL


def segment_performance(scored: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """One row per text column and value: applicants, defaults, mean score, those above the threshold, and AUC.

    ``scored`` has SCORE, TARGET and ``columns``; a null value counts as "None". The AUC
    is null where a class is absent. Rows are first counted by value and score.
    Pairs of applicants are then ordered inside buckets of near scores, and
    buckets among themselves, so neither a value that most applicants share nor
    a column with very many values ends up in one task.
    """
    values = F.array(*(F.struct(F.lit(c).alias("COLUMN_NAME"), F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)).alias("VALUE"))
                       for c in columns))
    group = ["COLUMN_NAME", "VALUE"]
    counts = (quantile_buckets(scored, [], "SCORE", bucket_col="BUCKET").select("SCORE", "BUCKET", LABEL, F.inline(values))
              .groupBy(*group, "BUCKET", "SCORE")
              .agg(F.count_if(F.col(LABEL) == 1).alias("BAD"), F.count_if(F.col(LABEL) != 1).alias("GOOD")))

    def good_below(*keys: str, order: str) -> Column:
        below = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("GOOD").over(below), F.lit(0)).cast("decimal(38,0)")

    # Twice the pairs in which a default scores higher; a tie counts once.
    won, flagged = F.col("BAD") * (2 * F.col("BELOW") + F.col("GOOD")), F.col("SCORE") > threshold
    buckets = counts.withColumn("BELOW", good_below(*group, "BUCKET", order="SCORE")).groupBy(*group, "BUCKET").agg(
        F.sum("BAD").alias("BAD"), F.sum("GOOD").alias("GOOD"), F.sum(won).alias("WON"),
        F.sum(F.col("SCORE") * (F.col("BAD") + F.col("GOOD"))).alias("SCORES"),
        F.sum(F.when(flagged, F.col("BAD") + F.col("GOOD")).otherwise(0)).alias("FLAGGED"),
        F.sum(F.when(flagged, F.col("BAD")).otherwise(0)).alias("FLAGGED_DEFAULTS"))
    bad, good = F.sum("BAD"), F.sum("GOOD")
    auc = F.sum(F.col("WON") + 2 * F.col("BAD") * F.col("BELOW")).cast("double") / (2.0 * bad * good)
    return buckets.withColumn("BELOW", good_below(*group, order="BUCKET")).groupBy(*group).agg(
        (bad + good).alias("APPLICANTS"), bad.alias("DEFAULTS"), (F.sum("SCORES") / (bad + good)).alias("MEAN_SCORE"),
        F.sum("FLAGGED").alias("FLAGGED"), F.sum("FLAGGED_DEFAULTS").alias("FLAGGED_DEFAULTS"),
        F.when((bad > 0) & (good > 0), auc).alias("AUC"))


def approval_bands(train: DataFrame, new: DataFrame, root: str) -> DataFrame:
    """Ten bands of rising score: known applicants and defaults, default rate up to the band, and new applicants.

    ``train`` has SCORE, TARGET and AMT_CREDIT, ``new`` has SK_ID_CURR and SCORE. The edges are tenths of the
    training scores; equal scores share a band, so a band may be empty. Stores
    the edges (EDGE, SCORE) as checkpoint ``edges`` and every new applicant's
    band (SK_ID_CURR, BAND) as ``bands`` under ``root``.
    """
    spark = train.sparkSession
    edges = tenth_edges(train, ["SCORE"]).get("SCORE", [])
    write_checkpoint(spark.createDataFrame(list(enumerate(edges, start=1)), "EDGE int, SCORE double").coalesce(1), root, "edges")
    write_checkpoint(new.select(KEY, score_band(edges).alias("BAND")), root, "bands")

    bad = F.col(LABEL) == 1
    known = train.groupBy(score_band(edges).alias("BAND")).agg(
        F.count("*").alias("TRAIN_APPLICANTS"), F.count_if(bad).alias("TRAIN_DEFAULTS"),
        F.sum(F.when(bad, F.col("AMT_CREDIT").cast("double"))).alias("CREDIT_DEFAULTED"))
    asking = read_checkpoint(spark, root, "bands").groupBy("BAND").agg(F.count("*").alias("TEST_APPLICANTS"))
    bands = (spark.range(1, TENTHS + 1).select(F.col("id").cast("int").alias("BAND"))
             .join(known, "BAND", "left").join(asking, "BAND", "left").fillna(0))
    up_to = Window.orderBy("BAND")  # ten rows
    return bands.select("BAND", "TRAIN_APPLICANTS", "TRAIN_DEFAULTS", "CREDIT_DEFAULTED",
                        F.try_divide(F.sum("TRAIN_DEFAULTS").over(up_to), F.sum("TRAIN_APPLICANTS").over(up_to))
                        .alias("ACCEPTED_DEFAULT_RATE"), "TEST_APPLICANTS")


def score_band(edges: Sequence[float]) -> Column:
    """Band of SCORE: 1 and one more for each edge strictly below it."""
    return sum(((F.col("SCORE") > edge).cast("int") for edge in edges), F.lit(1))
