"""Default probabilities from scores that class weighting has inflated.

The calibrated value is the never-decreasing function of the score that fits
the observed defaults with the least squared error, so the order of applicants
is never reversed. Scores between two that were seen are interpolated.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.sources.tables import LABEL


def fit_calibration(scored: DataFrame, score_col: str = "SCORE", label_col: str = LABEL) -> IsotonicRegressionModel:
    """Fits the function on rows with a score and a 0/1 label; others are left out.

    Rows are first counted per distinct score, so a very common score is one row to the fit.
    """
    levels = scored.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        F.col(score_col).cast("double").alias("LEVEL")).agg(
        F.avg(F.col(label_col).cast("double")).alias("SHARE"), F.count("*").cast("double").alias("ROWS"))
    return IsotonicRegression(featuresCol="LEVEL", labelCol="SHARE", weightCol="ROWS").fit(levels)


def calibrate(scored: DataFrame, fitted: IsotonicRegressionModel, score_col: str = "SCORE",
              out: str = "CALIBRATED") -> DataFrame:
    """Adds the calibrated probability of every row's score."""
    return fitted.setFeaturesCol(score_col).setPredictionCol(out).transform(scored)
