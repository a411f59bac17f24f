"""Model fitting and scoring with MLlib: logistic and forest baselines on keyed
feature frames.

Preprocessing state (medians, means, scales) is fitted with exact Spark
aggregates and applied as plain column expressions, so scoring is a
narrow projection that works the same on batch and streaming frames.
Scores are keyed by applicant id, never by row position.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.operators.statistics import (
    apply_fill,
    apply_standard_scale,
    collect_fill_values,
    fit_medians,
    fit_standard_scale,
    require_finite,
)
from creditlens.session import ship_package, work_root
from creditlens.sources.tables import KEY, LABEL

log = logging.getLogger(__name__)

FEATURES_VECTOR = "__features"
WEIGHT = "__weight"

# Tasks in each step of an iterative fit. Fixed, so that a seed gives the same model on any cluster.
FIT_PARTITIONS = 16


def assemble(df: DataFrame, features: list[str], out: str = FEATURES_VECTOR) -> DataFrame:
    """Pack feature columns into one vector column (NaN kept as NaN)."""
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid="keep").transform(df)


def default_probability(prob_col: str) -> Column:
    """Probability of class 1 from an MLlib probability vector column."""
    return vector_to_array(F.col(prob_col))[1]


def _renamed(model, i: int):
    m = model.copy()
    m.setFeaturesCol(FEATURES_VECTOR)
    m.setProbabilityCol(f"__prob{i}")
    m.setRawPredictionCol(f"__raw{i}")
    m.setPredictionCol(f"__pred{i}")
    return m


def score_models(df: DataFrame, models: list, names: list[str],
                 keep: list[str] | None = None) -> DataFrame:
    """Score ``df`` (with an assembled vector) by several models in one pass.

    The models' transforms are chained: each is a narrow projection, so the
    rows are not shuffled. Returns ``keep`` columns plus one probability
    column per name.
    """
    out = df
    for i, m in enumerate(models):
        out = _renamed(m, i).transform(out)
    return out.select(*(keep or [KEY]),
                      *[default_probability(f"__prob{i}").alias(n) for i, n in enumerate(names)])


@dataclass
class ForestParams:
    num_trees: int = 200
    max_depth: int = 10
    feature_subset: str = "sqrt"
    max_bins: int = 32
    seed: int = 42


@dataclass
class LogisticParams:
    max_iter: int = 500
    tol: float = 1e-10
    penalty_c: float = 1.0


def with_positive_weight(df: DataFrame, positive_weight: float, label: str = LABEL,
                         out: str = WEIGHT) -> DataFrame:
    """Weight 1 for negatives and ``positive_weight`` for positives."""
    return df.withColumn(out, F.when(F.col(label) == 1, F.lit(float(positive_weight)))
                         .otherwise(F.lit(1.0)))


def with_balanced_weight(df: DataFrame, label: str = LABEL,
                         out: str = WEIGHT) -> tuple[DataFrame, int]:
    """Weight n / (2 x class count) on the rows being fitted; also returns n."""
    counts = {r[label]: int(r["n"]) for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(n / (len(counts) * m)))
                     for c, m in counts.items()])
    return df.withColumn(out, w.cast("double")), n


@dataclass
class FittedBaseline:
    """A fitted baseline: imputation (+ scaling) state and an MLlib model."""

    name: str
    features: list[str]
    medians: dict[str, float]
    scales: dict[str, tuple[float, float]] = field(default_factory=dict)
    model: LogisticRegressionModel | RandomForestClassificationModel | None = None

    @property
    def kept_features(self) -> list[str]:
        return [c for c in self.features if c in self.medians]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute, scale (logistic only) and assemble the kept features."""
        out = apply_fill(df, self.medians, keep=self.features)
        if self.scales:
            out = apply_standard_scale(out, self.scales)
        return assemble(out, self.kept_features)

    def score(self, df: DataFrame, out: str = "SCORE", keep: list[str] | None = None) -> DataFrame:
        return score_models(self.prepare(df), [self.model], [out], keep)


def steady_rows(rows: DataFrame, partitions: int = FIT_PARTITIONS, key: str = KEY) -> DataFrame:
    """Deals rows out by key and sorts them, so that a fit sees the same order however they arrive.

    Learners sum and sample in the order of rows within partitions. With a
    fixed number of partitions, a seed gives the same model again.
    """
    return rows.repartition(partitions, key).sortWithinPartitions(key)


def fit_logistic(train: DataFrame, features: list[str], params: LogisticParams | None = None,
                 label: str = LABEL, medians: dict[str, float] | None = None,
                 partitions: int = FIT_PARTITIONS) -> FittedBaseline:
    """Balanced, L2-penalised logistic regression on imputed, scaled features.

    Minimises sum_i w_i log-loss_i + (1 / 2C) |b|^2 with balanced weights and
    an unpenalised intercept. Newton steps need about ten passes over the
    rows, however strongly the features depend on each other. MLlib's objective
    divides the loss by the total weight, so regParam = 1 / (C x total weight).
    """
    params = params or LogisticParams()
    require_finite(train, features)
    if medians is None:
        medians = collect_fill_values(fit_medians(train, features), "MEDIAN")
    kept = [c for c in features if c in medians]
    filled = apply_fill(train, medians, keep=features)
    scales = {r["COLUMN_NAME"]: (float(r["MEAN"]), float(r["SCALE"]))
              for r in fit_standard_scale(filled, kept).collect()}
    weighted, total_weight = with_balanced_weight(train, label)
    base = FittedBaseline("LogisticRegression", list(features), medians, scales)
    prepared = steady_rows(base.prepare(weighted).select(
        KEY, vector_to_array(FEATURES_VECTOR).alias("row"), F.col(label).cast("double").alias(label), WEIGHT),
        partitions).persist(StorageLevel.MEMORY_AND_DISK)
    lr = LogisticRegression(
        featuresCol=FEATURES_VECTOR, labelCol=label, weightCol=WEIGHT,
        maxIter=params.max_iter, tol=params.tol, elasticNetParam=0.0,
        regParam=1.0 / (params.penalty_c * total_weight), standardization=False,
        fitIntercept=True)
    if prepared.select(label).distinct().count() > 1:
        *coefficients, intercept = _logistic_optimum(prepared.select("row", label, WEIGHT), len(kept), params).tolist()
        # Bounds that leave no choice make an MLlib model of the coefficients found.
        only, base_value = DenseMatrix(1, len(kept), coefficients), DenseVector([intercept])
        lr.setParams(maxIter=0, lowerBoundsOnCoefficients=only, upperBoundsOnCoefficients=only,
                     lowerBoundsOnIntercepts=base_value, upperBoundsOnIntercepts=base_value)
    base.model = lr.fit(prepared.select(array_to_vector("row").alias(FEATURES_VECTOR), label, WEIGHT))
    prepared.unpersist()
    return base


def _logistic_optimum(rows: DataFrame, n_features: int, params: LogisticParams) -> np.ndarray:
    """Coefficients and, last, the intercept that minimise the penalised loss of (features, label, weight).

    Tasks sum up the loss, its slopes and its curvature; a step that would raise the loss is halved.
    """
    ship_package()
    penalty = np.append(np.full(n_features, 1 / params.penalty_c), 0.0)
    at, step, best = np.zeros(n_features + 1), np.zeros(n_features + 1), np.inf
    for _ in range(params.max_iter):
        parts = rows.mapInArrow(_loss_sums(at - step), "part int, sums binary").collect()
        sums = sum(np.frombuffer(r.sums) for r in sorted(parts, key=lambda r: r.part))
        loss = sums[0] + penalty @ (at - step) ** 2 / 2
        if loss > best * (1 + 1e-12):
            step = step / 2
            continue
        at, best = at - step, loss
        slopes = sums[1:n_features + 2] + penalty * at
        step = np.linalg.solve(sums[n_features + 2:].reshape(len(at), -1) + np.diag(penalty), slopes)
        if slopes @ step <= params.tol * loss:
            break
    return at - step


def _loss_sums(coefficients: np.ndarray):
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sums = np.zeros(1 + len(coefficients) + len(coefficients) ** 2)
        for batch in batches:
            row, label, weight = batch.columns
            x = np.ones((len(batch), len(coefficients)))
            x[:, :-1] = row.flatten().to_numpy().reshape(len(batch), -1)
            y, w, margin = label.to_numpy(), weight.to_numpy(), x @ coefficients
            chance = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            sums += np.concatenate([[w @ (np.logaddexp(0, margin) - y * margin)], (w * (chance - y)) @ x,
                                    ((x * (w * chance * (1 - chance))[:, None]).T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([sums.tobytes()], pa.binary())], ["part", "sums"])

    return add_up


def logistic_coefficients(fit: FittedBaseline) -> list[tuple[str, float]]:
    """(feature, coefficient) per kept feature, then ("(intercept)", a)."""
    coefs = fit.model.coefficients.toArray().tolist()
    return list(zip(fit.kept_features, coefs)) + [("(intercept)", float(fit.model.intercept))]


def score_reasons(fit: FittedBaseline, rows: DataFrame) -> DataFrame:
    """What each feature adds to an applicant's logistic score, the largest addition first.

    Returns (SK_ID_CURR, FEATURE, CONTRIBUTION, REASON_RANK), one row per
    applicant and feature. Contributions are log-odds against an average
    training applicant; with the intercept they add up to the log-odds of the
    score. Equal ones keep the features' order. Ranks are found within the
    row, so nothing is shuffled.
    """
    scaled = apply_standard_scale(apply_fill(rows, fit.medians, keep=fit.features), fit.scales)
    weights = dict(logistic_coefficients(fit))
    # The sign is turned, as arrays sort upwards.
    lowered = [F.struct((F.lit(0.0) - F.col(c) * F.lit(weights[c]) if c in weights else F.lit(0.0)).alias("LESS"),
                        F.lit(i).alias("PLACE"), F.lit(c).alias("FEATURE")) for i, c in enumerate(fit.features)]
    ranked = scaled.select(KEY, F.posexplode(F.array_sort(F.array(*lowered))).alias("PLACE", "REASON"))
    return ranked.select(KEY, "REASON.FEATURE", (F.lit(0.0) - F.col("REASON.LESS")).alias("CONTRIBUTION"),
                         (F.col("PLACE") + 1).alias("REASON_RANK"))


def fit_forest(train: DataFrame, features: list[str], params: ForestParams | None = None,
               label: str = LABEL, medians: dict[str, float] | None = None,
               partitions: int = FIT_PARTITIONS) -> FittedBaseline:
    """Balanced random forest on median-imputed features.

    Each row keeps its node in every tree, so that it need not walk down all trees again at each level.
    """
    params = params or ForestParams()
    work_root(train.sparkSession)
    require_finite(train, features)
    if medians is None:
        medians = collect_fill_values(fit_medians(train, features), "MEDIAN")
    weighted, _ = with_balanced_weight(train, label)
    base = FittedBaseline("RandomForest", list(features), medians)
    prepared = steady_rows(base.prepare(weighted).select(KEY, FEATURES_VECTOR, label, WEIGHT),
                           partitions).persist(StorageLevel.MEMORY_AND_DISK)
    rf = RandomForestClassifier(
        featuresCol=FEATURES_VECTOR, labelCol=label, weightCol=WEIGHT,
        numTrees=params.num_trees, maxDepth=params.max_depth,
        featureSubsetStrategy=params.feature_subset, maxBins=params.max_bins, seed=params.seed,
        cacheNodeIds=True)
    base.model = rf.fit(prepared)
    prepared.unpersist()
    return base
