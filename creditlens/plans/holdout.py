"""Holdout AUC of any classifiers and of weighted blends of them."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.boosting import BoostParams, boosted_scores, fit_boosters
from creditlens.operators.metrics import roc_auc
from creditlens.operators.models import (
    FEATURES_VECTOR,
    FIT_PARTITIONS,
    WEIGHT,
    assemble,
    score_models,
    steady_rows,
    with_positive_weight,
)
from creditlens.operators.sampling import positive_weight_value, stratified_split
from creditlens.operators.statistics import require_finite
from creditlens.sources.tables import KEY, LABEL


def holdout_aucs(matrix: DataFrame, features: list[str], classifiers: Mapping[str, ProbabilisticClassifier | BoostParams],
                 blends: Mapping[str, Mapping[str, float]] | None = None, holdout: float = 0.2, seed: int = 42,
                 partitions: int = FIT_PARTITIONS) -> DataFrame:
    """(MODEL, HOLDOUT_AUC, HOLDOUT_ROWS, HOLDOUT_POSITIVES) of each classifier and blend.

    Every classifier is fitted on the part of ``matrix`` outside a stratified
    holdout. Those that take row weights get positives weighted by that part's
    class counts. Settings of boosted trees stand for a booster with them. A blend maps names of classifiers to weights; an empty one
    gives all rows the same score. The AUC is NULL where the holdout lacks a class.
    """
    require_finite(matrix, features)
    split = stratified_split(matrix.select(KEY, LABEL, *features), holdout=holdout, seed=seed)
    weight = positive_weight_value(split.where("NOT IN_HOLDOUT"), LABEL)
    rows = steady_rows(assemble(with_positive_weight(split, weight), features).select(
        KEY, LABEL, WEIGHT, "IN_HOLDOUT", FEATURES_VECTOR, *features), partitions).persist(StorageLevel.MEMORY_AND_DISK)

    def fitted(classifier: ProbabilisticClassifier):
        columns = {classifier.featuresCol: FEATURES_VECTOR, classifier.labelCol: LABEL}
        if classifier.hasParam("weightCol"):
            columns[classifier.getParam("weightCol")] = WEIGHT
        return classifier.fit(rows.where("NOT IN_HOLDOUT"), columns)

    boosters = {name: c for name, c in classifiers.items() if isinstance(c, BoostParams)}
    others = {name: c for name, c in classifiers.items() if name not in boosters}
    with ThreadPoolExecutor(max_workers=4) as pool:
        models = list(pool.map(fitted, others.values()))
    held = rows.where("IN_HOLDOUT")
    scored = score_models(held, models, list(others), keep=[LABEL, *features])
    if boosters:
        trees = fit_boosters(rows, features, [(p, ~F.col("IN_HOLDOUT")) for p in boosters.values()], KEY, LABEL, WEIGHT)
        scored = scored.withColumn("SCORES", boosted_scores(trees, features)).select(
            "*", *[F.col("SCORES")[i].alias(name) for i, name in enumerate(boosters)])
    series = {name: F.col(name) for name in classifiers} | {
        name: sum((share * F.col(part) for part, share in parts.items()), F.lit(0.0))
        for name, parts in (blends or {}).items()}
    long = scored.select(LABEL, F.inline(F.array(*[
        F.struct(F.lit(name).alias("MODEL"), score.alias("SCORE")) for name, score in series.items()])))
    counts = long.groupBy("MODEL").agg(F.count("*").alias("HOLDOUT_ROWS"),
                                       F.count_if(F.col(LABEL) == 1).alias("HOLDOUT_POSITIVES"))
    return roc_auc(long, ["MODEL"], "SCORE", LABEL, out="HOLDOUT_AUC").join(counts, "MODEL")
