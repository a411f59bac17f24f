"""The training run: baselines on a stratified holdout, fold-wise boosted
models with out-of-fold scores, a full-data booster, and the blend.

The baselines are MLlib fits; the six boosted models grow together (see
:mod:`creditlens.operators.boosting`). Inputs are the stored feature matrices,
persisted once with their fold and weight columns, and every score stays keyed.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.boosting import BoostedTrees, BoostParams, boosted_scores, fit_boosters, unseen_scores
from creditlens.operators.export import check_blend_weights
from creditlens.operators.metrics import fold_auc_summary, roc_auc
from creditlens.operators.models import (
    FIT_PARTITIONS,
    WEIGHT,
    FittedBaseline,
    ForestParams,
    LogisticParams,
    fit_forest,
    fit_logistic,
    steady_rows,
    with_positive_weight,
)
from creditlens.operators.sampling import positive_weight_value, stratified_assignments
from creditlens.operators.statistics import collect_fill_values, fit_medians, require_finite
from creditlens.session import scoring_tasks
from creditlens.sources.tables import KEY, LABEL

log = logging.getLogger(__name__)

# Blend weights of the fold-wise and the full-data booster.
BLEND_WEIGHTS = {"boosted_folds": 0.7, "boosted_full": 0.3}


@dataclass
class TrainingSettings:
    """Sizes and seeds of one training run.

    The defaults are the full-size recipe: boosters of 1000 trees (rate
    0.02, depth 8) per fold and 600 trees (rate 0.05, depth 6) on all rows,
    a 200-tree forest and a logistic model of up to 500 iterations.
    :meth:`compact` keeps the recipe but uses far fewer, shallower trees, for
    interactive work. With ``parallel_fits`` above 1 the baselines are fitted
    while the boosters grow. ``fit_partitions`` is the number of tasks of each
    step of a baseline's fit; the same number gives the same models on any cluster.
    """

    seed: int = 42
    folds: int = 5
    holdout: float = 0.2
    fold_booster: BoostParams = field(default_factory=BoostParams)
    full_booster: BoostParams = field(default_factory=lambda: BoostParams(
        max_iter=600, step_size=0.05, max_depth=6, min_instances_per_node=1, max_leaves=64))
    forest: ForestParams = field(default_factory=ForestParams)
    logistic: LogisticParams = field(default_factory=LogisticParams)
    blend: dict[str, float] = field(default_factory=lambda: dict(BLEND_WEIGHTS))
    positive_weight: float | None = None
    parallel_fits: int = 2
    fit_partitions: int = FIT_PARTITIONS

    @classmethod
    def compact(cls) -> TrainingSettings:
        """Same recipe, boosters of 30 trees (rate 0.1, depth 4); the baseline
        logistic fit stops at a relative tolerance of 1e-6."""
        return cls(
            fold_booster=BoostParams(max_iter=30, step_size=0.1, max_depth=4),
            full_booster=BoostParams(max_iter=30, step_size=0.1, max_depth=4,
                                     min_instances_per_node=1),
            logistic=LogisticParams(tol=1e-6),
        )


@dataclass
class TrainingRun:
    """Everything a run produces; DataFrames are small and keyed."""

    features: list[str]
    oof: DataFrame                      # SK_ID_CURR, FOLD, OOF_SCORE
    test_scores: DataFrame              # SK_ID_CURR, TEST_BOOSTED_FOLDS, TEST_BOOSTED_FULL, FINAL
    fold_scores: DataFrame              # SK_ID_CURR, FOLD_1..FOLD_k, MEAN_SCORE
    aucs: dict[str, float]              # LogisticRegression, RandomForest, BoostedOOF
    holdout_rows: int
    fold_aucs: list[tuple[int, float | None]]
    blend: dict[str, float]
    fold_models: list[BoostedTrees]
    full_model: BoostedTrees
    baselines: dict[str, FittedBaseline]
    holdout_scores: dict[str, DataFrame] = field(default_factory=dict)
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached fitting frames (after the run is stored)."""
        for df in self.cached:
            df.unpersist()


def prepare(train: DataFrame, features: list[str], settings: TrainingSettings,
            positive_weight: float) -> DataFrame:
    """The persisted fitting frame: features, label, holdout flag, fold, weight.

    Holdout and folds come from one seeded rank per class; the frame is
    put in a steady order (see :func:`steady_rows`) and kept in
    memory and on disk for the many passes the learners make. Losing an
    executor only recomputes its blocks from the stored feature matrix.
    """
    assigned = stratified_assignments(train.select(KEY, LABEL, *features),
                                      holdout=settings.holdout, k=settings.folds,
                                      seed=settings.seed)
    weighted = with_positive_weight(assigned, positive_weight)
    return steady_rows(weighted, settings.fit_partitions).persist(StorageLevel.MEMORY_AND_DISK)


def holdout_baselines(prepared: DataFrame, features: list[str],
                      settings: TrainingSettings) -> tuple[dict, dict, dict, int]:
    """Fit both baselines on the fit part of the split; AUC on its holdout."""
    fit_part = prepared.where(~F.col("IN_HOLDOUT"))
    holdout = prepared.where(F.col("IN_HOLDOUT"))
    medians = collect_fill_values(fit_medians(fit_part, features), "MEDIAN")
    models = {
        "LogisticRegression": fit_logistic(fit_part, features, settings.logistic,
                                           medians=medians, partitions=settings.fit_partitions),
        "RandomForest": fit_forest(fit_part, features, settings.forest, medians=medians,
                                   partitions=settings.fit_partitions),
    }
    scores, aucs = {}, {}
    for name, model in models.items():
        # Kept, as the AUC reads its input more than once.
        scored = model.score(holdout, "SCORE", keep=[KEY, LABEL]).persist(StorageLevel.MEMORY_AND_DISK)
        scores[name] = scored
        aucs[name] = roc_auc(scored, [], "SCORE", LABEL).first()["AUC"]
        log.info("%s holdout AUC %.5f", name, aucs[name] or float("nan"))
    return models, aucs, scores, holdout.count()


def boosters(prepared: DataFrame, features: list[str],
             settings: TrainingSettings) -> tuple[list[BoostedTrees], BoostedTrees, DataFrame]:
    """Fit one booster per fold, on the rows outside it, and one on all rows.

    Returns (fold models, full model, out-of-fold scores). Each row's score is
    that of the model not fitted on it.
    """
    models = fit_boosters(prepared, features, [
        *((settings.fold_booster, F.col("FOLD") != f) for f in range(1, settings.folds + 1)),
        (settings.full_booster, F.lit(True))], KEY, LABEL, WEIGHT)
    *fold_models, full_model = models
    return fold_models, full_model, out_of_fold(prepared, features, fold_models).select(KEY, "FOLD", F.col("SCORES")[0].alias("OOF_SCORE"))


def out_of_fold(rows: DataFrame, features: list[str], fold_models: list[BoostedTrees],
                steps: list[int] | None = None) -> DataFrame:
    """`rows` with SCORES, an array, from the model of their FOLD: by all its trees, or by the first n for each n of `steps`."""
    vector = F.array(*[F.col(c).cast("double") for c in features])
    return rows.withColumn("SCORES", unseen_scores(fold_models, vector, steps=steps))


def score_test(test: DataFrame, features: list[str], fold_models: list,
               full_model, blend: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    """Score test rows with every fold model and the full booster in one pass.

    Returns (fold scores: FOLD_1..FOLD_k and their MEAN_SCORE, blended
    scores: TEST_BOOSTED_FOLDS, TEST_BOOSTED_FULL, FINAL). Scoring is a
    projection, so test rows are never shuffled.
    """
    return blended_scores(model_scores(test, features, fold_models, full_model), len(fold_models), blend)


def model_scores(test: DataFrame, features: list[str], fold_models: list, full_model) -> DataFrame:
    """(SK_ID_CURR, SCORES): the probabilities by each fold model and, last, by the full booster."""
    return test.select(KEY, boosted_scores([*fold_models, full_model], features).alias("SCORES"))


def kept_scores(test: DataFrame, features: list[str], fold_models: list, full_model) -> DataFrame:
    """model_scores(), found once for all tables made of them, in tasks for all cores: rows have few bytes but take long."""
    dealt = test.repartition(scoring_tasks(test.sparkSession), KEY)
    return model_scores(dealt, features, fold_models, full_model).persist(StorageLevel.MEMORY_AND_DISK)


def blended_scores(found: DataFrame, folds: int, blend: dict[str, float]) -> tuple[DataFrame, DataFrame]:
    """The fold scores and the blended scores of score_test(), from what model_scores() has found."""
    names = [f"FOLD_{i}" for i in range(1, folds + 1)]
    scored = found.select(KEY, *[F.col("SCORES")[i].alias(n) for i, n in enumerate([*names, "TEST_BOOSTED_FULL"])])
    mean = sum((F.col(n) for n in names), F.lit(0.0)) / F.lit(float(len(names)))
    scored = scored.withColumn("MEAN_SCORE", mean)
    fold_scores = scored.select(KEY, *names, "MEAN_SCORE")
    blended = scored.select(
        KEY, F.col("MEAN_SCORE").alias("TEST_BOOSTED_FOLDS"), "TEST_BOOSTED_FULL",
        (F.lit(blend["boosted_folds"]) * F.col("MEAN_SCORE")
         + F.lit(blend["boosted_full"]) * F.col("TEST_BOOSTED_FULL")).alias("FINAL"))
    return fold_scores, blended


def train_all(train: DataFrame, test: DataFrame, features: list[str],
              settings: TrainingSettings | None = None) -> TrainingRun:
    """Run baselines, fold-wise boosters, the full booster and the blend.

    ``train`` holds features, TARGET and SK_ID_CURR; ``test`` features and
    SK_ID_CURR. Fitting is refused while a feature holds an infinity. The
    returned frames depend on cached inputs: store the run (see
    :mod:`creditlens.sources.artifacts`) before relying on them later.
    """
    settings = settings or TrainingSettings()
    check_blend_weights(settings.blend)
    require_finite(train, features)
    pos_w = positive_weight_value(train, LABEL, settings.positive_weight)
    prepared = prepare(train, features, settings, pos_w)
    with ThreadPoolExecutor(max_workers=1) as pool:
        baselines_done = pool.submit(holdout_baselines, prepared, features, settings)
        if settings.parallel_fits < 2:
            baselines_done.result()
        fold_models, full_model, oof = boosters(prepared, features, settings)
        baselines, aucs, holdout_scores, n_holdout = baselines_done.result()
    oof = oof.persist(StorageLevel.MEMORY_AND_DISK)
    labelled = oof.join(train.select(KEY, LABEL), KEY)
    summary = fold_auc_summary(labelled, "FOLD", "OOF_SCORE", LABEL).orderBy("FOLD").collect()
    fold_aucs = [(r["FOLD"], r["FOLD_AUC"]) for r in summary]
    pooled = summary[0]["POOLED_AUC"] if summary else None
    for f, a in fold_aucs:
        log.info("fold %d AUC %s", f, a)
    if summary:
        log.info("boosted out-of-fold AUC %s (mean %s, std %s)", pooled,
                 summary[0]["MEAN_AUC"], summary[0]["STD_AUC"])
    aucs["BoostedOOF"] = pooled
    found = kept_scores(test, features, fold_models, full_model)
    fold_scores, test_scores = blended_scores(found, len(fold_models), settings.blend)
    return TrainingRun(features, oof, test_scores, fold_scores, aucs, n_holdout, fold_aucs,
                       dict(settings.blend), fold_models, full_model, baselines, holdout_scores,
                       cached=[prepared, oof, found, *holdout_scores.values()])
