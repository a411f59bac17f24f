"""Saving and loading a named training run.

A run is stored as tables and MLlib model folders under
``<root>/runs/<name>/<version>/``:

* ``oof_scores``, ``test_scores``, ``fold_scores`` - keyed score tables;
* ``blend_weights`` (NAME, WEIGHT), ``auc_scores`` (MODEL, AUC),
  ``fold_aucs`` (FOLD, FOLD_AUC), ``features`` (POSITION, FEATURE_NAME);
* ``vocabulary`` (COLUMN_NAME, VALUE, CODE) used to encode text;
* ``baseline_params`` (MODEL, COLUMN_NAME, MEDIAN, MEAN, SCALE);
* ``boosters`` - one row per tree of ``Fold<i>`` and ``Full``; ``models/<baseline>``.

The ``_RUN_COMPLETE`` marker is written last; loading takes the newest
version that has it, so a save that stops half-way is never read and saving
again under the same name replaces the run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.boosting import BoostedTrees, read_trees, tree_table
from creditlens.operators.models import FittedBaseline
from creditlens.sources import fs
from creditlens.sources.checkpoint import latest_marked, new_version_dir, older_versions

log = logging.getLogger(__name__)

MARKER = "_RUN_COMPLETE"
_BASELINE_MODELS = {"LogisticRegression": LogisticRegressionModel,
                    "RandomForest": RandomForestClassificationModel}


@dataclass
class StoredRun:
    """A run loaded back from storage."""

    path: str
    features: list[str]
    oof: DataFrame
    test_scores: DataFrame
    fold_scores: DataFrame
    blend: dict[str, float]
    aucs: dict[str, float | None]
    fold_aucs: DataFrame
    vocabulary: DataFrame
    fold_models: list[BoostedTrees]
    full_model: BoostedTrees
    baselines: dict[str, FittedBaseline]


def run_location(root: str, name: str) -> str:
    return f"{root}/runs/{name}"


def save_run(spark: SparkSession, run, vocabulary: DataFrame, root: str, name: str) -> str:
    """Store a :class:`creditlens.plans.training.TrainingRun` under ``name``."""
    path = new_version_dir(spark, run_location(root, name))
    run.oof.write.parquet(f"{path}/oof_scores")
    run.test_scores.write.parquet(f"{path}/test_scores")
    run.fold_scores.write.parquet(f"{path}/fold_scores")
    vocabulary.write.parquet(f"{path}/vocabulary")
    spark.createDataFrame([(k, float(v)) for k, v in run.blend.items()],
                          "NAME string, WEIGHT double").write.parquet(f"{path}/blend_weights")
    spark.createDataFrame([(k, None if v is None else float(v)) for k, v in run.aucs.items()],
                          "MODEL string, AUC double").write.parquet(f"{path}/auc_scores")
    spark.createDataFrame([(int(f), None if a is None else float(a)) for f, a in run.fold_aucs],
                          "FOLD int, FOLD_AUC double").write.parquet(f"{path}/fold_aucs")
    spark.createDataFrame([(i + 1, c) for i, c in enumerate(run.features)],
                          "POSITION int, FEATURE_NAME string").write.parquet(f"{path}/features")
    params = []
    for model_name, b in run.baselines.items():
        for i, c in enumerate(b.features, start=1):
            mean, scale = b.scales.get(c, (None, None))
            params.append((model_name, i, c, b.medians.get(c), mean, scale))
    spark.createDataFrame(params, "MODEL string, POSITION int, COLUMN_NAME string, "
                                  "MEDIAN double, MEAN double, SCALE double") \
        .write.parquet(f"{path}/baseline_params")
    boosters = {f"Fold{i}": m for i, m in enumerate(run.fold_models, start=1)} | {"Full": run.full_model}
    tree_table(spark, boosters).write.parquet(f"{path}/boosters")
    for model_name, b in run.baselines.items():
        b.model.write().save(f"{path}/models/{model_name}")
    fs.write_text(spark, f"{path}/{MARKER}", "complete\n")
    log.info("run %s stored at %s", name, path)
    return path


def has_run(spark: SparkSession, root: str, name: str) -> bool:
    return latest_marked(spark, run_location(root, name), MARKER) is not None


def superseded_runs(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of saves that a later complete one under the same name has replaced."""
    return older_versions(spark, run_location(root, name), MARKER)


def load_run(spark: SparkSession, root: str, name: str) -> StoredRun:
    """Load the newest complete run stored under ``name``."""
    path = latest_marked(spark, run_location(root, name), MARKER)
    if path is None:
        raise FileNotFoundError(f"no complete run named {name} under {root}")
    features = [r["FEATURE_NAME"] for r in
                spark.read.parquet(f"{path}/features").orderBy("POSITION").collect()]
    blend = {r["NAME"]: r["WEIGHT"] for r in spark.read.parquet(f"{path}/blend_weights").collect()}
    aucs = {r["MODEL"]: r["AUC"] for r in spark.read.parquet(f"{path}/auc_scores").collect()}
    boosters = read_trees(spark.read.parquet(f"{path}/boosters"))
    full_model = boosters.pop("Full")
    params = spark.read.parquet(f"{path}/baseline_params").collect()
    baselines = {}
    for model_name, cls in _BASELINE_MODELS.items():
        rows = sorted((r for r in params if r["MODEL"] == model_name),
                      key=lambda r: r["POSITION"])
        if not rows:
            continue
        baselines[model_name] = FittedBaseline(
            model_name, [r["COLUMN_NAME"] for r in rows],
            {r["COLUMN_NAME"]: r["MEDIAN"] for r in rows if r["MEDIAN"] is not None},
            {r["COLUMN_NAME"]: (r["MEAN"], r["SCALE"]) for r in rows if r["MEAN"] is not None},
            cls.load(f"{path}/models/{model_name}"))
    return StoredRun(
        path, features,
        spark.read.parquet(f"{path}/oof_scores"),
        spark.read.parquet(f"{path}/test_scores"),
        spark.read.parquet(f"{path}/fold_scores"),
        blend, aucs,
        spark.read.parquet(f"{path}/fold_aucs"),
        spark.read.parquet(f"{path}/vocabulary"),
        [boosters[f"Fold{i}"] for i in range(1, len(boosters) + 1)],
        full_model,
        baselines)


def auc_table(run: StoredRun) -> DataFrame:
    spark = run.oof.sparkSession
    return spark.createDataFrame(sorted(run.aucs.items()), "MODEL string, AUC double") \
        .select("MODEL", F.col("AUC"))
