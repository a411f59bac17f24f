"""The scoring job end to end on sf0.01 with small models: resume, invariants,
stored runs, batch and stream scoring."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators.metrics import roc_auc
from creditlens.operators.boosting import BoostedTrees, BoostParams, Tree
from creditlens.operators.models import ForestParams, LogisticParams
from creditlens.plans.scoring_job import ScoringJob
from creditlens.operators.export import BlendWeightError, check_blend_weights
from creditlens.plans.training import TrainingSettings, blended_scores, kept_scores, score_test
from creditlens.sources import artifacts, checkpoint
from creditlens.streaming.scoring import run_scoring_stream, score_applicants


def small_settings() -> TrainingSettings:
    return TrainingSettings(
        fold_booster=BoostParams(max_iter=6, step_size=0.3, max_depth=3, max_bins=32),
        full_booster=BoostParams(max_iter=6, step_size=0.3, max_depth=3, max_bins=32,
                                 min_instances_per_node=1),
        forest=ForestParams(num_trees=20, max_depth=5),
        logistic=LogisticParams(tol=1e-6),
    )


@pytest.fixture(scope="module")
def job(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-")
    first = ScoringJob(spark, sf001, root, small_settings())
    assert first.run(stop_after="features") == ["ingest", "features"]
    restarted = ScoringJob(spark, sf001, root, small_settings())
    assert restarted.run() == ["training", "evaluation", "export"]
    assert restarted.run() == []
    return restarted


def test_blend_weights_must_sum_to_one():
    check_blend_weights({"a": 0.7, "b": 0.3})
    check_blend_weights({"a": 1.2, "b": -0.2})
    with pytest.raises(BlendWeightError):
        check_blend_weights({"a": 0.7, "b": 0.4})


def test_submission_covers_test_applicants_once(spark, job, sf001):
    sub = job.submission()
    test_ids = spark.read.parquet(f"{sf001}/application_test.parquet").select("SK_ID_CURR")
    assert sub.count() == test_ids.count() == sub.select("SK_ID_CURR").distinct().count()
    assert sub.join(test_ids, "SK_ID_CURR", "left_anti").count() == 0
    assert sub.where((F.col("TARGET") < 0) | (F.col("TARGET") > 1) | F.col("TARGET").isNull()).count() == 0
    final = job.load_run().test_scores.select("SK_ID_CURR", "FINAL")
    diff = sub.join(final, "SK_ID_CURR").where(F.abs(F.col("TARGET") - F.col("FINAL")) > 1e-12)
    assert diff.count() == 0


def test_out_of_fold_scores_one_per_training_row(spark, job):
    run = job.load_run()
    train, _, features = job.matrices()
    assert run.oof.count() == train.count() == run.oof.select("SK_ID_CURR").distinct().count()
    assert {r[0] for r in run.oof.select("FOLD").distinct().collect()} == {1, 2, 3, 4, 5}
    assert run.oof.where((F.col("OOF_SCORE") < 0) | (F.col("OOF_SCORE") > 1)).count() == 0
    labelled = run.oof.join(train.select("SK_ID_CURR", "TARGET"), "SK_ID_CURR")
    pooled = roc_auc(labelled, [], "OOF_SCORE", "TARGET").first()["AUC"]
    assert pooled == pytest.approx(run.aucs["BoostedOOF"], abs=1e-12)
    assert set(run.aucs) == {"LogisticRegression", "RandomForest", "BoostedOOF"}
    ts = run.test_scores
    blend = ts.where(F.abs(F.col("FINAL") - (0.7 * F.col("TEST_BOOSTED_FOLDS")
                                            + 0.3 * F.col("TEST_BOOSTED_FULL"))) > 1e-12)
    assert blend.count() == 0
    folds = run.fold_scores
    mean = folds.where(F.abs(F.col("MEAN_SCORE") - sum(F.col(f"FOLD_{i}") for i in range(1, 6)) / 5) > 1e-12)
    assert mean.count() == 0


def test_reloaded_run_scores_identically(spark, job):
    fresh = spark.newSession()
    run = artifacts.load_run(fresh, job.root, job.stored_run_name)
    test = checkpoint.read_checkpoint(fresh, job.feature_root, "test_features")
    _, rescored = score_test(test, run.features, run.fold_models, run.full_model, run.blend)
    joined = rescored.join(run.test_scores.select("SK_ID_CURR", F.col("FINAL").alias("SAVED")),
                           "SK_ID_CURR")
    assert joined.count() == run.test_scores.count()
    assert joined.where(F.abs(F.col("FINAL") - F.col("SAVED")) > 1e-12).count() == 0


def test_kept_scores_serve_both_tables(spark):
    split = Tree(np.array([0, -1, -1], np.int32), np.array([3.0, 0, 0]), np.array([1, 0, 0], np.int32), np.array([0, -1.0, 2.0]))
    models = [BoostedTrees([split] * n, 9) for n in (1, 2, 3)]
    rows = spark.createDataFrame([(i, float(i % 7)) for i in range(50)], "SK_ID_CURR long, f double").coalesce(1)
    found = kept_scores(rows, ["f"], models[:2], models[2])
    kept = blended_scores(found, 2, {"boosted_folds": 0.7, "boosted_full": 0.3})
    plain = score_test(rows, ["f"], models[:2], models[2], {"boosted_folds": 0.7, "boosted_full": 0.3})
    for one, other in zip(kept, plain):
        assert "InMemoryTableScan" in one._jdf.queryExecution().executedPlan().toString()
        assert sorted(one.collect()) == sorted(other.collect())
    found.unpersist()


def test_batch_and_stream_scoring_match_the_run(spark, job, sf001):
    saved = job.load_run().test_scores.select("SK_ID_CURR", "FINAL")
    test = spark.read.parquet(f"{sf001}/application_test.parquet")
    batch = score_applicants(spark, job, test)
    assert batch.join(saved, "SK_ID_CURR").where(F.abs(F.col("SCORE") - F.col("FINAL")) > 1e-9).count() == 0
    assert batch.count() == saved.count()
    streamed = run_scoring_stream(spark, job, f"{sf001}/application_test.parquet",
                                  tempfile.mkdtemp(prefix="run-"))
    assert streamed.count() == saved.count() == streamed.select("SK_ID_CURR").distinct().count()
    assert streamed.join(saved, "SK_ID_CURR").where(F.abs(F.col("TARGET") - F.col("FINAL")) > 1e-9).count() == 0


def test_evaluation_tables_are_stored(spark, job):
    for name in ("roc_curve", "f1_sweep", "best_threshold", "classification_report",
                 "score_histogram", "score_stats", "fold_auc_summary", "model_auc_summary"):
        assert checkpoint.read_checkpoint(spark, job.evaluation_root, name) is not None
    sweep = checkpoint.read_checkpoint(spark, job.evaluation_root, "f1_sweep")
    assert sweep.count() == 50


def test_scoring_stream_restart_scores_each_applicant_once(spark, job, sf001):
    import os
    test = spark.read.parquet(f"{sf001}/application_test.parquet")
    staged = tempfile.mkdtemp(prefix="run-")
    test.repartition(4).write.mode("overwrite").parquet(f"{staged}/all")
    files = sorted(f for f in os.listdir(f"{staged}/all") if f.endswith(".parquet"))
    inbox, root = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for name in files[:2]:
        os.link(f"{staged}/all/{name}", f"{inbox}/{name}")
    first = run_scoring_stream(spark, job, inbox, root)
    n_first = spark.read.parquet(*[f"{inbox}/{n}" for n in files[:2]]).count()
    assert first.count() == n_first
    for name in files[2:]:
        os.link(f"{staged}/all/{name}", f"{inbox}/{name}")
    final = run_scoring_stream(spark, job, inbox, root)
    assert final.count() == test.count() == final.select("SK_ID_CURR").distinct().count()
    saved = job.load_run().test_scores.select("SK_ID_CURR", "FINAL")
    assert final.join(saved, "SK_ID_CURR").where(F.abs(F.col("TARGET") - F.col("FINAL")) > 1e-9).count() == 0


def test_new_applicants_may_lie_outside_the_stored_ranges(spark, job, sf001):
    """Ages and ids beyond those of the ingested tables get scores, keyed by long ids."""
    app = spark.read.parquet(f"{sf001}/application_test.parquet").limit(2)
    wide = app.withColumn("DAYS_BIRTH", F.lit(-33000).cast("long")).withColumn(
        "SK_ID_CURR", F.col("SK_ID_CURR") + F.lit(3_000_000_000))
    scored = score_applicants(spark, job, wide)
    assert dict(scored.dtypes) == {"SK_ID_CURR": "bigint", "SCORE": "double"}
    assert all(0 <= r["SCORE"] <= 1 for r in scored.collect()) and scored.count() == 2


def test_changed_series_exports_again_without_training(spark, job):
    other = ScoringJob(spark, job.source_dir, job.root, job.settings, use="lgb")
    assert other.run() == ["export"]
    expected = {r["SK_ID_CURR"]: r["TEST_BOOSTED_FOLDS"] for r in other.load_run().test_scores.collect()}
    got = {r["SK_ID_CURR"]: r["TARGET"] for r in other.submission().collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert other.run() == []


def test_changed_settings_start_a_new_run(spark, job):
    other = ScoringJob(spark, job.source_dir, job.root, replace(job.settings, seed=7))
    assert other.complete("features") and not other.complete("training")
