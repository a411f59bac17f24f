"""Physical-plan checks: pruned scans, one shuffle per rollup, no Python in
the hot path, no window that gathers a whole table into one task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from creditlens.operators import metrics
from creditlens.plans import queries as q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


TABLE_JOBS = [
    "bureau_rollup", "previous_rollup", "installment_rollup", "pos_cash_rollup",
    "credit_card_rollup", "entity_rollup", "applicant_history_profile", "fill_zero",
    "pooled_vocabulary", "label_encode", "median_impute", "standard_scale",
    "stratified_split", "stratified_folds", "feature_matrix_train", "application_features",
]


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_no_python_evaluation_in_plan(spark, sf001, name):
    plan = plan_of(getattr(q, f"{name}_query")(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["bureau_rollup", "previous_rollup", "installment_rollup",
                                  "pos_cash_rollup", "credit_card_rollup"])
def test_rollup_is_one_shuffle_with_partial_aggregation(spark, sf001, name):
    plan = plan_of(getattr(q, f"{name}_query")(spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "partial_" in plan


def test_rollup_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(q.bureau_rollup_query(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"SK_ID_CURR", "CREDIT_ACTIVE", "DAYS_CREDIT",
                                                  "AMT_CREDIT_SUM"}
    assert "IsNotNull(SK_ID_CURR)" in plan


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose partition spec is empty (one task for all rows)."""
    return [line for line in plan.splitlines()
            if re.search(r"\bWindow \[", line) and re.search(r"\], \[\], \[", line)]


@pytest.mark.parametrize("name", ["stratified_folds", "stratified_split", "median_impute",
                                  "standard_scale", "pooled_vocabulary",
                                  "applicant_history_profile", "feature_matrix_train"])
def test_no_unpartitioned_window(spark, sf001, name):
    assert unpartitioned_windows(plan_of(getattr(q, f"{name}_query")(spark, sf001))) == []


@pytest.mark.parametrize("name", ["applicant_history_profile", "feature_matrix_train"])
def test_feature_plans_gather_nothing_into_one_task(spark, sf001, name):
    assert "SinglePartition" not in plan_of(getattr(q, f"{name}_query")(spark, sf001))


def test_auc_never_orders_a_whole_series_in_one_task(spark, sf001):
    train = spark.read.parquet(f"{sf001}/application_train.parquet")
    scored = train.select("TARGET", F.coalesce(F.col("EXT_SOURCE_2"), F.lit(0.5)).alias("SCORE"))
    for df in (metrics.roc_auc(scored), metrics.roc_curve(scored)):
        assert unpartitioned_windows(plan_of(df)) == []
