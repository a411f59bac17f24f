"""Drift, calibration, score reasons, holdout AUC and restarted streams on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import functions as F

from creditlens.operators.calibration import calibrate, fit_calibration
from creditlens.operators.drift import feature_drift
from creditlens.operators.models import fit_logistic, score_reasons
from creditlens.operators.rollup import installment_rollup
from creditlens.plans.holdout import holdout_aucs
from creditlens.streaming.installments import rollup_after_each_delivery


def _drift(old: list, new: list, numeric: bool) -> tuple[int, float]:
    if numeric:
        present = sorted(v for v in old if v is not None)
        edges = [next(v for v in present if 10 * sum(w <= v for w in present) >= k * len(present))
                 for k in range(1, 10)] if present else []
        old, new = ([None if v is None else sum(e < v for e in edges) for v in side] for side in (old, new))
    a, b = Counter(old), Counter(new)
    bins = a.keys() | b.keys()
    shares = [((a[x] + 0.5) / (len(old) + len(bins) / 2), (b[x] + 0.5) / (len(new) + len(bins) / 2)) for x in bins]
    return len(bins), sum((q - p) * math.log(q / p) for p, q in shares)


def test_drift_equals_a_plain_count(spark):
    rng = random.Random(3)

    def rows(n: int, shift: int) -> list[tuple]:
        return [(rng.choice(["a", "A", "a ", "", None]), rng.choice([None, 7.0, 7.0, rng.gauss(shift, 3)]),
                 rng.choice([0, 0, 0, shift]), None) for _ in range(n)]

    old, new = rows(157, 1), rows(61, 4)
    schema = "word string, x double, flag long, none double"
    got = {r["FEATURE_NAME"]: (r["BIN_COUNT"], r["DRIFT"]) for r in feature_drift(
        spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["word"], ["x", "flag", "none"]).collect()}
    for i, name in enumerate(["word", "x", "flag", "none"]):
        bins, drift = _drift([r[i] for r in old], [r[i] for r in new], i > 0)
        assert got[name] == (bins, pytest.approx(drift, abs=1e-12)), name


def test_calibration_is_the_best_rising_function(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(12) / 12, int(rng.random() < 0.4)) for _ in range(150)] + [(None, 1), (0.5, None)]
    known = [r for r in rows if None not in r]
    levels = sorted({s for s, _ in known})

    def mean(low: float, high: float) -> float:
        seen = [y for s, y in known if low <= s <= high]
        return sum(seen) / len(seen)

    best = {s: max(min(mean(a, b) for b in levels if b >= s) for a in levels if a <= s) for s in levels}
    fitted = fit_calibration(spark.createDataFrame(rows, "SCORE double, TARGET int"))
    asked = [*levels, -1.0, 2.0, (levels[3] + levels[4]) / 2]
    got = {r["SCORE"]: r["CALIBRATED"] for r in
           calibrate(spark.createDataFrame([(s,) for s in asked], "SCORE double"), fitted).collect()}
    wanted = best | {-1.0: best[levels[0]], 2.0: best[levels[-1]], asked[-1]: (best[levels[3]] + best[levels[4]]) / 2}
    assert got == pytest.approx(wanted)


def _applicants(spark, n: int = 400):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        a, b = rng.gauss(0, 1), rng.random()
        rows.append((i, int(a + rng.gauss(0, 1) > 0.8), a, b, 5.0))
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int, a double, b double, same double")


def test_reasons_add_up_to_the_score(spark):
    rows = _applicants(spark)
    fit = fit_logistic(rows, ["a", "b", "same"])
    total = score_reasons(fit, rows).groupBy("SK_ID_CURR").agg(
        F.sum("CONTRIBUTION").alias("total"), F.sort_array(F.collect_list(F.struct("REASON_RANK", "CONTRIBUTION"))).alias("ranked"),
        F.max(F.when(F.col("FEATURE") == "same", F.abs("CONTRIBUTION"))).alias("same"))
    for r in total.join(fit.score(rows), "SK_ID_CURR").collect():
        assert r["total"] + fit.model.intercept == pytest.approx(math.log(r["SCORE"] / (1 - r["SCORE"])), abs=1e-9)
        assert [x["REASON_RANK"] for x in r["ranked"]] == [1, 2, 3] and r["same"] == 0
        assert [x["CONTRIBUTION"] for x in r["ranked"]] == sorted((x["CONTRIBUTION"] for x in r["ranked"]), reverse=True)


def test_any_classifier_gets_a_holdout_auc(spark):
    rows = _applicants(spark)
    got = {r["MODEL"]: r for r in holdout_aucs(
        rows, ["a", "b"], {"Logistic": LogisticRegression(), "Bayes": NaiveBayes(modelType="gaussian")},
        {"Both": {"Logistic": 0.5, "Bayes": 0.5}, "Constant": {}}).collect()}
    assert got["Constant"]["HOLDOUT_AUC"] == 0.5
    assert all(got[name]["HOLDOUT_AUC"] > 0.7 for name in ("Logistic", "Bayes", "Both"))
    assert {r["HOLDOUT_ROWS"] for r in got.values()} == {80}
    assert len({r["HOLDOUT_POSITIVES"] for r in got.values()}) == 1


def test_restarted_rollup_equals_the_batch_one(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.choice([1, 2, 3, None]), i % 3, -10.0, rng.choice([None, -12.0, -5.0]), 100.0, 50.0 * (i % 4))
            for i in range(40)]
    payments = spark.createDataFrame(rows, "SK_ID_CURR long, part int, DAYS_INSTALMENT double, "
                                           "DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double")
    deliveries = [payments.where(F.col("part") == part) for part in range(3)]
    states = rollup_after_each_delivery(spark, deliveries, str(tmp_path))
    for number in (1, 2, 3):
        seen = payments.where(F.col("part") < number)
        wanted = {r["SK_ID_CURR"]: r for r in installment_rollup(seen).collect()}
        counts = {r[0]: r[1] for r in seen.groupBy("SK_ID_CURR").count().collect()}
        got = states.where(F.col("FILE") == number).collect()
        assert {r["SK_ID_CURR"] for r in got} == set(wanted)
        for r in got:
            assert r["ROWS_SO_FAR"] == counts[r["SK_ID_CURR"]]
            assert r[3:] == pytest.approx(wanted[r["SK_ID_CURR"]][1:])
