"""The logistic baseline reaches the optimum of its penalised objective."""

from __future__ import annotations

import numpy as np

from creditlens.operators.models import ForestParams, LogisticParams, fit_forest, fit_logistic, logistic_coefficients
from creditlens.operators.sampling import balanced_weights
from creditlens.operators.statistics import apply_fill, apply_standard_scale
from creditlens.plans.features import build_features
from creditlens.sources.tables import load_catalog


def _newton(x: np.ndarray, y: np.ndarray, w: np.ndarray, iters: int = 50) -> np.ndarray:
    """Minimise sum w_i log-loss_i + 1/2 |b|^2 (intercept last, unpenalised)."""
    xa = np.hstack([x, np.ones((x.shape[0], 1))])
    beta = np.zeros(xa.shape[1])
    pen = np.ones(xa.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = xa.T @ (w * (p - y)) + pen * beta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag(pen)
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_coefficients_match_newton_solution(spark, sf001):
    tables, _ = load_catalog(spark, sf001)
    m = build_features(tables["application_train"], tables["application_test"], tables)
    fit = fit_logistic(m.train, m.features, LogisticParams())
    prepared = apply_standard_scale(apply_fill(m.train, fit.medians, keep=m.features), fit.scales)
    weighted = balanced_weights(prepared.select("SK_ID_CURR", "TARGET", *fit.kept_features))
    pdf = weighted.toPandas()
    x = pdf[fit.kept_features].to_numpy(dtype=float)
    beta = _newton(x, pdf["TARGET"].to_numpy(dtype=float), pdf["WEIGHT"].to_numpy(dtype=float))
    got = np.array([c for _, c in logistic_coefficients(fit)])
    assert np.all(np.abs(got - beta) <= np.maximum(1e-3 * np.abs(beta), 1e-6) + 1e-6)


def test_dependent_features_need_few_passes(spark):
    """Made-up rows whose features are nearly the same: the optimum is found in a few jobs all the same."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=400)
    x = np.stack([base + 10.0 ** -i * rng.normal(size=400) for i in range(6)], axis=1)
    y = (x[:, 0] + rng.normal(size=400) > 1).astype(int)
    names = [f"f{i}" for i in range(6)]
    rows = spark.createDataFrame([(i, int(t), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))],
                                 ["SK_ID_CURR", "TARGET", *names])
    spark.sparkContext.setJobGroup("dependent", "")
    fit = fit_logistic(rows, names, LogisticParams(), medians=dict.fromkeys(names, 0.0))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("dependent"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    weight = len(y) / (2 * np.bincount(y)[y])
    beta = _newton((x - x.mean(axis=0)) / x.std(axis=0), y, weight)
    assert np.allclose([c for _, c in logistic_coefficients(fit)], beta, rtol=1e-4, atol=1e-6)
    assert jobs < 40


def test_rows_of_one_class_have_a_logistic_fit(spark):
    rows = spark.createDataFrame([(i, 0, float(i)) for i in range(20)], ["SK_ID_CURR", "TARGET", "f"])
    fit = fit_logistic(rows, ["f"])
    assert all(r.SCORE == 0 for r in fit.score(rows).collect())


def test_forest_rows_keep_their_nodes(spark):
    rows = spark.createDataFrame([(i, i % 2, float(i % 7)) for i in range(60)], ["SK_ID_CURR", "TARGET", "f"])
    fit = fit_forest(rows, ["f"], ForestParams(num_trees=3, max_depth=2))
    assert fit.model.getCacheNodeIds() and len(fit.model.trees) == 3
