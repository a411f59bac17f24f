"""Boosted trees against exhaustive search, on one block of rows and on several."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.operators import boosting
from creditlens.operators.boosting import BoostedTrees, BoostParams, boosted_scores, fit_boosters, read_trees, tree_table


@pytest.fixture(scope="module")
def rows(spark):
    """Random rows whose label depends on a product of two features; z is constant, m often missing."""
    rng = np.random.default_rng(0)
    a, b = rng.integers(-9, 10, (2, 2000)).astype(float)
    label = (a * b > rng.normal(0, 5, 2000)).astype(int)
    return spark.createDataFrame(
        [(i, int(y), 1.0 + i % 2, u, v, 7.0, None if i % 3 else u) for i, (y, u, v) in enumerate(zip(label.tolist(), a.tolist(), b.tolist()))],
        "id long, y int, w double, a double, b double, z double, m double").persist()


FEATURES = ["a", "b", "z", "m"]


def test_first_split_gains_most(rows):
    params = BoostParams(max_iter=1, step_size=1.0, max_depth=1, l2=0.5)
    tree = fit_boosters(rows, FEATURES, [(params, F.lit(True))], "id", "y", "w")[0].trees[0]
    data = rows.toPandas()
    slope, curve = data["w"] * (0.5 - data["y"]), data["w"] * 0.25

    def worth(part):
        return slope[part].sum() ** 2 / (curve[part].sum() + 0.5)

    gains = {(f, t): worth(data[f] <= t) + worth(data[f] > t) for f in ("a", "b") for t in range(-9, 9)}
    assert gains[FEATURES[tree.features[0]], tree.thresholds[0]] == pytest.approx(max(gains.values()))
    left = data[FEATURES[tree.features[0]]] <= tree.thresholds[0]
    expected = [-slope[part].sum() / (curve[part].sum() + 0.5) for part in (left, ~left)]
    assert tree.values[1:].tolist() == pytest.approx(expected)


@pytest.mark.parametrize("block_rows", [50_000, 300])
def test_models_learn_and_do_not_depend_on_the_order_of_rows(spark, rows, block_rows):
    models = [(BoostParams(max_iter=120, step_size=0.1, max_depth=4, max_leaves=10), F.col("id") % 2 == 0),
              (BoostParams(max_iter=30, step_size=0.1, max_depth=2), F.lit(True))]
    fitted = fit_boosters(rows, FEATURES, models, "id", "y", "w", block_rows)
    again = fit_boosters(rows.repartition(5, "a"), FEATURES, models, "id", "y", "w", block_rows)
    assert [len(m.trees) for m in fitted] == [120, 30] and [m.fit_rows for m in fitted] == [1000, 2000]
    assert max(t.depth() for t in fitted[0].trees) <= 4 and max((t.features < 0).sum() for t in fitted[0].trees) <= 10
    for one, other in zip(fitted, again):
        assert all(np.array_equal(x, y) for t, u in zip(one.trees, other.trees) for x, y in zip(t, u))
    stored = read_trees(tree_table(spark, dict(zip("ab", fitted))))
    scored = rows.select("id", "y", boosted_scores(fitted, FEATURES).alias("s"), boosted_scores(list(stored.values()), FEATURES).alias("t"))
    found = scored.where("id % 2 = 1").toPandas()
    assert all(list(s) == list(t) for s, t in zip(found["s"], found["t"]))
    assert np.mean((found["s"].str[0] > 0.5) == (found["y"] == 1)) > 0.8


def _grown(max_leaves: int) -> tuple[np.ndarray, list[boosting.Tree], np.ndarray]:
    """Bins of random rows, three trees grown on them and what these add up to."""
    rng = np.random.default_rng(1)
    bins, label, weight = rng.integers(0, 9, (5, 3000)).astype(np.uint8), rng.integers(0, 2, 3000), rng.random(3000)
    trees, margin = [], np.zeros(3000)
    for _ in range(3):
        chance = 1 / (1 + np.exp(-margin))
        tree, leaf = boosting._tree(bins, 9, weight * (chance - label), weight * chance * (1 - chance),
                                    BoostParams(min_instances_per_node=1, max_leaves=max_leaves))
        trees.append(tree)
        margin = margin + tree.values[leaf]
    return bins, trees, margin


@pytest.mark.parametrize("max_leaves", [2, 64, 100])
def test_scores_follow_the_trees(max_leaves):
    bins, trees, margin = _grown(max_leaves)
    assert max((t.features < 0).sum() for t in trees) == max_leaves
    rows = bins.T.astype(float)
    walked = np.cumsum([np.zeros(len(rows)), *(t.values[t.leaves(rows)] for t in trees)], axis=0)
    assert np.array_equal(walked[-1], margin)
    assert np.array_equal(BoostedTrees(trees, 3000).scores(rows, [0, 1, 3]), 1 / (1 + np.exp(-walked[[0, 1, 3]].T)))


@pytest.mark.parametrize("max_leaves", [64, 100])
def test_exchanged_scores_equal_those_of_changed_rows(max_leaves):
    bins, trees, _ = _grown(max_leaves)
    model, rows = BoostedTrees(trees, 3000), bins.T.astype(float)
    others = np.roll(rows, 1, axis=0)
    found = model.exchanged_scores(rows, others)
    assert np.array_equal(found[:, 0], model.scores(rows, [3])[:, 0])
    for f in range(rows.shape[1]):
        changed = rows.copy()
        changed[:, f] = others[:, f]
        assert np.array_equal(found[:, f + 1], model.scores(changed, [3])[:, 0])


def test_splits_need_sums_of_their_smaller_part_only(monkeypatch):
    summed, sums = [], boosting._sums
    monkeypatch.setattr(boosting, "_sums", lambda bins, width, at, *rest: summed.append(len(at)) or sums(bins, width, at, *rest))
    _, trees, _ = _grown(64)
    assert summed.count(3000) == len(trees)
    assert all(n <= 1500 for n in summed if n != 3000)


def test_sums_left_over_are_exact():
    rng = np.random.default_rng(2)
    values = boosting._summable(rng.normal(0, 1, 5000) * 10.0 ** rng.integers(-6, 3, 5000))
    part = rng.random(5000) < 0.3
    assert values.sum() - values[part].sum() == values[~part].sum() == values[~part][::-1].cumsum()[-1]
    assert not boosting._summable(np.zeros(3)).any()


def test_features_with_few_bins_are_summed_up_together(monkeypatch):
    rng = np.random.default_rng(3)
    bins = np.stack([rng.integers(0, n, 4000) for n in (2, 30, 3, 1, 5, 30)]).astype(np.uint8)
    slope, at = boosting._summable(rng.normal(0, 1, 4000)), np.flatnonzero(rng.random(4000) < 0.7)
    part, counted, count = rng.integers(0, 2, len(at)), [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *given: counted.append(1) or count(*given))
    found = boosting._sums(bins, 32, at, part, 2, slope, np.abs(slope))
    assert len(counted) == 3 * 3
    for f, own in enumerate(bins):
        for i, weight in enumerate((np.ones(4000), slope, np.abs(slope))):
            expected = count(part * 32 + own[at], weight[at], 64).reshape(2, 32)
            assert np.array_equal(found[i, :, f], expected)
