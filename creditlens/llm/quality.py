"""Text quality by a generalised additive model with pairwise interactions.

Each text becomes a few numbers: how its characters, words and lines are made
up. Boosting visits these features in turn and adds the small steps of a
shallow tree to the visited feature's lookup table; afterwards it does the same
for the pairs of features that explain most of what is left. A score is the sum
of the table entries that a text's bins select, as a probability.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.sampling import labelled_sample
from creditlens.llm.words import word_spans
from creditlens.session import ship_package

SAMPLE = 20_000
"""Most labelled documents that one fit reads."""

FEATURES = ["words", "upper", "digits", "shouts", "bars", "symbols", "stops", "accents", "lines",
            "word_bytes", "longest", "distinct", "commonest", "repeats"]

_GROUPS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "shouts": b"!?", "bars": b"|",
           "symbols": b"#$%&*+<=>@\\^_`{}~/", "stops": b".,;:", "accents": bytes(range(0xC0, 0x100)), "lines": b"\n"}


def text_features(text: bytes) -> list[float]:
    """The values of FEATURES; all 0 for a text without words."""
    hashes, starts, ends = word_spans(text)
    if not len(hashes):
        return [0.0] * len(FEATURES)
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths, counts = ends - starts, np.unique(hashes, return_counts=True)[1]
    shares = [bytes_of[list(members)].sum() / len(text) for members in _GROUPS.values()]
    return [np.log1p(len(hashes)), *shares, lengths.mean(), np.log1p(lengths.max()), len(counts) / len(hashes),
            counts.max() / len(hashes), np.mean(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else 0.0]


@dataclass(frozen=True)
class AdditiveModel:
    """Lookup tables of single features and of pairs, over the same bins."""

    base: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = [np.searchsorted(edge, column, side="right") for edge, column in zip(self.edges, rows.T)]
        total = np.full(len(rows), self.base)
        for features, table in self.tables.items():
            total += table[tuple(bins[f] for f in features)]
        return 1 / (1 + np.exp(-total))


def fit_additive(rows: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 150, rate: float = 0.1,
                 pairs: int = 6) -> AdditiveModel:
    """Boosts single features, then the `pairs` most useful pairs.

    With labels of one kind only, or none, every score is the smoothed share
    of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(base, [np.empty(0)] * len(FEATURES), {})
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in rows.T]
    binned = [np.searchsorted(edge, column, side="right") for edge, column in zip(edges, rows.T)]
    margin, tables = np.full(len(rows), base), {}

    def totals(features: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[f]) + 1 for f in features)
        cell = np.ravel_multi_index(tuple(binned[f] for f in features), shape)
        chance = 1 / (1 + np.exp(-margin))
        sums = (np.bincount(cell, w, np.prod(shape)).reshape(shape) for w in (labels - chance, chance * (1 - chance)))
        return cell, *sums

    def boost(groups: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for features in groups:
                cell, residual, weight = totals(features)
                step = rate * _tree(residual, weight, 2)
                tables[features] = tables.get(features, 0) + step
                margin[:] += step.ravel()[cell]

    boost([(f,) for f in range(rows.shape[1])])
    gains = {}
    for features in combinations(range(rows.shape[1]), 2):
        _, residual, weight = totals(features)
        gains[features] = np.sum(residual * _tree(residual, weight, 2))
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs])
    return AdditiveModel(base, edges, tables)


def _tree(residual: np.ndarray, weight: np.ndarray, depth: int, ridge: float = 5.0) -> np.ndarray:
    """The step of every cell by a tree that splits the grid of bins `depth` times along any axis."""
    total, mass = residual.sum(), weight.sum()
    best, cut = total ** 2 / (mass + ridge), None
    for axis in range(residual.ndim if depth else 0):
        others = tuple(a for a in range(residual.ndim) if a != axis)
        left, under = residual.sum(axis=others).cumsum()[:-1], weight.sum(axis=others).cumsum()[:-1]
        gain = left ** 2 / (under + ridge) + (total - left) ** 2 / (mass - under + ridge)
        if len(gain) and gain.max() > best + 1e-9:
            best, cut = gain.max(), (axis, int(gain.argmax()) + 1)
    if cut is None:
        return np.full(residual.shape, total / (mass + ridge))
    axis, at = cut
    parts = zip(np.split(residual, [at], axis), np.split(weight, [at], axis))
    return np.concatenate([_tree(r, w, depth - 1, ridge) for r, w in parts], axis)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AdditiveModel:
    """Fits the model to at most `sample` of the documents (doc_id, text) that have a label (doc_id, label)."""
    rows = (labelled_sample(docs, labels, sample)
            .select("label", _features()(F.col("text").cast("binary")).alias("features")).toPandas())
    values = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit_additive(values, rows["label"].to_numpy(float))


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """Probability that a text is good, from the whole text; null counts as empty."""
    ship_package()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t or b"") for t in texts]).reshape(-1, len(FEATURES))))

    return score((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _features() -> Callable[[Column], Column]:
    ship_package()

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(text_features(t or b"")) for t in texts])

    return features
