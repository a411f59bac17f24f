"""Gradient-boosted trees, several models grown side by side on dealt-out rows.

Rows are dealt by key into blocks of bounded size, and every block keeps its
rows as small bin numbers. The trees of a model take turns over its blocks:
each is grown on one block, from first and second derivatives of the
log-loss, and corrects what all trees before it have left. A step of the fit
is one Spark job in which the blocks whose turn it is grow the next ROUND
trees of every model at once; only the finished trees travel. With a single
block that is plain one-after-another boosting. Trees of different blocks in
one step don't see each other, which at a small learning rate changes little.

The job of a step reads the kept blocks and the trees grown since these were
last brought up to date, so a lost executor costs the work of one step.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import ship_package

BLOCK_ROWS = 50_000
"""Rows of a block, on average; more only where a model has fewer trees than blocks."""

ROUND = 10
"""Trees of each model that one job adds."""

SETTLED = 30
"""Trees after which the blocks take over what has been learnt. Until then, each job scores its blocks by them again."""

MASKED = 100
"""Trees that are turned into bit masks at a time."""

CHUNK = 4096
"""Rows that are scored by all trees at a time."""

COMBINED = 4096
"""Most combinations of bins for which features are summed up together."""

TREES = ("MODEL string, FIT_ROWS long, TREE int, FEATURES array<int>, THRESHOLDS array<double>, "
         "CHILDREN array<int>, VALUES array<double>")


@dataclass
class BoostParams:
    """Boosted-tree settings. Defaults are those of the fold-wise booster."""

    max_iter: int = 1000
    step_size: float = 0.02
    max_depth: int = 8
    min_instances_per_node: int = 20
    max_leaves: int = 64
    max_bins: int = 64
    l2: float = 1.0
    seed: int = 42


class Tree(NamedTuple):
    """Nodes of a tree, the root first. Rows up to the threshold of a node's feature go to the
    node named in `children`, others to the one after it; a leaf has feature -1."""

    features: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def depth(self) -> int:
        """Most splits on any path."""
        level, depth = np.zeros(1, np.int64), 0
        while True:
            inner = level[self.features[level] >= 0]
            if not len(inner):
                return depth
            level, depth = np.r_[self.children[inner], self.children[inner] + 1], depth + 1

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row of a matrix ends in."""
        node, at = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(at):
            at = at[self.features[node[at]] >= 0]
            own = node[at]
            node[at] = self.children[own] + (rows[at, self.features[own]] > self.thresholds[own])
        return node


@dataclass
class BoostedTrees:
    """A fitted model: its trees in the order they were grown, and the rows it was fitted on."""

    trees: list[Tree]
    fit_rows: int

    def scores(self, rows: np.ndarray, steps: list[int]) -> np.ndarray:
        """Probabilities of class 1 by the first n trees, for each n of `steps`."""
        trees, cuts = self._numbered(rows.shape[1])
        out = np.empty((len(rows), len(steps)))
        for start in range(0, len(rows), CHUNK):
            part = _places(rows[start:start + CHUNK], cuts)
            margin = np.zeros(part.shape[1])
            for n, values in enumerate(_tree_values(trees, part), start=1):
                margin += values
                for at in (i for i, step in enumerate(steps) if step == n):
                    out[start:start + CHUNK, at] = margin
        out[:, [i for i, step in enumerate(steps) if step == 0]] = 0
        return 1 / (1 + np.exp(-out))

    def exchanged_scores(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Probabilities of class 1, first of the rows as they are, then with one feature at a time taken from `others`.

        A tree is read once for all features: an exchange changes only what one of its features rules out.
        """
        if _many_leaves(self.trees):
            changed = [np.where(np.arange(rows.shape[1]) == f, others, rows) for f in range(-1, rows.shape[1])]
            return np.concatenate([self.scores(own, [len(self.trees)]) for own in changed], axis=1)
        trees, cuts = self._numbered(rows.shape[1])
        out = np.empty((len(rows), rows.shape[1] + 1))
        for start in range(0, len(rows), CHUNK):
            own, other = (_places(part[start:start + CHUNK], cuts) for part in (rows, others))
            margins = np.zeros((len(own) + 1, own.shape[1]))
            for masks in _masks(trees):
                for tree in masks:
                    found = [table.take(own[f], mode="clip") for f, table in tree.tables]
                    later = [np.full(own.shape[1], _ALL)]
                    for left in reversed(found):
                        later.append(later[-1] & left)
                    before, added = later[0], margins + tree.reached(later[-1])
                    for (f, table), left, rest in zip(tree.tables, found, later[-2::-1]):
                        added[f + 1] = margins[f + 1] + tree.reached(before & rest & table.take(other[f], mode="clip"))
                        before = before & left
                    margins = added
            out[start:start + CHUNK] = margins.T
        return 1 / (1 + np.exp(-out))

    def _numbered(self, n_features: int) -> tuple[list[Tree], list[np.ndarray]]:
        """The trees with places among the thresholds of a feature instead of values, and these thresholds."""
        features, thresholds = (np.concatenate([np.empty(0), *c]) for c in (
            [t.features for t in self.trees], [t.thresholds for t in self.trees]))
        cuts = [np.unique(thresholds[features == f]) for f in range(n_features)]
        places = np.zeros(len(thresholds))
        for f, own in enumerate(cuts):
            at = features == f
            places[at] = np.searchsorted(own, thresholds[at])
        ends = np.cumsum([len(t.features) for t in self.trees])[:-1]
        return [t._replace(thresholds=p) for t, p in zip(self.trees, np.split(places, ends))], cuts


def _places(rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """For each feature and row, how many of the feature's thresholds the value is above; none if it is missing."""
    return np.stack([np.searchsorted(own, np.where(np.isnan(v), -np.inf, v)) for own, v in zip(cuts, rows.T)])


_ALL = np.uint64(2 ** 64 - 1)


class _Masks(NamedTuple):
    """A tree as bit masks. Each leaf has a bit, the leftmost one the lowest. A feature's table says
    which leaves are left for a value at each place; a row ends in the lowest leaf that all features leave."""

    tables: list[tuple[int, np.ndarray]]
    values: np.ndarray

    def reached(self, left: np.ndarray) -> np.ndarray:
        """Values of the lowest leaves left."""
        return self.values.take(np.bitwise_count((left - np.uint64(1)) & ~left), mode="clip")


def _masks(trees: list[Tree]) -> Iterator[list[_Masks]]:
    """Masks of the trees, some at a time; none of them may have more than 64 leaves."""
    for start in range(0, len(trees), MASKED):
        some = trees[start:start + MASKED]
        sizes = [len(t.features) for t in some]
        first = np.cumsum([0, *sizes[:-1]])
        features, cuts, values = (np.concatenate([t[i] for t in some]) for i in (0, 1, 3))
        children = np.concatenate([t.children for t in some]) + np.repeat(first, sizes)
        levels = [first]
        while len(inner := levels[-1][features[levels[-1]] >= 0]):
            levels.append(np.r_[children[inner], children[inner] + 1])
        below, lowest = np.ones(len(features), np.int64), np.zeros(len(features), np.int64)
        for level in reversed(levels):
            inner = level[features[level] >= 0]
            below[inner] = below[children[inner]] + below[children[inner] + 1]
        for level in levels:
            inner = level[features[level] >= 0]
            lowest[children[inner]] = lowest[inner]
            lowest[children[inner] + 1] = lowest[inner] + below[children[inner]]
        # What is above the threshold of a node leaves out the leaves on its left.
        inner = np.flatnonzero(features >= 0)
        tree = np.repeat(np.arange(len(some)), sizes)
        inner = inner[np.lexsort((cuts[inner], features[inner], tree[inner]))]
        own, cut = tree[inner] * (features.max() + 1) + features[inner], cuts[inner].astype(np.int64)
        left = ~(((np.uint64(1) << below[children[inner]].astype(np.uint64)) - np.uint64(1)) << lowest[inner].astype(np.uint64))
        step = 1
        while step < len(own) and (same := own[step:] == own[:-step]).any():
            left[step:] = np.where(same, left[step:] & left[:-step], left[step:])
            step *= 2
        width = cut.max(initial=0) + 2
        starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else np.empty(0, np.int64)
        ends = np.r_[cut[1:], width - 1]
        ends[starts[1:] - 1] = width - 1
        tables = np.repeat(np.insert(left, starts, _ALL), np.insert(ends[:len(cut)] - cut, starts, cut[starts] + 1)).reshape(-1, width)
        leaf = np.zeros((len(some), 64))
        ended = features < 0
        leaf[tree[ended], lowest[ended]] = values[ended]
        found: list[_Masks] = [_Masks([], v) for v in leaf]
        for t, f, table in zip(tree[inner[starts]], features[inner[starts]], tables):
            found[t].tables.append((int(f), table))
        yield found


def _many_leaves(trees: list[Tree]) -> bool:
    """Whether a tree has more leaves than a mask has bits, so that rows have to walk down the trees."""
    return max((len(t.features) for t in trees), default=0) > 127


def _tree_values(trees: list[Tree], places: np.ndarray) -> Iterator[np.ndarray]:
    """What each tree adds to each row. `places` has a line for each feature, thresholds are places too."""
    if _many_leaves(trees):
        yield from (t.values[t.leaves(places.T)] for t in trees)
        return
    for masks in _masks(trees):
        for tree in masks:
            left = np.full(places.shape[1], _ALL)
            for f, table in tree.tables:
                left &= table.take(places[f], mode="clip")
            yield tree.reached(left)


class _Block(NamedTuple):
    """Rows of one model in one block: bins (a line for each feature), label, weight and what the settled trees add up to."""

    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray

    def after(self, trees: list[Tree]) -> _Block:
        margin = self.margin.copy()
        for values in _tree_values(trees, self.bins):
            margin += values
        return self._replace(margin=margin)


def fit_boosters(rows: DataFrame, features: list[str], models: list[tuple[BoostParams, Column]], key: str,
                 label: str, weight: str, block_rows: int = BLOCK_ROWS) -> list[BoostedTrees]:
    """Fits one model for each (settings, condition), on the rows that meet the condition.

    All of them are grown in the same jobs. `label` is 0 or 1. The same rows,
    settings and seed give the same trees; on more rows than a few thousand they
    have to come in the same order too (see steady_rows), as the ends of the bins
    are approximate quantiles. Missing feature values go with the smallest ones.
    """
    ship_package()
    chosen = rows.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"),
                         F.col(weight).cast("double").alias("weight"),
                         F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in features]).alias("row"),
                         F.array_compact(F.array(*[F.when(on, F.lit(m)) for m, (_, on) in enumerate(models)])).alias("models"))
    sizes = dict(chosen.select(F.explode("models").alias("m")).groupBy("m").count().collect())
    size, fewest = max(sizes.values(), default=0), min(p.max_iter for p, _ in models)
    blocks = min(-(-size // block_rows) or 1, fewest)
    edges = _edges(rows, features, max(p.max_bins for p, _ in models))
    own = F.pmod(F.xxhash64(F.lit(models[0][0].seed), "key"), F.lit(blocks))
    dealt = (chosen.select("key", "label", "weight", "row", F.explode("models").alias("model"))
             .repartitionById(len(models) * blocks, (F.col("model") * blocks + own).cast("int")).sortWithinPartitions("key"))
    kept = dealt.select("label", "weight", "row").mapInArrow(_binned(edges), "bins binary, label binary, weight binary").rdd.map(
        lambda r: _Block(np.frombuffer(r.bins, np.uint8).reshape(len(edges), -1), np.frombuffer(r.label),
                         np.frombuffer(r.weight), np.zeros(len(r.label) // 8))).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree]] = [[] for _ in models]
    recent: list[list[Tree]] = [[] for _ in models]
    settings = [p for p, _ in models]
    for start in range(0, max(p.max_iter for p in settings), ROUND):
        turns: dict[int, list[int]] = {}
        for m, p in enumerate(settings):
            for tree in range(start, min(start + ROUND, p.max_iter)):
                turns.setdefault(m * blocks + tree % blocks, []).append(tree)
        parts = sorted(turns)
        found = dict(rows.sparkSession.sparkContext.runJob(kept, _grower(turns, settings, recent, edges, blocks), parts))
        for m, p in enumerate(settings):
            # A block without rows leaves its trees out as single leaves.
            new = [found.get(tree * len(models) + m, _LEAF) for tree in range(start, min(start + ROUND, p.max_iter))]
            grown[m] += new
            recent[m] += new
        if (start + ROUND) % SETTLED == 0:
            before, kept = kept, kept.mapPartitionsWithIndex(_settler(recent, blocks)).persist(StorageLevel.MEMORY_AND_DISK)
            kept.count()
            before.unpersist()
            recent = [[] for _ in models]
    kept.unpersist()
    return [BoostedTrees([_with_thresholds(t, edges) for t in trees], sizes.get(m, 0)) for m, trees in enumerate(grown)]


_LEAF = Tree(np.array([-1], np.int32), np.zeros(1), np.zeros(1, np.int32), np.zeros(1))


def _edges(rows: DataFrame, features: list[str], bins: int) -> list[np.ndarray]:
    """Upper ends of all but the last bin of each feature, at even steps of its approximate quantiles."""
    shares = [i / bins for i in range(1, bins)]
    return [np.unique(np.array(own, float)) for own in rows.approxQuantile(features, shares, 0.1 / bins)]


def _with_thresholds(tree: Tree, edges: list[np.ndarray]) -> Tree:
    """The tree with values of the features in place of bin numbers."""
    values = [edges[f][int(b)] if f >= 0 else 0.0 for f, b in zip(tree.features, tree.thresholds)]
    return tree._replace(thresholds=np.array(values))


def _binned(edges: list[np.ndarray]):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, labels, weights = [], [], []
        for batch in batches:
            values = batch.column("row").flatten().to_numpy().reshape(-1, len(edges))
            bins.append(np.stack([np.searchsorted(e, v) for e, v in zip(edges, values.T)]).astype(np.uint8))
            labels.append(batch.column("label").to_numpy())
            weights.append(batch.column("weight").to_numpy())
        if bins:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(c, axis=-1).tobytes()], pa.binary()) for c in (bins, labels, weights)],
                                             ["bins", "label", "weight"])

    return pack


def _grower(turns: dict[int, list[int]], settings: list[BoostParams], recent: list[list[Tree]], edges: list[np.ndarray],
            blocks: int):
    width = max((len(e) for e in edges), default=0) + 1

    def grow(part: Iterable[_Block]) -> Iterator[tuple[int, Tree]]:
        from pyspark import TaskContext

        # A job over some partitions still numbers them as the data do.
        number = TaskContext.get().partitionId()
        model = number // blocks
        for block in part:
            block = block.after(recent[model])
            margin = block.margin
            for tree in turns[number]:
                chance = 1 / (1 + np.exp(-margin))
                found, leaf = _tree(block.bins, width, block.weight * (chance - block.label),
                                    block.weight * chance * (1 - chance), settings[model])
                margin = margin + found.values[leaf]
                yield tree * len(settings) + model, found

    return grow


def _settler(recent: list[list[Tree]], blocks: int):
    return lambda number, part: (block.after(recent[number // blocks]) for block in part)


def _tree(bins: np.ndarray, width: int, slope: np.ndarray, curve: np.ndarray, p: BoostParams) -> tuple[Tree, np.ndarray]:
    """One tree, level by level; also returns the leaf of each row.

    A level takes the splits that gain most as long as the tree has leaves left.
    Sums are only made of the rows in the smaller part of each split; the larger
    part has what is left of the sums of both.
    """
    slope, curve = _summable(slope), _summable(curve)
    node, at = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    features, cuts, children, values = [-1], [0], [0], [-slope.sum() / (curve.sum() + p.l2)]
    level, leaves = np.zeros(1, np.int64), 1
    sums = _sums(bins, width, at, node, 1, slope, curve)
    for depth in range(1, p.max_depth + 1):
        counts, slopes, curves = sums.cumsum(axis=3)
        n, s, c = (found[:, :, -1:] for found in (counts, slopes, curves))
        gain = slopes ** 2 / (curves + p.l2) + (s - slopes) ** 2 / (c - curves + p.l2) - s ** 2 / (c + p.l2)
        least = max(p.min_instances_per_node, 1)
        gain[(counts < least) | (n - counts < least)] = 0
        gain = gain.reshape(len(level), -1)
        best = gain.argmax(axis=1)
        top = gain[np.arange(len(level)), best]
        split = np.sort(np.argsort(-top, kind="stable")[:p.max_leaves - leaves])
        split = split[top[split] > 1e-9]
        if not len(split):
            break
        feature, cut = np.divmod(best[split], width)
        left_s, left_c = slopes[split, feature, cut], curves[split, feature, cut]
        first = len(features) + 2 * np.arange(len(split))
        for parent, f, b, child in zip(level[split], feature, cut, first):
            features[parent], cuts[parent], children[parent] = f, b, child
        right_s, right_c = s[split, 0, 0] - left_s, c[split, 0, 0] - left_c
        right_smaller = 2 * counts[split, feature, cut] > n[split, 0, 0]
        values += np.stack([-left_s / (left_c + p.l2), -right_s / (right_c + p.l2)], axis=1).ravel().tolist()
        features += [-1] * 2 * len(split)
        cuts += [0] * 2 * len(split)
        children += [0] * 2 * len(split)
        leaves += len(split)
        grows = depth < p.max_depth and leaves < p.max_leaves
        chosen = np.full(len(level), -1)
        chosen[split] = np.arange(len(split))
        own = chosen[np.searchsorted(level, node[at])]
        at, own = at[own >= 0], own[own >= 0]
        right = bins[feature[own], at] > cut[own]
        node[at] = first[own] + right
        if not grows:
            break
        level = np.stack([first, first + 1], axis=1).ravel()
        smaller = right == right_smaller[own]
        found = _sums(bins, width, at[smaller], own[smaller], len(split), slope, curve)
        rest, right_smaller = sums[:, split] - found, right_smaller[:, None, None]
        sums = np.stack([np.where(right_smaller, rest, found), np.where(right_smaller, found, rest)], axis=2).reshape(
            3, len(level), len(bins), width)
    return Tree(np.array(features, np.int32), np.array(cuts, float), np.array(children, np.int32),
                np.array(values) * p.step_size), node


def _summable(values: np.ndarray) -> np.ndarray:
    """The values, rounded in their last digits so that sums and differences of sums are exact in any order."""
    unit = 2.0 ** (np.frexp(np.abs(values).sum())[1] - 52)
    return np.rint(values / unit) * unit


def _sums(bins: np.ndarray, width: int, at: np.ndarray, part: np.ndarray, parts: int, slope: np.ndarray,
          curve: np.ndarray) -> np.ndarray:
    """Number, slopes and curves of the rows `at`, summed up for each part, feature and bin.

    Features with few bins are summed up together, for each combination of their bins.
    """
    out = np.zeros((3, parts, len(bins), width))
    weights, cells, own = (None, slope[at], curve[at]), np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    sizes = bins.max(axis=1, initial=0).astype(np.int64) + 1
    for group in _together(sizes, min(len(at) // (4 * parts), COMBINED)):
        cells[:] = part
        for f in group:
            own[:] = bins[f].take(at, mode="clip")
            cells *= sizes[f]
            cells += own
        shape = (parts, *sizes[group].tolist())
        for found, weight in zip(out, weights):
            sums = np.bincount(cells, weight, math.prod(shape)).reshape(shape)
            for i, f in enumerate(group, start=1):
                found[:, f, :shape[i]] = sums.sum(axis=tuple(a for a in range(1, len(shape)) if a != i)) if len(group) > 1 else sums
    return out


def _together(sizes: np.ndarray, most: int) -> list[list[int]]:
    """Groups of features, those with few bins first, with at most so many combinations of bins unless a feature is alone."""
    groups: list[list[int]] = []
    cells = most + 1
    for f in np.argsort(sizes, kind="stable").tolist():
        cells *= int(sizes[f])
        if cells > most:
            groups.append([])
            cells = int(sizes[f])
        groups[-1].append(f)
    return groups


def boosted_scores(models: list[BoostedTrees], features: list[str]) -> Column:
    """Array of the probabilities of class 1 that each model gives a row."""
    ship_package()

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            rows = _rows(batch)
            yield pd.Series(list(np.concatenate([m.scores(rows, [len(m.trees)]) for m in models], axis=1)), dtype=object)

    return F.pandas_udf(score, "array<double>")(_vector(features))


def unseen_scores(models: list[BoostedTrees], rows: Column, fold: str = "FOLD", steps: list[int] | None = None) -> Column:
    """Array of the probabilities that the model of a row's fold (from 1) gives it.

    `rows` is an array of feature values. With `steps`, the scores of a row are
    those of the first n trees for each n.
    """
    ship_package()

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for folds, batch in batches:
            values, number = _rows(batch), folds.to_numpy()
            out = None
            for i, model in enumerate(models, start=1):
                own = number == i
                if own.any():
                    found = model.scores(values[own], steps or [len(model.trees)])
                    out = np.empty((len(values), found.shape[1])) if out is None else out
                    out[own] = found
            yield pd.Series(list(out) if out is not None else [], dtype=object)

    return F.pandas_udf(score, "array<double>")(F.col(fold), rows)


def exchanged_scores(models: list[BoostedTrees], rows: Column, others: Column, fold: str = "FOLD") -> Column:
    """Array of the probabilities that the model of a row's fold (from 1) gives it: as it is, then for each
    feature with the value of that feature taken from `others`."""
    ship_package()

    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for folds, batch, exchanged in batches:
            values, other, number = _rows(batch), _rows(exchanged), folds.to_numpy()
            out = np.full((len(values), values.shape[1] + 1), np.nan)
            for i, model in enumerate(models, start=1):
                own = number == i
                if own.any():
                    out[own] = model.exchanged_scores(values[own], other[own])
            yield pd.Series(list(out), dtype=object)

    return F.pandas_udf(score, "array<double>")(F.col(fold), rows, others)


def _vector(features: list[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))) for c in features])


def _rows(batch: pd.Series) -> np.ndarray:
    return np.stack(batch.to_list()) if len(batch) else np.empty((0, 0))


def tree_table(spark: SparkSession, models: dict[str, BoostedTrees]) -> DataFrame:
    """The models as a table, one row for each tree."""
    return spark.createDataFrame(
        [(name, m.fit_rows, i, *(column.tolist() for column in tree)) for name, m in models.items() for i, tree in enumerate(m.trees)],
        TREES)


def read_trees(table: DataFrame) -> dict[str, BoostedTrees]:
    """The models that tree_table() has written."""
    models: dict[str, BoostedTrees] = {}
    for name, fit_rows, _, *columns in sorted(table.collect(), key=lambda r: (r.MODEL, r.TREE)):
        model = models.setdefault(name, BoostedTrees([], fit_rows))
        features, thresholds, children, values = columns
        model.trees.append(Tree(np.array(features, np.int32), np.array(thresholds, float), np.array(children, np.int32),
                                np.array(values, float)))
    return models
