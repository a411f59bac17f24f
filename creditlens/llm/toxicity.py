"""Toxic passages by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words that stand in many
different contexts of toxic documents, and rarely elsewhere, label the tokens
of those documents, and so do their stems. From these the field learns a weight
for each such word and stem and for moving into and out of a toxic passage. Forward-backward sums then give each
word of a text its probability of being toxic; a logistic model turns their sum,
their density and the largest of them into the document's score.

Two states need only the ratio of their messages, so one number runs along each
text in either direction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.sampling import labelled_sample
from creditlens.llm.words import PUNCTUATION, mixed, word_spans
from creditlens.session import ship_package

SAMPLE = 4_000
"""Most labelled documents that one fit reads."""

STEM = 5
"""Bytes at the start of a word that make its stem."""

PIECE = 200
"""Words in each sequence that the field learns from; texts are cut into such sequences."""


class Chains:
    """Sequences side by side, longest first, so that each step handles one word of all that reach it."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), np.int64)
        rank[order] = np.arange(len(lengths))
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), "right")
        self.offsets = np.r_[0, np.cumsum(self.active)]
        step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        own = np.repeat(rank, lengths)
        self.place = self.offsets[step] + own
        self.before = np.where(step > 0, self.offsets[step - 1] + own, -1)

    def messages(self, odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ratio toxic : clean of the forward and backward messages at every word."""
        packed = np.empty_like(odds)
        packed[self.place] = odds
        forward, backward = np.empty_like(packed), np.ones_like(packed)
        (stay, enter), (leave, go_on) = moves
        last = None
        for t, n in enumerate(self.active):
            at = slice(self.offsets[t], self.offsets[t] + n)
            ratio = enter / stay if last is None else (enter + go_on * last[:n]) / (stay + leave * last[:n])
            last = forward[at] = packed[at] * ratio
        for t in range(len(self.active) - 2, -1, -1):
            n = self.active[t + 1]
            after = slice(self.offsets[t + 1], self.offsets[t + 1] + n)
            ahead = packed[after] * backward[after]
            backward[self.offsets[t]:self.offsets[t] + n] = (leave + go_on * ahead) / (stay + enter * ahead)
        return forward, backward

    def marginals(self, odds: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Probability of the toxic state at every word."""
        forward, backward = self.messages(odds, moves)
        ratio = (forward * backward)[self.place]
        return ratio / (1 + ratio)


@dataclass(frozen=True)
class ToxicityModel:
    """Known words and stems by hash, their weights, the weights of moves, and the logistic model of documents.

    All unknown words share the last weight of their row, and so do all unknown stems.
    """

    known: list[np.ndarray]
    weights: list[np.ndarray]
    moves: np.ndarray
    document: np.ndarray

    def marginals(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of every word to be toxic, from two rows of hashes and the lengths of the texts."""
        weight = sum(w[_numbers(k, row)] for k, w, row in zip(self.known, self.weights, hashes))
        return Chains(lengths).marginals(np.exp(weight), np.exp(self.moves))

    def score(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        values = _summary(marginals, lengths) @ self.document
        return 1 / (1 + np.exp(-values))


def _numbers(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the sorted known ones, or their number if it isn't there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _summary(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each text: 1, the log of its expected toxic words, their log density, and the largest marginal."""
    total, top = np.zeros(len(lengths)), np.zeros(len(lengths))
    full = lengths > 0
    if full.any():
        starts = (np.cumsum(lengths) - lengths)[full]
        total[full], top[full] = np.add.reduceat(marginals, starts), np.maximum.reduceat(marginals, starts)
    return np.c_[np.ones(len(lengths)), np.log(total + 0.01), np.log(total / np.maximum(lengths, 1) + 1e-4), top]


def telling(hashes: np.ndarray, before: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words or stems that are bound to toxic texts.

    Counts the different words before each word rather than its occurrences:
    copies of one text repeat their contexts. A word counts if so many toxic
    contexts would hardly come up by chance for any word.
    """
    _, first = np.unique(mixed(before) + hashes, return_index=True)
    word, number = np.unique(hashes[first], return_inverse=True)
    seen, bad = np.bincount(number), np.bincount(number, toxic[first])
    share, usual = bad / seen, max(toxic.mean(), 1e-9)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = seen * (np.nan_to_num(share * np.log(share / usual))
                           + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - usual))))
    return word[(share > max(0.5, 2 * usual)) & (surprise > np.log(len(word)) + 3)]


def fit_toxicity(texts: list[np.ndarray], labels: np.ndarray, steps: int = 80, clean_share: float = 1) -> ToxicityModel:
    """Fits the field and the document model to labelled texts, each two rows of hashes.

    The words that tell toxic from clean and the document model come from all
    texts. The field's weights come from all toxic texts and at most
    `clean_share` clean ones for each of these.

    With labels of one kind only, or none, every score is the smoothed share
    of label 1.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    lengths = np.array([t.shape[1] for t in texts], np.int64)
    if len(np.unique(labels)) < 2 or not lengths.sum():
        return ToxicityModel([np.empty(0, np.uint64)] * 2, [np.zeros(1)] * 2, np.zeros((2, 2)),
                             np.array([np.log(share / (1 - share)), 0, 0, 0]))
    hashes, toxic = np.concatenate(texts, axis=1), np.repeat(labels, lengths)
    before = np.r_[np.uint64(0), hashes[0, :-1]]
    known = [telling(row, before, toxic) for row in hashes]

    clean = np.flatnonzero(labels == 0)[:int(clean_share * labels.sum())]
    used = np.isin(np.arange(len(texts)), clean) | (labels == 1)
    chosen = np.repeat(used, lengths)
    pieces = [np.r_[np.full(n // PIECE, PIECE), n % PIECE] for n in lengths[used]]
    chains = Chains(np.concatenate(pieces))
    numbers = [_numbers(k, row[chosen]) for k, row in zip(known, hashes)]
    state = (toxic[chosen] == 1) & np.any([n < len(k) for n, k in zip(numbers, known)], axis=0)
    weights, moves = _fit_field(chains, numbers, state, [len(k) + 1 for k in known], steps)

    model = ToxicityModel(known, weights, moves, np.zeros(4))
    summary = _summary(model.marginals(hashes, lengths), lengths)
    return ToxicityModel(known, weights, moves, _logistic(summary, labels))


def _fit_field(chains: Chains, numbers: list[np.ndarray], state: np.ndarray, sizes: list[int], steps: int):
    """Climbs the penalised likelihood of the labelled words by Adam."""
    linked = chains.before >= 0
    ends = np.cumsum(sizes)
    state_at = np.zeros(len(state), bool)
    state_at[chains.place] = state
    source = state_at[chains.before[linked]]
    seen = [np.bincount(n, state, size) for n, size in zip(numbers, sizes)]
    moved = np.bincount(2 * source + state[linked], minlength=4).reshape(2, 2).astype(float)
    moved[0] += np.bincount(state[~linked], minlength=2)
    value = np.zeros(ends[-1] + 4)
    slope, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        *weights, moves = np.split(value, ends)
        odds, moves = np.exp(sum(w[n] for w, n in zip(weights, numbers))), np.exp(moves.reshape(2, 2))
        forward, backward = chains.messages(odds, moves)
        ratio = (forward * backward)[chains.place]
        chance = ratio / (1 + ratio)
        ahead, behind = (odds * backward[chains.place])[linked], forward[chains.before[linked]]
        joint = np.array([np.full(len(ahead), moves[0, 0]), moves[0, 1] * ahead,
                          moves[1, 0] * behind, moves[1, 1] * ahead * behind])
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        expected[0] += [(1 - chance[~linked]).sum(), chance[~linked].sum()]
        expected_words = [np.bincount(n, chance, size) for n, size in zip(numbers, sizes)]
        gradient = np.concatenate([*(s - e for s, e in zip(seen, expected_words)), (moved - expected).ravel()]) - 0.1 * value
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        value = value + 0.3 * slope / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    *weights, moves = np.split(value, ends)
    return weights, moves.reshape(2, 2)


def _logistic(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        hessian = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights = weights + np.linalg.solve(hessian, rows.T @ (labels - chance) - 0.1 * weights)
    return weights


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, clean_share: float = 1) -> ToxicityModel:
    """Fits the model to at most `sample` of the documents (doc_id, text) that have a label (doc_id, label).

    Clean documents far outnumber toxic ones, so the field's weights are fitted to `clean_share` of them for each toxic one.
    """
    ship_package()

    @F.pandas_udf("binary")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([word_spans(t, PUNCTUATION, STEM)[0].tobytes() for t in texts])

    rows = labelled_sample(docs, labels, sample).select("label", hashed(F.col("text").cast("binary")).alias("words"))
    found = rows.toPandas()
    return fit_toxicity([np.frombuffer(w, np.uint64).reshape(2, -1) for w in found["words"]], found["label"].to_numpy(float),
                        clean_share=clean_share)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Score of a whole text and its toxic passages as a struct (score, spans).

    A span is (start, end) in characters and covers neighbouring words whose
    probability is above one half. Null counts as empty.
    """
    ship_package()

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def tagged(texts: pd.Series) -> pd.DataFrame:
        whole = [t or b"" for t in texts]
        found = [word_spans(t, PUNCTUATION, STEM) for t in whole]
        lengths = np.array([len(f[1]) for f in found], np.int64)
        hashes = np.concatenate([f[0] for f in found], axis=1) if found else None
        marginals = model.marginals(hashes, lengths) if lengths.sum() else np.empty(0)
        ends = np.cumsum(lengths)
        spans = [_spans(t, f[1], f[2], marginals[end - n:end] > 0.5)
                 for t, f, n, end in zip(whole, found, lengths, ends)]
        return pd.DataFrame({"score": model.score(marginals, lengths), "spans": spans})

    return tagged((F.col(text) if isinstance(text, str) else text).cast("binary"))


def _spans(text: bytes, starts: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> list[dict[str, int]]:
    if not toxic.any():
        return []
    edges = np.flatnonzero(np.diff(np.r_[False, toxic, False]))
    begins = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
    return [{"start": int(begins[starts[a]]), "end": int(begins[ends[b - 1]])}
            for a, b in zip(edges[::2], edges[1::2])]
