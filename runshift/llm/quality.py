"""A quality classifier whose score is a sum of table entries.

A generalised additive model with pairwise interactions. Each feature of a text is put into
bins; cyclic boosting adds one shallow tree at a time, a feature after the other, to that
feature's table. The pairs of features that then explain most of what is left get tables of
their own. A score is the sum of one entry per table, so each feature's effect can be read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runshift.llm.labelled import labelled_sample

SAMPLE_ROWS = 20_000
BINS = 32
PAIRS = 6
FEATURES = ("letters", "capitals", "digits", "points", "marks", "symbols", "bars", "word length",
            "distinct words", "repeated words", "distinct lines", "words a line", "length")
_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "points": b".,;:",
            "marks": b"!?", "symbols": b"#$%&*+<=>@[]^_`{}~\\", "bars": b"|/"}


def features(text: str) -> list[float]:
    """The FEATURES of a whole text; zeros for an empty one."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data) - int(counts[[9, 10, 13, 32]].sum()), 1)
    share = {name: int(counts[list(members)].sum()) / size for name, members in _CLASSES.items()}
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    letters = (int(counts[65:91].sum() + counts[97:123].sum()) + int(counts[128:].sum())) / size
    return [letters, *(share[name] for name in _CLASSES), size / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), n / len(lines),
            float(np.log1p(len(data)))]


@dataclass
class QualityModel:
    """Bin edges of each feature, and tables by the features they look at."""

    edges: list[np.ndarray]
    constant: float
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, i], "right")
                         for i, e in enumerate(self.edges)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of features."""
        at = self.bins(rows)
        total = np.full(len(rows), self.constant)
        for used, table in self.tables.items():
            total += table[tuple(at[:, i] for i in used)]
        return 1 / (1 + np.exp(-total))


def _value(slope, weight):
    return slope / (weight + 1.0)


def _gain(slope, weight):
    return slope ** 2 / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Leaf value of each bin for the best tree of this depth on one feature, and its gain."""
    whole = float(_gain(slope.sum(), weight.sum()))
    if depth and len(slope) > 1:
        left, w_left = slope.cumsum()[:-1], weight.cumsum()[:-1]
        gains = _gain(left, w_left) + _gain(slope.sum() - left, weight.sum() - w_left)
        cut = int(gains.argmax()) + 1
        if gains[cut - 1] > whole + 1e-9:
            parts = [_tree(slope[s], weight[s], depth - 1) for s in (slice(cut), slice(cut, None))]
            return np.concatenate([p[0] for p in parts]), parts[0][1] + parts[1][1]
    return np.full(len(slope), _value(slope.sum(), weight.sum())), whole


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The same for a pair of features: one cut in each."""
    def parts(x: np.ndarray) -> np.ndarray:
        c = x.cumsum(0).cumsum(1)
        low, right, top, all_ = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        return np.stack([low, right - low, top - low, all_ - right - top + low])

    s, w = parts(slope), parts(weight)
    gains = _gain(s, w).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    a, b, c, d = _value(s[:, i, j], w[:, i, j])
    table = np.empty_like(slope)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:] = a, b
    table[i + 1:, :j + 1], table[i + 1:, j + 1:] = c, d
    return table, float(gains[i, j])


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1,
        pairs: int = PAIRS) -> QualityModel:
    """Boost the tables on feature rows and labels 0 or 1. Without labels all score 0.5."""
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, quantiles)) if len(rows) else np.empty(0)
             for column in rows.T]
    constant = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = QualityModel(edges, constant)
    if not len(rows):
        return model
    at = model.bins(rows)
    total = np.full(len(rows), constant)
    shape = [len(e) + 1 for e in edges]

    def sums(used: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        size = tuple(shape[i] for i in used)
        flat = np.ravel_multi_index(tuple(at[:, i] for i in used), size)
        p = 1 / (1 + np.exp(-total))
        return tuple(np.bincount(flat, x, int(np.prod(size))).reshape(size)
                     for x in (labels - p, p * (1 - p)))

    def boost(all_used: list[tuple[int, ...]]) -> None:
        for _ in range(rounds):
            for used in all_used:
                slope, weight = sums(used)
                step = rate * (_tree(slope, weight, 2) if len(used) == 1
                               else _quadrants(slope, weight))[0]
                model.tables[used] = model.tables.get(used, 0) + step
                total[:] += step[tuple(at[:, i] for i in used)]

    boost([(i,) for i in range(len(edges)) if shape[i] > 1])
    left = {used: _quadrants(*sums(used))[1] for used in combinations(range(len(edges)), 2)
            if min(shape[i] for i in used) > 1}
    boost(sorted(left, key=left.get, reverse=True)[:pairs])
    return model


def _feature_lists() -> Callable:
    @F.arrow_udf("array<double>")
    def computed(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    return computed


def train(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` labelled documents that are not held out. Only their
    features reach the driver."""
    sample = labelled_sample(docs, labels, label, held_out, sample_rows)
    rows = sample.select("label", _feature_lists()("text").alias("x")).toPandas()
    return fit(np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES)),
               rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> Column:
    """A column of scores from 0 to 1; NULL texts score like empty ones."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = [features(t.as_py() or "") for t in texts]
        return pa.array(model.score(np.array(rows, float).reshape(len(rows), len(FEATURES))))

    return scored(docs[text_column])
