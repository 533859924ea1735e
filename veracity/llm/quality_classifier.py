"""Scores document quality with an additive model of features and feature pairs.

Every feature has a table of scores by value range, and the pairs that help most have tables over
two features. Shallow trees learn the tables in turns: each tree looks at one feature or pair,
corrects what all tables still get wrong, and is added into its table. A document's score is the
sum of one entry from each table, so it can be read off and explained.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.text_statistics import STATISTICS, text_statistics

BINS, PAIR_BINS = 32, 8


def quality_features(statistics: np.ndarray) -> np.ndarray:
    """Shares and sizes that don't depend on language."""
    s = {name: statistics[:, i].astype(float) for i, name in enumerate(STATISTICS)}
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / words, s["n_marks"] / words,
        s["n_upper"] / np.maximum(s["n_upper"] + s["n_lower"], 1), s["n_digits"] / chars,
        s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / words,
        s["n_distinct_words"] / words, s["n_doubled_words"] / words, words / np.maximum(s["n_lines"], 1)])


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Best place to cut a histogram in two, with the gain."""
    g, h = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    if not len(g):
        return 0.0, 0
    total, all_weight = gradient.sum(), weight.sum()
    gain = (g * g / (h + 1) + (total - g) ** 2 / (all_weight - h + 1) - total ** 2 / (all_weight + 1))
    gain[(h < 1) | (all_weight - h < 1)] = 0
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _line_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree of a few leaves over one feature's bins, as a value per bin."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        cuts = [(_split(gradient[a:b], weight[a:b]), a, b) for a, b in parts]
        (gain, at), a, b = max(cuts)
        if gain <= 0:
            break
        parts.remove((a, b))
        parts += [(a, a + at), (a + at, b)]
    value = np.zeros(len(gradient))
    for a, b in parts:
        value[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1)
    return value


def _plane_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts along one feature, then each side along the other."""
    best = (-1.0, np.zeros_like(gradient))
    for g, h, back in ((gradient, weight, False), (gradient.T, weight.T, True)):
        _, at = _split(g.sum(axis=1), h.sum(axis=1))
        value, gain = np.zeros_like(g), 0.0
        for side in (slice(0, at), slice(at, None)):
            value[side] = _line_tree(g[side].sum(axis=0), h[side].sum(axis=0), 2)
            gain += float((value[side] * g[side]).sum())
        best = max(best, (gain, value.T if back else value), key=lambda x: x[0])
    return best


@dataclass
class AdditiveModel:
    """Score tables by bin of a feature or of a pair of features."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, i]) for i, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        bins = self.bins(features)
        total = np.full(len(bins), self.base)
        for i, table in enumerate(self.single):
            total += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i] * PAIR_BINS // BINS, bins[:, j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(features: np.ndarray, labels: np.ndarray, rounds: int = 200, rate: float = 0.1,
                       n_pairs: int = 5) -> AdditiveModel:
    """Learns the tables; with no rows or one label, every score is that label's smoothed share."""
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) if len(f) else np.zeros(0)
             for f in features.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.base)

    def histograms(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return (np.bincount(cells, labels - chance, n), np.bincount(cells, chance * (1 - chance), n))

    for _ in range(rounds):
        for i, table in enumerate(model.single):
            step = rate * _line_tree(*histograms(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]
    coarse = bins * PAIR_BINS // BINS
    cells = {(i, j): coarse[:, i] * PAIR_BINS + coarse[:, j] for i, j in combinations(range(len(edges)), 2)}

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        g, h = histograms(cells[pair], PAIR_BINS ** 2)
        return _plane_tree(g.reshape(PAIR_BINS, -1), h.reshape(PAIR_BINS, -1))

    chosen = sorted(cells, key=lambda pair: -tree(pair)[0])[:n_pairs]
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 2):
        for pair, table in model.pairs.items():
            step = rate * tree(pair)[1]
            table += step
            total += step.ravel()[cells[pair]]
    return model


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_rows: int, id_col: str = "doc_id",
                        text_col: str = "text", label_col: str = "quality"
                        ) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``max_rows`` labelled documents, those whose ids hash lowest."""
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows))
    known = docs.join(F.broadcast(sample), F.col(id_col) == F.col("_id")).select("_id", "_label", text_col)
    rows = np.array([tuple(r) for r in text_statistics(known, text_col).orderBy("_id").drop("_id").collect()],
                    np.int64).reshape(-1, 1 + len(STATISTICS))
    return rows[:, 1:], rows[:, 0]


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000,
                           label_col: str = "quality") -> AdditiveModel:
    """Learns from labels (doc_id and 0 or 1); rows without a label are passed over."""
    statistics, known = labelled_statistics(docs, labels, max_rows, label_col=label_col)
    return fit_additive_model(quality_features(statistics), known)


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text",
                  threshold: float = 0.7) -> DataFrame:
    """Replaces the text by score (0 to 1) and predicted (1 from ``threshold`` on, else 0).

    Null and empty texts are scored as texts without words.
    """
    def score(statistics: np.ndarray):
        found = model.score(quality_features(statistics))
        return found, (found >= threshold).astype(np.int32)

    return text_statistics(docs, text_col, score, "score double, predicted int").drop(*STATISTICS)
