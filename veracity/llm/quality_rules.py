"""Keeps or drops documents by fixed rules and boosted trees over document statistics.

The trees learn from labelled documents. Features that can only speak against a document, such as
its share of symbols or repeated words, are constrained: more of them never raises the score. All
trees lie in plain arrays of nodes, which score a whole table of documents at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.quality_classifier import labelled_statistics, quality_features
from veracity.llm.text_statistics import STATISTICS, text_statistics

#: For each quality feature, -1 where more of it never raises the score.
DIRECTIONS = (0, 0, -1, 0, 0, 0, -1, -1, 0, -1, 0)
BINS = 32


@dataclass
class TreeArrays:
    """Complete binary trees: node i has children 2i + 1 and 2i + 2; right means above the limit."""

    base: float
    depth: int
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        rows, total = np.arange(len(features)), np.full(len(features), self.base)
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(features), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > limit[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, gradient, weight, directions, low, high):
    """(gain, feature, bin, left value, right value) of the best allowed cut of these rows."""
    total, all_weight = gradient.sum(), weight.sum()
    best = (1e-6, 0, BINS, None, None)
    for f, direction in enumerate(directions):
        g = np.cumsum(np.bincount(bins[:, f], gradient, BINS))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], weight, BINS))[:-1]
        left = np.clip(g / (h + 1), low, high)
        right = np.clip((total - g) / (all_weight - h + 1), low, high)
        gain = g * left - (h + 1) * left ** 2 / 2 + (total - g) * right - (all_weight - h + 1) * right ** 2 / 2
        gain = gain - total ** 2 / (all_weight + 1) / 2
        gain[(h < 1) | (all_weight - h < 1) | (direction * (right - left) < 0)] = 0
        at = int(np.argmax(gain))
        if gain[at] > best[0]:
            best = (float(gain[at]), f, at, float(left[at]), float(right[at]))
    return best


def fit_trees(features: np.ndarray, labels: np.ndarray, directions=DIRECTIONS, n_trees: int = 60,
              depth: int = 3, rate: float = 0.2) -> TreeArrays:
    """Boosts trees on log-loss; with no rows or one label, every score is that label's share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    nodes = 2 ** (depth + 1) - 1
    trees = TreeArrays(float(np.log(share / (1 - share))), depth, np.zeros((n_trees, nodes), np.int64),
                       np.full((n_trees, nodes), np.inf), np.zeros((n_trees, nodes)))
    if len(np.unique(labels)) < 2:
        return trees
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) for f in features.T]
    bins = np.column_stack([np.searchsorted(e, f) for e, f in zip(edges, features.T)])
    total = np.full(len(labels), trees.base)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight = labels - chance, chance * (1 - chance)
        open_nodes = [(0, np.arange(len(labels)), 0.0, -4.0, 4.0)]
        while open_nodes:
            node, rows, value, low, high = open_nodes.pop()
            trees.value[tree, node] = rate * value
            split = None
            if node < 2 ** depth - 1:
                split = _best_split(bins[rows], gradient[rows], weight[rows], directions, low, high)
            if split is None or split[3] is None:
                if node < 2 ** depth - 1:  # no cut: every row goes left, down to a leaf of this value
                    open_nodes.append((2 * node + 1, rows, value, value, value))
                else:
                    total[rows] += rate * value
                continue
            _, f, at, left, right = split
            trees.feature[tree, node] = f
            trees.limit[tree, node] = edges[f][at] if at < len(edges[f]) else np.inf
            goes_left, middle = bins[rows, f] <= at, (left + right) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[directions[f]]
            open_nodes.append((2 * node + 1, rows[goes_left], left, *bounds[0]))
            open_nodes.append((2 * node + 2, rows[~goes_left], right, *bounds[1]))
    return trees


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> TreeArrays:
    """Learns from labels (doc_id, quality 0 or 1); rows without a label are passed over."""
    statistics, known = labelled_statistics(docs, labels, max_rows)
    return fit_trees(quality_features(statistics), known)


def apply_quality_rules(docs: DataFrame, trees: TreeArrays, text_col: str = "text", min_words: int = 10,
                        max_repeat_percent: int = 20, threshold: float = 0.5) -> DataFrame:
    """Replaces the text by its statistics, base_failed, score and kept.

    A text fails the base rules with fewer than ``min_words`` words, so null and empty ones do, or
    if more than ``max_repeat_percent`` of its words lie in repeated windows of five. The others
    are kept if the trees score them ``threshold`` or more.
    """
    counted = text_statistics(docs, text_col, lambda s: (trees.score(quality_features(s)),), "score double")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= threshold))
