"""Golden and brute-force checks for text features, correlation and metrics."""

import math
import random

from pyspark.sql import functions as F

from veracity.operators import correlation, text


def test_tfidf_golden(spark):
    df = spark.createDataFrame([(1, ["good", "good", "glue"]), (2, ["bad", "glue"]),
                                (3, ["good", "tape"]), (4, [])], "id int, words array<string>")
    tf = text.term_frequencies(df, ["id"])
    weights = {(r.id, r.term): r.weight for r in text.tfidf_weights(tf, 4).collect()}
    assert math.isclose(weights[(1, "good")], 2 * math.log(5 / 3), rel_tol=1e-12)
    assert math.isclose(weights[(2, "bad")], math.log(5 / 2), rel_tol=1e-12)
    assert (4, "good") not in weights


WORDS = [(1, ["b", "a", "b", "b"]), (2, []), (3, None), (4, ["a"]), (5, ["c", "a", "a"])]


def test_terms_are_counted_without_a_shuffle(spark, capsys):
    tf = text.term_frequencies(spark.createDataFrame(WORDS, "id int, words array<string>"), ["id"])
    assert sorted(map(tuple, tf.collect())) == [(1, "a", 1), (1, "b", 3), (4, "a", 1), (5, "a", 2), (5, "c", 1)]
    tf.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rows_of_common_terms_are_weighted_without_a_shuffle(spark, capsys, monkeypatch):
    tf = text.term_frequencies(spark.createDataFrame(WORDS, "id int, words array<string>"), ["id"])
    weighted = text.tfidf_weights(tf, 5)
    weighted.explain()
    assert "hashpartitioning(term" not in capsys.readouterr().out
    monkeypatch.setattr(text, "COMMON_TERMS", 1)
    with_rare = text.tfidf_weights(tf, 5).select(weighted.columns).collect()
    assert sorted(with_rare) == sorted(weighted.collect()) and len(with_rare) == 5


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["the", "glue", "and", "glue"],)], "tokens array<string>")
    out = text.remove_stop_words(df, ["the", "and"]).first().words
    assert out == ["glue", "glue"]


def test_correlation_golden_and_constant(spark):
    rows = [(10.0, 0.0, 1.0), (20.0, 0.0, 1.0), (20.0, 1.0, 1.0), (40.0, 5.0, 1.0),
            (100.0, 2.0, 1.0), (None, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "price double, helpful_vote double, k double")
    m = {(r.feature_a, r.feature_b): (r.n, r.corr)
         for r in correlation.correlation_matrix(df, ["price", "helpful_vote", "k"]).collect()}
    assert m[("price", "helpful_vote")][0] == 5
    assert math.isclose(m[("price", "helpful_vote")][1], 0.384926, abs_tol=1e-6)
    assert m[("helpful_vote", "price")] == m[("price", "helpful_vote")]
    assert m[("price", "price")][1] == 1.0
    assert m[("price", "k")][1] is None and m[("k", "k")][1] is None


SCORES = [0.9, 0.9, 0.9, 0.7, 0.6, 0.4, 0.4, 0.2, 0.1, 0.1]
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]


def _brute_force(points):
    P = sum(y for _, y in points)
    N = len(points) - P
    roc = pr = 0.0
    tp = fp = 0
    for s in sorted({s for s, _ in points}, reverse=True):
        pos = sum(1 for t, y in points if t == s and y == 1)
        neg = sum(1 for t, y in points if t == s and y == 0)
        tp0, fp0 = tp, fp
        tp, fp = tp + pos, fp + neg
        roc += neg / N * (tp + tp0) / (2 * P)
        p = tp / (tp + fp)
        p0 = p if tp0 + fp0 == 0 else tp0 / (tp0 + fp0)
        pr += pos / P * (p + p0) / 2
    return roc, pr


def test_term_lift_counts_each_review_once(spark):
    df = spark.createDataFrame([(1, ["wow", "wow"]), (1, ["wow"]), (0, ["ok"]), (0, ["wow"])],
                               "is_fake int, words array<string>")
    top = {r.term: r for r in text.term_lift(df, k=5).collect()}
    assert top["wow"].share_fake == 1.0 and top["wow"].share_authentic == 0.5
    assert top["wow"].rank == 1
