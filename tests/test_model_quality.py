"""Metrics against MLlib's evaluator, and held-out quality of the task models."""

import math
import random

import pytest
from pyspark.sql import functions as F
from veracity.plans import modelling


@pytest.fixture(scope="module")
def runs(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    return {task: modelling.run_task(spark, tables_dir, task) for task in modelling.TASKS}


def _accuracy(scored, model):
    return scored.filter(F.col("model") == model).select(
        F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _majority_accuracy(run):
    share = run.scored.filter(F.col("model") == "logistic_regression").select(
        F.avg("label")).first()[0]
    return share if run.majority_class == 1 else 1 - share


def test_task_models_beat_majority_on_held_out_rows(runs):
    fake = runs["fake"]
    assert _accuracy(fake.scored, "logistic_regression") >= _majority_accuracy(fake)
    assert _accuracy(fake.scored, "decision_tree") >= _majority_accuracy(fake)
    sentiment = runs["sentiment"]
    for model in ("logistic_regression", "decision_tree", "random_forest"):
        assert _accuracy(sentiment.scored, model) >= _majority_accuracy(sentiment), model


def test_scores_are_probabilities_and_predictions_follow_them(runs):
    for run in runs.values():
        bad = run.scored.filter((F.col("score") < 0) | (F.col("score") > 1)
                                | (F.col("prediction") != (F.col("score") > 0.5).cast("int")))
        assert bad.count() == 0


def test_tree_on_structured_features_recovers_the_fake_rule(spark, data_root):
    run = modelling.run_task(spark, f"{data_root}/sf0.01", "fake", "structured",
                             ["decision_tree"])
    assert _accuracy(run.scored, "decision_tree") == 1.0


def test_leak_free_text_model_beats_majority(spark, data_root):
    run = modelling.run_task(spark, f"{data_root}/sf0.01", "fake", "leak_free",
                             ["logistic_regression"])
    assert _accuracy(run.scored, "logistic_regression") >= _majority_accuracy(run)
