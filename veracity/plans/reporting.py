"""Correlation jobs and the written result reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veracity.operators import correlation
from veracity.plans import modelling
from veracity.plans.review_data import ReviewData
from veracity.session import scratch_path
from veracity.sources import reports

# Candidate model inputs whose correlation with a task's label is ranked.
SELECTION_CANDIDATES = ["price", "helpful_vote", "verified", "n_words"]
TASK_LABEL_FEATURE = {"fake": "is_fake", "sentiment": "sentiment_label"}


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = ReviewData(spark, tables_dir)
    return correlation.feature_columns(data.with_clean_text(data.enriched_labelled))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of review features and labels."""
    return correlation.correlation_matrix(_feature_table(spark, tables_dir))


def select_features(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top candidate inputs of each task by absolute correlation with its label."""
    matrix = correlation.correlation_matrix(_feature_table(spark, tables_dir)).checkpoint()
    parts = [correlation.select_features(matrix, task, label, SELECTION_CANDIDATES, k)
             for task, label in TASK_LABEL_FEATURE.items()]
    return parts[0].unionByName(parts[1])


def correlation_analysis(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """The correlation matrix, also written as the correlation report grid."""
    out = output_dir or scratch_path(spark, "correlation")
    matrix = correlation.correlation_matrix(_feature_table(spark, tables_dir)).checkpoint()
    reports.write_correlation_report(matrix, correlation.FEATURES, f"{out}/report")
    return matrix


def write_correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correlation grid report, read back line by line."""
    out = scratch_path(spark, "correlation")
    correlation_analysis(spark, tables_dir, out)
    return reports.read_lines(spark, f"{out}/report")


def write_fake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fake-review results report, read back line by line."""
    out = scratch_path(spark, "fake-task")
    modelling.fake_review_detection(spark, tables_dir, out)
    return reports.read_lines(spark, f"{out}/report")


def write_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment results report, read back line by line."""
    out = scratch_path(spark, "sentiment-task")
    modelling.sentiment_classification(spark, tables_dir, out)
    return reports.read_lines(spark, f"{out}/report")
