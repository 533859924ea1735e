"""Streaming jobs over a folder of delivered review-line files.

Each job takes the folder the line files land in, processes everything that
has landed since its last run (saving progress in its output folder) and
returns its current result. Running a job again after more files landed
continues from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veracity.operators import cleaning
from veracity.session import scratch_path
from veracity.sources import tables
from veracity.streaming import review_stream as rs


def _root(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_path(spark, name)


def resume_review_ingest(spark: SparkSession, lines_dir: str, output_dir: str | None = None,
                         files_per_batch: int = 1) -> DataFrame:
    """Ingests landed review lines in landing order; returns the clean review table."""
    store = rs.ReviewLineStore(_root(spark, output_dir, "review-stream"))
    rs.run_review_ingest(rs.line_stream(spark, lines_dir, files_per_batch), store)
    return store.clean_reviews(spark)


def stream_daily_review_counts(spark: SparkSession, lines_dir: str,
                               output_dir: str | None = None,
                               files_per_batch: int = 1) -> DataFrame:
    """Review count and mean rating per review day, kept current batch by batch."""
    store = rs.ReviewLineStore(_root(spark, output_dir, "review-stream"))
    rs.run_review_ingest(rs.line_stream(spark, lines_dir, files_per_batch), store)
    return store.daily_counts(spark)


def stream_category_fake_rate(spark: SparkSession, lines_dir: str, tables_dir: str,
                              output_dir: str | None = None,
                              files_per_batch: int = 1) -> DataFrame:
    """Fake rate per product category over the streamed clean reviews, kept current
    after every micro-batch for the review months the batch touched."""
    products = cleaning.dedupe_products(tables.product_dump(spark, tables_dir))
    store = rs.ReviewLineStore(_root(spark, output_dir, "review-stream"), products)
    rs.run_review_ingest(rs.line_stream(spark, lines_dir, files_per_batch), store)
    return store.category_fake_rate(spark)


def stream_late_arrivals(spark: SparkSession, lines_dir: str, output_dir: str | None = None,
                         files_per_batch: int = 1) -> DataFrame:
    root = _root(spark, output_dir, "late-stream")
    rs.run_late_arrivals(rs.line_stream(spark, lines_dir, files_per_batch), root)
    return spark.read.parquet(f"{root}/late")


def stream_score_reviews(spark: SparkSession, lines_dir: str, tables_dir: str, model_path: str,
                         output_dir: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Scores each landed review line with a saved fake-review model; returns the
    score of each review's latest line."""
    root = _root(spark, output_dir, "score-stream")
    products = cleaning.dedupe_products(tables.product_dump(spark, tables_dir))
    rs.run_scoring(rs.line_stream(spark, lines_dir, files_per_batch), model_path, products, root)
    return rs.latest_scores(spark, root)
