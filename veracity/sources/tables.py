"""Scans of the landed Parquet tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans name their columns so Catalyst reads only those from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = ["user_id", "parent_asin", "asin", "timestamp", "rating", "helpful_vote",
                  "verified_purchase", "title", "text", "images"]
PRODUCT_COLUMNS = ["parent_asin", "title", "main_category", "store", "price", "categories",
                   "features", "description", "details"]
LINE_COLUMNS = ["file_name", "line_no", "landed_at", "value"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def review_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review dump: one row per review as crawled, duplicates and all."""
    return read_table(spark, tables_dir, "reviews", REVIEW_COLUMNS)


def product_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product metadata dump; some products appear more than once."""
    return read_table(spark, tables_dir, "products", PRODUCT_COLUMNS)


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON lines of a review delivery (file_name, line_no, landed_at, value)."""
    return read_table(spark, tables_dir, "review_lines", LINE_COLUMNS)


def product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON lines of a product metadata delivery."""
    return read_table(spark, tables_dir, "product_lines", LINE_COLUMNS)


def stop_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words", ["word"])


def archived_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older reviews, kept without their text."""
    return read_table(spark, tables_dir, "archive_reviews",
                      ["user_id", "parent_asin", "timestamp", "rating", "helpful_vote", "verified_purchase"])
