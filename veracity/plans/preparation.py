"""Jobs that parse, validate, clean, label and enrich reviews and products.

Each job takes a Spark session and a tables folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import cleaning, joins
from veracity.plans.review_data import ReviewData
from veracity.session import scratch_path
from veracity.sources import json_lines, reports

KEY = cleaning.REVIEW_KEY


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered review lines parsed with the declared review schema."""
    return json_lines.read_reviews(ReviewData(spark, tables_dir).review_lines)


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered product lines parsed with the declared product schema."""
    return json_lines.read_products(ReviewData(spark, tables_dir).product_lines)


def validate_reviews(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """Every dumped review with the first reason it is unusable (null when valid).

    Rejected rows are also written to ``quarantine`` in the output folder.
    """
    validated = ReviewData(spark, tables_dir).validated
    out = output_dir or scratch_path(spark, "validated_reviews")
    reports.write_table(cleaning.rejected_reviews(validated), f"{out}/quarantine")
    return validated


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews reduced to one row per (user_id, asin, timestamp)."""
    return ReviewData(spark, tables_dir).clean


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw price text and the parsed price of every product row."""
    return cleaning.parse_prices(ReviewData(spark, tables_dir).products)


def dedupe_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product: priced first, then lowest price, longest category path."""
    return ReviewData(spark, tables_dir).clean_products


def clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean review's text lower-cased with HTML tags and punctuation removed."""
    clean = ReviewData(spark, tables_dir).clean
    return clean.select(*KEY, C.clean_text("text").alias("clean_text"))


def fill_review_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels from raw values, then null votes, flags and text filled."""
    filled = cleaning.fill_review_defaults(ReviewData(spark, tables_dir).labelled)
    return filled.select(*KEY, "helpful_vote", "verified_purchase", "text", "is_fake",
                         "sentiment_label")


def flatten_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean product's last category, brand and material."""
    return cleaning.flatten_products(ReviewData(spark, tables_dir).clean_products)


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews whose product has no metadata row."""
    data = ReviewData(spark, tables_dir)
    return joins.orphan_reviews(data.clean, data.products).select(*KEY, "parent_asin")


def label_fake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potentially fake flag per clean review: no helpful votes and not verified."""
    return ReviewData(spark, tables_dir).labelled.select(*KEY, "is_fake")


def label_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment label per clean review: 4-5 positive, 1-2 negative, 3 none."""
    return ReviewData(spark, tables_dir).labelled.select(*KEY, "rating", "sentiment_label")


def sentiment_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews that carry a sentiment label (rating 3 dropped)."""
    labelled = ReviewData(spark, tables_dir).labelled
    return (labelled.filter(F.col("sentiment_label").isNotNull())
            .select(*KEY, "rating", "sentiment_label"))


def enrich_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean review with its product's price, title, category and store."""
    return ReviewData(spark, tables_dir).enriched.select(
        *KEY, "parent_asin", "rating", "helpful_vote", "verified_purchase", "text", "price",
        "product_title", "main_category", "store")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable hash assignment of each clean review to training or test."""
    return ReviewData(spark, tables_dir).clean.select(*KEY, C.is_train().alias("is_train"))


def _with_filled_price(enriched: DataFrame) -> DataFrame:
    """Adds is_train and price_filled (null price -> mean price of training rows)."""
    split = enriched.withColumn("is_train", C.is_train())
    mean = split.filter(F.col("is_train")).agg(F.avg("price").alias("m")).first()["m"]
    if mean is None:
        raise ValueError("no training review has a price; the mean price is undefined")
    return split.withColumn("price_filled",
                            F.coalesce(F.col("price"), F.lit(float(mean))).cast("double"))


def impute_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing prices filled with the mean price of the training reviews."""
    filled = _with_filled_price(ReviewData(spark, tables_dir).enriched)
    return filled.select(*KEY, "is_train", "price", "price_filled")


def structured_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price (imputed), votes and verified flag as a feature list per review."""
    filled = cleaning.with_labels(_with_filled_price(ReviewData(spark, tables_dir).enriched))
    features = F.array(F.col("price_filled"),
                       F.coalesce(F.col("helpful_vote"), F.lit(0)).cast("double"),
                       F.when(F.col("verified_purchase"), 1.0).otherwise(0.0))
    return filled.select(*KEY, features.alias("features"), "is_fake", "sentiment_label")
