"""The shared preparation chain every review job starts from.

``ReviewData`` names the stages once (dump -> valid -> clean -> labelled ->
enriched) as lazy DataFrames; nothing runs until a job asks for a result, and
Catalyst prunes each job's scan to the columns it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from veracity.functions import columns as C
from veracity.operators import cleaning, joins
from veracity.session import shared_root
from veracity.sources import tables


class ReviewData:
    """Lazy stages of review preparation over one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    # Inputs ---------------------------------------------------------------
    @cached_property
    def reviews(self) -> DataFrame:
        return tables.review_dump(self.spark, self.tables_dir)

    @cached_property
    def products(self) -> DataFrame:
        return tables.product_dump(self.spark, self.tables_dir)

    @cached_property
    def stop_words(self) -> DataFrame:
        return tables.stop_word_table(self.spark, self.tables_dir)

    @cached_property
    def review_lines(self) -> DataFrame:
        return tables.review_lines(self.spark, self.tables_dir)

    @cached_property
    def product_lines(self) -> DataFrame:
        return tables.product_lines(self.spark, self.tables_dir)

    # Preparation ------------------------------------------------------------
    @cached_property
    def validated(self) -> DataFrame:
        return cleaning.validate_reviews(self.reviews)

    @cached_property
    def clean(self) -> DataFrame:
        """Valid reviews, one row per (user_id, asin, timestamp)."""
        return cleaning.dedupe_reviews(cleaning.valid_reviews(self.validated))

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.dedupe_products(self.products)

    @cached_property
    def written_products(self) -> DataFrame:
        """Clean products, written once. A join can only split a very popular product over
        several tasks if nothing but the shuffle stands between it and the table."""
        shared_root(self.spark)
        return self.clean_products.checkpoint()

    @cached_property
    def labelled(self) -> DataFrame:
        """Clean reviews with is_fake and sentiment_label from unfilled values."""
        return cleaning.with_labels(self.clean)

    @cached_property
    def enriched(self) -> DataFrame:
        return joins.enrich_reviews(self.clean, self.written_products)

    @cached_property
    def enriched_labelled(self) -> DataFrame:
        return cleaning.with_labels(self.enriched)

    def with_clean_text(self, df: DataFrame) -> DataFrame:
        return df.withColumn("clean_text", C.clean_text("text"))

    @cached_property
    def modelling(self) -> DataFrame:
        """Enriched, labelled reviews with filled defaults, clean_text and is_train."""
        filled = cleaning.fill_review_defaults(self.enriched_labelled)
        return (self.with_clean_text(filled)
                .withColumn("is_train", C.is_train())
                .select("user_id", "asin", "timestamp", "parent_asin", "rating", "helpful_vote",
                        "verified_purchase", "clean_text", "price", "main_category", "is_fake",
                        "sentiment_label", "is_train"))
