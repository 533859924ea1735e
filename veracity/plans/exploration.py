"""Exploratory review queries and data-quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators import explore, joins
from veracity.plans.review_data import ReviewData


def fake_and_positive_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which product categories draw the largest share of potentially fake reviews,
    and how positive their reviews are: the headline question of the review data."""
    data = ReviewData(spark, tables_dir)
    return (explore.category_fake_positive(data.enriched_labelled)
            .select("category", "n_reviews", F.round("fake_rate", 6).alias("fake_rate"),
                    F.round("positive_rate", 6).alias("positive_rate"))
            .orderBy(F.col("fake_rate").desc_nulls_last(), "category"))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: reviews, mean rating, votes, price, fake and positive rates."""
    return explore.segment_summary(ReviewData(spark, tables_dir).enriched_labelled)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reviews per star rating and their share."""
    return explore.rating_distribution(ReviewData(spark, tables_dir).clean)


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each label value (null included) of both tasks."""
    return explore.class_balance(ReviewData(spark, tables_dir).labelled)


def top_products(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most-reviewed products with their titles and mean rating."""
    data = ReviewData(spark, tables_dir)
    return explore.top_products(data.clean, data.clean_products, k)


def monthly_review_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review volume, mean rating, verified share and fake rate per month."""
    return explore.monthly_review_trend(ReviewData(spark, tables_dir).labelled)


def fake_rate_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Potentially fake share per product category and month."""
    return explore.fake_rate_by_category_month(ReviewData(spark, tables_dir).enriched_labelled)


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: reviews, products, mean rating, shares, active period."""
    return explore.reviewer_activity(ReviewData(spark, tables_dir).labelled)


def product_review_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, mean rating, votes, fake and positive shares."""
    data = ReviewData(spark, tables_dir)
    rollup = explore.product_review_rollup(data.labelled)
    return joins.has_product(rollup, data.products)


def verified_vs_unverified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified, unverified and unknown purchases compared."""
    return explore.verified_vs_unverified(ReviewData(spark, tables_dir).labelled)


def review_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of fake vs authentic and positive vs negative reviews."""
    data = ReviewData(spark, tables_dir)
    return explore.review_length_by_label(data.with_clean_text(data.labelled))


def price_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating, fake rate and positive rate per price band."""
    return explore.price_band_summary(ReviewData(spark, tables_dir).enriched_labelled)


def store_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store (case and spaces ignored): products, reviews, rating, fake rate."""
    return explore.store_summary(ReviewData(spark, tables_dir).enriched_labelled)


def helpful_votes_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread of helpful votes per star rating."""
    return explore.helpful_votes_by_rating(ReviewData(spark, tables_dir).clean)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact review count and sketched distinct reviewers per category."""
    return explore.approx_distinct_reviewers(ReviewData(spark, tables_dir).enriched)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values per column of the review dump."""
    return explore.profile_columns(ReviewData(spark, tables_dir).reviews)


def approx_profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and sketched distinct values per column of the review dump."""
    return explore.profile_columns(ReviewData(spark, tables_dir).reviews, approx=True)


def _numeric_inputs(data: ReviewData) -> list[tuple[DataFrame, list[str]]]:
    return [(data.clean, ["rating", "helpful_vote"]), (data.clean_products, ["price"])]


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, quartiles, max, mean and deviation of ratings, votes and prices."""
    return explore.numeric_summary(_numeric_inputs(ReviewData(spark, tables_dir)))


def approx_numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric summary of ratings, votes and prices with sketched quartiles."""
    return explore.approx_numeric_summary(_numeric_inputs(ReviewData(spark, tables_dir)))


def duplicate_text_reviews(spark: SparkSession, tables_dir: str, min_users: int = 2) -> DataFrame:
    """The same cleaned review text posted by several reviewers: copied reviews."""
    data = ReviewData(spark, tables_dir)
    return explore.duplicate_texts(data.with_clean_text(data.labelled), min_users)


def reviewer_burst_days(spark: SparkSession, tables_dir: str, min_reviews: int = 5) -> DataFrame:
    """Reviewers posting many reviews on one day: a burst typical of paid reviews."""
    return explore.reviewer_bursts(ReviewData(spark, tables_dir).labelled, min_reviews)


def product_review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a product drew far more reviews than over its previous four
    weeks: a burst typical of review campaigns."""
    return explore.product_bursts(ReviewData(spark, tables_dir).labelled)


def product_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each product's mean rating moves from one review year to the next; a sudden
    rise can follow a review campaign."""
    return explore.rating_drift(ReviewData(spark, tables_dir).labelled)
