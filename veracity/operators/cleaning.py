"""Validation, de-duplication and flattening of reviews and products.

De-duplication keeps one row per key with ``row_number() == 1`` over a window
on the key. Spark places a partial per-key limit before the shuffle, so copies
of one review collapse on the map side even when a single key is heavily
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions import columns as C

REVIEW_KEY = ["user_id", "asin", "timestamp"]
PRODUCT_KEY = ["parent_asin"]

REJECT_MISSING_KEY = "missing_key"
REJECT_BAD_RATING = "bad_rating"
REJECT_NEGATIVE_VOTES = "negative_votes"
REJECT_BAD_TIMESTAMP = "bad_timestamp"
REJECT_CORRUPT = "corrupt"


def reject_reason() -> F.Column:
    """The first reason a review row is unusable, or null when it passes every check."""
    pa = F.col("parent_asin")
    rating = F.col("rating")
    ts = F.col("timestamp")
    return (F.when(F.col("user_id").isNull() | F.col("asin").isNull() | pa.isNull()
                   | pa.rlike(r"(?U)^\s*$"), F.lit(REJECT_MISSING_KEY))
            .when(rating.isNull() | ~rating.isin(1.0, 2.0, 3.0, 4.0, 5.0),
                  F.lit(REJECT_BAD_RATING))
            .when(F.col("helpful_vote") < 0, F.lit(REJECT_NEGATIVE_VOTES))
            .when((ts < C.MIN_REVIEW_MS) | (ts >= C.MAX_REVIEW_MS), F.lit(REJECT_BAD_TIMESTAMP)))


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """All review rows, unchanged, plus ``reject_reason``."""
    return reviews.withColumn("reject_reason", reject_reason())


def valid_reviews(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected_reviews(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reject_reason").isNotNull())


def _verified_rank() -> F.Column:
    vp = F.col("verified_purchase")
    return F.when(vp, 0).when(~vp, 1).otherwise(2)


def dedupe_reviews(valid: DataFrame, last_by: list[str] | None = None) -> DataFrame:
    """One row per (user_id, asin, timestamp).

    Exact copies and re-crawls merge into the row with the most helpful votes
    (null lowest), then verified before unverified before unknown, then the
    smallest text, title, parent_asin and rating (nulls last, code-point order), then by the
    columns ``last_by``.
    """
    order = [F.col("helpful_vote").desc_nulls_last(), _verified_rank().asc(),
             F.col("text").asc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("parent_asin").asc_nulls_last(), F.col("rating").asc_nulls_last(),
             *(last_by or [])]
    w = Window.partitionBy(*REVIEW_KEY).orderBy(*order)
    return (valid.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Valid, de-duplicated reviews: the input of every downstream job."""
    return dedupe_reviews(valid_reviews(validate_reviews(reviews)))


def parse_prices(products: DataFrame) -> DataFrame:
    """Every product row with its raw price text and the parsed price."""
    return products.select("parent_asin", F.col("price").alias("price_raw"),
                           C.parse_price("price").alias("price"))


def dedupe_products(products: DataFrame) -> DataFrame:
    """One row per parent_asin so that joins to reviews cannot multiply rows.

    Prefers a parsed price, then the lowest price, then the longest category
    path, then the smallest title, main_category, store and details.
    """
    priced = products.withColumn("price", C.parse_price("price"))
    order = [F.col("price").asc_nulls_last(),
             F.coalesce(F.size("categories"), F.lit(0)).desc(),
             F.col("title").asc_nulls_last(), F.col("main_category").asc_nulls_last(),
             F.col("store").asc_nulls_last(), F.col("details").asc_nulls_last()]
    w = Window.partitionBy(*PRODUCT_KEY).orderBy(*order)
    return (priced.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1)
            .select("parent_asin", "title", "main_category", "store", "price",
                    "categories", "details"))


def with_labels(reviews: DataFrame) -> DataFrame:
    """Adds ``is_fake`` and ``sentiment_label`` from the unfilled values."""
    return (reviews.withColumn("is_fake", C.label_fake())
            .withColumn("sentiment_label", C.label_sentiment()))


def fill_review_defaults(labelled: DataFrame) -> DataFrame:
    """Null votes become 0, null verified flags false and null text ''.

    Run after labelling so a missing value never makes a review fake.
    """
    return (labelled
            .withColumn("helpful_vote", F.coalesce("helpful_vote", F.lit(0).cast("bigint")))
            .withColumn("verified_purchase", F.coalesce("verified_purchase", F.lit(False)))
            .withColumn("text", F.coalesce("text", F.lit(""))))


DEFAULT_DETAIL_KEYS = {"brand": "Brand", "material": "Material"}


def flattened_columns(detail_keys: dict[str, str] | None = None) -> list[F.Column]:
    """``leaf_category`` (last category, null when none) and one column per details key.

    ``detail_keys`` maps output column to details key (exact, case-sensitive).
    """
    detail_keys = detail_keys or DEFAULT_DETAIL_KEYS
    details = [F.get_json_object("details", "$['" + key + "']").alias(name)
               for name, key in detail_keys.items()]
    return [F.try_element_at("categories", F.lit(-1)).alias("leaf_category"), *details]


def flatten_products(products: DataFrame, detail_keys: dict[str, str] | None = None) -> DataFrame:
    """Last category and chosen detail attributes as plain columns."""
    return products.select("parent_asin", *flattened_columns(detail_keys))
