"""Delivery ingestion: reject reasons, latest line per key, and merges into
clean tables.

A merge never rewrites rows through a join of the two full tables: the old
table is anti-joined with the delivery's keys (a small side that adaptive
execution broadcasts once measured) and unioned with the delivery rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import cleaning

LINE_ID = ["file_name", "line_no"]
REVIEW_FIELDS = ["user_id", "parent_asin", "asin", "timestamp", "rating", "helpful_vote",
                 "verified_purchase", "title", "text"]
PRODUCT_FIELDS = ["parent_asin", "title", "main_category", "store", "price", "categories",
                  "details"]


def review_line_reason() -> F.Column:
    """'corrupt' first, then the review validation checks in their order."""
    return F.when(F.col("corrupt_record").isNotNull(), F.lit(cleaning.REJECT_CORRUPT)) \
        .otherwise(cleaning.reject_reason())


def product_line_reason() -> F.Column:
    pa = F.col("parent_asin")
    return (F.when(F.col("corrupt_record").isNotNull(), F.lit(cleaning.REJECT_CORRUPT))
            .when(pa.isNull() | pa.rlike(r"(?U)^\s*$"), F.lit(cleaning.REJECT_MISSING_KEY)))


def with_reason(parsed: DataFrame, reason: F.Column) -> DataFrame:
    return parsed.withColumn("reason", reason)


def quarantine(reasoned: DataFrame) -> DataFrame:
    """Rejected lines with file_name, line_no, value and reason.

    ``reasoned`` is parsed from lines that carried their text along as
    ``raw_value``, so no join back to the lines is needed.
    """
    return (reasoned.filter(F.col("reason").isNotNull())
            .select(*LINE_ID, F.col("raw_value").alias("value"), "reason"))


def latest_per_key(accepted: DataFrame, key: list[str]) -> DataFrame:
    """The latest line per key: latest landed_at, then greatest file_name and line_no."""
    w = Window.partitionBy(*key).orderBy(F.col("landed_at").desc(), F.col("file_name").desc(),
                                         F.col("line_no").desc())
    return (accepted.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def accepted_reviews(parsed_reviews: DataFrame) -> DataFrame:
    return with_reason(parsed_reviews, review_line_reason()).filter(F.col("reason").isNull())


def delivery_clean_reviews(parsed_reviews: DataFrame) -> DataFrame:
    """One row per review key of the delivery, the latest accepted line winning."""
    latest = latest_per_key(accepted_reviews(parsed_reviews), cleaning.REVIEW_KEY)
    return latest.select(*REVIEW_FIELDS, "file_name", "line_no", "landed_at")


def delivery_clean_products(parsed_products: DataFrame) -> DataFrame:
    accepted = with_reason(parsed_products, product_line_reason()) \
        .filter(F.col("reason").isNull())
    latest = latest_per_key(accepted, cleaning.PRODUCT_KEY)
    return latest.select("parent_asin", "title", "main_category", "store",
                         C.parse_price("price_raw").alias("price"), "categories", "details",
                         "landed_at")


def merge_by_key(old: DataFrame, delivery: DataFrame, key: list[str],
                 columns: list[str]) -> DataFrame:
    """Delivery rows replace old rows with the same key; other old rows stay.

    Adds ``source`` ('delivery' or 'dump'). Merging the same delivery twice
    gives the same rows.
    """
    new = delivery.select(*columns, F.lit("delivery").alias("source"))
    # Null-safe, so that a delivered row without a timestamp replaces its earlier copy.
    keys = delivery.select(*(F.col(c).alias(f"__{c}") for c in key)).distinct()
    same = [old[c].eqNullSafe(keys[f"__{c}"]) for c in key]
    kept = (old.join(keys, same, "left_anti")
            .select(*columns, F.lit("dump").alias("source")))
    return kept.unionByName(new)
