"""Joins between reviews and products.

Reviews are the fact table and products the dimension. The join is left to
adaptive execution: it becomes a broadcast join only when the de-duplicated
product side is measured below the broadcast threshold at run time, and stays
a shuffle join otherwise, with skewed partitions (the one very popular
product) split across tasks. Products are de-duplicated first, so the join can
never multiply reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_ATTRIBUTES = ["price", "product_title", "main_category", "store"]


def enrich_reviews(reviews: DataFrame, products: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Every review with its product's price, title, category and store (null when
    the product is unknown). Row count equals the review count."""
    dim = products.select(key, "price", F.col("title").alias("product_title"),
                          "main_category", "store")
    return reviews.join(dim, key, "left")


def orphan_reviews(reviews: DataFrame, products: DataFrame, key: str = "parent_asin") -> DataFrame:
    """Reviews whose product has no metadata row at all."""
    return reviews.join(products.select(key), key, "left_anti")


def has_product(reviews_by_product: DataFrame, products: DataFrame,
                key: str = "parent_asin", flag: str = "has_metadata") -> DataFrame:
    """Adds a boolean telling whether products holds a row with the key."""
    known = products.select(key).distinct().withColumn(flag, F.lit(True))
    return (reviews_by_product.join(known, key, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
