"""Links between reviewers: near-equal product sets, and groups that copy review texts.

Both avoid comparing everyone who reviewed a popular product or posted a popular text. Product sets
meet only where they share their least reviewed products, which every similar pair must; texts link
their posters through the text, not pairwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veracity.session import shared_root

MIN_PRODUCTS = 3
# Sets up to this size meet on three shared products, so that three bestsellers alone bring few
# sets together; larger ones meet on one, as their triples would be too many.
SMALL_SET = 20


def _at_least_80_percent(n: Column) -> Column:
    return F.floor((4 * n + 4) / 5).cast("int")


def _triples(items: Column) -> Column:
    """A hash of every three items, in their order."""
    def after(start: Column) -> Column:
        return F.slice(items, start, F.size(items))

    return F.flatten(F.transform(items, lambda a, i: F.flatten(F.transform(
        after(i + 2), lambda b, j: F.transform(after(i + j + 3), lambda c: F.xxhash64(a, b, c))))))


def meeting_keys(products: Column) -> Column:
    """Keys of a product set, given from its least to its most reviewed product.

    Two sets with a Jaccard similarity of 0.8 share at least 80 % of either one. Their first s
    shared products therefore lie among the first n - ceil(0.8 n) + s of each, so they have a key
    in common.
    """
    n = F.size(products)
    spare = n - _at_least_80_percent(n)
    few = F.when(_at_least_80_percent(n) <= SMALL_SET, _triples(F.slice(products, 1, spare + 3)))
    one = F.when(n > SMALL_SET, F.transform(F.slice(products, 1, spare + 1), lambda p: F.xxhash64(p)))
    none = F.array().cast("array<bigint>")
    return F.concat(F.coalesce(few, none), F.coalesce(one, none))


def similar_reviewers(reviewed: DataFrame) -> DataFrame:
    """Pairs of reviewers whose product sets have a Jaccard similarity of at least 0.8.

    ``reviewed`` has user_id and parent_asin and may repeat rows. No pair is missed. Reviewers with
    equal sets are compared once, as one set. A reviewer's distinct products are held in one row.
    """
    shared_root(reviewed.sparkSession)
    reviewed = reviewed.select("user_id", "parent_asin").dropna().distinct().checkpoint()
    # Written, so that the join can split a product that very many reviewed.
    popularity = reviewed.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ordered = F.sort_array(F.collect_list(F.struct("n", "parent_asin")))
    baskets = (reviewed.join(popularity, "parent_asin").groupBy("user_id")
               .agg(F.transform(ordered, lambda p: p.parent_asin).alias("products"))
               .where(F.size("products") >= MIN_PRODUCTS)
               .withColumn("set_id", F.sha2(F.to_json("products"), 256)).checkpoint())
    sets = baskets.groupBy("set_id").agg(F.first("products").alias("products")).checkpoint()
    keys = sets.select("set_id", F.size("products").alias("n"), F.explode(meeting_keys(F.col("products"))).alias("key"))
    other = keys.select("key", F.col("set_id").alias("set_b"), F.col("n").alias("size_b"))
    met = (keys.join(other, "key")
           .where((F.col("set_id") < F.col("set_b")) & (5 * F.least("n", "size_b") >= 4 * F.greatest("n", "size_b")))
           .select(F.col("set_id").alias("set_a"), "set_b").distinct())
    a = sets.select(F.col("set_id").alias("set_a"), F.col("products").alias("of_a"))
    b = sets.select(F.col("set_id").alias("set_b"), F.col("products").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    compared = (met.join(a, "set_a").join(b, "set_b")
                .select("set_a", "set_b", F.size("of_a").alias("n_x"), F.size("of_b").alias("n_y"), common.alias("n_common")))
    similar = compared.where(5 * F.col("n_common") >= 4 * (F.col("n_x") + F.col("n_y") - F.col("n_common")))
    equal = sets.select(F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"),
                        *(F.size("products").alias(c) for c in ("n_x", "n_y", "n_common")))
    x = baskets.select(F.col("set_id").alias("set_a"), F.col("user_id").alias("x"))
    y = baskets.select(F.col("set_id").alias("set_b"), F.col("user_id").alias("y"))
    pairs = (similar.unionByName(equal).join(x, "set_a").join(y, "set_b")
             .where((F.col("set_a") != F.col("set_b")) | (F.col("x") < F.col("y"))))
    in_order = F.col("x") < F.col("y")
    return pairs.select(
        F.least("x", "y").alias("user_a"), F.greatest("x", "y").alias("user_b"),
        F.when(in_order, F.col("n_x")).otherwise(F.col("n_y")).cast("long").alias("n_a"),
        F.when(in_order, F.col("n_y")).otherwise(F.col("n_x")).cast("long").alias("n_b"),
        F.col("n_common").cast("long").alias("n_common"),
        (F.col("n_common") / (F.col("n_x") + F.col("n_y") - F.col("n_common"))).alias("jaccard"))


def copying_groups(posts: DataFrame) -> DataFrame:
    """Every reviewer who shares a text with another, with the group that shared texts connect.

    ``posts`` has user_id and copied_text, and may repeat rows; null texts link nobody. The group is
    named by its smallest user_id. In each turn a text takes the smallest name among its posters, a
    poster the smallest among their texts, and then the name that this reviewer has by now, so
    that long chains close in few turns.
    """
    shared_root(posts.sparkSession)
    posts = posts.select("user_id", F.sha2("copied_text", 256).alias("text")).dropna().distinct().checkpoint()
    first = posts.groupBy("text").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    copied = first.where("first < last").select("text", F.col("first").alias("poster")).checkpoint()
    posts = posts.join(copied.select("text"), "text").checkpoint()
    names = posts.select("user_id", F.col("user_id").alias("name")).distinct()
    while True:
        of_text = posts.join(names, "user_id").groupBy("text").agg(F.min("name").alias("name"))
        nearer = (posts.join(of_text, "text").groupBy("user_id").agg(F.min("name").alias("nearer"))
                  .checkpoint())
        by_now = nearer.select(F.col("user_id").alias("nearer"), F.col("nearer").alias("name"))
        renamed = nearer.join(by_now, "nearer").select("user_id", "name").checkpoint()
        moved = renamed.join(names.withColumnRenamed("name", "before"), "user_id").where("name != before")
        done = moved.isEmpty()
        names = renamed
        if done:
            break
    texts = (copied.join(names, copied["poster"] == names["user_id"]).groupBy("name")
             .agg(F.count(F.lit(1)).alias("n_texts")))
    sizes = names.groupBy("name").agg(F.count(F.lit(1)).alias("n_reviewers"))
    return (names.join(sizes.join(texts, "name"), "name")
            .select("user_id", F.col("name").alias("group_id"), "n_reviewers", "n_texts"))
