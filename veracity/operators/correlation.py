"""Pearson correlation between review features, in one aggregation pass.

Every pair is computed on the rows where both values are present. All pairs
are aggregated together in a single ``agg`` (partial moments per task, merged
once), so the cost is one scan whatever the number of features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions import columns as C

# Correlated features in report order, and the expression giving each one.
FEATURES = ["price", "helpful_vote", "verified", "rating", "n_words", "is_fake",
            "sentiment_label"]


def feature_columns(enriched_labelled_text: DataFrame) -> DataFrame:
    """Numeric feature columns (as doubles) of enriched, labelled reviews with clean_text."""
    return enriched_labelled_text.select(
        F.col("price").cast("double").alias("price"),
        F.col("helpful_vote").cast("double").alias("helpful_vote"),
        F.col("verified_purchase").cast("double").alias("verified"),
        F.col("rating").cast("double").alias("rating"),
        C.word_count("clean_text").cast("double").alias("n_words"),
        F.col("is_fake").cast("double").alias("is_fake"),
        F.col("sentiment_label").cast("double").alias("sentiment_label"))


def correlation_matrix(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per ordered pair (feature_a, feature_b) with n and corr.

    Every input row yields one (pair, x, y) row per unordered pair with both
    values present; one small grouped aggregate then gives each pair's
    moments. Partial aggregation leaves one row per pair per task before the
    shuffle, and the aggregate stays small enough for code generation however
    many features are paired. corr is null with fewer than two complete rows
    or when either side is constant on them; the diagonal is exactly 1
    otherwise.
    """
    names = names or FEATURES
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    per_pair = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                  F.col(a).cast("double").alias("x"),
                                  F.col(b).cast("double").alias("y")) for a, b in pairs])
    values = (features.select(F.inline(per_pair))
              .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    x, y = F.col("x"), F.col("y")
    stats = values.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        # covar_pop / (stddev_pop * stddev_pop) is Pearson's r; try_divide keeps a
        # constant side from failing the job (it is reported as null below).
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"),
        (F.min(x) == F.max(x)).alias("const_a"), (F.min(y) == F.max(y)).alias("const_b"))
    pair_names = features.sparkSession.createDataFrame(pairs, "a string, b string")
    # Pairs without any complete row still get a row (n = 0, corr null).
    full = pair_names.join(F.broadcast(stats), ["a", "b"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    undefined = (n < 2) | F.col("const_a") | F.col("const_b")
    value = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(F.col("r"))
    corr = F.when(~F.coalesce(undefined, F.lit(True)), value).cast("double")
    one_way = full.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"),
                          n.alias("n"), corr.alias("corr"))
    mirrored = (one_way.filter(F.col("feature_a") != F.col("feature_b"))
                .select(F.col("feature_b").alias("feature_a"),
                        F.col("feature_a").alias("feature_b"), "n", "corr"))
    return one_way.unionByName(mirrored)


def select_features(matrix: DataFrame, task: str, label: str, candidates: list[str],
                    k: int = 3) -> DataFrame:
    """Top k candidates by absolute correlation with the label (nulls last, then name)."""
    ranked = matrix.filter((F.col("feature_a") == label) & F.col("feature_b").isin(*candidates))
    order = [F.abs("corr").desc_nulls_last(), F.col("feature_b").asc()]
    w = Window.orderBy(*order)
    return (ranked.select(F.lit(task).alias("task"), F.row_number().over(w).alias("rank"),
                          F.col("feature_b").alias("feature"), "corr")
            .filter(F.col("rank") <= k))
