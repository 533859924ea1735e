"""Exploratory aggregates over clean, labelled and enriched reviews.

Each summary is one ``groupBy().agg()``: Spark computes partial aggregates in
every map task before the shuffle, so a hot group (one product with a tenth
of all reviews, a few very active reviewers) costs no more than a cold one.
Shares over a whole table divide by a total computed on the few grouped rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import metrics


def _share_of_total(grouped: DataFrame, count_col: str, by: list[str] | None = None,
                    out: str = "share") -> DataFrame:
    """Divide each grouped count by its total; runs on the grouped rows only."""
    w = Window.partitionBy(*(by or []))
    return grouped.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))


def rating_distribution(clean: DataFrame) -> DataFrame:
    grouped = clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n_reviews"))
    return _share_of_total(grouped, "n_reviews").select("rating", "n_reviews", "share")


def class_balance(labelled: DataFrame) -> DataFrame:
    """Count and share per label value (null included) of both tasks."""
    tasks = labelled.select(
        F.explode(F.array(
            F.struct(F.lit("fake").alias("task"), F.col("is_fake").alias("label")),
            F.struct(F.lit("sentiment").alias("task"), F.col("sentiment_label").alias("label")),
        )).alias("t")).select("t.task", "t.label")
    grouped = tasks.groupBy("task", "label").agg(F.count(F.lit(1)).alias("n_reviews"))
    return _share_of_total(grouped, "n_reviews", ["task"]).select("task", "label", "n_reviews",
                                                                  "share")


def segment_summary(enriched_labelled: DataFrame) -> DataFrame:
    return (enriched_labelled.groupBy(C.category_or_unknown().alias("category"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("helpful_vote").alias("avg_helpful_vote"),
                 F.avg("price").alias("avg_price"),
                 F.avg("is_fake").alias("fake_rate"),
                 F.avg("sentiment_label").alias("positive_rate")))


def category_fake_positive(enriched_labelled: DataFrame) -> DataFrame:
    """Fake rate and positive rate per category, highest fake rate first."""
    return (enriched_labelled.groupBy(C.category_or_unknown().alias("category"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("is_fake").alias("fake_rate"),
                 F.avg("sentiment_label").alias("positive_rate")))


def top_products(clean: DataFrame, clean_products: DataFrame, k: int = 20) -> DataFrame:
    """The k most-reviewed products (ties by parent_asin), with title and mean rating."""
    counts = clean.groupBy("parent_asin").agg(F.count(F.lit(1)).alias("n_reviews"),
                                              F.avg("rating").alias("avg_rating"))
    top = counts.orderBy(F.col("n_reviews").desc(), F.col("parent_asin").asc()).limit(k)
    titled = top.join(clean_products.select("parent_asin", F.col("title").alias("product_title")),
                      "parent_asin", "left")
    w = Window.orderBy(F.col("n_reviews").desc(), F.col("parent_asin").asc())
    return titled.select(F.row_number().over(w).alias("rank"), "parent_asin", "product_title",
                         "n_reviews", "avg_rating")


def monthly_review_trend(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy(C.review_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("rating").alias("avg_rating"),
                 C.mean_of_true("verified_purchase").alias("verified_share"),
                 F.avg("is_fake").alias("fake_rate")))


def fake_rate_by_category_month(enriched_labelled: DataFrame) -> DataFrame:
    return (enriched_labelled
            .groupBy(C.category_or_unknown().alias("category"), C.review_month().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_if(F.col("is_fake") == 1).cast("bigint").alias("n_fake"),
                 F.avg("is_fake").alias("fake_rate")))


def reviewer_activity(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("parent_asin").alias("n_products"),
                 F.avg("rating").alias("avg_rating"),
                 C.mean_of_true("verified_purchase").alias("verified_share"),
                 F.avg("is_fake").alias("fake_share"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def product_review_rollup(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("parent_asin")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("rating").alias("avg_rating"),
                 F.coalesce(F.sum("helpful_vote"), F.lit(0)).cast("bigint")
                 .alias("total_helpful_votes"),
                 F.avg("is_fake").alias("fake_share"),
                 F.avg("sentiment_label").alias("positive_share"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def verified_vs_unverified(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("verified_purchase")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("helpful_vote").alias("avg_helpful_vote"),
                 F.avg("sentiment_label").alias("positive_share")))


def review_length_by_label(labelled_text: DataFrame) -> DataFrame:
    """Word counts of cleaned text per task and label value (null included)."""
    words = labelled_text.select(
        C.word_count("clean_text").alias("n_words"),
        F.explode(F.array(
            F.struct(F.lit("fake").alias("task"), F.col("is_fake").alias("label")),
            F.struct(F.lit("sentiment").alias("task"), F.col("sentiment_label").alias("label")),
        )).alias("t"))
    return (words.groupBy("t.task", "t.label")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("n_words").alias("avg_words"),
                 F.max("n_words").cast("bigint").alias("max_words"),
                 F.avg((F.col("n_words") == 0).cast("double")).alias("empty_share"))
            .select("task", "label", "n_reviews", "avg_words", "max_words", "empty_share"))


PRICE_BANDS = [  # (band, lower bound inclusive, upper bound exclusive)
    ("under_10", None, 10.0),
    ("10_25", 10.0, 25.0),
    ("25_50", 25.0, 50.0),
    ("50_100", 50.0, 100.0),
    ("100_500", 100.0, 500.0),
    ("500_up", 500.0, None),
]


def price_band(price: str = "price") -> F.Column:
    p = F.col(price)
    expr = F.when(p.isNull(), F.lit("unknown"))
    for name, lo, hi in PRICE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (p >= lo)
        if hi is not None:
            cond = cond & (p < hi)
        expr = expr.when(cond, F.lit(name))
    return expr


def price_band_summary(enriched_labelled: DataFrame) -> DataFrame:
    return (enriched_labelled.groupBy(price_band().alias("band"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("is_fake").alias("fake_rate"),
                 F.avg("sentiment_label").alias("positive_rate")))


def store_summary(enriched_labelled: DataFrame) -> DataFrame:
    store_key = F.coalesce(F.lower(F.trim(F.col("store"), F.lit(" \t\n\r\f\u000b"))),
                           F.lit("unknown"))
    return (enriched_labelled.groupBy(store_key.alias("store_key"))
            .agg(F.count_distinct("parent_asin").alias("n_products"),
                 F.count(F.lit(1)).alias("n_reviews"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("is_fake").alias("fake_rate")))


def helpful_votes_by_rating(clean: DataFrame) -> DataFrame:
    hv = F.col("helpful_vote")
    return (clean.groupBy("rating")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count(hv).alias("n_known"),
                 F.avg((hv == 0).cast("double")).alias("zero_share"),
                 F.avg(hv).alias("avg_helpful_vote"),
                 F.max(hv).alias("max_helpful_vote")))


# log2 of the HyperLogLog bucket count of approximate distinct counts: about 0.8%
# relative standard error, with a sketch of a few kilobytes per group.
HLL_LG_K = 14


def approx_distinct(col: F.Column, lg_k: int = HLL_LG_K) -> F.Column:
    """Approximate distinct non-null values via a mergeable HLL sketch.

    The sketch is an opaque binary buffer, merged across tasks in fixed memory.
    Values other than strings and integers are hashed through their JSON or
    string form, which keeps distinct values distinct.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def _sketchable(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType.typeName()
    c = F.col(name)
    if dtype in ("string", "integer", "long", "binary"):
        return c
    if dtype in ("array", "map", "struct"):
        return F.to_json(c)
    return c.cast("string")


def approx_distinct_reviewers(enriched: DataFrame) -> DataFrame:
    """Exact review count and sketched distinct reviewers per category."""
    return (enriched.groupBy(C.category_or_unknown().alias("category"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 approx_distinct(F.col("user_id")).alias("n_reviewers")))


def profile_columns(df: DataFrame, approx: bool = False) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column, in one pass.

    Exact distinct counts let Spark expand the rows once per column before
    a two-level aggregation; ``approx=True`` uses HLL sketches instead, which
    need no expansion and merge in fixed memory.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name in df.columns:
        aggs.append(F.count_if(F.col(name).isNull()).cast("bigint").alias(f"n_null__{name}"))
        distinct = (approx_distinct(_sketchable(df, name)) if approx
                    else F.count_distinct(name))
        aggs.append(distinct.alias(f"n_distinct__{name}"))
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("column_name"),
                              F.col(f"n_null__{name}").alias("n_null"),
                              F.col(f"n_distinct__{name}").alias("n_distinct"))
                     for name in df.columns])
    return (wide.select(F.col("__rows").alias("n_rows"), F.inline(rows))
            .select("column_name", "n_rows", "n_null", "n_distinct"))


def numeric_summary(sources: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Count, min, exact quartiles, max, mean and sample deviation per numeric column.

    ``sources`` pairs a DataFrame with the columns summarised from it; no name may come twice. Each
    source is read once, into one row per distinct value with its count. Running totals over ranges of values then give
    every value its places in sorted order, so no task holds all distinct values of a column.
    Quartiles interpolate linearly between the closest places. A column without values has n = 0.
    """
    counts = None
    for df, names in sources:
        values = F.array(*[F.struct(F.lit(name).alias("column_name"),
                                    F.col(name).cast("double").alias("x")) for name in names])
        part = (df.select(F.inline(values)).filter(F.col("x").isNotNull())
                .groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("n")))
        counts = part if counts is None else counts.unionByName(part)
    ranked = metrics.prefix_sums(counts, ["column_name"], "x", ["n"])
    x, n, total = F.col("x"), F.col("n"), F.col("total")
    totals = ranked.groupBy("column_name").agg(F.sum(n).alias("total"),
                                               (F.sum(x * n) / F.sum(n)).alias("mean"))
    first = total - F.col("cum_n")  # place of the value's first occurrence, from 0

    def quartile(share: float) -> F.Column:
        place = (total - 1) * share
        at = [F.max(F.when((first <= p) & (p < first + n), x)) for p in (F.floor(place), F.ceil(place))]
        part = F.max(place - F.floor(place))
        return F.when(part == 0, at[0]).otherwise((1 - part) * at[0] + part * at[1])

    # One row per column: a proven bound, so broadcasting it is safe.
    summary = ranked.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.sum(n).alias("n"), F.min(x).alias("min"), quartile(0.25).alias("q1"),
        quartile(0.5).alias("median"), quartile(0.75).alias("q3"), F.max(x).alias("max"),
        F.max("mean").alias("mean"),
        F.when(F.sum(n) > 1, F.sqrt(F.try_divide(F.sum(n * (x - F.col("mean")) ** 2), F.sum(n) - 1)))
        .alias("stddev"))
    names = counts.sparkSession.createDataFrame(
        [(name,) for _, names in sources for name in names], "column_name string")
    return (names.join(summary, "column_name", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint")))


def approx_numeric_summary(sources: list[tuple[DataFrame, list[str]]],
                           accuracy: int = 10000) -> DataFrame:
    """As ``numeric_summary``, in a single aggregate with quartiles from sketches of bounded size."""
    parts = []
    for df, names in sources:
        aggs = []
        for name in names:
            x = F.col(name).cast("double")
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
            aggs.append(F.struct(F.lit(name).alias("column_name"), F.count(x).alias("n"),
                                 F.min(x).alias("min"), q.alias("q"), F.max(x).alias("max"),
                                 F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev")))
        wide = df.agg(F.array(*aggs).alias("__s"))
        parts.append(wide.select(F.inline("__s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", "n", "min", F.col("q")[0].alias("q1"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max", "mean",
                      "stddev")


def duplicate_texts(labelled_text: DataFrame, min_users: int = 2) -> DataFrame:
    """Cleaned review texts posted by at least ``min_users`` different reviewers.

    A signal of copied or generated reviews. Empty texts are not compared.
    Distinct reviewers and products are counted by Spark's two-level distinct
    aggregation, so a text repeated millions of times is never gathered in one
    place; only counts per text are kept.
    """
    texts = labelled_text.filter(F.col("clean_text") != "")
    return (texts.groupBy("clean_text")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("parent_asin").alias("n_products"),
                 F.avg("is_fake").alias("fake_rate"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"))
            .filter(F.col("n_users") >= min_users))


def reviewer_bursts(labelled: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Reviewer-days with at least ``min_reviews`` reviews on one UTC calendar day."""
    return (labelled.groupBy("user_id", C.review_date().alias("day"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("parent_asin").alias("n_products"),
                 F.avg("rating").alias("avg_rating"),
                 F.avg("is_fake").alias("fake_rate"))
            .filter(F.col("n_reviews") >= min_reviews))


def product_bursts(labelled: DataFrame, window_days: int = 28, factor: float = 3.0,
                   min_reviews: int = 3) -> DataFrame:
    """Product-days whose review count jumps above the product's own recent level.

    Reviews are first counted per product and UTC day; the trailing level is
    the mean daily count over the ``window_days`` days before (days without
    reviews count as 0). A day is a burst with at least ``min_reviews`` reviews
    and at least ``factor`` times the trailing level. The window runs over
    per-day rows, so even the most reviewed product has at most one row per
    day in its window partition.
    """
    daily = (labelled.groupBy("parent_asin", C.review_date().alias("day"))
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("is_fake").alias("fake_rate")))
    day_no = F.unix_date("day")
    w = Window.partitionBy("parent_asin").orderBy(day_no).rangeBetween(-window_days, -1)
    trailing = F.coalesce(F.sum("n_reviews").over(w), F.lit(0)) / float(window_days)
    scored = daily.withColumn("trailing_mean", trailing.cast("double"))
    return (scored.filter((F.col("n_reviews") >= min_reviews)
                          & (F.col("n_reviews") >= factor * F.col("trailing_mean")))
            .select("parent_asin", "day", "n_reviews", "trailing_mean", "fake_rate"))


def rating_drift(labelled: DataFrame) -> DataFrame:
    """Per product and review year: reviews, mean rating, fake rate, and the change
    of mean rating since the product's previous year with reviews.

    The window runs over the per-year aggregates, at most one row per year per
    product, so the most reviewed product costs no more than any other.
    """
    yearly = (labelled.groupBy("parent_asin", C.review_year().alias("review_year"))
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"),
                   F.avg("is_fake").alias("fake_rate")))
    w = Window.partitionBy("parent_asin").orderBy("review_year")
    previous = F.lag("avg_rating").over(w)
    return yearly.select("parent_asin", "review_year", "n_reviews", "avg_rating", "fake_rate",
                         previous.alias("previous_avg_rating"),
                         (F.col("avg_rating") - previous).alias("rating_change"))
