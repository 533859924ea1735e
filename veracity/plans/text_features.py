"""Jobs building the words, term counts and TF-IDF weights of clean reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.operators import cleaning, models, text
from veracity.plans.review_data import ReviewData
from veracity.session import scratch_path
from veracity.sources import reports

KEY = cleaning.REVIEW_KEY


def _words(data: ReviewData, extra: list[str] | None = None) -> DataFrame:
    base = data.with_clean_text(data.labelled).select(*KEY, *(extra or []), "clean_text")
    tokens = text.tokenize(base)
    return text.remove_stop_words(tokens, text.stop_word_list(data.stop_words))


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each clean review's normalised text."""
    data = ReviewData(spark, tables_dir)
    return text.tokenize(data.with_clean_text(data.clean).select(*KEY, "clean_text")) \
        .select(*KEY, "tokens")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean review's words without the listed stop words."""
    return _words(ReviewData(spark, tables_dir)).select(*KEY, "words")


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each remaining word in each clean review."""
    return text.term_frequencies(_words(ReviewData(spark, tables_dir)), KEY)


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every review term; N counts all clean reviews, empty ones included.

    The words of every review are written once to the shared folder, as compressed
    Parquet, so the corpus size, term counts and document frequencies all read them
    instead of repeating de-duplication and text cleaning.
    """
    words = _words(ReviewData(spark, tables_dir)).select(*KEY, "words")
    words = spark.read.parquet(reports.write_table(words, scratch_path(spark, "review_words"), rebalance=False))
    n_documents = words.count()
    tf = text.term_frequencies(words, KEY)
    return text.tfidf_weights(tf, n_documents).select(*KEY, "term", "tf", "df", "weight")


def top_terms_by_class(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Words whose presence most separates fake from authentic reviews."""
    words = _words(ReviewData(spark, tables_dir), ["is_fake"])
    return text.term_lift(words, "is_fake", "words", k)


def combined_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata values followed by TF-IDF text weights, as fitted for fake-review models:
    price (training mean for missing), votes, verified flag, then hashed TF-IDF with
    document frequencies from training rows. One row per labelled review; the
    vector stays sparse."""
    data = ReviewData(spark, tables_dir)
    spec = models.FeatureSpec("fake", "combined", text.stop_word_list(data.stop_words))
    examples = models.examples(data.modelling, "fake")
    examples = models.counted_rows(examples, spec, [*KEY, "is_train", "is_fake"])
    feature_model = models.fit_feature_model(examples.filter(F.col("is_train")), spec)
    return models.feature_rows(feature_model, examples, [*KEY, "is_train", "is_fake"])
