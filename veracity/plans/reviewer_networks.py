"""Jobs that look for reviewers who act together, with reference SQL for what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import cleaning, reviewer_links
from veracity.plans import landing, review_sql
from veracity.plans.review_data import ReviewData
from veracity.session import shared_root
from veracity.sources import tables

# Shorter texts are stock phrases that many reviewers write on their own.
MIN_COPIED_WORDS = 5


def similar_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of reviewers who reviewed nearly the same products, a sign of coordinated reviewing.

    Counts the products of valid reviews and of the older reviews kept without text.
    """
    recent = cleaning.valid_reviews(ReviewData(spark, tables_dir).validated)
    older = tables.archived_reviews(spark, tables_dir).where(~F.col("parent_asin").rlike(r"(?U)^\s*$"))
    key = ["user_id", "parent_asin"]
    return reviewer_links.similar_reviewers(recent.select(*key).unionByName(older.select(*key)))


def copied_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of reviewers connected through copied texts, in the dump merged with the delivery."""
    text = C.clean_text("text")
    reviews = landing.upsert_review_lines(spark, tables_dir).select("user_id", text.alias("clean_text"))
    copied = F.when(C.word_count("clean_text") >= MIN_COPIED_WORDS, F.col("clean_text"))
    return reviewer_links.copying_groups(reviews.select("user_id", copied.alias("copied_text")))


def suspicious_deliveries(reviews: DataFrame) -> DataFrame:
    """Delivered reviews that are potentially fake or copy a text that others posted first.

    ``reviews`` are those of a merged review table, with their ``source``. First posters are all who
    posted a text at its earliest known time; ``copied_from`` names the one with the smallest id.
    """
    # Each text is cleaned once, for its word count and its name.
    long_text = F.get(F.transform(F.array(C.clean_text("text")), lambda t: F.when(
        C.word_count(t) >= MIN_COPIED_WORDS, F.sha2(t, 256))), F.lit(0))
    reviews = reviews.select(*cleaning.REVIEW_KEY, "parent_asin", "source", C.label_fake().alias("is_fake"),
                             long_text.alias("text_id"))
    # Written, as both joins below need it. Short texts stay in, for a filter on text_id would clean each text twice.
    shared_root(reviews.sparkSession)
    own = (reviews.where("timestamp IS NOT NULL").groupBy("text_id", "user_id")
           .agg(F.min("timestamp").alias("own_first")).checkpoint())
    first = own.groupBy("text_id").agg(F.min(F.struct("own_first", "user_id")).alias("first"))
    delivered = (reviews.where(F.col("source") == "delivery").join(first, "text_id", "left")
                 .join(own, ["text_id", "user_id"], "left"))
    copied = F.col("first").isNotNull() & ~F.col("own_first").eqNullSafe(F.col("first.own_first"))
    return delivered.withColumn("is_copied", copied).where((F.col("is_fake") == 1) | F.col("is_copied")).select(
        *cleaning.REVIEW_KEY, "parent_asin", "is_fake", "is_copied",
        F.when(F.col("is_copied"), F.col("first.user_id")).alias("copied_from"))


def moderation_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly delivered reviews that a moderator should see, checked against all reviews known so far."""
    return suspicious_deliveries(landing.upsert_review_lines(spark, tables_dir))


SIMILAR_REVIEWERS = f"""
WITH reviewed AS (
  SELECT user_id, parent_asin FROM ({review_sql.VALIDATED_REVIEWS}) WHERE reject_reason IS NULL
  UNION SELECT user_id, parent_asin FROM archive_reviews WHERE trim(parent_asin) != ''),
sizes AS (SELECT user_id, count(*) AS n FROM reviewed GROUP BY 1 HAVING count(*) >= 3),
kept AS (SELECT * FROM reviewed JOIN sizes USING (user_id)),
common AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.n AS n_a, b.n AS n_b, count(*) AS n_common
  FROM kept a JOIN kept b ON a.parent_asin = b.parent_asin AND a.user_id < b.user_id
  GROUP BY ALL)
SELECT *, n_common / (n_a + n_b - n_common) AS jaccard FROM common
WHERE 5 * n_common >= 4 * (n_a + n_b - n_common)
"""

COPIED_REVIEW_GROUPS = f"""
WITH RECURSIVE merged AS ({review_sql.UPSERTED_REVIEWS}),
cleaned AS (
  SELECT user_id, trim(regexp_replace(regexp_replace(lower(coalesce(text, '')), '</?[a-z][^>]*>', ' ', 'g'),
                                      '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) AS t FROM merged),
posts AS (SELECT DISTINCT user_id, t FROM cleaned WHERE len(string_split(t, ' ')) >= 5),
copied AS (SELECT t FROM posts GROUP BY t HAVING count(*) > 1),
shared AS (SELECT user_id, t FROM posts SEMI JOIN copied USING (t)),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM shared a JOIN shared b USING (t)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS user_id, min(b) AS group_id FROM reached GROUP BY 1)
SELECT user_id, group_id, n_reviewers, n_texts FROM groups
JOIN (SELECT group_id, count(DISTINCT user_id) AS n_reviewers, count(DISTINCT t) AS n_texts
      FROM groups JOIN shared USING (user_id) GROUP BY 1) USING (group_id)
"""
