"""Text features of reviews: words, stop-word removal, term counts and TF-IDF.

Tokens come from the cleaned text (single spaces between words), so a plain
split at ' ' is exact. A review's terms are counted within its row. Document
frequencies are an aggregate on the term, joined back by term.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.session import shared_root

MAX_STOP_WORDS = 100_000
# Terms whose document frequencies every task holds while it weights terms.
COMMON_TERMS = 100_000


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The stop-word list as a Python list, for the StopWordsRemover stage.

    The list is a small fixed vocabulary; it is checked against a hard bound
    before it is brought to the driver.
    """
    n = stop_words.count()
    if n > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list has {n} entries, more than {MAX_STOP_WORDS}")
    return sorted({r[0] for r in stop_words.select(column).collect() if r[0] is not None})


def tokenize(df: DataFrame, text_col: str = "clean_text", out: str = "tokens") -> DataFrame:
    return df.withColumn(out, C.word_tokens(text_col))


def remove_stop_words(df: DataFrame, words: list[str], tokens_col: str = "tokens",
                      out: str = "words") -> DataFrame:
    """Drops tokens equal to a listed word (exact match), keeping order and repeats."""
    remover = StopWordsRemover(inputCol=tokens_col, outputCol=out, stopWords=words,
                               caseSensitive=True)
    return remover.transform(df)


def explode_terms(df: DataFrame, keep: list, words_col: str = "words") -> DataFrame:
    """One row per word. ``explode_outer`` plus a filter on the word, rather than
    ``explode``: the latter makes Spark infer ``size(words) > 0`` and push it below
    the projection, which would evaluate the text cleaning once more per row."""
    exploded = df.select(*keep, F.explode_outer(words_col).alias("term"))
    return exploded.filter(F.col("term").isNotNull())


def term_frequencies(df: DataFrame, key: list[str], words_col: str = "words") -> DataFrame:
    """One row per review and distinct term with its count ``tf``.

    Each review is counted on its own: equal words are neighbours once sorted, so a term's count is
    the distance to where the next one starts. No rows are grouped, shuffled or spilled for it.
    ``key`` must be unique, as it is for de-duplicated reviews.
    """
    ordered = df.select(*key, F.array_sort(words_col).alias("__words"))
    at = F.sequence(F.lit(0), F.size("__words") - 1)
    first = F.filter(at, lambda i: (i == 0) | (F.get("__words", i) != F.get("__words", i - 1)))
    starts = ordered.withColumn("__starts", F.when(F.size("__words") > 0, first))
    counts = F.transform("__starts", lambda start, n: F.struct(
        F.get("__words", start).alias("term"),
        (F.coalesce(F.get("__starts", n + 1), F.size("__words")) - start).cast("bigint").alias("tf")))
    # An outer explode with a filter, for the reason given at explode_terms.
    return (starts.select(*key, F.explode_outer(counts).alias("__count"))
            .where(F.col("__count").isNotNull()).select(*key, "__count.term", "__count.tf"))


def document_frequencies(tf: DataFrame) -> DataFrame:
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def tfidf_weights(tf: DataFrame, n_documents: int) -> DataFrame:
    """``weight = tf * ln((N + 1) / (df + 1))`` with N the corpus size.

    Few terms make up most of the rows. Their document frequencies are sent to the rows, so that
    only rows of rarer terms are shuffled to meet theirs.
    """
    shared_root(tf.sparkSession)
    dfs = document_frequencies(tf).checkpoint()
    common = dfs.orderBy(F.desc("df"), "term").limit(COMMON_TERMS)
    met = tf.join(F.broadcast(common), "term", "left")
    found = met.where(F.col("df").isNotNull())
    if dfs.count() > COMMON_TERMS:
        rare = dfs.join(F.broadcast(common.select("term")), "term", "left_anti")
        found = found.unionByName(met.where(F.col("df").isNull()).drop("df").join(rare, "term"))
    return found.withColumn("weight", F.col("tf") * F.log((F.lit(n_documents) + 1) / (F.col("df") + 1)))


def term_lift(df: DataFrame, label_col: str = "is_fake", words_col: str = "words",
              k: int = 25) -> DataFrame:
    """Terms whose presence best separates label 1 from label 0, top k by lift.

    share_1 and share_0 are the shares of reviews of each class containing the
    term (each review counts once per term); lift = share_1 - share_0.
    """
    labelled = df.filter(F.col(label_col).isNotNull())
    totals = labelled.agg(F.count_if(F.col(label_col) == 1).alias("n1"),
                          F.count_if(F.col(label_col) == 0).alias("n0")).first()
    n1, n0 = int(totals["n1"]), int(totals["n0"])
    present = explode_terms(labelled.withColumn("__distinct", F.array_distinct(words_col)),
                            [F.col(label_col).alias("label")], "__distinct")
    counts = present.groupBy("term").agg(F.count_if(F.col("label") == 1).alias("c1"),
                                         F.count_if(F.col("label") == 0).alias("c0"))
    share1 = (F.col("c1") / F.lit(n1)) if n1 else F.lit(0.0)
    share0 = (F.col("c0") / F.lit(n0)) if n0 else F.lit(0.0)
    scored = counts.select("term", share1.cast("double").alias("share_fake"),
                           share0.cast("double").alias("share_authentic"))
    scored = scored.withColumn("lift", F.col("share_fake") - F.col("share_authentic"))
    top = scored.orderBy(F.col("lift").desc(), F.col("term").asc()).limit(k)
    w = Window.orderBy(F.col("lift").desc(), F.col("term").asc())
    return top.select(F.row_number().over(w).alias("rank"), "term", "share_fake",
                      "share_authentic", "lift")
