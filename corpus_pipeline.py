"""Prepares a document table for language-model training, stage by stage.

Every stage takes (spark, docs, tables_dir), where docs has the columns of ``documents``, and
returns such a table again. The last one returns the places of all pieces in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.llm.jobs import held_out
from veracity.llm.near_duplicates import near_duplicates
from veracity.llm.packing import pack_sequences, token_pieces
from veracity.llm.quality_classifier import fit_quality_classifier, score_quality
from veracity.llm.repeated_passages import remove_repeats
from veracity.llm.secrets import find_secrets, fit_string_models, labelled_strings, mask_secrets
from veracity.session import scratch_path
from veracity.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows in one column, so that no column of docs can clash with a new one."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "doc_id", "text")


def _with_text(rows: DataFrame, row: str, text: Column) -> DataFrame:
    """The documents again, with a new text and its length."""
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return rows.withColumn("new_text", text).select(*(new.get(c, F.col(row)[c]).alias(c) for c in rows.schema[row].dataType.names))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    model = fit_quality_classifier(docs, labels)
    return score_quality(_rows(docs).drop("doc_id"), model).where("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group with 80 % common five-word shingles.

    Documents without an id are in no group, and all stay.
    """
    kept = near_duplicates(docs, size=5, percent=80).where("kept").select(F.col("doc_id").alias("kept_id"))
    unique = _rows(docs).join(kept, F.col("doc_id") == F.col("kept_id"), "left_semi").select("row.*")
    return unique.union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 200 bytes and more that occur elsewhere; whole characters stay whole."""
    others = F.struct(*(F.col(f"`{c}`") if c != "text" else F.lit("").alias(c) for c in docs.columns))
    rows = docs.select("doc_id", "text", others.alias("row"))
    cut = remove_repeats(rows, 200, carry="row", whole_characters=True)
    return _with_text(cut, "carried", F.col("kept").cast("string"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every credential by a mask."""
    found = find_secrets(_rows(docs), fit_string_models(labelled_strings(docs)))
    return _with_text(found, "row", mask_secrets(F.col("text"), F.col("secrets")))


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places all documents, tokenised, in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(token_pieces(docs, tokenizer))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over ``documents``, writing each one's result to the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
