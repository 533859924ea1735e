"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

They read ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``pages`` (page_id, url,
html) and return one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veracity.llm.edit_fingerprints import edited_fingerprints
from veracity.llm.filter_audit import audit_filters, text_failures
from veracity.llm.near_duplicates import near_duplicates
from veracity.llm.packing import pack_sequences, token_pieces
from veracity.llm.page_text import page_text
from veracity.llm.piece_tokens import piece_tokens
from veracity.llm.quality_classifier import fit_quality_classifier, score_quality
from veracity.llm.quality_rules import apply_quality_rules, fit_quality_rules
from veracity.llm.repeated_passages import remove_repeats
from veracity.llm.secrets import find_secrets, fit_string_models, labelled_strings
from veracity.llm.sharding import reshard
from veracity.llm.token_alignment import align_tokens
from veracity.llm.web_archive import capture_history, captures, write_archives
from veracity.session import scratch_path
from veracity.sources.tables import read_table, table_path


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no classifier learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by pattern, all spans, and a digest of those
    that fixed patterns find."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, fit_string_models(labelled_strings(docs))).select("doc_id", "secrets")
    return found.select(
        "doc_id", *(_count(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), _count(F.col("secrets"), "random").alias("n_random"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be marked as good, learned from three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_quality(docs, fit_quality_classifier(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that also occur elsewhere."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), 200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The capture history of all pages, read back from WARC archives written to the shared folder.

    The table has no capture times; all pages get the same one.
    """
    folder = scratch_path(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder, "2024-01-01T00:00:00Z")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return capture_history(captures(spark, folder), partitions).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=3, percent=85)


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents fixed rules and learned trees keep, with the statistics they look at."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_quality_rules(docs, fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as ids of SentencePiece pieces, and whether decoding restores it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_tokens(read_table(spark, tables_dir, "documents"), model)


def visible_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text that a reader of each page sees."""
    return page_text(read_table(spark, tables_dir, "pages"))


def edit_fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and an edited copy, and their likeness."""
    docs = read_table(spark, tables_dir, "documents")
    written = {c: F.concat_ws("", F.transform(c, lambda h: F.lpad(F.right(F.hex(h), F.lit(8)), 8, "0")))
               for c in ("fingerprint", "edited_fingerprint")}
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return edited_fingerprints(docs, slots).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        *(w.alias(c) for c, w in written.items()), "near_edited", "near_next")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in each document, and how usual those links are."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                        os.path.join(folder, "piece_bpe_32k.model"), scratch_path(spark, "aligned")).drop("groups")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    return audit_filters(text_failures(read_table(spark, tables_dir, "documents")),
                         read_table(spark, tables_dir, "labels"))


def balanced_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """The shard of each document after the table's files are resharded to near equal sizes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return reshard(docs, F.col("_metadata.file_path"), shards, scratch_path(spark, "shards")).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
