"""Structured Streaming jobs over delivered review lines.

Lines arrive as files of (file_name, line_no, landed_at, value) rows, one
file (or folder of files) per landing period, and are read in landing order
(oldest files first, ``maxFilesPerTrigger`` per micro-batch). Progress lives
in the checkpoint folder, so a stopped job restarts where it stopped.

Exactly-once output: every micro-batch writes its results into partitions
keyed by its batch id with dynamic partition overwrite. A batch that is
replayed after a failure rewrites exactly its own partitions, so no line is
lost or counted twice whatever the stops.

* The accepted-line store is partitioned by review month and batch id. The
  clean table is the latest line per review key over the store.
* Daily counts are recomputed after each batch only for the review months
  the batch touched (partition pruning on review month), so a review landing
  weeks late updates its own day, and a re-sent review replaces its older
  line. Months, not days, keep the number of files small when late reviews
  spread a batch over many dates.
* Late-arrival counts are a native streaming aggregation (state kept by
  Spark per landing day).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from veracity.functions import columns as C
from veracity.operators import cleaning, ingest, joins, models
from veracity.sources import json_lines

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
WEEK_MS = 604_800_000
KEY = cleaning.REVIEW_KEY


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of delivered lines from the files landing under ``source_dir``."""
    return (spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(source_dir))


def _reasoned(lines: DataFrame) -> DataFrame:
    parsed = json_lines.read_reviews(lines.withColumn("raw_value", F.col("value")))
    return ingest.with_reason(parsed, ingest.review_line_reason())


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


class ReviewLineStore:
    """Folders of one streaming ingest: accepted lines, quarantine, daily counts and,
    when clean products are given, per-month category counts."""

    def __init__(self, root: str, products: DataFrame | None = None):
        self.root = root.rstrip("/")
        self.accepted = f"{self.root}/accepted"
        self.quarantine = f"{self.root}/quarantine"
        self.daily = f"{self.root}/daily"
        self.categories = f"{self.root}/categories"
        self.checkpoint = f"{self.root}/_progress"
        self.products = products

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reasoned = _reasoned(batch).withColumn("batch_id", F.lit(batch_id))
        reasoned = reasoned.persist()
        try:
            accepted = (reasoned.filter(F.col("reason").isNull())
                        .select(*ingest.REVIEW_FIELDS, "file_name", "line_no", "landed_at",
                                C.review_month().alias("review_month"), "batch_id"))
            _overwrite_partitions(accepted, self.accepted, ["review_month", "batch_id"])
            _overwrite_partitions(ingest.quarantine(reasoned).withColumn("batch_id",
                                                                         F.lit(batch_id)),
                                  self.quarantine, ["batch_id"])
            # Bounded: one value per calendar month present in this batch.
            months = [r[0] for r in accepted.select("review_month").distinct().collect()]
        finally:
            reasoned.unpersist()
        if months:
            touched = (spark.read.parquet(self.accepted)
                       .filter(F.col("review_month").isin([m for m in months if m is not None])
                               | (F.col("review_month").isNull() & F.lit(None in months))))
            latest = ingest.latest_per_key(touched, KEY)
            daily = (latest.groupBy("review_month", C.review_date().alias("day"))
                     .agg(F.count(F.lit(1)).alias("n_reviews"),
                          F.avg("rating").alias("avg_rating")))
            _overwrite_partitions(daily, self.daily, ["review_month"])
            if self.products is not None:
                labelled = cleaning.with_labels(joins.enrich_reviews(latest, self.products))
                by_category = (labelled.groupBy("review_month",
                                                C.category_or_unknown().alias("category"))
                               .agg(F.count(F.lit(1)).alias("n_reviews"),
                                    F.count_if(F.col("is_fake") == 1).cast("bigint")
                                    .alias("n_fake"),
                                    F.count("is_fake").alias("n_labelled")))
                _overwrite_partitions(by_category, self.categories, ["review_month"])

    def clean_reviews(self, spark: SparkSession) -> DataFrame:
        """The delivery's clean reviews so far: the latest accepted line per key."""
        store = spark.read.parquet(self.accepted)
        return ingest.latest_per_key(store, KEY).select(*ingest.REVIEW_FIELDS, "file_name",
                                                        "line_no", "landed_at")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine).select(*ingest.LINE_ID, "value", "reason")

    def daily_counts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.daily).select("day", "n_reviews", "avg_rating")

    def category_fake_rate(self, spark: SparkSession) -> DataFrame:
        """Current fake rate per category, summed from the per-month counts."""
        counts = spark.read.parquet(self.categories)
        return (counts.groupBy("category")
                .agg(F.sum("n_reviews").cast("bigint").alias("n_reviews"),
                     F.sum("n_fake").cast("bigint").alias("n_fake"),
                     F.try_divide(F.sum("n_fake"), F.sum("n_labelled")).cast("double")
                     .alias("fake_rate")))


def run_review_ingest(lines: DataFrame, store: ReviewLineStore) -> StreamingQuery:
    """Processes every line available now, batch by batch, then stops; progress is
    saved so the next run starts after the last committed batch."""
    query = (lines.writeStream.foreachBatch(store.write_batch)
             .option("checkpointLocation", store.checkpoint)
             .trigger(availableNow=True).start())
    return _run(query)


def late_arrival_counts(lines: DataFrame) -> DataFrame:
    """Streaming aggregate per landing day of accepted lines: how many, how many
    written more than a week before landing, and the largest delay in days."""
    accepted = _reasoned(lines).filter(F.col("reason").isNull())
    delay_ms = F.unix_millis(F.col("landed_at")) - F.col("timestamp")
    return (accepted.groupBy(C.utc_day("landed_at").alias("landed_day"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(delay_ms > WEEK_MS).cast("bigint").alias("n_late"),
                 F.max(F.floor(delay_ms / C.MS_PER_DAY)).cast("bigint").alias("max_delay_days")))


def run_late_arrivals(lines: DataFrame, root: str) -> StreamingQuery:
    """Keeps the complete per-day table up to date in ``root``/late after each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/late")

    query = (late_arrival_counts(lines).writeStream.outputMode("complete")
             .foreachBatch(write).option("checkpointLocation", f"{root}/_late_progress")
             .trigger(availableNow=True).start())
    return _run(query)


def scored_lines(lines: DataFrame, model: PipelineModel, products: DataFrame) -> DataFrame:
    """Each accepted line cleaned, enriched with clean products and scored."""
    accepted = _reasoned(lines).filter(F.col("reason").isNull())
    enriched = joins.enrich_reviews(accepted, products).withColumn("clean_text",
                                                                   C.clean_text("text"))
    keep = [*KEY, "file_name", "line_no", "landed_at", C.label_fake().alias("is_fake")]
    return models.score(model, enriched, keep)


def run_scoring(lines: DataFrame, model_path: str, products: DataFrame, root: str) -> StreamingQuery:
    model = models.load_model(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), f"{root}/scored",
                              ["batch_id"])

    query = (scored_lines(lines, model, products).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{root}/_score_progress")
             .trigger(availableNow=True).start())
    return _run(query)


def latest_scores(spark: SparkSession, root: str) -> DataFrame:
    """One row per review key: the score of its latest line."""
    scored = spark.read.parquet(f"{root}/scored")
    return ingest.latest_per_key(scored, KEY).select(*KEY, "is_fake", "score", "prediction")
