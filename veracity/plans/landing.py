"""Jobs that land clean tables, ingest deliveries and merge them into the tables.

Output folders default to fresh folders under the shared checkpoint root;
pass ``output_dir`` to land elsewhere. Every job returns what it wrote, read
back from storage.
"""

from __future__ import annotations

from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import cleaning, explore, ingest, joins, models
from veracity.plans.review_data import ReviewData
from veracity.session import scratch_path, shared_root
from veracity.sources import catalog, json_lines, reports, versioned

KEY = cleaning.REVIEW_KEY
CLEAN_REVIEW_COLUMNS = ["user_id", "parent_asin", "asin", "timestamp", "rating", "helpful_vote",
                        "verified_purchase", "title", "text", "images"]


def _out(spark, output_dir, name):
    return output_dir or scratch_path(spark, name)


def land_clean_reviews(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Validated, de-duplicated reviews landed partitioned by review year; rejected
    rows go to a quarantine table with their reason."""
    out = _out(spark, output_dir, "clean_reviews")
    data = ReviewData(spark, tables_dir)
    # The quarantine is a filtered scan (validation is a per-row expression),
    # so writing it separately costs one extra pass over the dump, no shuffle.
    reports.write_table(cleaning.rejected_reviews(data.validated), f"{out}/quarantine")
    clean = data.clean.select(*CLEAN_REVIEW_COLUMNS).withColumn("review_year", C.review_year())
    reports.write_table(clean, f"{out}/reviews", ["review_year"])
    return spark.read.parquet(f"{out}/reviews").select(*CLEAN_REVIEW_COLUMNS, "review_year")


def land_clean_products(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Clean products with leaf category and brand, landed as a table."""
    out = _out(spark, output_dir, "clean_products")
    products = ReviewData(spark, tables_dir).clean_products
    table = products.select("*", *cleaning.flattened_columns({"brand": "Brand"}))
    reports.write_table(table, f"{out}/products")
    return spark.read.parquet(f"{out}/products")


def build_labelled_reviews(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           reviews: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """The modelling table: every enriched clean review labelled for both tasks,
    defaults filled after labelling, cleaned text and the train/test flag.

    ``reviews`` and ``products`` may pass the clean tables if they are landed already."""
    out = _out(spark, output_dir, "labelled_reviews")
    data = ReviewData(spark, tables_dir)
    if reviews is not None:
        data.clean = reviews.select(*CLEAN_REVIEW_COLUMNS)
    if products is not None:
        data.written_products = products
    # The rows come sized from the join with products; another shuffle would only move them again.
    reports.write_table(data.modelling, f"{out}/labelled", rebalance=False)
    return spark.read.parquet(f"{out}/labelled")


def _parsed_review_lines(lines: DataFrame) -> DataFrame:
    parsed = json_lines.read_reviews(lines.withColumn("raw_value", F.col("value")))
    return ingest.with_reason(parsed, ingest.review_line_reason())


def _parsed_product_lines(lines: DataFrame) -> DataFrame:
    parsed = json_lines.read_products(lines.withColumn("raw_value", F.col("value")))
    return ingest.with_reason(parsed, ingest.product_line_reason())


def ingest_review_lines(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Delivered review lines: bad lines quarantined with their reason, the latest
    line per review kept, the clean delivery table written."""
    out = _out(spark, output_dir, "review_delivery")
    # Parsed once for both outputs: the quarantine and the clean table.
    reasoned = _parsed_review_lines(ReviewData(spark, tables_dir).review_lines).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        reports.write_table(ingest.quarantine(reasoned), f"{out}/quarantine")
        clean = ingest.delivery_clean_reviews(reasoned.filter(F.col("reason").isNull()))
        reports.write_table(clean, f"{out}/reviews")
    finally:
        reasoned.unpersist()
    return spark.read.parquet(f"{out}/reviews")


def ingest_product_lines(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Delivered product lines: bad lines quarantined, latest line per product kept."""
    out = _out(spark, output_dir, "product_delivery")
    reasoned = _parsed_product_lines(ReviewData(spark, tables_dir).product_lines).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        reports.write_table(ingest.quarantine(reasoned), f"{out}/quarantine")
        clean = ingest.delivery_clean_products(reasoned.filter(F.col("reason").isNull()))
        reports.write_table(clean, f"{out}/products")
    finally:
        reasoned.unpersist()
    return spark.read.parquet(f"{out}/products")


LOADED_REVIEW_COLUMNS = ["line_no", "user_id", "asin", "timestamp", "parent_asin", "rating",
                         "helpful_vote", "verified_purchase", "title", "text"]


def load_dump_files(spark: SparkSession, reviews_path: str, products_path: str,
                    output_dir: str | None = None) -> DataFrame:
    """Loads the raw JSON-lines dumps of reviews and products from their paths.

    Rejected lines of both go to quarantine tables with their line number, text and reason. Of each
    review and each product the best line stays, and both clean tables are written. Returns the
    clean reviews with the number of their line and their product's price and category.
    """
    out = _out(spark, output_dir, "loaded_dumps")
    lines = json_lines.read_line_files(spark, reviews_path)
    reviews = _parsed_review_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    lines = json_lines.read_line_files(spark, products_path)
    products = _parsed_product_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reports.write_table(ingest.quarantine(reviews), f"{out}/quarantine/reviews")
        reports.write_table(ingest.quarantine(products), f"{out}/quarantine/products")
        clean = cleaning.dedupe_reviews(reviews.filter(F.col("reason").isNull()), ["line_no"])
        reports.write_table(clean.select(*LOADED_REVIEW_COLUMNS), f"{out}/reviews")
        priced = products.filter(F.col("reason").isNull()).withColumnRenamed("price_raw", "price")
        reports.write_table(cleaning.dedupe_products(priced), f"{out}/products")
    finally:
        reviews.unpersist()
        products.unpersist()
    clean, priced = (spark.read.parquet(f"{out}/{name}") for name in ("reviews", "products"))
    return joins.enrich_reviews(clean, priced).select(*LOADED_REVIEW_COLUMNS, "price", "main_category")


UPSERT_REVIEW_COLUMNS = ["user_id", "asin", "timestamp", "parent_asin", "rating", "helpful_vote",
                         "verified_purchase", "title", "text"]
UPSERT_PRODUCT_COLUMNS = ["parent_asin", "title", "main_category", "store", "price",
                          "categories", "details"]


def merge_review_delivery(spark: SparkSession, table_root: str, delivery: DataFrame) -> DataFrame:
    """Replaces the clean review table under ``table_root`` by its merge with the
    delivery and returns the new current table."""
    merged = ingest.merge_by_key(versioned.read_current(spark, table_root).drop("source"),
                                 delivery, KEY, UPSERT_REVIEW_COLUMNS)
    versioned.commit(merged, table_root)
    return versioned.read_current(spark, table_root)


def merge_product_delivery(spark: SparkSession, table_root: str, delivery: DataFrame) -> DataFrame:
    merged = ingest.merge_by_key(versioned.read_current(spark, table_root).drop("source"),
                                 delivery, cleaning.PRODUCT_KEY, UPSERT_PRODUCT_COLUMNS)
    versioned.commit(merged, table_root)
    return versioned.read_current(spark, table_root)


def upsert_review_lines(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """The clean review table (from the dump) merged with the delivery's clean reviews."""
    out = _out(spark, output_dir, "review_table")
    data = ReviewData(spark, tables_dir)
    root = f"{out}/reviews"
    if versioned.current_version(spark, root) is None:
        versioned.commit(data.clean.select(*UPSERT_REVIEW_COLUMNS,
                                           F.lit("dump").alias("source")), root)
    delivery = ingest_review_lines(spark, tables_dir, f"{out}/delivery")
    return merge_review_delivery(spark, root, delivery)


def upsert_product_lines(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """The clean product table merged with the delivery's products."""
    out = _out(spark, output_dir, "product_table")
    data = ReviewData(spark, tables_dir)
    root = f"{out}/products"
    if versioned.current_version(spark, root) is None:
        versioned.commit(data.clean_products.select(*UPSERT_PRODUCT_COLUMNS,
                                                    F.lit("dump").alias("source")), root)
    delivery = ingest_product_lines(spark, tables_dir, f"{out}/delivery")
    return merge_product_delivery(spark, root, delivery)


def _day_version(day: date) -> int:
    """The day's digits and a 0, so that ``_day_version(day) + 1`` comes before the next day."""
    return int(day.strftime("%Y%m%d0"))


def find_changes(spark: SparkSession, table_root: str, delivered: DataFrame, before: int) -> tuple[DataFrame, dict]:
    """Says of delivered reviews what each changes in the table, and how many rows the table's years have.

    ``delivered`` has the clean reviews of one or more landing days, with their ``landing_day``. A review
    is compared with the one that the last earlier landing day brought for its key, or else with the
    table's, as of the versions below ``before``. So the table is searched once for all days. The new
    column ``kind`` is INSERTED, UPDATED or, if nothing changes, null.
    """
    stored = versioned.read_stored(spark, table_root, "review_year", before=before)
    years = [r.review_year for r in delivered.select("review_year").distinct().collect()]
    same_year = F.col("review_year").isin([y for y in years if y is not None])
    stored = stored.where(same_year | F.col("review_year").isNull() if None in years else same_year)
    sizes = {r["review_year"]: r["count"] for r in
             stored.where(F.col("kind") != versioned.UPDATED).groupBy("review_year").count().collect()}
    # Only the few rows that may have a delivered key go on to the comparison.
    hashes = delivered.select(F.xxhash64(*KEY).alias("key_hash"))
    near = stored.withColumn("key_hash", F.xxhash64(*KEY)).join(hashes, "key_hash", "left_semi")
    known = near.select(*UPSERT_REVIEW_COLUMNS, "review_year", "version", F.lit(None).cast("date").alias("landing_day"))
    # Stored rows have no landing day and so come first.
    in_order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("landing_day"), "version")
    compared = (known.unionByName(delivered, allowMissingColumns=True)
                .withColumn("earlier", F.lag(F.struct(*UPSERT_REVIEW_COLUMNS)).over(in_order))
                .where(F.col("landing_day").isNotNull()))
    equal = F.lit(True)
    for c in UPSERT_REVIEW_COLUMNS:
        equal = equal & F.col(c).eqNullSafe(F.col("earlier")[c])
    kind = F.when(F.col("earlier").isNull(), versioned.INSERTED).when(~equal, versioned.UPDATED)
    return compared.select("landing_day", *UPSERT_REVIEW_COLUMNS, "review_year", kind.alias("kind")), sizes


def merge_landing_day(spark: SparkSession, table_root: str, delivery: DataFrame, day: date,
                      sizes: dict[int | None, int] | None = None) -> list[tuple]:
    """Merges one day's clean reviews into the table, writing only to the review years they change.

    The day is merged with the table as the days before left it, and its date is the version of what
    it writes: repeating a day leaves the same table. Only new and changed reviews are written, so a
    day takes the space of its delivery, not of the years. Returns (day, review year, inserted,
    updated, unchanged, rows of the year afterwards).

    With ``sizes``, the rows of each year before this day, ``delivery`` comes from ``find_changes``.
    """
    version = _day_version(day)
    if sizes is None:
        shared_root(spark)
        delivery, sizes = find_changes(spark, table_root, delivery.withColumn("landing_day", F.lit(day)), version)
        delivery = delivery.checkpoint()
    counts = delivery.groupBy("review_year").agg(
        F.count_if(F.col("kind") == versioned.INSERTED).alias("n_inserted"),
        F.count_if(F.col("kind") == versioned.UPDATED).alias("n_updated"),
        F.count_if(F.col("kind").isNull()).alias("n_unchanged")).collect()
    if any(r.n_inserted + r.n_updated for r in counts):
        changes = delivery.where(F.col("kind").isNotNull()).drop("landing_day").hint("rebalance", "review_year", "kind")
        versioned.change_parts(changes, table_root, "review_year", version)
    return [(day, r.review_year, r.n_inserted, r.n_updated, r.n_unchanged, sizes.get(r.review_year, 0) + r.n_inserted)
            for r in counts]


def replace_changed_years(spark: SparkSession, table_root: str, years: list[int | None], day: date) -> None:
    """Replaces review years by their rows as merged up to ``day``, so that readers need no earlier version."""
    version = _day_version(day) + 1
    merged = versioned.read_parts(spark, table_root, "review_year", before=version)
    in_years = F.col("review_year").isin([y for y in years if y is not None])
    merged = merged.where(in_years | F.col("review_year").isNull() if None in years else in_years)
    versioned.replace_parts(merged.hint("rebalance", "review_year"), table_root, "review_year", version)


def daily_review_merges(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merges the delivery into the clean review table one landing day at a time, oldest first.

    Each day's changes are in the table before the next day is merged; after the last one, the changed
    years are replaced once. Returns what each day changed in each review year. Run again with the
    same ``output_dir``, it goes through the same days and leaves the same table.
    """
    out = _out(spark, output_dir, "daily_merges")
    data = ReviewData(spark, tables_dir)
    root = f"{out}/reviews"
    clean = data.clean.select(*UPSERT_REVIEW_COLUMNS, C.review_year().alias("review_year"))
    versioned.replace_parts(clean.hint("rebalance", "review_year"), root, "review_year", 0)
    accepted = (_parsed_review_lines(data.review_lines).where(F.col("reason").isNull())
                .withColumn("landing_day", C.utc_day("landed_at")))
    delivered = ingest.latest_per_key(accepted, ["landing_day", *KEY]).select(
        "landing_day", *UPSERT_REVIEW_COLUMNS, C.review_year().alias("review_year"))
    reports.write_table(delivered, f"{out}/delivered", ["landing_day"])
    delivered = spark.read.parquet(f"{out}/delivered")
    days = [r.landing_day for r in delivered.select("landing_day").distinct().orderBy("landing_day").collect()]
    changes = []
    if days:
        compared, sizes = find_changes(spark, root, delivered, _day_version(days[0]))
        reports.write_table(compared, f"{out}/compared", ["landing_day"])
        compared = spark.read.parquet(f"{out}/compared")
        for day in days:
            merged = merge_landing_day(spark, root, compared.where(F.col("landing_day") == day), day, sizes)
            sizes |= {year: n_after for _, year, *_, n_after in merged}
            changes += merged
    changed = list({year for _, year, inserted, updated, _, _ in changes if inserted + updated})
    if changed:
        replace_changed_years(spark, root, changed, days[-1])
    return spark.createDataFrame(changes, "landing_day date, review_year int, n_inserted bigint, n_updated bigint, "
                                          "n_unchanged bigint, n_after bigint")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per reject reason ('accepted' for none) of the dump and of the delivery."""
    data = ReviewData(spark, tables_dir)
    dump = data.validated.select(F.lit("dump").alias("source"),
                                 F.coalesce("reject_reason", F.lit("accepted")).alias("reason"))
    lines = _parsed_review_lines(data.review_lines).select(
        F.lit("delivery").alias("source"), F.coalesce("reason", F.lit("accepted")).alias("reason"))
    return (dump.unionByName(lines).groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Runs analyst SQL over the given tables, registered as temporary views."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# An example of the analyst SQL the landed tables serve: per category and
# year, review volume, fake share and how many products draw the reviews.
CATEGORY_YEAR_SQL = """
SELECT coalesce(p.main_category, 'UNKNOWN') AS category,
       r.review_year,
       count(*) AS n_reviews,
       count(DISTINCT r.parent_asin) AS n_products,
       avg(l.is_fake) AS fake_rate
FROM reviews r
JOIN labelled l ON l.user_id = r.user_id AND l.asin = r.asin AND l.timestamp = r.timestamp
LEFT JOIN products p ON p.parent_asin = r.parent_asin
GROUP BY 1, 2
"""


def adhoc_sql(spark: SparkSession, tables_dir: str, sql: str = CATEGORY_YEAR_SQL) -> DataFrame:
    """Analyst SQL over the landed review, product and labelled tables."""
    out = scratch_path(spark, "adhoc")
    reviews = land_clean_reviews(spark, tables_dir, f"{out}/reviews")
    products = land_clean_products(spark, tables_dir, f"{out}/products")
    labelled = build_labelled_reviews(spark, tables_dir, f"{out}/labelled", reviews, products)
    return query(spark, sql, reviews=reviews, products=products, labelled=labelled)


def publish_tables(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Saves the clean reviews, clean products and labelled reviews as catalogue tables for analysts,
    replacing earlier ones, and describes them column by column as read back by name."""
    folders = {name: catalog.new_folder(spark, name, location) for name in ("clean_products", "labelled_reviews")}
    reviews = land_clean_reviews(spark, tables_dir)
    products = land_clean_products(spark, tables_dir, folders["clean_products"])
    labelled = build_labelled_reviews(spark, tables_dir, folders["labelled_reviews"], reviews, products)
    # Landed by year, clean reviews are copied: a name can't move to other partitions in one step.
    catalog.publish(reviews, "clean_reviews", location)
    catalog.publish(products, "clean_products", location, f"{folders['clean_products']}/products")
    catalog.publish(labelled, "labelled_reviews", location, f"{folders['labelled_reviews']}/labelled")
    reviews, products, labelled = (catalog.describe(spark, name) for name in ("clean_reviews", *folders))
    return reviews.unionByName(products).unionByName(labelled)


def exploration_tables(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Runs the exploratory queries over the landed tables and writes each result as
    its own table; returns one row per written table with its row count."""
    out = _out(spark, output_dir, "exploration")
    reviews = land_clean_reviews(spark, tables_dir, f"{out}/landed_reviews").drop("review_year")
    products = land_clean_products(spark, tables_dir, f"{out}/landed_products")
    labelled = cleaning.with_labels(reviews)
    enriched = cleaning.with_labels(joins.enrich_reviews(reviews, products))
    results = {
        "segment_summary": explore.segment_summary(enriched),
        "rating_distribution": explore.rating_distribution(reviews),
        "class_balance": explore.class_balance(labelled),
        "top_products": explore.top_products(reviews, products),
        "monthly_review_trend": explore.monthly_review_trend(labelled),
        "price_band_summary": explore.price_band_summary(enriched),
        "store_summary": explore.store_summary(enriched),
        "helpful_votes_by_rating": explore.helpful_votes_by_rating(reviews),
        "verified_vs_unverified": explore.verified_vs_unverified(labelled),
    }
    rows = []
    for name, df in results.items():
        path = reports.write_table(df, f"{out}/tables/{name}")
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit(name).alias("table_name"), F.lit(path).alias("path"),
                            "n_rows"))
    summary = rows[0]
    for r in rows[1:]:
        summary = summary.unionByName(r)
    return summary


def score_reviews(model_path: str, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Scores clean reviews with a saved fake-review model folder.

    Reviews are enriched with clean products and their text cleaned, exactly as
    for training; ``is_fake`` is the rule label, kept for monitoring.
    """
    model = models.load_model(model_path)
    enriched = joins.enrich_reviews(reviews, products).withColumn("clean_text",
                                                                  C.clean_text("text"))
    keep = [*KEY, C.label_fake().alias("is_fake")]
    return models.score(model, enriched, keep)


def score_new_reviews(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                      model_name: str = "logistic_regression") -> DataFrame:
    """Scores the delivery's new and updated reviews with a saved fake-review model;
    without ``model_path`` the fake-review task is trained and saved first."""
    from veracity.plans import modelling
    data = ReviewData(spark, tables_dir)
    if model_path is None:
        run = modelling.run_task(spark, tables_dir, "fake", model_names=[model_name], data=data)
        model_path = models.save_model(run.model(model_name),
                                       scratch_path(spark, f"fake-{model_name}"))
    delivery = ingest.delivery_clean_reviews(_parsed_review_lines(data.review_lines)
                                             .filter(F.col("reason").isNull()))
    scored = score_reviews(model_path, delivery, data.clean_products)
    out = scratch_path(spark, "scored_delivery")
    reports.write_table(scored, out)
    return spark.read.parquet(out)
