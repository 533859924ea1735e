"""Laws of the landing and merge jobs on the smallest generated tables."""

import pytest
from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import cleaning
from veracity.plans import landing, preparation
from veracity.session import scratch_path
from veracity.sources import catalog, versioned


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_remerging_the_same_delivery_changes_nothing(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    out = scratch_path(spark, "upsert-law")
    first = _rows(landing.upsert_review_lines(spark, tables_dir, out))
    second = landing.upsert_review_lines(spark, tables_dir, out)   # same table, same delivery
    assert versioned.current_version(spark, f"{out}/reviews") == 2
    assert _rows(second) == first
    keys = second.select("user_id", "asin", "timestamp")
    assert keys.count() == keys.distinct().count()


def test_the_current_version_is_found_without_reading_rows(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/version=70/table"
    assert versioned.current_version(spark, root) is None
    for n in range(11):
        assert versioned.commit(spark.range(n, n + 2), root) == n
    assert _rows(versioned.read_current(spark, root)) == [(10,), (11,)]
    for action in ("first", "collect"):
        monkeypatch.setattr(type(spark.range(1)), action, lambda *args: pytest.fail("rows were read"))
    assert versioned.current_version(spark, root) == 10


def test_product_merge_replaces_prices_and_inserts_products(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    out = scratch_path(spark, "product-merge")
    merged = landing.upsert_product_lines(spark, tables_dir, out)
    delivery = spark.read.parquet(f"{out}/delivery/products")
    dump_keys = preparation.dedupe_products(spark, tables_dir).select("parent_asin")
    all_keys = dump_keys.union(delivery.select("parent_asin")).distinct()
    assert merged.count() == all_keys.count()
    from_delivery = merged.filter(F.col("source") == "delivery").select("parent_asin", "price")
    assert _rows(from_delivery) == _rows(delivery.select("parent_asin", "price"))


def test_landed_reviews_read_back_and_prune_by_year(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    out = scratch_path(spark, "landed")
    landed = landing.land_clean_reviews(spark, tables_dir, out)
    clean = preparation.dedupe_reviews(spark, tables_dir)
    assert landed.count() == clean.count()
    year = landed.select(F.min("review_year")).first()[0]
    part = spark.read.parquet(f"{out}/reviews/review_year={year}")
    assert part.count() == landed.filter(F.col("review_year") == year).count()
    assert part.filter(C.review_year() != year).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    rejected = preparation.validate_reviews(spark, tables_dir).filter(
        F.col("reject_reason").isNotNull())
    assert quarantine.count() == rejected.count()


def test_published_tables_are_found_by_name_and_replaced(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    landing.publish_tables(spark, tables_dir, str(tmp_path))
    described = landing.publish_tables(spark, tables_dir, str(tmp_path)).collect()
    other = spark.newSession()
    expected = {"clean_reviews": landing.land_clean_reviews(spark, tables_dir),
                "clean_products": landing.land_clean_products(spark, tables_dir),
                "labelled_reviews": landing.build_labelled_reviews(spark, tables_dir)}
    for name, table in expected.items():
        rows = {r.column_name: r for r in described if r.table_name == name}
        assert list(rows) == table.columns == other.table(name).columns
        n_rows = table.count()
        assert other.sql(f"SELECT count(*) FROM {name}").first()[0] == n_rows
        for column in table.columns:
            assert rows[column].data_type == dict(table.dtypes)[column]
            assert (rows[column].n_rows, rows[column].n_null) == (n_rows, table.where(table[column].isNull()).count())


def test_tables_landed_for_analysts_are_not_copied(spark, data_root, tmp_path, monkeypatch):
    copies, write = [], catalog.write_table
    monkeypatch.setattr(catalog, "write_table", lambda df, path, **named: copies.append(path) or write(df, path, **named))
    landing.publish_tables(spark, f"{data_root}/odd", str(tmp_path))
    assert len(copies) == 1 and "clean_reviews" in copies[0]
    for name in ("clean_products", "labelled_reviews"):
        assert all(str(tmp_path) in file for file in spark.table(name).inputFiles())


def test_a_published_table_may_change_its_columns(spark, tmp_path):
    catalog.publish(spark.range(3), "changing", str(tmp_path))
    again = catalog.publish(spark.createDataFrame([("a", 1)], "name string, n int"), "changing", str(tmp_path))
    assert again.columns == ["name", "n"] and again.count() == 1


def test_publishing_copies_files_as_they_are(spark, tmp_path):
    spark.range(300).repartition(3).write.parquet(f"{tmp_path}/landed")
    assert catalog.publish(spark.read.parquet(f"{tmp_path}/landed"), "copied", str(tmp_path)).count() == 300
    assert len(list(tmp_path.glob("copied-*/*.parquet"))) == 3


def test_landed_reviews_are_not_cleaned_again(spark, data_root, monkeypatch):
    calls, dedupe = [], cleaning.dedupe_reviews
    monkeypatch.setattr(cleaning, "dedupe_reviews", lambda *args: calls.append(args) or dedupe(*args))
    assert landing.adhoc_sql(spark, f"{data_root}/sf0.001").count() > 0
    assert len(calls) == 1
