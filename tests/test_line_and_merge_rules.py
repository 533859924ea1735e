"""Line parsing, merges and curve areas in the cases that ordinary data seldom shows."""

import datetime
import random

from pyspark.sql import functions as F

from veracity.operators.ingest import merge_by_key
from veracity.plans.preparation import validate_reviews
from veracity.plans.review_data import ReviewData
from veracity.sources.json_lines import read_products, read_reviews


def _lines(spark, values):
    landed = datetime.datetime(2023, 10, 1)
    return spark.createDataFrame([("f", i, landed, v) for i, v in enumerate(values)],
                                 "file_name string, line_no long, landed_at timestamp, value string")


def test_text_after_the_object_makes_a_line_corrupt(spark):
    # Deliberately broken lines, made up for the test.
    values = ['{"user_id":"u"}', '{"user_id":"u"} trailing', '{"user_id":"u"}{"user_id":"v"}',
              '{"user_id":"u"},{"user_id":"v"}', ' {"user_id":"u"} ', '["u"]', '']
    rows = read_reviews(_lines(spark, values)).orderBy("line_no").collect()
    assert [r.corrupt_record is None for r in rows] == [True, False, False, False, True, False, False]


def test_prices_are_plain(spark):
    values = ['{"price":12.50}', '{"price":1e3}', '{"price":1234567890.5e3}',
              '{"price":"1e3"}', '{"price":0.0}', '{"price":7}']
    rows = read_products(_lines(spark, values)).orderBy("line_no").collect()
    assert [r.price_raw for r in rows] == ["12.5", "1000", "1234567890500", "1e3", "0", "7"]


def test_merging_a_row_without_a_key_part_twice_changes_nothing(spark):
    old = spark.createDataFrame([("u", 1, "old"), ("w", None, "old")], "user string, at long, text string")
    new = spark.createDataFrame([("u", None, "new"), ("w", None, "new")], "user string, at long, text string")
    once = merge_by_key(old, new, ["user", "at"], ["user", "at", "text"])
    twice = merge_by_key(once, new, ["user", "at"], ["user", "at", "text"])
    expected = [("u", None, "new"), ("u", 1, "old"), ("w", None, "new")]
    for merged in (once, twice):
        assert sorted(((r.user, r.at, r.text) for r in merged.collect()), key=str) == sorted(expected, key=str)


def test_rejected_reviews_are_quarantined(spark, data_root, tmp_path):
    rows = validate_reviews(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    kept_apart = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert kept_apart.count() == rows.where(F.col("reject_reason").isNotNull()).count() > 0


def test_the_review_join_splits_a_very_popular_product(spark, data_root):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        joined = ReviewData(spark, f"{data_root}/sf0.01").enriched
        joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
