"""Model fitting, saving and scoring; streaming ingest with stops and restarts."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from veracity.operators import models
from veracity.session import scratch_path
from veracity.streaming import review_stream as rs

WORDS = ["solid", "glue", "broke", "works", "great", "cheap", "unbeatable", "bench"]


def _examples(spark, n=600):
    random.seed(3)
    rows = []
    for i in range(n):
        votes = random.choice([0, 0, 0, 1, 2, 5, None])
        verified = random.choice([True, True, False, None])
        text = " ".join(random.choice(WORDS) for _ in range(random.randint(0, 8)))
        price = random.choice([None, 9.5, 20.0, 45.0])
        fake = 1 if votes == 0 and verified is False else (
            0 if (votes or 0) > 0 or verified is True else None)
        rows.append((f"U{i}", "A", 1600000000000 + i, votes, verified, text, price, fake,
                     i % 5 != 0))
    schema = ("user_id string, asin string, timestamp bigint, helpful_vote bigint, "
              "verified_purchase boolean, clean_text string, price double, is_fake int, "
              "is_train boolean")
    return models.examples(spark.createDataFrame(rows, schema), "fake")


def test_tree_recovers_rule_label_and_roundtrip_is_exact(spark):
    ex = _examples(spark)
    train, test = ex.filter("is_train"), ex.filter("not is_train")
    spec = models.FeatureSpec("fake", "structured", ["the", "a"])
    fitted = models.fit_models(train, spec, ["decision_tree", "logistic_regression"])
    tree = models.score(fitted.models["decision_tree"], test, ["user_id", "label"])
    assert tree.filter(F.col("prediction") != F.col("label")).count() == 0
    path = models.save_model(fitted.models["logistic_regression"],
                             scratch_path(spark, "model-test"))
    before = models.score(fitted.models["logistic_regression"], test, ["user_id"])
    after = models.score(models.load_model(path), test, ["user_id"])
    joined = before.alias("b").join(after.alias("a"), "user_id")
    assert joined.count() == test.count()
    assert joined.filter(F.col("b.score") != F.col("a.score")).count() == 0
    scores = [r.score for r in before.collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)


def test_rare_telling_word_keeps_its_own_weight(spark):
    """Reviews made up for the test: 5,000 ordinary words and one that only fake ones use."""
    random.seed(5)
    rows = []
    for i in range(3000):
        fake = int(i % 4 == 0)
        words = [f"word{random.randrange(5000)}" for _ in range(12)] + ["sponsored"] * (i % 60 == 0)
        rows.append((f"U{i}", 1, True, " ".join(words), 9.5, fake, True))
    reviews = models.examples(spark.createDataFrame(
        rows, "user_id string, helpful_vote bigint, verified_purchase boolean, clean_text string, "
              "price double, is_fake int, is_train boolean"), "fake")
    spec = models.FeatureSpec("fake", "combined", [], text_features=1 << 18)
    fitted = models.fit_models(reviews, spec, ["logistic_regression", "decision_tree"], maxIter=10)
    hashing, idf = fitted.feature_model.stages[4:6]
    column = hashing.indexOf("sponsored")
    assert idf.docFreq[column] == 50     # no other word shares the column
    selector, regression = fitted.classifiers["logistic_regression"].stages
    assert regression.coefficients[sorted(selector.selectedFeatures).index(3 + column)] > 0
    slicer = fitted.classifiers["decision_tree"].stages[0]
    assert {0, 1, 2, 3 + column} <= set(slicer.getIndices())
    assert len(slicer.getIndices()) < 1000


def test_leaving_out_unfilled_columns_keeps_every_score(spark):
    ex = _examples(spark)
    train, test = ex.filter("is_train"), ex.filter("not is_train")
    spec = models.FeatureSpec("fake", "combined", [], text_features=256)
    fitted = models.fit_models(train, spec, ["logistic_regression"], regParam=0.01)
    sliced = fitted.classifiers["logistic_regression"]
    assert len(sliced.stages[0].selectedFeatures) == 3 + len(WORDS)
    rows = fitted.feature_model.transform(train).select("features", "label")
    whole = models.classifier("logistic_regression", regParam=0.01).fit(rows)
    # One review holds a word that no training review has.
    test = test.withColumn("clean_text", F.when(F.col("user_id") == "U5", "unheard glue")
                           .otherwise(F.col("clean_text")))
    scored = fitted.feature_model.transform(test)
    a = {r.user_id: r.score for r in models.score(sliced, scored, ["user_id"]).collect()}
    b = {r.user_id: r.score for r in models.score(whole, scored, ["user_id"]).collect()}
    assert "U5" in a and a.keys() == b.keys()
    assert max(abs(a[u] - b[u]) for u in a) < 1e-6


def test_words_are_counted_once_for_all_fits(spark):
    ex = _examples(spark)
    spec = models.FeatureSpec("fake", "combined", [], text_features=256)
    counted = models.counted_rows(ex, spec, ["user_id", "label"])
    assert "clean_text" not in counted.columns and models.counted_rows(counted, spec, []) is counted
    names = ["logistic_regression", "decision_tree"]
    once, anew = (models.fit_models(rows, spec, names, regParam=0.01) for rows in (counted, ex))
    for name in names:
        a, b = ({r.user_id: r.score for r in models.score(fitted.models[name], ex, ["user_id"]).collect()}
                for fitted in (once, anew))
        assert a == pytest.approx(b)


def test_large_tree_inputs_are_spread_over_more_tasks(spark, monkeypatch):
    rows = spark.range(0, 1000, 1, 2).select(F.lit(1.0).alias("label"), F.array(F.lit(1.0)).alias("features"))
    assert models.tree_rows(rows, "features", 5).rdd.getNumPartitions() == 2
    monkeypatch.setattr(models, "TREE_TASK_BYTES", 20_000)
    spread = models.tree_rows(rows, "features", 5)
    assert spread.rdd.getNumPartitions() == 10 and spread.count() == 1000


def test_few_words_share_a_column_by_default(spark):
    hashing = models.feature_stages(models.FeatureSpec("fake", "text", []))[3]
    words = spark.createDataFrame([([f"word{i}" for i in range(5000)],)], "words array<string>")
    assert hashing.transform(words).first().tf.numNonzeros() > 4900


def test_missing_training_price_is_an_error(spark):
    ex = _examples(spark).withColumn("price", F.lit(None).cast("double"))
    spec = models.FeatureSpec("fake", "structured", [])
    try:
        models.fit_feature_model(ex, spec)
    except ValueError as err:
        assert "price" in str(err)
    else:
        raise AssertionError("fit without any training price must fail")


def _review(user, rating, votes):
    return json.dumps({"user_id": user, "parent_asin": "P1", "asin": "A1",
                       "timestamp": 1695000000000, "rating": rating, "helpful_vote": votes,
                       "verified_purchase": True, "title": "t", "text": "x"})


def _land(spark, folder, day, values):
    landed = dt.datetime(2023, 10, day, 12, 0, 0)
    rows = [(f"incoming/reviews/2023-10-{day:02d}/part.jsonl", i + 1,
             landed + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    (spark.createDataFrame(rows, rs.LINE_SCHEMA).coalesce(1)
     .write.parquet(f"{folder}/landed={day:02d}"))


def test_stream_resumes_without_loss_or_repeats(spark):
    lines_dir = scratch_path(spark, "lines")
    store = rs.ReviewLineStore(scratch_path(spark, "store"))
    _land(spark, lines_dir, 1, [_review("U1", 4.0, 0), "{broken", _review("U2", 5.0, 1)])
    rs.run_review_ingest(rs.line_stream(spark, lines_dir), store)
    # A re-sent review with new votes and a repeated corrupt line land later.
    _land(spark, lines_dir, 2, [_review("U1", 4.0, 7), "{broken"])
    rs.run_review_ingest(rs.line_stream(spark, lines_dir), store)
    rs.run_review_ingest(rs.line_stream(spark, lines_dir), store)   # nothing new: no change
    clean = {r.user_id: r.helpful_vote for r in store.clean_reviews(spark).collect()}
    assert clean == {"U1": 7, "U2": 1}
    assert store.quarantined(spark).count() == 2
    daily = store.daily_counts(spark).collect()
    assert [(r.n_reviews, r.avg_rating) for r in daily] == [(2, 4.5)]
