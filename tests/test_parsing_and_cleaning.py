"""Golden cases for line parsing, validation, de-duplication and cleaning."""

import datetime as dt

from pyspark.sql import functions as F

from veracity.functions import columns as C
from veracity.operators import cleaning, ingest, joins
from veracity.sources import json_lines

LANDED = dt.datetime(2023, 10, 1, 0, 0, 0)


def _lines(spark, values):
    rows = [("incoming/test.jsonl", i + 1, LANDED, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, "
                                       "value string")


def test_review_lines_parse_with_exact_json_kinds(spark):
    values = [
        '{"user_id":"U1","asin":"B1","parent_asin":"P1","timestamp":1600000000000,'
        '"rating":4.5,"helpful_vote":0,"verified_purchase":true,"title":"T","text":"Ünï 文"}',
        '{"user_id":"U2","rating":7,"extra":[1,2]}',   # out of range and unknown field: parses
        '{"user_id":5}',                               # number in a string field
        '{"user_id":"U3","rating":"4"}',               # text in a number field
        '{"user_id":"U4","helpful_vote":4.0}',         # fraction in an integer field
        '{"user_id":"U5","verified_purchase":"true"}',  # text in a boolean field
        '{"user_id":"U6","rating":NaN}',               # not JSON
        '', '[]', 'null', '{"user_i',                  # blank, non-object, truncated
        '{"user_id":null,"text":null}',                # JSON nulls parse as nulls
    ]
    out = json_lines.read_reviews(_lines(spark, values)).orderBy("line_no").collect()
    assert [r.corrupt_record is None for r in out] == [
        True, True, False, False, False, False, False, False, False, False, False, True]
    first = out[0]
    assert (first.user_id, first.rating, first.helpful_vote, first.verified_purchase,
            first.text) == ("U1", 4.5, 0, True, "Ünï 文")
    assert out[1].rating == 7.0
    for bad in out[2:11]:
        assert bad.user_id is None and bad.rating is None and bad.corrupt_record is not None


def test_product_lines_keep_price_text_and_details_object(spark):
    values = [
        '{"parent_asin":"P1","price":12.50,"categories":["A","B"],"details":{"Brand":"X","B":"1"}}',
        '{"parent_asin":"P2","price":"$1,299.00","categories":[],"details":null}',
        '{"parent_asin":"P3","categories":"A"}',       # categories as plain text
        '{"parent_asin":"P4","details":"Brand X"}',    # details not an object
    ]
    out = json_lines.read_products(_lines(spark, values)).orderBy("line_no").collect()
    assert out[0].price_raw == "12.5" and out[0].categories == ["A", "B"]
    assert out[0].details == '{"Brand":"X","B":"1"}'
    assert out[1].price_raw == "$1,299.00" and out[1].details is None
    assert out[2].corrupt_record is not None and out[3].corrupt_record is not None


def test_clean_text_rules(spark):
    cases = [("Great<br />GLUE!", "great glue"), (" !? ", ""), (None, ""),
             ("It's  OK", "it s ok"), ("Très&amp;précis", "très amp précis"),
             ("<p>Привет</p> мир", "привет мир")]
    df = spark.createDataFrame(cases, "t string, want string")
    out = df.select(C.clean_text("t").alias("got"), "want",
                    C.clean_text(C.clean_text("t")).alias("twice")).collect()
    for r in out:
        assert r.got == r.want and r.twice == r.got


def test_parse_price_rules(spark):
    cases = [("$1,299.00", 1299.0), (" 12.5 ", 12.5), ("12.99 - 18.19", None), ("-1.00", None),
             ("None", None), ("", None), ("free", None), (None, None), ("76,550.00", 76550.0)]
    df = spark.createDataFrame(cases, "p string, want double")
    assert all(r.got == r.want for r in df.select(C.parse_price("p").alias("got"), "want")
               .collect())


def test_label_truth_tables(spark):
    rows = [(0, False, 1), (0, True, 0), (3, False, 0), (None, False, None), (None, True, 0),
            (0, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "hv bigint, vp boolean, want int")
    assert all(r.got == r.want for r in df.select(C.label_fake("hv", "vp").alias("got"), "want")
               .collect())
    ratings = spark.createDataFrame([(5.0, 1), (4.0, 1), (3.0, None), (2.0, 0), (1.0, 0)],
                                    "rating double, want int")
    assert all(r.got == r.want for r in ratings.select(C.label_sentiment().alias("got"), "want")
               .collect())


def test_split_hash_matches_known_values(spark):
    df = spark.createDataFrame([("a", "b", 1)], "u string, a string, t bigint")
    bucket = df.select(C.split_bucket("u", "a", "t").alias("b")).first().b
    import hashlib
    want = int(hashlib.md5(b"split42:a|b|1").hexdigest()[:8], 16) % 100
    assert bucket == want


REVIEW_SCHEMA = ("user_id string, parent_asin string, asin string, timestamp bigint, "
                 "rating double, helpful_vote bigint, verified_purchase boolean, title string, "
                 "text string, images array<string>")


def test_validate_and_dedupe(spark):
    ts = 1600000000000
    rows = [
        ("U1", "P1", "A1", ts, 5.0, 0, False, "t", "x", []),
        ("U1", "P1", "A1", ts, 5.0, 0, False, "t", "x", []),       # exact copy
        ("U1", "P1", "A1", ts, 5.0, 3, False, "t", "x", []),       # re-crawl with more votes
        ("U2", "  ", "A1", ts, 5.0, 0, True, "t", "x", []),        # blank product key
        ("U3", "P1", "A1", ts, 6.0, 0, True, "t", "x", []),        # bad rating
        ("U4", "P1", "A1", ts, 4.0, -1, True, "t", "x", []),       # negative votes
        ("U5", "P1", "A1", ts // 1000, 4.0, 1, True, "t", "x", []),  # seconds, not ms
        ("U6", "P1", "A1", ts, 3.0, None, None, None, None, []),   # nulls are valid
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    reasons = {r.user_id: r.reject_reason for r in cleaning.validate_reviews(df).collect()}
    assert reasons == {"U1": None, "U2": "missing_key", "U3": "bad_rating",
                       "U4": "negative_votes", "U5": "bad_timestamp", "U6": None}
    clean = cleaning.clean_reviews(df).collect()
    assert sorted((r.user_id, r.helpful_vote) for r in clean) == [("U1", 3), ("U6", None)]


def test_dedupe_products_and_enrich_keep_review_count(spark):
    products = spark.createDataFrame([
        ("P1", "Glue", "Adhesives", "s", "10.0", ["Industrial", "Glue"], '{"Brand": "Acme"}'),
        ("P1", "Glue", "Adhesives", "s", None, [], "{}"),
        ("P2", "Scale", "Lab", "s", "$1,200.50", ["Lab"], "{}"),
        ("P3", "Tape", None, None, "n/a", [], None),
    ], "parent_asin string, title string, main_category string, store string, price string, "
       "categories array<string>, details string")
    clean = cleaning.dedupe_products(products)
    got = {r.parent_asin: r.price for r in clean.collect()}
    assert got == {"P1": 10.0, "P2": 1200.5, "P3": None}
    flat = {r.parent_asin: (r.leaf_category, r.brand)
            for r in cleaning.flatten_products(clean).collect()}
    assert flat == {"P1": ("Glue", "Acme"), "P2": ("Lab", None), "P3": (None, None)}
    reviews = spark.createDataFrame([("U1", "P1", "A", 1600000000000), ("U2", "P9", "A",
                                                                         1600000000000)],
                                    "user_id string, parent_asin string, asin string, "
                                    "timestamp bigint")
    enriched = joins.enrich_reviews(reviews, clean)
    assert enriched.count() == 2
    assert [r.user_id for r in joins.orphan_reviews(reviews, products).collect()] == ["U2"]


def test_latest_line_wins_and_merge_is_idempotent(spark):
    schema = ("user_id string, asin string, timestamp bigint, rating double, "
              "file_name string, line_no bigint, landed_at timestamp")
    lines = spark.createDataFrame([
        ("U1", "A", 1, 4.0, "f1", 1, LANDED),
        ("U1", "A", 1, 5.0, "f2", 1, LANDED + dt.timedelta(days=1)),
        ("U2", "A", 1, 3.0, "f1", 2, LANDED),
    ], schema)
    latest = {r.user_id: r.rating for r in ingest.latest_per_key(lines, ["user_id", "asin",
                                                                          "timestamp"]).collect()}
    assert latest == {"U1": 5.0, "U2": 3.0}
    old = spark.createDataFrame([("U1", "A", 1, 1.0), ("U3", "A", 1, 2.0)],
                                "user_id string, asin string, timestamp bigint, rating double")
    delivery = spark.createDataFrame([("U1", "A", 1, 5.0), ("U2", "A", 1, 3.0)],
                                     "user_id string, asin string, timestamp bigint, "
                                     "rating double")
    key, cols = ["user_id", "asin", "timestamp"], ["user_id", "asin", "timestamp", "rating"]
    once = ingest.merge_by_key(old, delivery, key, cols)
    twice = ingest.merge_by_key(once.drop("source"), delivery, key, cols)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.user_id: (r.rating, r.source) for r in once.collect()} == {
        "U1": (5.0, "delivery"), "U2": (3.0, "delivery"), "U3": (2.0, "dump")}


def test_raw_line_files_keep_file_and_line_numbers(spark):
    import os
    from veracity.session import scratch_path
    folder = scratch_path(spark, "raw-lines").removeprefix("file:")
    os.makedirs(folder)
    # Made-up delivery files for the test: a blank line and a truncated line included.
    with open(os.path.join(folder, "part-a.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"user_id":"U1"}\n\n{"user_i\n')
    with open(os.path.join(folder, "part-b.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"user_id":"U2","rating":5}\n')
    lines = json_lines.read_line_files(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in lines.collect())
    assert got == [("part-a.jsonl", 1, '{"user_id":"U1"}'), ("part-a.jsonl", 2, ""),
                   ("part-a.jsonl", 3, '{"user_i'), ("part-b.jsonl", 1,
                                                     '{"user_id":"U2","rating":5}')]
    parsed = {(os.path.basename(r.file_name), r.line_no): r
              for r in json_lines.read_reviews(lines).collect()}
    assert parsed[("part-a.jsonl", 1)].user_id == "U1"
    assert parsed[("part-a.jsonl", 2)].corrupt_record == ""
    assert parsed[("part-b.jsonl", 1)].rating == 5.0


def test_line_numbers_do_not_depend_on_how_a_file_is_cut(spark, tmp_path):
    values = [f"line {i} " + "x" * (i * 37 % 90) if i % 7 else "" for i in range(1, 3001)]
    (tmp_path / "dump.jsonl").write_text("\n".join(values) + "\n")
    (tmp_path / "other.jsonl").write_text("only line")
    cut = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("4096", "50000", cut):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = json_lines.read_line_files(spark, str(tmp_path)).collect()
            assert len(found) == 3001
            dump = {r.line_no: r.value for r in found if r.file_name.endswith("dump.jsonl")}
            assert dump == dict(enumerate(values, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", cut)


def test_text_after_the_object_makes_a_line_corrupt(spark):
    """Lines made up for the test."""
    good = ['{"user_id": "u"}', ' {"user_id": "u"} ', '{"user_id": "u", "text": "], 1]"}']
    bad = ['{"user_id": "u"}]', '{"user_id": "u"}] junk', '{"user_id": "u"}, 5', '{"user_id": "u"} {}',
           '[{"user_id": "u"}]', '{"user_id": "u"}, 7] {"user_id": "u"}', "", "null"]
    lines = spark.createDataFrame([(v,) for v in good + bad], "value string")
    parsed = json_lines.read_reviews(lines).collect()
    assert [r.corrupt_record for r in parsed] == [None] * len(good) + bad
    assert [r.user_id for r in parsed] == ["u"] * len(good) + [None] * len(bad)
