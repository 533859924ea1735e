"""Fake-review signals on small built rows."""

from veracity.operators import explore

DAY = 1600000000000  # 2020-09-13 12:26:40 UTC
SCHEMA = ("user_id string, parent_asin string, timestamp bigint, rating double, "
          "is_fake int, clean_text string")


def test_duplicate_texts_need_two_reviewers_and_skip_empty(spark):
    rows = [("U1", "P1", DAY, 5.0, 1, "best glue ever"),
            ("U2", "P2", DAY + 1, 5.0, 0, "best glue ever"),
            ("U2", "P3", DAY + 2, 4.0, None, "best glue ever"),
            ("U3", "P1", DAY, 1.0, 0, "solo text"),
            ("U3", "P2", DAY, 1.0, 0, "solo text"),      # same reviewer twice: not a copy
            ("U4", "P1", DAY, 3.0, 1, ""),
            ("U5", "P1", DAY, 3.0, 1, "")]               # empty texts are not compared
    df = spark.createDataFrame(rows, SCHEMA)
    out = explore.duplicate_texts(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.clean_text, r.n_reviews, r.n_users, r.n_products) == ("best glue ever", 3, 2, 3)
    assert r.fake_rate == 0.5 and (r.first_ts, r.last_ts) == (DAY, DAY + 2)


def test_bursts_count_reviews_per_utc_day(spark):
    hour = 3_600_000
    rows = [("U1", f"P{i}", DAY + i * hour, 5.0, 1, "x") for i in range(5)]
    rows += [("U1", "P9", DAY + 24 * hour, 5.0, 1, "x")]      # next day
    rows += [("U2", f"P{i}", DAY + i, 4.0, 0, "x") for i in range(4)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = explore.reviewer_bursts(df, min_reviews=5).collect()
    assert [(r.user_id, str(r.day), r.n_reviews, r.n_products) for r in out] == [
        ("U1", "2020-09-13", 5, 5)]


def test_product_bursts_compare_with_trailing_four_weeks(spark):
    day_ms = 86_400_000
    rows = [("U%d" % i, "P1", DAY + (i % 28) * day_ms, 5.0, 0, "x") for i in range(28)]
    rows += [("V%d" % i, "P1", DAY + 28 * day_ms + i, 5.0, 1, "x") for i in range(4)]  # spike
    rows += [("W%d" % i, "P2", DAY + i, 4.0, 0, "x") for i in range(3)]   # no history
    df = spark.createDataFrame(rows, SCHEMA)
    out = {(r.parent_asin, str(r.day)): (r.n_reviews, r.trailing_mean)
           for r in explore.product_bursts(df).collect()}
    # P1: one review a day for 28 days, then 4 in one day (trailing mean 1.0).
    assert out[("P1", "2020-10-11")] == (4, 1.0)
    # P2: three reviews on its first day, against an empty history.
    assert out[("P2", "2020-09-13")] == (3, 0.0)
    assert len(out) == 2
