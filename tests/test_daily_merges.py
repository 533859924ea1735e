"""Merging a delivery day by day: same rows as one merge, untouched years keep their files."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from veracity.operators import cleaning
from veracity.plans import landing
from veracity.sources import versioned

from .compare import normalise

COLUMNS = landing.UPSERT_REVIEW_COLUMNS
SCHEMA = ("user_id string, asin string, timestamp bigint, parent_asin string, rating double, helpful_vote bigint, "
          "verified_purchase boolean, title string, text string, review_year int")
T18, T19 = 1_530_000_000_000, 1_560_000_000_000


def _row(user, ts, text="fine", year=None):
    return user, "A", ts, "P", 5.0, None, True, None, text, year


def _files(root):
    return {str(p) for p in Path(root).rglob("*.parquet")}


def test_only_changed_years_are_written_and_days_repeat_safely(spark, tmp_path):
    root = str(tmp_path / "reviews")
    versioned.replace_parts(spark.createDataFrame([_row("a", T18, year=2018), _row("b", T19, year=2019),
                                                   _row("n", None)], SCHEMA), root, "review_year", 0)
    before = _files(root)
    first = spark.createDataFrame([_row("a", T18, "new", 2018), _row("c", T18, year=2018), _row("b", T19, year=2019)], SCHEMA)
    second = spark.createDataFrame([_row("n", None, "new"), _row("a", T18, "newer", 2018)], SCHEMA)
    day, next_day = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    changes = landing.merge_landing_day(spark, root, first, day)
    assert sorted(changes) == [(day, 2018, 1, 1, 0, 2), (day, 2019, 0, 0, 1, 1)]
    assert before <= _files(root) and all("review_year=2018" in f for f in _files(root) - before)
    later = landing.merge_landing_day(spark, root, second, next_day)
    assert {r[1:] for r in later} == {(None, 0, 1, 0, 1), (2018, 0, 1, 0, 2)}

    def table():
        return {(r.user_id, r.text) for r in versioned.read_parts(spark, root, "review_year").collect()}

    assert table() == {("a", "newer"), ("b", "fine"), ("c", "fine"), ("n", "new")}
    assert sorted(landing.merge_landing_day(spark, root, first, day)) == sorted(changes)
    assert table() == {("a", "newer"), ("b", "fine"), ("c", "fine"), ("n", "new")}


def test_a_day_writes_its_changes_and_not_whole_years(spark, tmp_path):
    root = str(tmp_path / "reviews")
    versioned.replace_parts(spark.range(1000).select(
        F.concat(F.lit("u"), "id").alias("user_id"), F.lit("A").alias("asin"), F.lit(T18).alias("timestamp"),
        *(F.lit(v).cast(t).alias(c) for c, t, v in (
            ("parent_asin", "string", "P"), ("rating", "double", 5), ("helpful_vote", "bigint", None),
            ("verified_purchase", "boolean", True), ("title", "string", None), ("text", "string", "fine"))),
        F.lit(2018).alias("review_year")), root, "review_year", 0)
    for n in range(1, 4):
        day = spark.createDataFrame([_row("u1", T18, f"edit {n}", 2018), _row(f"new {n}", T18, year=2018)], SCHEMA)
        assert landing.merge_landing_day(spark, root, day, dt.date(2024, 1, n)) == [(dt.date(2024, 1, n), 2018, 1, 1, 0, 1000 + n)]
    assert spark.read.parquet(root).count() == 1000 + 3 * 2
    landing.replace_changed_years(spark, root, [2018], dt.date(2024, 1, 3))
    rows = versioned.read_parts(spark, root, "review_year").collect()
    assert len(rows) == 1003 and [r.text for r in rows if r.user_id == "u1"] == ["edit 3"]


def test_changes_of_all_days_are_those_found_day_by_day(spark, tmp_path):
    """A review without a timestamp, one that comes back as it was, repeated and null texts."""
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    delivered = [[_row("a", T18, "new", 2018), _row("n", None, None), _row("c", T18, year=2018)],
                 [_row("a", T18, "fine", 2018), _row("n", None, None), _row("b", T19, year=2019)],
                 [_row("a", T18, "fine", 2018), _row("n", None, ""), _row("c", T18, "new", 2018)]]
    roots = [str(tmp_path / name) for name in ("at once", "by day")]
    for root in roots:
        versioned.replace_parts(spark.createDataFrame([_row("a", T18, year=2018), _row("b", T19, year=2019), _row("n", None)],
                                                      SCHEMA), root, "review_year", 0)
    frames = [spark.createDataFrame(rows, SCHEMA).withColumn("landing_day", F.lit(day)) for day, rows in zip(days, delivered)]
    found, sizes = landing.find_changes(spark, roots[0], frames[0].union(frames[1]).union(frames[2]), 1)
    assert sizes == {2018: 1, 2019: 1, None: 1}
    for day, rows in zip(days, frames):
        at_once = landing.merge_landing_day(spark, roots[0], found.where(F.col("landing_day") == day), day, sizes)
        assert sorted(at_once, key=str) == sorted(landing.merge_landing_day(spark, roots[1], rows.drop("landing_day"), day), key=str)
        sizes |= {r[1]: r[-1] for r in at_once}
    at_once, by_day = ({(r.user_id, r.text) for r in versioned.read_parts(spark, root, "review_year").collect()} for root in roots)
    assert at_once == by_day == {("a", "fine"), ("b", "fine"), ("c", "new"), ("n", "")}


def test_the_table_is_searched_once_for_all_days(spark, data_root, tmp_path, monkeypatch):
    reads, read = [], versioned.read_stored
    monkeypatch.setattr(versioned, "read_stored", lambda *args, **named: reads.append(args) or read(*args, **named))
    changes = landing.daily_review_merges(spark, f"{data_root.rstrip('/')}/sf0.001", str(tmp_path / "out"))
    assert changes.select("landing_day").distinct().count() > 2
    assert len(reads) == 2   # for the comparison, and to replace the changed years


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_days_give_the_table_of_one_merge(spark, data_root, tmp_path, folder):
    tables_dir = f"{data_root.rstrip('/')}/{folder}"
    changes = landing.daily_review_merges(spark, tables_dir, str(tmp_path / "out")).collect()
    table = versioned.read_parts(spark, str(tmp_path / "out" / "reviews"), "review_year")
    rows = table.select(*COLUMNS).collect()
    assert normalise(rows) == normalise(landing.upsert_review_lines(spark, tables_dir).select(*COLUMNS).collect())
    sizes = {r.review_year: r["count"] for r in table.groupBy("review_year").count().collect()}
    last = {c.review_year: c.n_after for c in sorted(changes, key=lambda c: c.landing_day)}
    assert last and all(sizes[year] == n for year, n in last.items())
    assert len({tuple(r[c] for c in cleaning.REVIEW_KEY) for r in rows}) == len(rows)
