"""Approximate summaries stay within their stated error of the exact ones."""

import pytest

from veracity.plans import exploration
from veracity.plans.review_data import ReviewData


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_within_five_percent(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = {r.column_name: r for r in exploration.profile_columns(spark, tables_dir).collect()}
    approx = {r.column_name: r for r in
              exploration.approx_profile_columns(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.n_rows, a.n_null) == (e.n_rows, e.n_null)
        if e.n_distinct == 0:
            assert a.n_distinct == 0
        else:
            assert abs(a.n_distinct - e.n_distinct) <= 0.05 * e.n_distinct, name


def test_approx_distinct_reviewers_within_five_percent(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    data = ReviewData(spark, tables_dir)
    from pyspark.sql import functions as F
    exact = {r.category: r.n for r in data.enriched.groupBy(
        F.coalesce("main_category", F.lit("UNKNOWN")).alias("category"))
        .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.category: r.n_reviewers for r in
              exploration.approx_distinct_reviewers(spark, tables_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quartiles_are_values_of_near_rank(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    data = ReviewData(spark, tables_dir)
    approx = {r.column_name: r for r in
              exploration.approx_numeric_summary(spark, tables_dir).collect()}
    sources = {"rating": data.clean, "helpful_vote": data.clean, "price": data.clean_products}
    for name, df in sources.items():
        values = sorted(r[0] for r in df.select(name).collect() if r[0] is not None)
        n = len(values)
        row = approx[name]
        assert row.n == n and row.min == values[0] and row.max == values[-1]
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks, (name, p, q)
            assert min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1
