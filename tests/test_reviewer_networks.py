"""Links between reviewers against brute force on built rows, and against reference SQL."""

import random
from itertools import combinations

import pytest

from veracity.operators import reviewer_links
from veracity.plans import reviewer_networks

from .compare import assert_same

CASES = [(reviewer_networks.similar_reviewers, reviewer_networks.SIMILAR_REVIEWERS),
         (reviewer_networks.copied_review_groups, reviewer_networks.COPIED_REVIEW_GROUPS)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root.rstrip('/')}/{folder}"
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_no_similar_pair_is_missed(spark):
    """Sets of 1 to 60 products around shared cores, drawn mostly from a few bestsellers."""
    random.seed(7)
    sets = {}
    for n in range(260):
        size = random.choice([1, 3, 4, 5, 6, 10, 19, 21, 25, 26, 40, 60])
        if n % 3 and n > 3:
            base = set(random.choice(list(sets.values())))
            for _ in range(random.randint(0, 1 + len(base) // 8)):
                base.discard(random.choice(sorted(base)))
                base.add(f"P{random.randrange(90)}")
        else:
            base = {f"P{int(random.paretovariate(0.4)) % 90}" for _ in range(size)}
        sets[f"U{n}"] = base or {"P1"}
    rows = [(u, p) for u, products in sets.items() for p in products] * 2 + [("U1", None), (None, "P1")]
    expected = {(a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
                if min(len(sets[a]), len(sets[b])) >= 3 and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    found = reviewer_links.similar_reviewers(spark.createDataFrame(rows, "user_id string, parent_asin string")).collect()
    assert len(found) == len(expected) > 50
    assert {(r.user_a, r.user_b): r.n_common for r in found} == expected
    assert all(r.n_a == len(sets[r.user_a]) and r.n_b == len(sets[r.user_b]) for r in found)


def test_chains_and_popular_texts_form_groups(spark):
    """A chain of 40 reviewers, a text that 30 post, one who repeats only their own text."""
    rows = [(f"C{n:02}", f"text {n + k}") for n in range(40) for k in (0, 1)]
    rows += [(f"H{n:02}", "popular") for n in range(30)] + [("H05", "popular"), ("Z", "own"), ("Z", "own"), ("Y", None)]
    random.Random(2).shuffle(rows)
    found = reviewer_links.copying_groups(spark.createDataFrame(rows, "user_id string, copied_text string")).collect()
    assert {tuple(r) for r in found} == ({(f"C{n:02}", "C00", 40, 39) for n in range(40)}
                                         | {(f"H{n:02}", "H00", 30, 1) for n in range(30)})
    assert len(found) == 70


def test_no_reviews_no_links(spark):
    assert reviewer_links.similar_reviewers(spark.createDataFrame([], "user_id string, parent_asin string")).count() == 0
    assert reviewer_links.copying_groups(spark.createDataFrame([], "user_id string, copied_text string")).count() == 0


def test_queue_lists_fakes_and_copies_of_earlier_posters(spark):
    """Reviews made up for the test."""
    text, own = "this drill <b>works</b> very well", "I say the same every time"
    rows = [("b", 5, text, 1, "dump"), ("a", 5, text.upper(), 1, "delivery"), ("c", 9, text + "!!", 1, "delivery"),
            ("b", 9, text, 1, "delivery"), ("d", 7, own, 1, "delivery"), ("d", 8, own, 1, "delivery"),
            ("e", 8, "too short", 0, "delivery"), ("f", 9, "too short", 1, "delivery"), ("g", 9, None, None, "delivery"),
            ("h", 9, text, 0, "dump"), ("i", None, text, None, "delivery")]
    reviews = spark.createDataFrame([(u, "A", ts, "P", votes, False, t, source) for u, ts, t, votes, source in rows],
                                    "user_id string, asin string, timestamp bigint, parent_asin string, "
                                    "helpful_vote bigint, verified_purchase boolean, text string, source string")
    found = {(r.user_id, r.timestamp): (r.is_fake, r.is_copied, r.copied_from)
             for r in reviewer_networks.suspicious_deliveries(reviews).collect()}
    assert found == {("c", 9): (0, True, "a"), ("e", 8): (1, False, None), ("i", None): (None, True, "a")}


def test_queue_of_a_delivery_has_one_row_per_review(spark, data_root):
    rows = reviewer_networks.moderation_queue(spark, f"{data_root.rstrip('/')}/sf0.001").collect()
    assert len({(r.user_id, r.asin, r.timestamp) for r in rows}) == len(rows) > 0


def test_queue_cleans_a_text_once_where_it_names_it(spark):
    reviews = spark.createDataFrame([], "user_id string, asin string, timestamp bigint, parent_asin string, source string, "
                                        "text string, helpful_vote bigint, verified_purchase boolean")
    queue = reviewer_networks.suspicious_deliveries(reviews)
    plan = queue._jdf.queryExecution().analyzed().toString()
    assert plan.count("trim(regexp_replace(") == plan.count("AS text_id#") > 0


def test_queue_reads_the_reviews_twice_and_cleans_no_text_for_a_filter(spark, tmp_path):
    """Once for the first posters, written for both joins, and once for the delivered reviews."""
    spark.createDataFrame([("a", "A", 1, "P", "dump", "one two three four five", 1, True),
                           ("b", "A", 2, "P", "delivery", "One two three four five!", 1, True)],
                          "user_id string, asin string, timestamp bigint, parent_asin string, source string, text string, "
                          "helpful_vote bigint, verified_purchase boolean").write.parquet(str(tmp_path / "reviews"))
    queue = reviewer_networks.suspicious_deliveries(spark.read.parquet(str(tmp_path / "reviews")))
    plan = queue._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert not [line for line in plan.splitlines() if " Filter " in line and "regexp_replace" in line]
    assert [(r.user_id, r.copied_from) for r in queue.collect()] == [("b", "a")]
