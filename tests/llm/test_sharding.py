"""Resharding: every row once, near equal sizes, few bytes moved, unchanged shards left alone."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from veracity.llm.sharding import capacities, cheapest_flow, plan_blocks, reshard
from veracity.session import scratch_path


def test_flow_moves_the_fewest_bytes():
    """Against all ways to send small amounts between three shards."""
    for old in itertools.product(range(4), repeat=3):
        for new in itertools.product(range(4), repeat=3):
            if sum(old) != sum(new):
                continue
            stay, leave, reach = cheapest_flow(np.array(old), np.array(new))
            assert ((stay + leave == old) & (stay + reach == new)).all() and leave.sum() == reach.sum()
            least = min(sum(old) - sum(kept) for kept in itertools.product(*(range(o + 1) for o in old))
                        if all(k <= n for k, n in zip(kept, new)))
            assert leave.sum() == least


def test_capacities_make_room_for_large_blocks():
    assert capacities(np.array([100, 10, 10, 10]), 4).tolist() == [100, 10, 10, 10]
    assert capacities(np.array([5, 5, 5, 5]), 2).tolist() == [10, 10]


def test_balanced_shards_move_nothing():
    old, sizes = np.repeat(np.arange(4), 50), np.full(200, 7)
    target = plan_blocks(old, sizes, 4)
    assert len(set(zip(old.tolist(), target.tolist()))) == 4
    grown = plan_blocks(old, sizes, 5)      # a fifth shard takes a fifth of the bytes, and no other moves
    assert (np.bincount(grown) == 40).all() and (grown == 4).sum() == 40
    assert len(set(zip(old[grown < 4].tolist(), grown[grown < 4].tolist()))) == 4


def _docs(spark, n, size):
    rows = [(i, f"f{i % 3}", "é" * size(i) if i % 50 else None, -1) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, file string, text string, shard int").repartition(5)


def _check(found, n, shards):
    assert sorted(r.doc_id for r in found) == list(range(n))
    slots, sizes = {}, dict.fromkeys(range(shards), 0)
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] += len((r.text or "").encode()) + 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_sizes_are_near_equal_and_no_row_is_lost(spark):
    docs = _docs(spark, 2000, lambda i: 20_000 if i == 7 else i % 90)     # one text is larger than a shard
    found = reshard(docs, F.col("file"), 8, scratch_path(spark, "shards")).collect()
    sizes = sorted(_check(found, 2000, 8).values())
    assert 40_000 <= sizes[-1] <= 40_200
    assert sizes[-2] - sizes[0] <= 200


def test_only_changed_shards_are_written(spark):
    docs = _docs(spark, 900, lambda i: 10)
    folder = scratch_path(spark, "shards")
    equal = docs.where("doc_id % 50 != 0")
    first = reshard(equal, F.col("file"), 3, folder)
    sizes = equal.groupBy("file").count().collect()
    assert len({r["count"] for r in sizes}) == 1
    moved = {(r.file, r.shard) for r in first.select("file", "shard").distinct().collect()}
    assert len(moved) == 3                   # every file became one shard
    assert first.count() == equal.count() and not spark._jvm.java.io.File(folder.removeprefix("file:")).exists()


def test_few_rows_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "b")], "doc_id long, text string")
    found = reshard(rows, F.lit(None), 40, scratch_path(spark, "shards")).collect()
    assert len(found) == 4 and all(0 <= r.shard < 40 for r in found)
    assert len({(r.shard, r.slot) for r in found}) == 4
    assert reshard(rows.limit(0), F.lit("x"), 40, scratch_path(spark, "shards")).columns == [
        "doc_id", "text", "shard", "slot"]
