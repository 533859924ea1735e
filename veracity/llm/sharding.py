"""Reshards stored documents into files of near equal size, moving as few bytes as possible.

A table's files are the old shards. Their sizes and the capacities of the new shards make a flow
network: bytes that stay in their shard cost nothing, bytes that go through the exchange cost one
each. Documents move in blocks, whole. Blocks are small against a shard but do not shrink with it
without end, so the plan has a bounded number of rows for each stored gigabyte, and documents find
their shard by looking up their block. Only shards that lose or gain a block are written again.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS_A_SHARD = 200
MAX_BLOCK_BYTES = 256 << 20
ROW_BYTES = 16      # what a document takes beside its text


def capacities(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Equal capacities, but for shards that a single block of ``sizes`` overfills."""
    room, left, large = float(sizes.sum()), shards, []
    for size in sorted(sizes.tolist(), reverse=True):
        if left == 1 or size * left <= room:
            break
        large.append(size)
        room, left = room - size, left - 1
    return np.array(large + [room / left] * left)


def cheapest_flow(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes that stay in each shard, leave it for the exchange and reach it from there.

    The cheapest paths are filled first: those that cost nothing, within a shard, and then those
    through the exchange, which all cost the same. No flow of lower cost places every byte.
    """
    stay = np.minimum(old, new)
    return stay, old - stay, new - stay


def plan_blocks(old: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """The new shard of each block, given its old shard and size.

    The largest old shards keep their number's place among the new ones. A block that no flow
    can cut stays if it fits in what stays; the others go, largest first, where most room is left.
    """
    totals = np.bincount(old, sizes)
    places = max(len(totals), shards)
    by_size = np.argsort(-totals, kind="stable")
    rank = np.empty(len(totals), np.int64)
    rank[by_size] = np.arange(len(totals))
    have, capacity = np.zeros(places), np.zeros(places)
    have[rank] = totals
    capacity[:shards] = np.sort(capacities(sizes, shards))[::-1]
    stay, _, _ = cheapest_flow(have, capacity)
    target, filled = np.full(len(sizes), -1), np.zeros(shards)
    largest_first = np.lexsort((np.arange(len(sizes)), -sizes))
    for block in largest_first.tolist():
        shard = rank[old[block]]
        if shard < shards and filled[shard] + sizes[block] <= stay[shard]:
            target[block] = shard
            filled[shard] += sizes[block]
    rooms = [(filled[shard] - capacity[shard], shard) for shard in range(shards)]
    heapq.heapify(rooms)
    for block in largest_first.tolist():
        if target[block] < 0:
            room, shard = rooms[0]
            target[block] = shard
            heapq.heapreplace(rooms, (room + sizes[block], shard))
    return target


def _size(text_col: str) -> Column:
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + ROW_BYTES


def reshard(docs: DataFrame, old_shard: Column, shards: int, folder: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with their shard, 0 to ``shards`` - 1, and slot, their place in it.

    ``old_shard`` names where a row is stored now. Shards that change are written to ``folder`` as
    ``shard=<number>`` and read back; rows of the others are returned from where they are. Slots
    run from 0 without gaps. A null text takes no bytes. Rows that repeat an id share a block.
    Columns of ``docs`` named shard or slot are replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    stored = docs.select(*columns, _size(text_col).alias("_size"),
                         F.coalesce(old_shard.cast("string"), F.lit("")).alias("_old"))
    totals = stored.groupBy("_old").agg(F.sum("_size").alias("bytes")).orderBy("_old").collect()
    if not totals:
        return docs.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    unit = min(max(sum(r.bytes for r in totals) // (shards * BLOCKS_A_SHARD), 1), MAX_BLOCK_BYTES)
    # One row for each old shard.
    parts = spark.createDataFrame([(r["_old"], n, 1 + r.bytes // unit) for n, r in enumerate(totals)],
                                  "_old string, _from int, _parts long")
    mixed = F.xxhash64(id_col)
    block = F.when(F.col("_size") >= unit, mixed).otherwise(F.pmod(mixed, F.col("_parts")))
    stored = stored.join(F.broadcast(parts), "_old").withColumn("_block", block).drop("_old", "_parts")
    blocks = (stored.groupBy("_from", "_block").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("n"))
              .orderBy("_from", "_block").toPandas())
    plan, changed = _placed_blocks(blocks, shards, unit)
    placed = stored.join(F.broadcast(spark.createDataFrame(plan)), ["_from", "_block"])

    def numbered(rows: DataFrame) -> DataFrame:
        # Rows come together by the file that their block goes to, and are counted within the block.
        within = Window.partitionBy("_file", "_from", "_block").orderBy(id_col)
        return (rows.repartition("_file").withColumn("slot", F.row_number().over(within) - 1 + F.col("_first"))
                .select(*columns, F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot")))

    if not changed:
        return numbered(placed)
    numbered(placed.where(F.col("shard").isin(changed))).write.partitionBy("shard").parquet(folder)
    written = spark.read.parquet(folder).select(*columns, "shard", "slot")
    if len(changed) == shards:
        return written
    return written.unionByName(numbered(placed.where(~F.col("shard").isin(changed))))


def _placed_blocks(blocks, shards: int, unit: int):
    """Adds shard, first slot and file to a pandas table of blocks; also the shards that change."""
    old, sizes = blocks["_from"].to_numpy(), blocks["bytes"].to_numpy()
    blocks["shard"] = plan_blocks(old, sizes, shards)
    counts = blocks.groupby("shard")["n"]
    blocks["_first"] = counts.cumsum() - blocks["n"]
    before = blocks.groupby("shard")["bytes"].cumsum() - blocks["bytes"]
    blocks["_file"] = blocks["shard"] + shards * (before // max(MAX_BLOCK_BYTES, unit))
    # A shard is left alone if all it holds was together before, and all that was there stayed.
    sources = blocks.groupby("shard")["_from"].agg(["min", "max"])
    targets = blocks.groupby("_from")["shard"].nunique()
    changed = [int(s) for s, row in sources.iterrows() if row["min"] != row["max"] or targets[row["min"]] > 1]
    return blocks[["_from", "_block", "shard", "_first", "_file"]], changed
