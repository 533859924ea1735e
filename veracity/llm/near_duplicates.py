"""Finds documents whose sets of word shingles are almost equal.

Each distinct shingle set gets many universal hash minima, cut into bands. Sets that agree on a
band are candidates, and candidates reachable from each other form a family. Inside a family every
document is compared with all others: hash minima rule most pairs out, full sets confirm the rest.
A family of any size is dealt out in pairs of small blocks, so no task sees all of a large one.
Equal sets count once throughout. The links that hold are joined into groups by alternating
large-star and small-star steps.

The bands miss a pair at the similarity limit with a chance of about one in a million.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.arrow_text import text_slices, words, worker_table
from veracity.llm.components import connected_components
from veracity.session import shared_root

BAND_ROWS = 5
MISS_CHANCE = 1e-6
SET_SCHEMA = "doc_id long, family long, shingles array<long>, minima binary"
SKETCH_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]


def shingle_set(text: list[bytes], size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; a shorter text is one run."""
    if not text:
        return np.zeros(0, np.uint64)
    size = min(size, len(text))
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, text), np.uint64, len(text))
    runs = np.full(len(text) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ runs >> np.uint64(29)) * _MIX[0] + hashed[i:i + len(runs)]
    runs = (runs ^ runs >> np.uint64(32)) * _MIX[1]
    return np.unique(runs ^ runs >> np.uint64(29))


class HashMinima:
    """Minima of ``n`` universal hash functions a * x + b over a set of hashes."""

    def __init__(self, n: int):
        random = np.random.default_rng(7)
        self.a = random.integers(0, 1 << 31, (n, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.b = random.integers(0, 1 << 32, (n, 1), np.uint32)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        x = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        for at in range(0, len(x), 4096):
            np.minimum(least, (self.a * x[at:at + 4096] + self.b).min(axis=1), out=least)
        return least


def band_count(similarity: float) -> int:
    """Bands needed to miss a pair of this similarity with a chance of MISS_CHANCE."""
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - similarity ** BAND_ROWS))


def shingle_sketches(docs: DataFrame, size: int, similarity: float) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit name of the set, and its band hashes."""
    bands = band_count(similarity)

    def sketch(batches):
        worker_table(tuple)  # frees what earlier tasks of this worker kept
        minima = HashMinima(bands * BAND_ROWS)
        for rows, data, offsets in text_slices(batches, "text"):
            out = []
            for doc_id, text in zip(rows.column(0).to_pylist(), words(_lower(data), offsets)):
                found = shingle_set(text, size)
                name = np.frombuffer(xxhash.xxh3_128_digest(found), np.int64)
                low = minima(found).reshape(bands, BAND_ROWS) if len(found) else ()
                out.append((doc_id, len(found), name[0], name[1],
                            [xxhash.xxh3_64_intdigest(b, k) - (1 << 63) for k, b in enumerate(low)]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(),
                                                            pa.int64(), pa.list_(pa.int64())))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sketch, SKETCH_SCHEMA)


def _lower(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes as they are."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def family_sets(docs: DataFrame, families: DataFrame, size: int, n_minima: int) -> DataFrame:
    """The shingles and hash minima of every document in a family, with the family's name."""
    def read(batches):
        worker_table(tuple)
        minima = HashMinima(n_minima)
        for rows, data, offsets in text_slices(batches, "text"):
            sets = [shingle_set(t, size) for t in words(_lower(data), offsets)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([minima(s).astype(np.uint8).tobytes() for s in sets], pa.binary())],
                ["doc_id", "family", "shingles", "minima"])

    joined = docs.join(families, "doc_id").select("doc_id", "family", "text")
    return joined.mapInArrow(read, SET_SCHEMA)


def family_links(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links (a, b) that join all documents of a family with 100 * common >= percent * united.

    Pairs already joined through other links of the same task are passed over.
    """
    sizes = sets.groupBy("family").agg(
        F.ceil(F.sum(F.size("shingles")) / block_shingles).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("doc_id"), "n").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("n") - 1),
                        lambda other: F.struct(F.least(other, block).alias("i"),
                                               F.greatest(other, block).alias("j")))
    # With several blocks, a pair (i, i) is part of every pair (i, j).
    pairs = F.filter(pairs, lambda p: (F.col("n") == 1) | (p.i != p.j))
    dealt = (sets.join(sizes, "family").withColumn("_pair", F.explode(pairs))
             .select("family", "_pair.i", "_pair.j", "doc_id", "shingles", "minima"))

    def compare(table: pa.Table) -> pa.Table:
        ids, shingles = table["doc_id"].to_numpy(), table["shingles"].combine_chunks()
        values, starts = shingles.flatten().to_numpy(), shingles.offsets.to_numpy()[:-1]
        starts = starts - starts[0]
        lengths = np.diff(np.append(starts, len(values)))
        number = np.unique(values, return_inverse=True)[1]
        low = np.frombuffer(b"".join(table["minima"].to_pylist()), np.uint8).reshape(len(ids), -1)
        # Five standard deviations below the limit.
        least = percent / 100 - 5 * math.sqrt(percent / 100 * (1 - percent / 100) / low.shape[1])
        group, links = np.arange(len(ids)), []
        marked = np.zeros(number.max(initial=0) + 1, bool)
        for x in range(len(ids) - 1):
            others = np.flatnonzero(group[x + 1:] != group[x]) + x + 1
            others = others[(100 * np.minimum(lengths[others], lengths[x])
                             >= percent * np.maximum(lengths[others], lengths[x]))]
            others = others[(low[others] == low[x]).mean(axis=1) >= least]
            if not len(others):
                continue
            own = number[starts[x]:starts[x] + lengths[x]]
            marked[own] = True
            for y in others:
                if group[y] != group[x]:
                    common = int(marked[number[starts[y]:starts[y] + lengths[y]]].sum())
                    if 100 * common >= percent * (lengths[x] + lengths[y] - common):
                        links.append((ids[x], ids[y]))
                        group[group == group[y]] = group[x]
            marked[own] = False
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return dealt.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text", block_shingles: int = 200_000) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the group's smallest doc_id), kept.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text of
    fewer than ``size`` words is one shingle. Null and empty texts have none and are linked with
    nothing. Rows without an id are left out. A repeated id stands for one document.
    """
    shared_root(docs.sparkSession)
    docs = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .where("doc_id is not null"))
    sketches = shingle_sketches(docs, size, percent / 100).checkpoint()
    full = sketches.where("n_shingles > 0")
    firsts = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    banded = (full.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", F.explode("bands").alias("band")))
    leaders = (banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .where("leader < last").select("band", "leader"))
    families = connected_components(banded.join(leaders, "band").select("doc_id", "leader").distinct(),
                                    "doc_id", "leader")
    sets = family_sets(docs, families.select(F.col("node").alias("doc_id"),
                                             F.col("component").alias("family")),
                       size, 2 * band_count(percent / 100) * BAND_ROWS).checkpoint()
    groups = connected_components(family_links(sets, percent, block_shingles))
    named = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("_group"))
    return (sketches.join(named, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("_group"))
                        .otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))
