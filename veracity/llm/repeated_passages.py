"""Removes passages that occur more than once anywhere in a corpus.

A byte goes if any string of ``window`` bytes that covers it also starts somewhere else, in the
same text or another. Every window belongs to the q-gram inside it whose hash is smallest. That
choice depends on the window's own bytes alone, so equal windows meet at equal q-grams. Runs of
neighbouring windows that share a q-gram are compared whole first, which settles almost all of
them. What is left are runs whose q-gram also occurs in other surroundings, at the ends of repeated
passages. Their windows are sorted as suffixes by bucket-pointer refinement: the first buckets hold
equal q-grams, and each pass sorts a bucket by the bucket numbers at a later offset, reusing the
numbers that earlier passes have refined, until buckets hold equal windows.

A q-gram with very many surroundings is not sorted in one task: its windows are counted by their
hashes, in parts that Spark adds up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veracity.llm.arrow_text import text_slices
from veracity.session import shared_root

GRAM = 64
RUN_SCHEMA = "doc_id long, start int, n int, gram long, run long"
SIDE_SCHEMA = "doc_id long, start int, n int, gram long, single boolean, crowded boolean, bytes binary"


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of every string of ``gram`` bytes; ``gram`` is a power of two."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor, size = 0xBF58476D1CE4E5B9, 1
    while size < gram:
        hashes = hashes[:-size] * np.uint64(factor) + hashes[size:]
        factor, size = factor * factor % (1 << 64), 2 * size
    hashes ^= hashes >> np.uint64(31)
    return hashes * np.uint64(0x94D049BB133111EB)


def window_runs(data: np.ndarray, offsets: np.ndarray, window: int, gram: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest q-gram: text number, start, count, q-gram hash."""
    long = np.flatnonzero(np.diff(offsets) >= window)
    if not len(long):
        return (np.zeros(0, np.int64),) * 4
    hashes = gram_hashes(data, gram)
    position = np.uint64((1 << len(hashes).bit_length()) - 1)
    least = hashes & ~position | np.arange(len(hashes), dtype=np.uint64)
    size, grams = 1, window - gram + 1
    while 2 * size <= grams:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if grams > size:
        least = np.minimum(least[:size - grams], least[grams - size:])
    at = (least & position).astype(np.int64)
    first, end = offsets[long], offsets[long + 1] - window + 1
    opens = np.ones(len(at), bool)
    opens[1:] = at[1:] != at[:-1]
    opens[first] = True
    starts = np.flatnonzero(opens)
    text = np.searchsorted(first, starts, "right") - 1
    inside = (text >= 0) & (starts < end[text])
    n = np.minimum(np.append(starts[1:], len(at)), end[text]) - starts
    starts, text, n = starts[inside], text[inside], n[inside]
    return long[text], starts, n, hashes[at[starts]].view(np.int64)


def text_runs(docs: DataFrame, window: int) -> DataFrame:
    """Every run of windows of every text, with hashes of its q-gram and of all its bytes."""
    def read(batches):
        for rows, data, offsets in text_slices(batches, "text", 1 << 18):  # hashes take 8 bytes a byte
            text, start, n, gram = window_runs(data, offsets, window, GRAM)
            view = memoryview(data)
            run = [xxhash.xxh3_64_intdigest(view[a:a + k + window - 1]) - (1 << 63)
                   for a, k in zip(start.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array((start - offsets[text]).astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(gram), pa.array(run, pa.int64())],
                ["doc_id", "start", "n", "gram", "run"])

    return docs.mapInArrow(read, RUN_SCHEMA)


def refine_buckets(data: np.ndarray, starts: np.ndarray, window: int, gram: int = GRAM) -> np.ndarray:
    """Which of the windows at ``starts`` equal another one of them.

    ``bucket`` holds a bucket number for each position; positions in the same bucket agree on the
    first ``depth`` bytes. A position alone in its bucket is settled and no longer sorted.
    """
    bucket = np.unique(gram_hashes(data, gram), return_inverse=True)[1].astype(np.int64)
    depth, left = gram, np.arange(len(bucket))
    while depth < window:
        step = min(depth, window - depth)
        left = left[np.bincount(bucket)[bucket[left]] > 1]
        left = left[left + step < len(bucket)]
        pair = bucket[left] * (bucket.max(initial=0) + 1) + bucket[left + step]
        refined = bucket.copy()
        refined[left] = bucket.max(initial=0) + 1 + np.unique(pair, return_inverse=True)[1]
        bucket = np.unique(refined, return_inverse=True)[1]
        depth += step
    found = bucket[starts]
    return np.bincount(found)[found] > 1


def repeated_sides(sides: DataFrame, window: int) -> DataFrame:
    """Spans of repeated windows in runs that occur once but share their q-gram with other runs."""
    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        n, single = table["n"].to_numpy(), table["single"].to_numpy()
        texts = table["bytes"].to_pylist()
        first = np.cumsum([0] + [len(t) for t in texts[:-1]])
        run = np.repeat(np.arange(len(n)), n)
        turn = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        again = refine_buckets(np.frombuffer(b"".join(texts), np.uint8), first[run] + turn, window)
        hit = again & single[run]
        begins = hit & ~(np.append(False, hit[:-1]) & (turn > 0))
        ends = hit & ~(np.append(hit[1:], False) & (np.append(turn[1:], 0) > 0))
        at = table["start"].to_numpy()[run] + turn
        return pa.RecordBatch.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(run[begins])),
             pa.array(at[begins].astype(np.int32)), pa.array((at[ends] + window).astype(np.int32))],
            ["doc_id", "start", "end"])

    def sort(batches):
        """Takes whole q-grams together, about a megabyte at a time."""
        held, size = [], 0
        for batch in batches:
            gram = batch.column(3).to_numpy()
            cuts = [0, *(np.flatnonzero(gram[1:] != gram[:-1]) + 1).tolist(), len(gram)]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                if size > 1 << 20 and held[-1].column(3)[0] != part.column(3)[0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(part)
                size += part.column(6).nbytes
        if held:
            yield settle(held)

    return (sides.where("not crowded").repartition("gram").sortWithinPartitions("gram")
            .mapInArrow(sort, "doc_id long, start int, end int"))


def crowded_sides(sides: DataFrame, window: int) -> DataFrame:
    """The same for q-grams in very many surroundings, by counts of each window's hash."""
    # Column expressions: the sides come from one Python worker, and a second one would wait beside it.
    windows = sides.where("crowded").select("doc_id", "single", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("n") - 1), lambda k: F.struct(
            (F.col("start") + k).alias("start"),
            F.unhex(F.md5(F.substring("bytes", k + 1, F.lit(window)))).alias("name")))).alias("w")).select(
        "doc_id", "single", "w.start", "w.name")
    again = windows.groupBy("name").agg(F.count("*").alias("times")).where("times > 1")
    return (windows.where("single").join(again, "name")
            .select("doc_id", "start", (F.col("start") + window).alias("end")))


def repeated_spans(docs: DataFrame, window: int, crowd: int = 2000) -> DataFrame:
    """Rows (doc_id, spans) for texts with repeated passages: byte ranges, which may overlap.

    ``docs`` has doc_id and text. ``crowd`` is the number of different surroundings from which on
    a q-gram is counted instead of sorted; results don't depend on it. Counts are written before
    they are joined, so that Spark can split the runs of a q-gram that very many texts share.
    """
    shared_root(docs.sparkSession)
    runs = text_runs(docs, window)
    grams = (runs.groupBy("gram").agg(F.count("*").alias("times"), F.min("run").alias("least"),
                                      F.max("run").alias("most"))
             .where("times > 1").select("gram", (F.col("least") < F.col("most")).alias("mixed"))
             .checkpoint())
    known = runs.join(grams, "gram").checkpoint()
    kinds = known.where("mixed").groupBy("gram", "run").agg(F.count("*").alias("times"), *(
        F.first(c).alias(c) for c in ("doc_id", "start", "n"))).checkpoint()
    crowds = kinds.groupBy("gram").agg((F.count("*") > crowd).alias("crowded"))
    wanted = (kinds.join(crowds, "gram").groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", "n", "gram", (F.col("times") == 1).alias("single"), "crowded")).alias("runs")))

    def slice_text(batches):
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            whole, out = data.tobytes(), []
            for doc_id, found, at in zip(rows.column(0).to_pylist(), rows.column(2).to_pylist(), offsets.tolist()):
                out += [(doc_id, r["start"], r["n"], r["gram"], r["single"], r["crowded"],
                         whole[at + r["start"]:at + r["start"] + r["n"] + window - 1]) for r in found or ()]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (
                        pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()))],
                    ["doc_id", "start", "n", "gram", "single", "crowded", "bytes"])

    sides = docs.join(wanted, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        slice_text, SIDE_SCHEMA)
    copied = kinds.where("times > 1").select("gram", "run")
    whole = (known.where("not mixed").drop("mixed").unionByName(
        known.where("mixed").drop("mixed").join(copied, ["gram", "run"], "left_semi"))
             .select("doc_id", "start", (F.col("start") + F.col("n") + (window - 1)).alias("end")))
    return (whole.union(repeated_sides(sides, window)).union(crowded_sides(sides, window))
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _removed_runs(text: bytes, spans: list[dict], whole_characters: bool) -> list[tuple[int, int]]:
    """Spans joined into maximal runs, in order."""
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    if whole_characters:
        for run in runs:
            while run[0] < run[1] and text[run[0]] & 0xC0 == 0x80:
                run[0] += 1
            while run[0] < run[1] < len(text) and text[run[1]] & 0xC0 == 0x80:
                run[1] -= 1
    return [(start, end) for start, end in runs if start < end]


def remove_repeats(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = 2000, carry: str | None = None, whole_characters: bool = False) -> DataFrame:
    """One row per text: doc_id, n_bytes, n_removed, n_spans (removed runs) and the bytes kept.

    A null text counts as empty; texts shorter than ``window`` bytes are kept whole. All copies of
    a repeated passage go. Rows without an id keep their text, though others are compared with it;
    rows that share an id must have equal texts. ``carry`` names a column to return as it is. With
    ``whole_characters``, a character of which only some bytes are repeated stays.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        *([F.col(carry).alias("carried")] if carry else ()))
    spans = repeated_spans(named.select("doc_id", "text"), window, crowd)

    def remove(batches):
        for rows, data, offsets in text_slices(batches, "text"):
            whole, out = data.tobytes(), []
            for i, found in enumerate(rows.column(2).to_pylist()):
                text = whole[offsets[i]:offsets[i + 1]]
                runs = _removed_runs(text, found or [], whole_characters)
                ends = [0, *(end for _, end in runs)]
                kept = b"".join([text[a:b] for a, b in zip(ends, [*(s for s, _ in runs), len(text)])])
                out.append((len(text), len(text) - len(kept), len(runs), kept))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary()))), *rows.columns[3:]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *rows.schema.names[3:]])

    joined = named.join(spans, "doc_id", "left").select("doc_id", "text", "spans", *named.columns[2:])
    schema = StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return joined.mapInArrow(remove, StructType(schema.fields + joined.schema.fields[3:]))
