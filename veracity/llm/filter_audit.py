"""How text filters overlap: what each one removes in every order in which they can run.

A document's filters that fail make a mask. In each order and at each step the mask alone decides
whether the document goes there. All those outcomes stand in one big integer for each mask, 64 bits
an outcome, so adding up integers counts all steps of all orders at once. A count of rows fits 63
bits, so no field spills into the next. Rows are counted by mask before, so a part brings at most
four integers for each mask, however many documents it has.
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.arrow_text import text_slices, words
from veracity.session import shared_root

FILTERS = "ABCDE"
AUDIT_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
# What counts of each byte: 1 for a capital letter, 2 for a symbol, 4 for any but a character's first byte.
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[ord("A"):ord("Z") + 1] = 1
BYTE_KINDS[list(b"#$%&*|")] = 2
BYTE_KINDS[0x80:0xC0] = 4


def _up_to(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """Rows (doc_id, part, mask): bit n says that the text fails filter n of ``FILTERS``.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % capital letters. D: a
    symbol. E: an earlier document, by id, has the same text. Null texts are empty, null parts ''.
    Of rows that repeat an id and its text, none is a copy of another; a row without an id is no
    copy and has none.
    """
    shared_root(docs.sparkSession)

    def judge(batches):
        for rows, data, offsets in text_slices(batches, "text"):
            kinds = BYTE_KINDS[data]
            capitals, symbols, inner = (_up_to(kinds == k, offsets) for k in (1, 2, 4))
            counted = np.array([(len(w), len(set(w))) for w in words(data, offsets)], np.int64).reshape(-1, 2)
            mask = ((counted[:, 0] < 200) * 1 + (100 * counted[:, 1] < 50 * counted[:, 0]) * 2
                    + (100 * capitals > 2 * (np.diff(offsets) - inner)) * 4 + (symbols > 0) * 8)
            whole = memoryview(data)
            digests = [hashlib.blake2b(whole[a:b], digest_size=16).digest()
                       for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(mask, pa.int32()),
                                              pa.array(digests, pa.binary())], ["doc_id", "part", "mask", "digest"])

    # Written, since it is read twice and far smaller than the texts.
    judged = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                          F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                          F.col(text_col).alias("text"))
              .mapInArrow(judge, "doc_id long, part string, mask int, digest binary").checkpoint())
    # The id is part of the join's key, so the many copies of one text spread over all tasks.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (judged.join(first, ["doc_id", "digest"], "left")
            .select("doc_id", "part", (F.col("mask") + F.when(copied, 16).otherwise(0)).alias("mask")))


def outcome_integers(filters: str) -> list[int]:
    """For each mask an integer of 64-bit fields, one for each order and step: 1 if a document with
    that mask is removed there."""
    integers = []
    for mask in range(1 << len(filters)):
        fields = []
        for order in permutations(range(len(filters))):
            failing = [mask >> f & 1 for f in order]
            fields += [int(fails and not any(failing[:step])) for step, fails in enumerate(failing)]
        integers.append(int.from_bytes(np.array(fields, "<u8").tobytes(), "little"))
    return integers


def audit_filters(failures: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, with counts of the part's documents.

    ``failures`` has doc_id, part and mask; ``labels`` has doc_id, quality and toxic, 0, 1 or null.
    A document without labels is neither good nor toxic; one with several is what any of them says.
    """
    marks = (labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic")))
    by_mask = (failures.join(marks, "doc_id", "left")
               .groupBy("part", "mask", F.coalesce("good", F.lit(0)).alias("good"),
                        F.coalesce("toxic", F.lit(0)).alias("toxic")).agg(F.count(F.lit(1)).alias("n")))
    orders = ["".join(o) for o in permutations(filters)]
    # The filter of each field, and the order's name for each.
    acting = np.array([filters.index(f) for order in orders for f in order])
    names, steps = pa.array(np.repeat(orders, len(filters))), pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32())
    integers = outcome_integers(filters)

    def audit(table: pa.Table) -> pa.Table:
        mask, good, toxic, n = (table.column(c).to_pylist() for c in ("mask", "good", "toxic", "n"))

        def fields(counts) -> np.ndarray:
            total = sum(count * integers[m] for m, count in zip(mask, counts))
            return np.frombuffer(total.to_bytes(8 * len(acting), "little"), "<i8")

        removed = fields(n)
        failing, alone, by_filter = (np.zeros(len(filters), np.int64) for _ in range(3))
        for f in range(len(filters)):
            failing[f] = sum(count for m, count in zip(mask, n) if m >> f & 1)
            alone[f] = sum(count for m, count in zip(mask, n) if m == 1 << f)
            by_filter[f] = removed[acting == f].sum()
        kept = sum(n) - removed.reshape(len(orders), -1).cumsum(axis=1).ravel()
        counts = [kept, removed, failing[acting] - removed, alone[acting],
                  fields([c * g for c, g in zip(n, good)]), fields([c * t for c, t in zip(n, toxic)]),
                  by_filter[acting]]
        part = pa.array([table.column("part")[0].as_py()] * len(acting), pa.string())
        return pa.Table.from_arrays([part, names, steps, *map(pa.array, counts)],
                                    ["part", "filter_order", "step", *AUDIT_COLUMNS])

    return by_mask.groupBy("part").applyInArrow(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in AUDIT_COLUMNS))
