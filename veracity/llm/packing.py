"""Packs tokenised documents into training sequences of a fixed length.

Every document becomes its token ids and an end token. Only documents longer than a sequence are
cut. Sequences are filled by minimum bin slack: each one takes the largest piece left and the
combination of the other lengths that fills the rest best. That choice depends on how many pieces
of each length there are and on nothing else, so a table of at most ``capacity`` rows decides it
however many documents there are; Spark then gives every piece its place.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veracity.llm.arrow_text import text_slices, words, worker_table
from veracity.llm.byte_pairs import BytePairs
from veracity.session import shared_root

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers, learned batch by batch.

    The tokenizer drops white space and never joins words, so a text's ids are its words' ids in
    a row. The table is emptied when it grows beyond ``max_bytes`` of words.
    """

    def __init__(self, tokenizer_json: str, max_bytes: int = 3 << 20):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pairs = BytePairs(json.loads(tokenizer_json)["model"])
        self.max_bytes, self.used = max_bytes, 0

    def learn(self, texts: list[list[bytes]]) -> None:
        """Adds the words of the texts: common ones all at once, the others by the tokenizer."""
        if self.used > self.max_bytes:
            self.clear()
            self.used = 0
        new = [w for w in set().union(*texts) if w not in self]
        self.update(self.pairs.encode(new))
        rest = [w for w in new if w not in self]
        for at in range(0, len(rest), 4096):  # an encoding is far larger than its ids
            some = rest[at:at + 4096]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            self.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, found))
        self.used += sum(map(len, new))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start (ids before it), length and the CRC-32 of its ids.

    A null or empty text is the end token alone. Strings of special tokens are those tokens.
    The tokenizer's file is read once, on the driver, and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def cut(batches):
        tokens = worker_table(WordTokens, tokenizer.value)
        for rows, data, offsets in text_slices(batches, "text"):
            texts = list(words(data, offsets))
            tokens.learn(texts)
            out = []
            for doc_id, text in zip(rows.column(0).to_pylist(), texts):
                ids = b"".join([tokens[w] for w in text]) + end
                out += [(doc_id, at // step, at // 4, len(ids[at:at + step]) // 4,
                         zlib.crc32(ids[at:at + step])) for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(),
                                                            pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(cut, PIECE_SCHEMA)


def fullest_fill(counts: dict[int, int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` without exceeding it.

    Bit s of ``reached`` says that some combination sums to s.
    """
    reached, steps, mask = 1, [], (2 << room) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reached | reached << length) & mask
            if wider == reached:
                break
            steps.append((length, reached))
            reached = wider
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces of it in a sequence, first sequence, offset), sorted.

    Pieces of one length are interchangeable, so a combination is used as often as the counts allow.
    """
    left = {length: n for length, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    plan, sequence = [], 0
    while left:
        seed = max(left)
        left[seed] -= 1
        chosen = [seed, *fullest_fill({k: n for k, n in left.items() if n}, capacity - seed)]
        left[seed] += 1
        used = {length: chosen.count(length) for length in chosen}
        times = min(left[length] // n for length, n in used.items())
        offset = 0
        for length, n in used.items():
            plan.append((length, rank[length], n, sequence, offset))
            offset += length * n
            rank[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_sequences(pieces: DataFrame, capacity: int = 4096, slot_rows: int = 1000) -> DataFrame:
    """Adds sequence_id and offset to rows with doc_id, piece and a length of 1 to ``capacity``.

    Pieces of one length are numbered through slots of about ``slot_rows`` pieces, so a length
    that very many documents share is spread over many tasks.
    """
    shared_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    slots = 1 + sum(counts.values()) // slot_rows
    slotted = pieces.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slots)))
    before = Window.partitionBy("length").orderBy("_slot")
    starts = (slotted.groupBy("length", "_slot").agg(F.count("*").alias("_n"))
              .select("length", "_slot", (F.sum("_n").over(before) - F.col("_n")).alias("_before")))
    within = Window.partitionBy("length", "_slot").orderBy("doc_id", "piece")
    ranked = (slotted.withColumn("_rank", F.row_number().over(within) - 1)
              .join(starts, ["length", "_slot"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    plan_keys = plan[:, 0] << 48 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        row = plan[np.searchsorted(plan_keys, length << 48 | rank, "right") - 1]
        turn = rank - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + turn // row[:, 2],
                             "offset": row[:, 4] + turn % row[:, 2] * length})

    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
