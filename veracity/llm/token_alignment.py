"""Aligns the tokens of two tokenizers over the same text and counts which ids end together.

Tokenizer A is byte-level, tokenizer B a SentencePiece model. Both cut the bytes of a space and the
text into tokens. Every token points to the token farthest right that overlaps it; following these
pointers, two steps at once and then four, leads each token to the last one of its group. A group
ends where tokens of both end together, and these two are linked.

Neither tokenizer joins what stands on both sides of a space that follows other text. Texts are
therefore cut there into stretches, and each distinct stretch is encoded and aligned once for many
texts. What a text gives is written before links are counted, so no text is encoded twice. Tokens
that end together end in the same bytes, so one is the end of the other: at most as many pairs of
ids exist as the two vocabularies have bytes. Only that table travels to all tasks.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.arrow_text import text_slices, worker_table

# White space here is all that either tokenizer takes for it. A last space stays with its word.
STRETCH_BORDER = re.compile(r"(?<=\S)(?= (?s:.))")
TEXTS_AT_ONCE = 500     # whose links are counted together
FILE_BLOCK_BYTES = 16 << 20     # what a writer gathers in memory; written groups are long


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, those from U+0100 on for the other bytes in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(rest)}


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For the tokens of A and then of B, the position of the last token of their group.

    Ends rise and both finish at the same byte. Tokens of B come after those of A in the result;
    of two tokens that end together, that of B is the last.
    """
    n_a = len(ends_a)
    overlap_a = n_a + np.searchsorted(ends_b, ends_a)     # the token of B that reaches A's end
    overlap_b = np.searchsorted(ends_a, ends_b)
    together = ends_a[overlap_b] == ends_b
    points = np.concatenate([overlap_a, np.where(together, n_a + np.arange(len(ends_b)), overlap_b)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points
        points = further


class Aligner:
    """Encodes and aligns stretches of text.

    ``seen`` holds for each stretch how many tokens of A and B it has, its links and its groups as
    written; a link is the ids of A and B in one 64-bit integer. Stretches whose tokens do not
    spell them again are in ``unspelt``. Both are emptied when they grow beyond ``max_chars``.
    """

    def __init__(self, tokenizer_a: str, model_b: bytes, max_chars: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_a)
        self.a.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token) if set(token) <= alphabet.keys() else token.encode()
        self.b = SentencePieceProcessor(model_proto=model_b)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, t))) for t in (self.bytes_a, self.bytes_b))
        # How an id is written before a token of its own group and side, and at the end of its side.
        larger = max(len(self.bytes_a), len(self.bytes_b))
        self.written = {end: np.array([f"{i}{end}" for i in range(larger)], object) for end in ",|;"}
        self.max_chars, self.used = max_chars, 0
        self.seen: dict[str, tuple[int, int, bytes, str]] = {}
        self.unspelt: set[str] = set()

    def learn(self, texts: list[list[str]]) -> None:
        """Aligns the stretches not seen so far."""
        if self.used > self.max_chars:
            self.seen.clear()
            self.unspelt.clear()
            self.used = 0
        new = list({s for text in texts for s in text} - self.seen.keys() - self.unspelt)
        for at in range(0, len(new), 4096):  # an encoding is far larger than its ids
            self._align(new[at:at + 4096])
        self.used += sum(map(len, new))

    def _align(self, stretches: list[str]) -> None:
        """Encodes many stretches as one text. Where tokens of both end at a stretch's end, nothing
        was joined across it, and the tokens are those of the stretch alone."""
        text = "".join(stretches)
        spelt = text.encode()
        ids_a = np.array(self.a.encode(text, add_special_tokens=False).ids, np.int64)
        ids_b = np.array(self.b.encode(text[1:]), np.int64)
        ends_a, ends_b = np.cumsum(self.lengths_a[ids_a]), np.cumsum(self.lengths_b[ids_b])
        borders = np.cumsum([len(s) if s.isascii() else len(s.encode()) for s in stretches])
        same = (b"".join([self.bytes_a[i] for i in ids_a.tolist()]) == spelt
                == b"".join([self.bytes_b[i] for i in ids_b.tolist()]))
        if same:
            after_a, after_b = np.searchsorted(ends_a, borders) + 1, np.searchsorted(ends_b, borders) + 1
            same = (ends_a[after_a - 1] == borders).all() and (ends_b[after_b - 1] == borders).all()
        if not same:
            if len(stretches) == 1:
                self.unspelt.add(text)
                return
            half = len(stretches) // 2
            self._align(stretches[:half])
            self._align(stretches[half:])
            return
        last = last_of_group(ends_a, ends_b)
        closing_b = np.flatnonzero(last[len(ids_a):] == np.arange(len(ids_a), len(last)))
        closing_a = np.searchsorted(ends_a, ends_b[closing_b])
        links = (ids_a[closing_a] << 32 | ids_b[closing_b]).tobytes()
        # Tokens in writing order: of each group those of A, then those of B.
        group_a = np.searchsorted(closing_a, np.arange(len(ids_a)))
        group_b = np.searchsorted(closing_b, np.arange(len(ids_b)))
        written = np.empty(len(last), object)
        texts_a, texts_b = self.written[","][ids_a], self.written[","][ids_b]
        texts_a[closing_a], texts_b[closing_b] = self.written["|"][ids_a[closing_a]], self.written[";"][ids_b[closing_b]]
        written[np.arange(len(ids_a)) + np.concatenate([[0], closing_b + 1])[group_a]] = texts_a
        written[np.arange(len(ids_b)) + closing_a[group_b] + 1] = texts_b
        written = written.tolist()
        after_link = (np.searchsorted(closing_b, after_b - 1) + 1).tolist()
        a = b = n = 0
        for s, next_a, next_b, next_n in zip(stretches, after_a.tolist(), after_b.tolist(), after_link):
            self.seen[s] = next_a - a, next_b - b, links[8 * n:8 * next_n], "".join(written[a + b:next_a + next_b])
            a, b, n = next_a, next_b, next_n


def write_alignments(docs: DataFrame, tokenizer_a_file: str, model_b_file: str, folder: str,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes and returns rows (doc_id, n_a, n_b, n_links, links, groups, groups_sha256), one for
    each text."""
    with open(tokenizer_a_file, encoding="utf-8") as a, open(model_b_file, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches):
        aligner = worker_table(Aligner, *files.value)
        for rows, data, offsets in text_slices(batches, "text"):
            whole = data.tobytes()
            texts = [STRETCH_BORDER.split(" " + whole[a:b].decode()) if b > a else []
                     for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            aligner.learn(texts)
            out = []
            for text in texts:
                if text and aligner.unspelt.isdisjoint(text):
                    n_a, n_b, links, groups = zip(*[aligner.seen[s] for s in text])
                    links = b"".join(links)
                    out.append((sum(n_a), sum(n_b), len(links) // 8, links, "".join(groups)[:-1]))
                else:
                    out.append((0, 0, 0, b"", ""))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())))],
                ["doc_id", "n_a", "n_b", "n_links", "links", "groups"])

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .mapInArrow(align, "doc_id long, n_a long, n_b long, n_links long, links binary, groups string")
     .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
     .write.options(**{"compression": "zstd", "parquet.block.size": FILE_BLOCK_BYTES}).parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def linked_ids(alignments: DataFrame) -> DataFrame:
    """Rows (link, n): how often the tokens of all texts are linked with these ids."""
    def count(batches):
        worker_table(tuple)  # frees the stretches, which are not needed any more
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist()
                distinct, counts = np.unique(_links(texts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], ["link", "n"])

    return (alignments.select("links").mapInArrow(count, "link long, n long")
            .groupBy("link").agg(F.sum("n").alias("n")))


def _links(texts) -> np.ndarray:
    return np.frombuffer(b"".join(texts), np.int64)


def align_tokens(docs: DataFrame, tokenizer_a_file: str, model_b_file: str, folder: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups, groups_sha256.

    ``n_a`` and ``n_b`` count the tokens. ``n_best`` counts the links whose ids are linked as often,
    over all texts, as any id of A with that id of B; ``count_sum`` adds up how often each link's ids
    are linked. ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and
    texts that either tokenizer changes, have no tokens: zeros and an empty string. Repeated rows
    count each time; other columns are not looked at. Read ``groups_sha256`` (hexadecimal; empty for
    no tokens) instead of ``groups`` to compare texts: groups are long, and rows wait in memory while
    Python adds up their links. The tokenizers' files are read once, on the
    driver; alignments are written to ``folder``, which must not exist.
    """
    alignments = write_alignments(docs, tokenizer_a_file, model_b_file, folder, id_col, text_col)
    counted = linked_ids(alignments).orderBy("link").toArrow()
    pairs, counts = (counted.column(c).to_numpy().astype(np.int64) for c in ("link", "n"))
    ids_b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(ids_b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, ids_b, counts)
    table = docs.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[ids_b]))

    @F.pandas_udf("n_best long, count_sum long")
    def totals(links):
        import pandas as pd

        worker_table(tuple)
        pairs, counts, best = table.value
        out = []
        for first in range(0, len(links), TEXTS_AT_ONCE):
            texts = links.iloc[first:first + TEXTS_AT_ONCE].tolist()
            at = np.searchsorted(pairs, _links(texts))
            ends = np.concatenate([[0], np.cumsum([len(text) // 8 for text in texts], dtype=np.int64)])
            sums = (np.concatenate([[0], np.cumsum(c[at], dtype=np.int64)])[ends] for c in (best, counts))
            out.append(np.stack([np.diff(s) for s in sums], axis=1))
        return pd.DataFrame(np.concatenate(out) if out else np.zeros((0, 2), np.int64), columns=["n_best", "count_sum"])

    return alignments.withColumn("_totals", totals("links")).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "_totals.n_best", "_totals.count_sum",
        "groups", "groups_sha256")
