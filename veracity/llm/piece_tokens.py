"""Encodes text with the pieces of a SentencePiece model, as a shortest path, and decodes it again.

The transducer is the composition of three: one marks spaces and puts one before the text, one reads
characters and writes pieces or, for characters without a piece, their bytes, and one allows only
neighbours that byte-pair merging would leave side by side. Byte arcs weigh more than any path of
pieces, so they stand only for characters without a piece.
Pieces hold the space mark only at their start, so words are encoded one by one, and each once.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.llm.arrow_text import text_slices, worker_table

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceTransducer:
    """``pieces`` has (piece, score) by id; ``byte_ids`` the ids of the 256 bytes."""

    def __init__(self, pieces: list[tuple[str, float]], byte_ids: list[int]):
        self.byte_ids, byte_of = byte_ids, {i: bytes([b]) for b, i in enumerate(byte_ids)}
        self.bytes_of = [byte_of.get(i, piece.encode()) for i, (piece, _) in enumerate(pieces)]
        ranked = sorted((i for i, (p, s) in enumerate(pieces) if p and i not in byte_of and s < 0 or len(p) == 1),
                        key=lambda i: (len(pieces[i][0]) > 1, -pieces[i][1]))
        self.ids = {pieces[i][0]: i for i in ranked}
        self.rank = {pieces[i][0]: n for n, i in enumerate(ranked)}
        # 1: only the beginning of pieces, 2: a piece, 3: a piece that also begins longer ones.
        self.kinds = {piece[:n]: 1 for piece in self.ids for n in range(1, len(piece))}
        self.kinds.update({piece: 2 + self.kinds.get(piece, 0) for piece in self.ids})
        self.halves: dict[str, tuple[str, str]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, list[int]] = {}

    def split(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to make this one; None for a character."""
        if len(piece) == 1:
            return None
        if piece not in self.halves:
            own = self.rank[piece]
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if self.rank.get(left, own) < own and self.rank.get(right, own) < own and self.neighbours(
                        left, right, own):
                    self.halves[piece] = (left, right)
                    break
            else:
                self.halves[piece] = ("", "")
        return self.halves[piece]

    def neighbours(self, left: str, right: str, limit: int = 1 << 30) -> bool:
        """Whether merging leaves these pieces side by side: no merge across their border comes
        before the merges that made them. Undoes those merges, latest first."""
        while True:
            if self.rank.get(left + right, limit) < limit:
                return False
            a, b = self.rank[left], self.rank[right]
            undo_left = len(left) > 1 and (a > b or len(right) == 1)
            if not undo_left and len(right) == 1:
                return True
            halves = self.split(left if undo_left else right)
            if not halves[0]:
                return False
            if undo_left:
                limit, left = min(limit, a), halves[1]
            else:
                limit, right = min(limit, b + 1), halves[0]

    def path(self, word: str) -> list[int]:
        """Ids on the lightest path through one marked word."""
        # Merging leaves one last piece for each beginning of a word, so a place has one state.
        pairs, ids, kinds = self.pairs, self.ids, self.kinds
        last: list[str | None] = [""] + [None] * len(word)
        for start in range(len(word)):
            before = last[start]
            if before is None:
                continue
            for end in range(start + 1, len(word) + 1):
                piece = word[start:end]
                kind = kinds.get(piece, 0)
                if kind > 1:
                    if last[end] is None:
                        pair = before, piece
                        fits = pairs.get(pair)
                        if fits is None:
                            fits = pairs[pair] = before not in ids or self.neighbours(before, piece)
                        if fits:
                            last[end] = piece
                    if kind == 2:
                        break
                elif end == start + 1:
                    last[end] = piece
                    break
                elif not kind:
                    break
        if len(pairs) > 500_000:
            pairs.clear()
        out: list[list[int]] = []
        at = len(word)
        while at:
            piece = last[at]
            out.append([ids[piece]] if piece in ids else [self.byte_ids[b] for b in piece.encode()])
            at -= len(piece)
        return [i for found in reversed(out) for i in found]

    def encode(self, text: str) -> list[int]:
        """Ids of a text. An empty text has none."""
        if not text:
            return []
        out: list[int] = []
        for word in WORDS.findall(MARK + text.replace(" ", MARK)):
            ids = self.words.get(word)
            if ids is None:
                if len(self.words) > 600_000:
                    self.words.clear()
                ids = self.words[word] = self.path(word)
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids; a text that holds the space mark itself gets spaces for it."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace").replace(MARK, " ")[1:]


def load_pieces(model: bytes) -> PieceTransducer:
    """The transducer of a serialised SentencePiece byte-pair model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    read = SentencePieceProcessor(model_proto=model)
    pieces = [("" if read.is_control(i) or read.is_unknown(i) else read.id_to_piece(i), read.get_score(i))
              for i in range(read.get_piece_size())]
    return PieceTransducer(pieces, [read.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def piece_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, n_pieces, ids, restored): restored says that decoding gives the text again.

    Null and empty texts have no ids. The model's file is read once, on the driver.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        pieces = worker_table(load_pieces, model.value)  # with the words learned so far
        for rows, data, offsets in text_slices(batches, "text", 1 << 20):
            whole = data.tobytes()
            texts = [whole[a:b].decode() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            ids = [pieces.encode(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                 pa.array([pieces.decode(i) == t for i, t in zip(ids, texts)])],
                ["doc_id", "n_pieces", "ids", "restored"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, n_pieces long, ids array<int>, restored boolean")
