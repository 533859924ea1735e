"""Byte-pair merges of many words at once, for a tokenizer that ignores case and marks word ends."""

from __future__ import annotations

import numpy as np

from veracity.llm.token_alignment import byte_level_alphabet

MAX_BYTES = 40
BATCH = 2048
_ROWS = 64  # more than MAX_BYTES and the two rows around a word
_NEVER = np.int32(2**31 - _ROWS)
_LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 4


def _byte_kinds() -> np.ndarray:
    """Kinds of the bytes of ASCII text and of Latin-1 letters in UTF-8.

    Apostrophes start contractions and ``<`` special tokens, so words with them are left out.
    """
    kinds = np.full(256, _OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        kinds[byte] = _LETTER if chr(byte).isalpha() else _DIGIT if chr(byte).isdigit() else _MARK
    kinds[[*b"'<"]] = _OTHER
    kinds[[0xC3, *range(0x80, 0xC0)]] = _LETTER
    kinds[[0x97, 0xB7]] = _OTHER  # the signs for times and divided by
    kinds[0] = 0
    return kinds


class BytePairs:
    """Token ids of words made of ASCII characters and Latin-1 letters, as the tokenizer gives them.

    Runs of letters, single digits and runs of marks are tokenised apart. Nothing merges across
    their ends, since the last token of each has a name of its own.
    """

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.kinds, self.pad = _byte_kinds(), max(vocab.values()) + 1
        # Ids of bytes within a run and, 256 places later, of the same bytes at its end.
        self.byte_ids = np.full(512, self.pad, np.int32)
        for char, byte in byte_level_alphabet().items():
            if byte:
                self.byte_ids[[byte, 256 + byte]] = vocab[char], vocab[char + suffix]
        for table in (self.byte_ids[:256], self.byte_ids[256:]):
            table[0x41:0x5B] = table[0x61:0x7B]
            table[0x80:0x9F] = table[0xA0:0xBF]  # second bytes of capital letters
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = self._key(*np.array([(vocab[a], vocab[b]) for a, b in pairs], np.int64).T)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], (order * _ROWS).astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.byte_ranks = self._ranks(*np.meshgrid(self.byte_ids, self.byte_ids, indexing="ij")).ravel()

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.pad + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in the list of merges, times _ROWS."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def encode(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of the words that it can take, as little-endian unsigned 32-bit integers."""
        words = sorted((w for w in words if len(w) <= MAX_BYTES), key=len)
        found: dict[bytes, bytes] = {}
        for at in range(0, len(words), BATCH):
            found.update(self._encode(words[at:at + BATCH]))
        return found

    def _encode(self, words: list[bytes]):
        """Each word is a column of bytes, with an empty row before and after it."""
        width = len(words[-1])
        data = np.pad(np.array(words, f"S{width}").view(np.uint8).reshape(-1, width).T, ((1, 1), (0, 0)))
        kinds = self.kinds[data]
        known = ((kinds > 0).sum(axis=0) == list(map(len, words))) & (kinds.max(axis=0) < _OTHER)
        if not known.all():
            words, data, kinds = [w for w, k in zip(words, known) if k], data[:, known], kinds[:, known]
        codes = data.astype(np.int32)
        codes[:-1] += 256 * ((kinds[:-1] != kinds[1:]) | (kinds[:-1] == _DIGIT))
        ids = self.byte_ids[codes]
        self._merge(ids, self.byte_ranks[codes[:-1] * 512 + codes[1:]])
        ids = ids.T
        used = ids != self.pad
        flat, start = ids[used].astype("<u4").tobytes(), 0
        for word, end in zip(words, (4 * used.sum(axis=1).cumsum()).tolist()):
            yield word, flat[start:end]
            start = end

    def _merge(self, ids: np.ndarray, ranks: np.ndarray) -> None:
        """Merges the first pair of the lowest rank in each column until no column has one."""
        columns, rows = np.arange(ids.shape[1]), np.arange(len(ids), dtype=np.int32)[:, None]
        some = ids
        while len(columns):
            best = (ranks + rows[:-1]).min(axis=0)
            going = np.flatnonzero(best < _NEVER)
            if len(going) < len(best):
                ids[:, columns] = some
                columns, best, some, ranks = columns[going], best[going], some[:, going], ranks[:, going]
            at, each = best % _ROWS, np.arange(len(best))
            later = rows[:-1] > at
            np.copyto(some[:-1], some[1:].copy(), where=later)
            np.copyto(ranks[:-1], ranks[1:].copy(), where=later[:-1])
            some[at, each] = self.merged[best // _ROWS]
            for row in (at - 1, at):
                ranks[row, each] = self._ranks(some[row, each], some[row + 1, each])
