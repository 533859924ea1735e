"""Counts of words, characters, lines and repetition for each document of a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from veracity.llm.arrow_text import text_slices, words, worker_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper",
              "n_lower", "n_digits", "n_marks", "n_lines", "n_distinct_words", "n_doubled_words")
OTHER, UPPER, LOWER, DIGIT, SYMBOL, MARK, SPACE, CONTINUATION = range(8)
WINDOW = 5


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    kinds[33:127] = MARK
    kinds[65:91], kinds[97:123], kinds[48:58] = UPPER, LOWER, DIGIT
    kinds[list(b"#*$%&|<>")] = SYMBOL
    kinds[list(b" \t\n\r\x0b\x0c")] = SPACE
    kinds[128:192] = CONTINUATION
    return kinds


def _duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_statistics(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """One row of STATISTICS per text."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    by_kind = np.bincount(np.repeat(np.arange(n) * 8, sizes) + kinds[data], minlength=8 * n).reshape(n, 8)
    texts = list(words(data, offsets))
    n_words = np.array([len(t) for t in texts], np.int64)
    whole = data.tobytes()
    lines = [whole[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    numbers: dict[bytes, int] = {}
    word = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.uint64, n_words.sum())
    text = np.repeat(np.arange(n), n_words)
    repeated = np.zeros(len(word) + 1, np.int64)
    if len(word) >= WINDOW:
        count = len(word) - WINDOW + 1
        key = text[:count].astype(np.uint64)
        for i in range(WINDOW):
            key = (key ^ key >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + word[i:i + count]
        inside = np.flatnonzero(text[:count] == text[WINDOW - 1:])
        _, number, times = np.unique(key[inside], return_inverse=True, return_counts=True)
        again = inside[times[number] > 1]
        np.add.at(repeated, again, 1)
        np.add.at(repeated, again + WINDOW, -1)
    covered = np.cumsum(repeated)[:len(word)] > 0
    doubled = np.append(False, (word[1:] == word[:-1]) & (text[1:] == text[:-1]))[:len(word)]
    return np.column_stack([
        n_words, sizes - by_kind[:, SPACE] - by_kind[:, CONTINUATION], by_kind[:, SYMBOL],
        [_duplicate_lines(t) for t in lines], np.bincount(text[covered], minlength=n),
        by_kind[:, UPPER], by_kind[:, LOWER], by_kind[:, DIGIT], by_kind[:, MARK],
        [t.count(b"\n") + 1 for t in lines], [len(set(t)) for t in texts],
        np.bincount(text[doubled], minlength=n)]).astype(np.int64)


def text_statistics(docs: DataFrame, text_col: str = "text", score=None,
                    score_schema: str = "") -> DataFrame:
    """Replaces the text by STATISTICS (longs); a null text counts as empty.

    Words are runs of characters other than ASCII white space. ``score`` may turn the table of
    statistics into further columns, named with their types in ``score_schema``.
    """
    others = [c for c in docs.columns if c != text_col]
    added = StructType.fromDDL(", ".join([f"{s} long" for s in STATISTICS] + [score_schema] * bool(score_schema)))
    schema = StructType([docs.schema[c] for c in others] + added.fields)

    def count(batches):
        kinds = worker_table(_byte_kinds)
        for rows, data, offsets in text_slices(batches, text_col):
            table = count_statistics(data, offsets, kinds)
            more = [pa.array(c) for c in score(table)] if score else []
            names = others + list(STATISTICS) + [f"_{i}" for i in range(len(more))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(rows.schema.get_field_index(c)) for c in others]
                + [pa.array(c.copy()) for c in table.T] + more, names)

    return docs.select(*others, text_col).mapInArrow(count, schema)
