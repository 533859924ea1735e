"""Reads text columns of Arrow batches as UTF-8 bytes, in slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_table: list = [None, None]
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only GNU's C library has it


def release_memory() -> None:
    """Gives memory that this worker has freed back to the system, since it outlives its task."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def worker_table(make: Callable, *args):
    """What ``make(*args)`` returns, kept for the next tasks of this Python worker.

    A worker keeps one such table. It outlives its tasks, so asking for another frees the last.
    """
    if _table[0] != (make, args):
        _table[:] = None, None
        release_memory()
        _table[:] = (make, args), make(*args)
    return _table[1]


def text_slices(batches, column: str, max_bytes: int = 1 << 20
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yields (rows, bytes, offsets): row i of ``rows`` has bytes[offsets[i]:offsets[i + 1]].

    A slice holds at most ``max_bytes`` of text, or one row. A null text counts as empty. Memory
    of finished batches goes back to the system.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).fill_null("").cast(pa.large_binary())
        if not len(texts):
            continue
        _, offset_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data_buffer or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last
        del batch, texts, offset_buffer, data_buffer, offsets, data
        release_memory()


def words(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[bytes]]:
    """The words of each text: runs of bytes other than ASCII white space."""
    whole = data.tobytes()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield whole[start:end].split()
