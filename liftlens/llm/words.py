"""Splitting many texts into words at once, on the bytes of a whole column.

White space is the ASCII one, and only A-Z are lower-cased, so texts beyond ASCII and broken ones keep their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 * 1024 * 1024
_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def slices(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows in runs of some megabytes of text in ``column``; a longer text is a run of its own."""
    for batch in batches:
        ends = _offsets(batch.column(column)).astype(np.int64)
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(texts: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]


def split(texts: pa.BinaryArray, lower: bool = True, keep: Iterable[bytes] = (), punctuation: bool = False) -> pa.ListArray:
    """The words of each text; a missing text has none.

    Where a text has one of ``keep`` in any case, it stays as it is written.  With ``punctuation``, a sign that
    closes or parts sentences begins a new word if it follows a letter from a to z.
    """
    if not len(texts):
        return pa.array([], pa.list_(pa.binary()))
    texts = texts.fill_null(b"")
    ends = _offsets(texts)
    written = memoryview(texts.buffers()[2] or b"")[ends[0]: ends[-1]]
    ends = ends - ends[0]
    signs = bytes(written)
    if lower:
        signs = signs.lower()
        kept = [m.span() for x in keep if x in signs for m in re.finditer(re.escape(x), signs)]
        if kept:
            signs = bytearray(signs)
            for a, b in kept:
                signs[a:b] = written[a:b]
    signs = np.frombuffer(signs, np.uint8)
    inside = (signs != 32) & (signs - np.uint8(9) > 4)
    first = inside.copy()
    follows = inside[:-1]
    if punctuation:
        follows = follows & ~(_PUNCTUATION[signs[1:]] & (signs[:-1] - np.uint8(97) < 26))
    first[1:] &= ~follows
    begins = ends[:-1][ends[:-1] < len(signs)]
    first[begins] = inside[begins]
    sizes = np.searchsorted(np.flatnonzero(first), ends)
    signs = signs[inside]
    starts = np.append(np.flatnonzero(first[inside]), len(signs)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(signs)])
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), words)
