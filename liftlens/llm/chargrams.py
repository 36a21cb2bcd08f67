"""Hashed character n-grams of many texts at once, as numpy arrays.

Letters are lower-cased and every run of other characters counts as one
space, so digits, punctuation and layout carry no evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

# A slice of texts is encoded together up to this many characters; it bounds a task's memory.
SLICE_CHARS = 1_000_000
_BREAK = 1  # stands between texts; no n-gram of up to three characters reaches across two of them


@cache
def _letters() -> np.ndarray:
    """Code point to its lower-case letter, or 0 for anything that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    table[0] = _BREAK
    return table


def slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of ``texts``, each of about SLICE_CHARS characters or a single longer text."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if size and size + n > SLICE_CHARS:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def letters_of(texts: list[str | None], gap: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all texts in one array, where each text starts, and how many letters it has.

    ``gap`` separators precede each text, one less than the longest n-gram to be formed.
    """
    joined = "".join("\0" * gap + (t or "").replace("\0", " ") + " " for t in texts) + "\0" * gap
    raw = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0] + [len(t or "") + gap + 1 for t in texts[:-1]])
    chars = _letters()[raw]
    other = chars == 0
    keep = np.ones(len(chars), bool)
    keep[1:] = ~(other[1:] & other[:-1])
    counts = np.add.reduceat((chars > _BREAK).astype(np.int64), starts)
    before = np.cumsum(keep) - keep
    return chars[keep], before[starts], counts


def hashed(chars: np.ndarray, n: int, bits: int) -> np.ndarray:
    """Bucket of the ``n``-gram starting at each position (the last ``n - 1`` wrap into separators)."""
    h = np.full(len(chars), n * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
    for k in range(n):
        h[: len(chars) - k] += chars[k:]
        h *= np.uint32(0x85EBCA6B)
        h ^= h >> np.uint32(15)
    h *= np.uint32(0xC2B2AE35)
    return h >> np.uint32(32 - bits)
