"""Vectorised text helpers that run inside Spark tasks: words, their hashes and n-grams.

A batch of texts is handled as one UTF-8 byte buffer, so that splitting and hashing cost a
few numpy passes instead of a Python call per word. Words are maximal runs of characters
other than space, tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

# Byte maps: every white space character to a space, and for LOWER also A-Z to a-z.
SAME = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER = bytes.maketrans(b"\t\n\v\f\rABCDEFGHIJKLMNOPQRSTUVWXYZ", b"     abcdefghijklmnopqrstuvwxyz")
# As LOWER, and punctuation separates words too.
LETTERS_AND_DIGITS = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in LOWER
)

# Bytes of text handled at once; a longer text is handled alone, whole. Words and hashes take many
# times as much memory, and a Python worker keeps what it once took.
CHUNK_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one buffer, and the offset of each text (with the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or buffers[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes, so that memory does not follow the batch."""
    _, offsets = utf8(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = max(last, first + 1)
        yield texts.slice(first, last - first)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    def grow(base: int) -> np.ndarray:
        out = np.full(1 << log_size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return grow(_BASE), grow(_BASE_INVERSE)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and their inverses, for at least `size` values."""
    return _powers(max(18, int(size).bit_length()))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end."""
    up, down = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def gather_spans(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The spans of `values` that begin at `starts`, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


@dataclass
class Words:
    """Words of a batch of texts in order; `first[i]:first[i + 1]` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """For each word the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, folding: bytes = LOWER) -> Words:
    """Split texts at the bytes that `folding` maps to a space; words get 64-bit hashes."""
    data = np.frombuffer(data.tobytes().translate(folding), np.uint8)
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(data, 0x20, out=inside[:-1])
    joined = np.zeros(len(data) + 1, bool)  # the byte continues the word before it
    joined[1:] = inside[:-1]
    joined[offsets] = False
    joined &= inside
    starts = np.flatnonzero(inside & ~joined)
    ends = np.flatnonzero(inside[:-1] & ~joined[1:]) + 1
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def word_ngrams(found: Words, n: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, and the first index of each text's runs.

    With `whole_if_short` a text of 1 to n - 1 words gives one run, its whole sequence.
    """
    sizes = np.diff(found.first)
    runs = np.maximum(sizes - n + 1, 0)
    if whole_if_short:
        runs = np.where((sizes > 0) & (runs == 0), 1, runs)
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], runs)
    end = np.repeat(found.first[1:], runs)
    out = np.full(len(at), n, np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        word = padded[at + k]
        if whole_if_short:
            word = np.where(at + k < end, word, np.uint64(0))
        out = (out ^ word) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out), first
