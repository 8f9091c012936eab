"""Vectorised words: every word of a batch of texts as a 64-bit name.

A word is a maximal run of characters other than ASCII white space. Names are computed
from the words' bytes alone, so all tasks agree on them without a shared dictionary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A name for each ordered pair of names."""
    return mix(a * np.uint64(0x9E3779B97F4A7C15) + b)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and the last ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _WORD_BYTE[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside.copy()
    after[offsets[1:]] = False
    after[-1] = False
    ends = np.flatnonzero(inside[:-1] & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for every word, from all of its bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    lengths = ends - starts
    # Mixed before the length is added, so that NUL bytes at a word's end count.
    names = mix(mix(eights[starts] & _LOW_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64))
    rest, at = np.flatnonzero(lengths > 8), 8
    while len(rest):
        left = lengths[rest] - at
        names[rest] = combine(names[rest], eights[starts[rest] + at] & _LOW_BYTES[np.minimum(left, 8)])
        at += 8
        rest = rest[left > 8]
    return names


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """A name for each run of ``width`` neighbouring names, put together from runs of 1, 2, 4, ..."""
    if len(names) < width:
        return names[:0]
    count, at, size, out = len(names) - width + 1, 0, 1, None
    while True:
        if width & size:
            part = names[at:at + count]
            out = part if out is None else combine(out, part)
            at += size
        if 2 * size > width:
            return out
        names = combine(names[:-size], names[size:])
        size *= 2
