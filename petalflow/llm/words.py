"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together; a longer text is worked on alone.
CHUNK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.ones(1 << bits, np.uint64)
    for bit in range(bits):
        step = np.uint64(pow(base, 1 << bit, 1 << 64))
        out[1 << bit:2 << bit] = out[:1 << bit] * step
    return out


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Which code points are letters, digits or marks inside a word."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def alphabet_table() -> np.ndarray:
    """Which code points are letters; digits and numbers are not."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    return _powers(base, max(20, (n - 1).bit_length()))[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, text bounds within them) for runs of whole texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word (A-Z lower-cased, parted by ASCII white space) and the word bounds of each text."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    opens[cuts] = inside[cuts]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    ends_here = bounds[1:][bounds[1:] > 0] - 1
    closes[ends_here] = inside[ends_here]
    ends = np.flatnonzero(closes) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    return hashes, np.searchsorted(starts, bounds)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of `width` words from each word on (fewer at the very end)."""
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    out = np.zeros(len(words), np.uint64)
    for k in range(width):
        out = out * np.uint64(BASE) + padded[k:k + len(words)]
    return mixed(out)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, distinct shingle hashes, bounds of each text's set) for runs of texts.

    A text with fewer than `width` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for first, data, bounds in text_chunks(texts):
        words, cuts = word_hashes(data, bounds)
        windows = window_hashes(words, width)
        sets = []
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if end - start >= width:
                sets.append(np.unique(windows[start:end - width + 1]))
            elif end > start:
                sets.append(window_hashes(words[start:end], end - start)[:1] ^ np.uint64(end - start))
            else:
                sets.append(words[:0])
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        yield first, np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
