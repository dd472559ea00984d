"""Vectorised words and shingles over Arrow text columns.

A word is a run of bytes other than space and U+0009..U+000D, with A-Z
lower-cased.  Words become 64-bit hashes computed with array arithmetic, so a
block of texts costs a few passes over its bytes and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C55
BLOCK_BYTES = 1 << 21

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Marks white space, controls and ASCII punctuation, for words compared whatever their punctuation.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_CODES = np.arange(256, dtype=np.uint64) + 1
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] += 32
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Hashes and byte ranges of the words of a block; row i owns words offsets[i] to offsets[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[np.diff(ordered, prepend=ordered[:1] - ordered.dtype.type(1)) != 0] if len(ordered) else ordered


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of BASE and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) < size:
        length = max(size, BLOCK_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(length, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:size], _powers["down"][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, with the offset of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    body = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``limit`` bytes of text, or a single longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        first, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES) -> np.ndarray:
    """A 64-bit hash of each byte range, equal for equal bytes wherever they stand."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def split_words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE,
                breaks: np.ndarray = np.zeros(0, np.int64)) -> Words:
    """Words of each text, parted by the bytes marked in ``apart`` and at ``breaks``; none crosses into the next text."""
    solid = ~apart[data]
    edges = np.concatenate([offsets, breaks])
    edges = edges[(edges > 0) & (edges < len(data))]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(range_hashes(data, starts, ends, _LOWER_CODES), starts, ends, np.searchsorted(starts, offsets))


def count_words(texts: pa.Array) -> np.ndarray:
    """Number of words in each text."""
    data, offsets = text_bytes(texts)
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = offsets[offsets < len(data)]
    first[edges] = solid[edges]
    return np.diff(np.searchsorted(np.flatnonzero(first), offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` successive words of each text, in order, and the offsets of the texts in them.

    A text with fewer words gives its whole sequence as one shingle, and a
    text without words gives none.
    """
    def fold(first: np.ndarray, rest: list[np.ndarray]) -> np.ndarray:
        for nxt in rest:
            first = mix(first * np.uint64(3) + nxt)
        return first

    counts = np.diff(words.offsets)
    reach = max(0, len(words.hashes) - size + 1)
    rolled = fold(words.hashes[:reach], [words.hashes[i:i + reach] for i in range(1, size)])
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    source = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], made)
    short = np.repeat(counts < size, made)
    out = np.zeros(offsets[-1], np.uint64)
    out[~short] = rolled[source[~short]]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words.hashes[words.offsets[row]:words.offsets[row + 1]]
        out[offsets[row]] = mix(fold(own[:1], [own[i:i + 1] for i in range(1, len(own))]) + np.uint64(len(own)))[0]
    return out, offsets
