"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items that share a run of words are joined; each pair
is then tiled: the longest common runs that do not overlap are marked first,
until none of the least length is left.  An item whose words are covered to a
threshold counts as leaked, in whatever order its passages stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import scratch_path
from .words import NOT_ALPHANUMERIC, Words, blocks, powers, shingle_hashes, split_words, text_bytes

FILTER_BITS = 24
_SHIFT = np.uint64(64 - FILTER_BITS)
#: First code points inside and after the scripts written without spaces: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED = np.array([0xE00, 0xF00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x3100, 0x31F0, 0x3200,
                      0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])
#: The same for their punctuation and full-width signs.
_SIGNS = np.array([0x3000, 0x3005, 0x3008, 0x3021, 0x3030, 0x3031, 0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41,
                   0xFF5B, 0xFF66])


def text_words(texts: pa.Array) -> Words:
    """Runs of letters and digits; in scripts written without spaces every character is a word."""
    data, offsets = text_bytes(texts)
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return split_words(data, offsets, apart=NOT_ALPHANUMERIC)
    size = 3 + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int64) & np.where(size == 3, 0x0F, 0x07)
    for k in (1, 2, 3):
        more = data[np.minimum(lead + k, len(data) - 1)].astype(np.int64) & 0x3F
        code = np.where(k < size, code << 6 | more, code)
    alone = np.searchsorted(_UNSPACED, code, side="right") % 2 == 1
    signs = lead[np.searchsorted(_SIGNS, code, side="right") % 2 == 1]
    data = data.copy()
    data[signs[:, None] + np.arange(3)] = 0x20
    return split_words(data, offsets, NOT_ALPHANUMERIC, np.concatenate([lead[alone], (lead + size)[alone]]))


def _runs(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words with the row of each, and the number of words of each row."""
    words = text_words(texts)
    counts = np.diff(words.offsets)
    hashes, offsets = shingle_hashes(words, size)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    full = counts[rows] >= size
    return hashes[full], rows[full], counts


class _Side:
    """The words of one text, those still free, and hashes of any window of them."""

    def __init__(self, words: np.ndarray):
        self.free = np.ones(len(words), bool)
        up, self._down = powers(len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * up[:-1], out=self._sums[1:])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all windows of ``size`` free words."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        places = np.flatnonzero(taken[size:] == taken[:len(taken) - size])
        return places, (self._sums[places + size] - self._sums[places]) * self._down[places]

    def take(self, place: int, size: int) -> bool:
        """Mark a window unless a tile lies in it; tiles are at least as long, so its ends tell."""
        if not (self.free[place] and self.free[place + size - 1]):
            return False
        self.free[place:place + size] = False
        return True


def covered_words(text: np.ndarray, test: np.ndarray, least: int) -> int:
    """Words of ``test`` covered by greedy tiles of at least ``least`` words shared with ``text``.

    Both are arrays of word hashes.  Each round finds the greatest length at
    which free windows of both still agree, by rolling hashes and bisection,
    and marks all windows of that length, first come first served.  Its cost
    follows the lengths of the texts, however often words repeat in them.
    """
    ours, theirs = _Side(text), _Side(test)
    most = min(len(text), len(test))
    while most >= least:
        low, high = least - 1, most
        while low < high:
            size = (low + high + 1) // 2
            if np.isin(theirs.windows(size)[1], ours.windows(size)[1]).any():
                low = size
            else:
                high = size - 1
        most = low
        if most < least:
            break
        places, keys = ours.windows(most)
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        at, wanted = theirs.windows(most)
        first, last = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
        next_place: dict[int, int] = {}
        for j, begin, end in zip(at[first < last].tolist(), first[first < last].tolist(), last[first < last].tolist()):
            if not (theirs.free[j] and theirs.free[j + most - 1]):
                continue
            k = next_place.get(begin, begin)
            while k < end and not ours.take(int(places[k]), most):
                k += 1
            next_place[begin] = k
            if k < end:
                theirs.take(j, most)
        most -= 1
    return int((~theirs.free).sum())


def find_leaks(documents: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """(doc_id, item_id, covered, words) of every benchmark item that a document holds to ``coverage``.

    Words are runs of letters and digits with A-Z lower-cased, and single
    characters in scripts written without spaces.  An item of fewer than
    ``least`` words is found where all its words stand in a row; that may be
    chance, which ``words`` lets the caller judge.  Null and empty texts hold
    nothing; repeated rows of either table give one row.
    """
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "leaks")

    def benchmark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            for size in range(1, least + 1):
                hashes, rows, counts = _runs(batch["text"], size)
                own = (counts[rows] == size) | (size == least)
                yield pa.RecordBatch.from_pydict({
                    "item_id": batch["item_id"].take(pa.array(rows[own])), "run": hashes[own].view(np.int64),
                    "size": np.full(own.sum(), size)})

    benchmark.select("item_id", "text").where("item_id is not null") \
        .mapInArrow(benchmark_runs, "item_id long, run long, size long").distinct().write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    sizes = sorted(row["size"] for row in runs.select("size").distinct().collect())  # at most ``least`` numbers
    # At most 2**FILTER_BITS prefixes, whatever the benchmark's size: they only spare rows before the exact join.
    found = runs.selectExpr(f"shiftrightunsigned(run, {64 - FILTER_BITS}) as prefix").distinct().toArrow()
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[found["prefix"].to_numpy()] = True
    packed = np.packbits(seen)

    def document_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.unpackbits(packed).view(bool)
        for batch in blocks(batches):
            for size in sizes:
                hashes, rows, _ = _runs(batch["text"], size)
                hit = likely[hashes >> _SHIFT]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].take(pa.array(rows[hit])),
                                                  "run": hashes[hit].view(np.int64)})

    narrow = documents.select("doc_id", "text").where("doc_id is not null")
    # Stored, so that Spark knows how few pairs there are and need not move the texts to them.
    narrow.mapInArrow(document_runs, "doc_id long, run long").join(runs, "run") \
        .select("doc_id", "item_id", "size").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text = text_words(batch["text"])
            test = text_words(batch["test"])
            covered = [covered_words(text.hashes[a:b], test.hashes[c:d], least) for a, b, c, d in zip(
                text.offsets[:-1], text.offsets[1:], test.offsets[:-1], test.offsets[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "item_id": batch["item_id"],
                                              "covered": pa.array(covered, pa.int64()),
                                              "words": np.diff(test.offsets)})

    tests = benchmark.selectExpr("item_id", "text as test")
    tiled = narrow.join(pairs.where(pairs["size"] == least), "doc_id").join(tests, "item_id") \
        .select("doc_id", "item_id", "text", "test") \
        .mapInArrow(tile, "doc_id long, item_id long, covered long, words long")
    short = pairs.where(pairs["size"] < least).selectExpr("doc_id", "item_id", "size as covered", "size as words")
    return tiled.where(tiled["covered"] >= coverage * tiled["words"]).distinct().union(short)
