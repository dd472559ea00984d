"""Grouping of spelling variants: words one edit apart, found by a search over a distributed trie.

The trie is a table of edges between nodes; a node is the hash of the letters
that lead to it.  The search keeps a frontier of (word, letters left, node)
states that have spent their one edit, and joins it with the edges level by
level.  An edge covers as many letters as the largest power of two that fits
into what remains, so that a word of n letters takes log2(n) levels.

An edit lies in the second half of a word or in the second half of the word
read backwards.  Both readings are searched, each from its middle, where few
words still share a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import spread
from .words import Words, blocks, mix, powers, split_words, text_bytes

_ASCII_OR_C3 = np.array([b == 0xC3 or b < 128 and chr(b).isalpha() for b in range(256)])
_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Letters of words that are hashed at once.
BATCH_LETTERS = 1 << 20
#: A form is at least this many times as frequent as its variant.
FORM_RATIO = 2

_PATHS = ("word long, node long, left int, rest array<long>, any_child long, "
          "own_label long, own_child long, own_stride int")
_PATHS_ARROW = pa.schema([("word", pa.int64()), ("node", pa.int64()), ("left", pa.int32()),
                          ("rest", pa.list_(pa.int64())), ("any_child", pa.int64()),
                          ("own_label", pa.int64()), ("own_child", pa.int64()), ("own_stride", pa.int32())])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8 texts, with A-Z hashed as a-z."""
    # The letters from U+00C0 on are the byte C3 and one byte after it.
    letters = _ASCII_OR_C3[data]
    letters[1:] |= data[:-1] == 0xC3
    return split_words(np.where(letters, data, np.uint8(0x20)), offsets)


def word_counts(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): the letter runs of all texts with only A-Z lower-cased, and how often each occurs.

    Null and empty texts have no words; a repeated row counts again.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_bytes(batch["text"])
            runs = letter_runs(data, offsets)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            long = np.flatnonzero(letters[runs.ends] - letters[runs.starts] >= least_letters)
            order = long[np.argsort(runs.hashes[long])]
            ordered = runs.hashes[order]
            firsts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
            kept = order[firsts]
            sizes = runs.ends[kept] - runs.starts[kept]
            places = np.concatenate([[0], np.cumsum(sizes)])
            body = _LOWERED[data[np.repeat(runs.starts[kept] - places[:-1], sizes) + np.arange(places[-1])]]
            words = pa.StringArray.from_buffers(len(kept), pa.py_buffer(places.astype(np.int32)), pa.py_buffer(body))
            yield pa.RecordBatch.from_arrays([words, pa.array(np.diff(firsts, append=len(order)))], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class _Letters:
    """Hashes of any stretch of letters in a batch of words."""

    def __init__(self, words: pa.Array, seed: int):
        letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        up, self.down = powers(len(letters) + 1)
        self.total = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum((letters + np.uint64(1)) * up[:-1], out=self.total[1:])
        self.seed = np.uint64(seed)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts]
                   + (ends - starts).astype(np.uint64) + self.seed)

    def labels(self, starts: np.ndarray, strides: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Labels of edges: the letters covered and how many were left of the word before them."""
        return mix(self.hashes(starts, starts + strides) + left.astype(np.uint64))


def _largest_power(sizes: np.ndarray) -> np.ndarray:
    """The largest power of two that is not above each size, and 0 for 0."""
    return np.where(sizes > 0, np.left_shift(1, np.frexp(np.maximum(sizes, 1).astype(np.float64))[1] - 1), 0)


def _paths_of(words: pa.Array, seed: int) -> pa.RecordBatch:
    """A row for each word and depth in its second half, the full word included.

    ``node`` is where the word stands at that depth and ``rest`` labels the
    edges behind its next letter, which ``left`` letters follow.  The row also
    holds two edges: ``own_child`` is reached by the word's next letters, and
    ``any_child`` by any one letter and then the first label of ``rest``.  The
    row of the full word has no next letter, so ``left`` is -1 there.
    """
    text = _Letters(words, seed)
    made = text.sizes - text.sizes // 2 + 1
    owner = np.repeat(np.arange(len(made)), made)
    depth = np.arange(len(owner)) - (np.cumsum(made) - made)[owner] + (text.sizes // 2)[owner]
    start, end = text.firsts[owner], (text.firsts + text.sizes)[owner]
    at = start + depth
    own_stride = _largest_power(end - at)

    left = end - at - 1
    place, remains = np.minimum(at + 1, end), np.maximum(left, 0)
    any_end = place + _largest_power(remains)
    columns, counts = [], np.where(left < 0, 0, 1)
    while True:
        stride = _largest_power(remains)
        columns.append(text.labels(place, stride, remains))
        place, remains = place + stride, remains - stride
        if not remains.any():
            break
        counts += remains > 0
    labels = np.stack(columns, 1)[np.arange(len(columns)) < counts[:, None]]

    signed = lambda values: pa.array(values.view(np.int64))
    return pa.RecordBatch.from_arrays(
        [signed(text.hashes(start, end)), signed(text.hashes(start, at)), pa.array(left.astype(np.int32)),
         pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), signed(labels)),
         signed(text.hashes(start, any_end)), signed(text.labels(at, own_stride, end - at)),
         signed(text.hashes(start, at + own_stride)), pa.array(own_stride.astype(np.int32))], schema=_PATHS_ARROW)


def _readings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, int]]:
    """Pieces of all batches with their words read forwards and backwards, and a seed for each reading."""
    for batch in batches:
        ends = np.cumsum(pc.utf8_length(batch["word"]).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BATCH_LETTERS, "right")))
            piece = batch.slice(first, last - first)
            yield piece, piece["word"], 0
            yield piece, pc.utf8_reverse(piece["word"]), 1 << 40
            first = last


def _paths(words: DataFrame) -> DataFrame:
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, seed in _readings(batches):
            yield _paths_of(texts, seed)

    return words.select("word").mapInArrow(walk, _PATHS)


def _named(words: DataFrame) -> DataFrame:
    """(node, word, n): the node at which each word ends, in either reading."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts, seed in _readings(batches):
            text = _Letters(texts, seed)
            ends = text.hashes(text.firsts, text.firsts + text.sizes)
            yield pa.RecordBatch.from_arrays([pa.array(ends.view(np.int64)), piece["word"], piece["n"]],
                                             ["node", "word", "n"])

    return words.select("word", "n").mapInArrow(name, "node long, word string, n long")


def _sorted(frame: DataFrame) -> DataFrame:
    """Ask for a join by sorting both sides.

    A word makes many rows in Python, which Spark's size estimates take for
    few: it would gather them in the driver to broadcast them.
    """
    return frame.hint("merge")


def _next_stride(left: Column) -> Column:
    """The largest power of two that fits into ``left`` letters, and 0 at the end of a word."""
    return F.when(left > 0, F.call_function("shiftleft", F.lit(1), F.length(F.bin(left)) - 1)).otherwise(0)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of words that one inserted, deleted or replaced letter parts, both ways round.

    ``words`` holds each word once, with its count ``n``.
    """
    spark = words.sparkSession
    folder = scratch_path(spark, "spelling")
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 0
    paths = _paths(words)
    # The first level spends the edit: a word leaves out its next letter and takes another's edge, or any letter
    # stands in its place.  Both go on with the same letters, so that one join serves them.
    edges = paths.select("node", F.explode(F.array(
        F.struct(F.col("own_label").alias("label"), F.col("own_child").alias("child")),
        F.struct(F.get("rest", F.lit(0)).alias("label"), F.col("any_child").alias("child")))).alias("edge")) \
        .select("node", "edge.*").where("label is not null")
    start = paths.where("left >= 0").select("word", "node", F.get("rest", F.lit(0)).alias("label"), "left", "rest")

    def step(states: DataFrame, edges: DataFrame, level: int) -> None:
        left = F.col("left") - _next_stride(F.col("left"))
        ways = edges.repartition("node", "label").distinct()
        states.join(_sorted(ways), ["node", "label"]).where("child != word").select(
            "word", F.col("child").alias("node"), F.get("rest", F.lit(1)).alias("label"), left.alias("left"),
            F.slice("rest", 2, F.size("rest")).alias("rest"), _next_stride(left).alias("stride")) \
            .write.partitionBy("stride").parquet(f"{folder}/level={level}")

    def reached(stride: int) -> DataFrame:
        schema = "word long, node long, label long, left int, rest array<long>, stride int, level int"
        return spark.read.schema(schema).parquet(folder).where(F.col("stride") == stride).drop("stride", "level")

    step(start, edges, 0)
    plain = paths.select("node", F.col("own_label").alias("label"), F.col("own_child").alias("child"), "own_stride")
    for level, bit in enumerate(reversed(range(max(0, longest // 2).bit_length())), 1):
        step(reached(1 << bit), plain.where(F.col("own_stride") == 1 << bit).drop("own_stride"), level)

    named = _named(words)
    found = reached(0).select("word", "node").distinct()
    pairs = found.join(_sorted(named.toDF("word", "a", "a_n")), "word") \
        .join(_sorted(named.toDF("node", "b", "b_n")), "node") \
        .where(F.levenshtein("a", "b", 1) == 1)
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("pair")) \
        .select("pair.*").distinct()


def spelling_forms(words: DataFrame) -> DataFrame:
    """Per word: form, root, n, n_near and form_n.

    A word's form is the most frequent of its near words (ties: the first in
    code-point order), if that is at least FORM_RATIO times as frequent as the
    word itself.  The root is the last word on the way from form to form.  An
    empty table of words gives an empty result.
    """
    staged = scratch_path(words.sparkSession, "spelling-words")
    words.write.parquet(staged)
    words = spread(words.sparkSession.read.parquet(staged))
    best = near_words(words).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    fits = -F.col("best.n") >= F.col("n") * FORM_RATIO
    formed = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """(word, root) with every root replaced by its own until none has one.

    Each round doubles the distance covered.  Counts grow at every step, so
    the chains have an end and are short.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"),
                                                           F.col("onward").isNotNull().alias("moved")).checkpoint()
        steps = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return steps
