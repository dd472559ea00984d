"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram counts once per document and is scaled by its naive Bayes
log-count ratio between toxic and other documents; a logistic regression over
the scaled features gives the score.  N-grams whose ratio is within its
sampling error carry no weight, which keeps long clean texts clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import BASE, blocks, distinct, mix, text_bytes

SLOT_BITS = 20
SIZES = (4, 5, 6)
TRAINING_ROWS = 10_000
#: Bytes of text whose n-grams are held at once.
SCORED_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32
_LOWER[9:14] = _LOWER[32]


class Model(NamedTuple):
    """Weight of each hashed n-gram and the intercept."""

    weights: np.ndarray
    bias: float


def _slots(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Per n-gram size, the feature slot of the n-gram at every byte."""
    codes = _LOWER[data]
    rolled = codes.copy()
    for size in range(2, max(SIZES) + 1):
        rolled = rolled[:-1] * np.uint64(BASE) + codes[size - 1:]
        if size in SIZES:
            yield size, (mix(rolled) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _features(data: np.ndarray, offsets: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and slots of the distinct used n-grams of each text."""
    keys = []
    for size, slots in _slots(data):
        at = np.flatnonzero(used[slots])
        rows = np.searchsorted(offsets, at, side="right") - 1
        inside = at + size <= offsets[rows + 1]
        keys.append(rows[inside] << SLOT_BITS | slots[at[inside]])
    found = distinct(np.concatenate(keys)) if keys else np.zeros(0, np.int64)
    return found >> SLOT_BITS, found & ((1 << SLOT_BITS) - 1)


def _parts(counts: np.ndarray, limit: int = 1 << 17) -> Iterator[tuple[int, int, int, int]]:
    """Cut rows of ``counts`` features into stretches of about ``limit``: first and last row, first and last feature."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    first = 0
    while first < len(counts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, last, int(ends[first]), int(ends[last])
        first = last


def train(texts: pa.Array, toxic: np.ndarray, strength: float = 1.0, steps: int = 400) -> Model:
    """Fit on texts with 0/1 labels; without both classes every score is the share of toxic rows.

    The features found are held twice, by text and by slot, in 4 bytes each;
    every step goes through them in short stretches.
    """
    counts = np.zeros((2, 1 << SLOT_BITS))
    table = pa.RecordBatch.from_pydict({"text": texts})
    first, every = 0, np.ones(1 << SLOT_BITS, bool)
    for block in blocks(iter([table]), limit=SCORED_BYTES):
        rows, found = _features(*text_bytes(block["text"]), every)
        counts += np.bincount(toxic[first + rows] << SLOT_BITS | found, minlength=counts.size).reshape(counts.shape)
        first += len(block)
    n = np.bincount(toxic, minlength=2) if len(toxic) else np.zeros(2)
    prior = float(np.log((n[1] + 0.5) / (n[0] + 0.5)))
    if not n.all():
        return Model(np.zeros(1 << SLOT_BITS, np.float32), prior)
    ratio = np.log((counts[1] + 0.5) / (n[1] + 1)) - np.log((counts[0] + 0.5) / (n[0] + 1))
    error = np.sqrt(1 / (counts[1] + 0.5) + 1 / (counts[0] + 0.5))
    used = np.abs(ratio) > 2.5 * error
    slots = np.flatnonzero(used & (counts.sum(axis=0) > 0))
    in_slot = counts.sum(axis=0)[slots].astype(np.int64)
    column = np.zeros(1 << SLOT_BITS, np.int32)
    column[slots] = np.arange(len(slots))
    by_text, by_slot = np.zeros(in_slot.sum(), np.int32), np.zeros(in_slot.sum(), np.int32)
    in_text, free, first, done = np.zeros(len(toxic), np.int64), np.cumsum(in_slot) - in_slot, 0, 0
    for block in blocks(iter([table]), limit=SCORED_BYTES):
        rows, found = _features(*text_bytes(block["text"]), used)
        in_text[first:first + len(block)] = np.bincount(rows, minlength=len(block))
        columns = column[found]
        by_text[done:done + len(found)] = columns
        order = np.argsort(columns, kind="stable")
        held = np.bincount(columns, minlength=len(slots))
        by_slot[np.arange(len(found)) + np.repeat(free - np.cumsum(held) + held, held)] = rows[order] + first
        free += held
        first, done = first + len(block), done + len(found)
    texts_apart, slots_apart = list(_parts(in_text)), list(_parts(in_slot))
    scale = ratio[slots]
    weight, bias = np.zeros(len(slots)), prior
    momentum, spread = np.zeros(len(slots) + 1), np.zeros(len(slots) + 1)
    margin, slope = np.zeros(len(toxic)), np.zeros(len(slots) + 1)
    for step in range(1, steps + 1):  # Adam on the whole sample
        scaled = weight * scale
        for low, high, start, end in texts_apart:
            rows = np.repeat(np.arange(high - low), in_text[low:high])
            margin[low:high] = bias + np.bincount(rows, scaled[by_text[start:end]], high - low)
        wrong = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        for low, high, start, end in slots_apart:
            columns = np.repeat(np.arange(high - low), in_slot[low:high])
            slope[low:high] = np.bincount(columns, wrong[by_slot[start:end]] * np.repeat(scale[low:high], in_slot[low:high]), high - low)
        slope[:-1] += strength * weight
        slope[-1] = wrong.sum()
        slope /= len(toxic)
        momentum, spread = 0.9 * momentum + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        move = 0.02 * momentum / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weight, bias = weight - move[:-1], bias - move[-1]
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    weights[slots] = weight * scale
    return Model(weights, float(bias))


def fit(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit on at most ``rows`` labelled documents, those with the smallest hashes of doc_id.

    ``labels`` has doc_id and toxic (0/1; rows with null are left out).
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def learn(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        model = train(table["text"].combine_chunks() if len(table) else pa.array([], pa.string()),
                      table["toxic"].to_numpy().astype(np.int64))
        at = np.flatnonzero(model.weights)
        return pa.table({"slots": [at], "weights": [model.weights[at]], "bias": [model.bias]})

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", F.lit(0).alias("all"))
    learned = sample.groupBy("all").applyInArrow(
        learn, "slots array<long>, weights array<float>, bias double").toArrow()
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    if not len(learned):
        return Model(weights, 0.0)
    weights[learned["slots"][0].values.to_numpy()] = learned["weights"][0].values.to_numpy()
    return Model(weights, learned["bias"][0].as_py())


def score(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic; null counts as empty, whose score is the intercept's."""
    slots = np.flatnonzero(model.weights)
    values, bias = model.weights[slots], model.bias

    @F.arrow_udf("double")
    def probability(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << SLOT_BITS, np.float32)
        weights[slots] = values
        used = weights != 0
        for part in parts:
            scores = []
            for block in blocks(iter([pa.RecordBatch.from_arrays([part], ["text"])]), limit=SCORED_BYTES):
                data, offsets = text_bytes(block["text"])
                rows, found = _features(data, offsets, used)
                margin = bias + np.bincount(rows, weights[found], len(block))
                scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return probability(text)
