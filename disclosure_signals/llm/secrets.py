"""Secrets: fixed formats, and tokens tagged by a linear-chain conditional random field.

Assignments to password-like names, access keys and long hexadecimal runs are
found by their format.  They also label a bounded sample of documents, from
which the field learns to tag every token as the beginning of a secret, inside
one, or outside, from its shape, its neighbouring words and the kind of file.
So that it learns more than those formats, it also sees the same texts with
random secrets of other alphabets, behind other names or none.
All tokens of all texts are then decoded by Viterbi; secrets that no format
covers are reported as kind ``tagged``.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .spans import SPANS, SPANS_ARROW, counted, overlaps, written
from .words import Words, blocks, mix, split_words, text_bytes

KINDS = ("assign", "access", "hex", "tagged")
SLOT_BITS = 16
TRAINING_ROWS = 1_000
WINDOW = 12
#: Training windows without a secret from each sampled text, taken from anywhere in it; half are those most like one.
QUIET_WINDOWS = 4
#: Copies of each sampled text with other secrets in place of its own.
ALTERED_COPIES = 2
ALPHABETS = ("0123456789ABCDEF", string.digits + string.ascii_lowercase, string.digits + string.ascii_letters,
             string.digits + string.ascii_letters + "+/", string.digits + string.ascii_letters + "!#$%&*?^~")
#: Feature of the tokens that fill up the last window of a text.
PADDING = 5 << SLOT_BITS
OUTSIDE, BEGIN, INSIDE = range(3)

_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII)
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: The same formats for Spark, to choose training texts.
_SUSPECT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""",
            r"AKIA[A-Z0-9]{14}", r"[0-9a-f]{16}")

# Bits of a token's shape: digit, upper case, hexadecimal letter, other letter, joining sign, quote, other sign, other byte.
_SHAPE = np.array([1 if 48 <= b < 58 else 2 if 65 <= b < 91 else 4 if 97 <= b < 103 else 8 if 103 <= b < 123
                   else 16 if chr(b) in "+/_.=-" else 32 if chr(b) in "\"'`" else 0 if b <= 32
                   else 64 if b < 128 else 128 for b in range(256)], np.uint8)
_SIGNS = np.uint64(0b11110000)
_LENGTHS = np.array([4, 8, 12, 16, 24, 40])
_CHANGES = np.array([2, 5])
# Digit, upper case and lower case; 0 for all other bytes.
_CASE = np.array([1 if 48 <= b < 58 else 2 if 65 <= b < 91 else 3 if 97 <= b < 123 else 0 for b in range(256)], np.uint8)
_CODE_SIGNS = np.isin(np.arange(256), [ord(c) for c in "{}[]()<>=;#$\\|"])


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the three formats, each leftmost and without overlaps of its own kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def altered(text: str, found: list[tuple[int, int, int]], seed: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with a random secret in place of each found one, and where those are."""
    rng = random.Random(seed)
    parts, spans, done, size = [], [], 0, 0
    for start, kind, end in found:
        if start < done:
            continue
        word = rng.choice(re.findall(r"[A-Za-z]{2,8}", text[max(0, start - 80):start]) or ["key"])
        word = rng.choice((word, word.upper()))
        name = rng.choice(("", "", f"{word}=", f"{word}_", f"{word}: "))
        quote = rng.choice(("", "", '"'))
        length = rng.choice((rng.randrange(10, 20), rng.randrange(20, 45)))
        secret = name + quote + "".join(rng.choices(rng.choice(ALPHABETS), k=length)) + quote
        parts += [text[done:start], secret]
        size += start - done
        spans.append((size, kind, size + len(secret)))
        size, done = size + len(secret), end + (text[end:end + 1] in ('"', "'"))
    return "".join(parts) + text[done:], spans


class Field(NamedTuple):
    """Weights of the random field: one row per feature slot and tag, and between successive tags."""

    slots: np.ndarray
    moves: np.ndarray


def case_changes(data: np.ndarray, words: Words) -> np.ndarray:
    """How often each token changes between digits, upper and lower case: many times in random strings."""
    if not len(words.starts):
        return np.zeros(0, np.int64)
    case = _CASE[data]
    steps = np.zeros(len(data), np.uint8)
    steps[1:] = (case[1:] != case[:-1]) & (case[1:] > 0) & (case[:-1] > 0)
    steps[words.starts] = 0
    return np.add.reduceat(steps, words.starts, dtype=np.int64)


def token_features(data: np.ndarray, offsets: np.ndarray, words: Words) -> np.ndarray:
    """Feature slots of every token: shape of its letters, whole shape with file kind, previous, own and next word."""
    if not len(words.starts):
        return np.zeros((0, 5), np.int64)
    shape = np.bitwise_or.reduceat(_SHAPE[data], words.starts).astype(np.uint64)
    shape |= np.digitize(words.ends - words.starts, _LENGTHS).astype(np.uint64) << np.uint64(8)
    shape |= np.digitize(case_changes(data, words), _CHANGES).astype(np.uint64) << np.uint64(11)
    signs = np.concatenate([[0], np.cumsum(_CODE_SIGNS[data])])[offsets]
    share = np.diff(signs) / np.maximum(1, np.diff(offsets))
    counts = np.diff(words.offsets)
    kind = np.repeat(np.digitize(share, [0.002, 0.02]).astype(np.uint64), counts)
    before, after = np.roll(words.hashes, 1), np.roll(words.hashes, -1)
    before[words.offsets[:-1][counts > 0]] = after[words.offsets[1:][counts > 0] - 1] = 0
    parts = [shape & ~_SIGNS, shape << np.uint64(2) | kind, before, words.hashes, after]
    return np.stack([((part * np.uint64(2 * k + 0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                     | k << SLOT_BITS for k, part in enumerate(parts)], axis=1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train_field(features: np.ndarray, tags: np.ndarray, steps: int = 100, strength: float = 0.05) -> Field:
    """Fit by maximum likelihood on windows of tokens: features (n, WINDOW, 5), tags (n, WINDOW)."""
    n, width, _ = features.shape
    used, at = np.unique(features, return_inverse=True)
    at = at.reshape(features.shape)
    theta = np.zeros(len(used) * 3 + 9)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    truth = np.eye(3)[tags]
    pairs = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    for step in range(1, steps + 1):
        weights, moves = theta[:-9].reshape(-1, 3), theta[-9:].reshape(3, 3)
        local = weights[at].sum(axis=2)
        ahead, back = np.empty_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, width):
            ahead[:, t] = local[:, t] + _log_sum(ahead[:, t - 1, :, None] + moves, 1)
        for t in range(width - 2, -1, -1):
            back[:, t] = _log_sum(moves + (local[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        wrong = np.exp(ahead + back - total) - truth
        joint = np.exp(ahead[:, :-1, :, None] + moves + (local + back)[:, 1:, None, :] - total[..., None]).sum((0, 1))
        slope = np.stack([np.bincount(at.ravel(), np.repeat(wrong[..., tag].ravel(), 5), len(used))
                          for tag in range(3)], axis=1)
        slope = (np.append(slope.ravel(), (joint - pairs).ravel()) + strength * theta) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= 0.2 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    slots = np.zeros((PADDING + 1, 3), np.float32)
    slots[used] = theta[:-9].reshape(-1, 3)
    return Field(slots[:PADDING], theta[-9:].reshape(3, 3))


def viterbi(local: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tags of one run of tokens that stands between outside tokens."""
    best = local[0] + moves[OUTSIDE]
    came = []
    for scores in local[1:]:
        ways = best[:, None] + moves
        came.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + scores
    tags = [int((best + moves[:, OUTSIDE]).argmax())]
    for back in reversed(came):
        tags.append(int(back[tags[-1]]))
    return np.array(tags[::-1])


def decode(features: np.ndarray, edges: np.ndarray, field: Field) -> np.ndarray:
    """Best tags of all tokens; ``edges`` are the places where a text starts.

    Where "outside" leads by more than any change of neighbouring tags can
    gain, the best path passes through it; only the runs between such tokens
    are searched.
    """
    local = sum(field.slots[features[:, k]] for k in range(features.shape[1]))
    moves = field.moves
    gain = (moves - moves[:, [OUTSIDE]]).max(axis=0) + (moves - moves[OUTSIDE]).max(axis=1)
    open_at = np.flatnonzero((local[:, 1:] + gain[1:] >= local[:, [OUTSIDE]]).any(axis=1))
    tags = np.zeros(len(local), np.int8)
    if len(open_at):
        starts = np.isin(open_at, edges)
        starts[0] = True
        starts[1:] |= np.diff(open_at) > 1
        for run in np.split(open_at, np.flatnonzero(starts)[1:]):
            tags[run] = viterbi(local[run], field.moves)
    return tags


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Training windows of a column: those with a secret, those of altered copies, and QUIET_WINDOWS others of each text."""
    own = [text or "" for text in texts.to_pylist()]
    found = [find_formats(text) for text in own]
    parts = [_cut(own, found, QUIET_WINDOWS)]
    secret = [k for k, spans in enumerate(found) if spans]
    for copy in range(ALTERED_COPIES if secret else 0):
        copies = [altered(own[k], found[k], zlib.crc32(own[k].encode()) + copy) for k in secret]
        parts.append(_cut(*map(list, zip(*copies)), 0))
    features, tags = zip(*parts)
    return np.concatenate(features), np.concatenate(tags)


def _cut(texts: list[str], found: list[list[tuple[int, int, int]]], quiet: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and tags of all windows that touch a found secret, and of ``quiet`` others of each text.

    Half of the others hold the most changes of case, as random strings do; the
    rest, and ties, go by the hash of text and place.  The last window of a text
    is filled up with outside tokens, as in decoding.
    """
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    words = split_words(data, offsets)
    features, changes = token_features(data, offsets, words), case_changes(data, words)
    chosen, tagged = [np.zeros((0, WINDOW, 5), np.int64)], [np.zeros((0, WINDOW), np.int64)]
    for row, text in enumerate(texts):
        first, last = words.offsets[row], words.offsets[row + 1]
        count = -(-(last - first) // WINDOW)
        tags = np.full(count * WINDOW, OUTSIDE)
        own = np.full((count * WINDOW, 5), PADDING)
        own[:last - first] = features[first:last]
        for start, _, end in found[row]:
            a, b = (len(text[:p].encode()) + offsets[row] for p in (start, end))
            hit = np.flatnonzero((words.starts[first:last] < b) & (words.ends[first:last] > a))
            tags[hit], tags[hit[:1]] = INSIDE, BEGIN
        tags = tags.reshape(-1, WINDOW)
        secret = tags.any(axis=1)
        order = np.argsort(mix(words.hashes[first:last].sum(dtype=np.uint64) + np.arange(count, dtype=np.uint64)))
        order = order[~secret[order]]
        most = np.zeros(count * WINDOW, np.int64)
        most[:last - first] = changes[first:last]
        alike = order[np.argsort(-most.reshape(-1, WINDOW).max(axis=1)[order], kind="stable")][:quiet // 2]
        others = order[~np.isin(order, alike)][:quiet - len(alike)]
        taken = np.concatenate([np.flatnonzero(secret), alike, others])
        chosen.append(own.reshape(-1, WINDOW, 5)[taken])
        tagged.append(tags[taken])
    return np.concatenate(chosen), np.concatenate(tagged)


def training_ids(documents: DataFrame, rows: int) -> DataFrame:
    """doc_id of at most ``rows`` documents with a known format and as many without, by smallest hash of doc_id.

    The formats have equal shares; what one cannot fill goes to the others.
    """
    formats = F.array_compact(F.array(*[F.when(F.col("text").rlike(p), k) for k, p in enumerate(_SUSPECT)]))
    kinds = F.when(F.size(formats) > 0, formats).otherwise(F.array(F.lit(len(_SUSPECT))))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    ranked = documents.select("doc_id", F.explode(kinds).alias("kind")) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(*order))).where(F.col("rank") <= rows)
    known = F.col("kind") < len(_SUSPECT)
    shared = ranked.where(known).groupBy("doc_id").agg(F.min("rank").alias("rank")).orderBy("rank", *order).limit(rows)
    return shared.select("doc_id").union(ranked.where(~known).select("doc_id"))


def fit(documents: DataFrame, rows: int = TRAINING_ROWS) -> Field:
    """Fit on the texts of :func:`training_ids`."""
    chosen = training_ids(documents, rows)

    def learn(table: pa.Table) -> pa.Table:
        parts = [_windows(block["text"]) for block in blocks(iter(table.combine_chunks().to_batches()))]
        features, tags = (np.concatenate(side) for side in zip(*parts))
        if not len(tags):
            return pa.table({"slots": [[0]], "weights": [[0.0, 0.0, 0.0]], "moves": [[0.0] * 9]})
        field = train_field(features, tags)
        at = np.flatnonzero(field.slots.any(axis=1))
        return pa.table({"slots": [at], "weights": [field.slots[at].ravel().astype(float)], "moves": [field.moves.ravel()]})

    sample = documents.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    learned = sample.select("text", F.lit(0).alias("all")).groupBy("all").applyInArrow(
        learn, "slots array<long>, weights array<double>, moves array<double>").toArrow()
    slots = np.zeros((5 << SLOT_BITS, 3), np.float32)
    if not len(learned):
        return Field(slots, np.zeros((3, 3)))
    slots[learned["slots"][0].values.to_numpy()] = learned["weights"][0].values.to_numpy().reshape(-1, 3)
    return Field(slots, learned["moves"][0].values.to_numpy().reshape(3, 3))


def find_secrets(documents: DataFrame, field: Field) -> DataFrame:
    """Per document (doc_id, text): ``formats`` and ``spans``, arrays of (start, kind, end); kinds number KINDS.

    ``spans`` holds the formats and the tagged secrets that no format touches.
    Null and empty texts have no spans; repeated rows are reported once each.
    """
    slots = np.flatnonzero(field.slots.any(axis=1))
    weights, moves = field.slots[slots], field.moves

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((5 << SLOT_BITS, 3), np.float32)
        table[slots] = weights
        local = Field(table, moves)
        for batch in blocks(batches):
            data, offsets = text_bytes(batch["text"])
            words = split_words(data, offsets)
            tags = decode(token_features(data, offsets, words), words.offsets, local)
            rows = np.searchsorted(words.offsets, np.flatnonzero(tags), side="right") - 1
            secret: dict[int, list[tuple[int, int]]] = {}
            for row, at in zip(rows.tolist(), np.flatnonzero(tags).tolist()):
                runs = secret.setdefault(row, [])
                if runs and tags[at] == INSIDE and runs[-1][1] == at:
                    runs[-1] = (runs[-1][0], at + 1)
                else:
                    runs.append((at, at + 1))
            formats, spans = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                found = find_formats(text or "")
                more = []
                for a, b in secret.get(row, []):
                    raw = data[offsets[row]:words.ends[b - 1]].tobytes()
                    start, end = len(raw[:words.starts[a] - offsets[row]].decode()), len(raw.decode())
                    if not overlaps(found, start, end):
                        more.append((start, len(KINDS) - 1, end))
                formats.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
                spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found + more])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "formats": pa.array(formats, SPANS_ARROW),
                                              "spans": pa.array(spans, SPANS_ARROW)})

    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id long, formats {SPANS}, spans {SPANS}")


def report(found: DataFrame) -> DataFrame:
    """Counts per format, the digest of the format spans and all spans as text."""
    counts = [counted(F.col("formats"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(written(F.col("formats"), KINDS), 256).alias("base_sha256"),
                        written(F.col("spans"), KINDS).alias("spans"))
