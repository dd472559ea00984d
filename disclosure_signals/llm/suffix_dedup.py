"""Removing long passages that occur more than once, by a distributed merge sort of text suffixes.

A byte goes when a string of ``length`` bytes that covers it also starts
anywhere else.  Sorting every suffix would multiply the corpus, so suffixes are
sampled by content: among the grams of the first half of each string, the one
with the smallest hash is its anchor.  Equal strings have equal anchors, hence:

1. Anchors that stand for the same strings within one text settle these there, and one
   goes on, on behalf of all: a line repeated a hundred times in a text is sent once.
2. Anchors whose following half string occurs once are dropped.
3. Each task sorts the suffixes at its remaining anchors into a run, front-codes
   it (length of the prefix shared with the suffix before, then the rest) and
   sends it to the partition that owns the half string.
4. There, a loser tree merges the runs.  It keeps for every run the length of
   the prefix shared with the last winner, and compares characters only beyond
   it; the lengths also show where suffixes stop sharing a half string.
5. Suffixes that share one are compared at every start their anchors stand for.

Equal suffixes of a run travel once with all their places.

A half string with more than CROWD anchors is not merged, since all its suffixes
would meet in one task.  Its strings are counted by hashes of more of their text
instead, in ever shorter ranges of starts: a range that occurs twice as a whole
is repeated, one whose common text occurs once is not, and only what lies
between is looked at more closely, down to single strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .words import BASE, blocks, mix, range_hashes, text_bytes

LENGTH = 400
GRAM = 8
PARTITION_SUFFIXES = 20_000
#: What tells rows apart: their doc_id (0 for null) and a hash of it and the text.
KEY = ("doc", "version")
CROWD = 1_000

#: Byte codes of a second hash: two that agree make 128 bits.
_OTHER_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the prefix shared by a and b, of which ``known`` bytes are known to agree."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "little") ^ int.from_bytes(b[known:n], "little")
    return known + ((differ & -differ).bit_length() - 1) // 8 if differ else n


def front_code(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix length with the string before, and the rest, of sorted strings."""
    shared, rest, last = [], [], b""
    for string in strings:
        shared.append(common_prefix(last, string, 0))
        rest.append(string[shared[-1]:])
        last = string
    return shared, rest


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int, bytes]]:
    """Merge front-coded runs: (run, place in the run, prefix shared with the string before, string).

    Every entry of the loser tree carries the prefix length it shares with the
    last string that left the tree.  The longer prefix wins without a look at
    the strings; equal ones are compared from there on.
    """
    width = 1 << max(0, len(runs) - 1).bit_length()
    strings, places = [b""] * width, [-1] * width
    shared = [-1] * width  # -1: the run is used up

    def advance(run: int) -> None:
        places[run] += 1
        if run < len(runs) and places[run] < len(runs[run][0]):
            shared[run] = runs[run][0][places[run]]
            strings[run] = strings[run][:shared[run]] + runs[run][1][places[run]]
        else:
            shared[run] = -1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's prefix length then refers to the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        same = common_prefix(strings[a], strings[b], shared[a])
        winner, loser = (a, b) if strings[a][same:same + 1] <= strings[b][same:same + 1] else (b, a)
        shared[loser] = same
        return winner, loser

    losers = [0] * width
    for run in range(width):
        advance(run)
    level = list(range(width))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * k], level[2 * k + 1]) for k in range(half)]
        losers[half:2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while shared[winner] >= 0:
        yield winner, places[winner], shared[winner], strings[winner]
        advance(winner)
        node = (winner + width) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor places with the first and last start, within ``data``, of the strings they stand for."""
    window = length // 2
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return empty, empty, empty
    grams = len(data) - GRAM + 1
    rolled = np.zeros(grams, np.uint64)
    for k in range(GRAM):
        rolled = rolled * np.uint64(BASE) + data[k:k + grams]
    blocks_held = -(-grams // window) + 1
    # Hash in the upper bits and place in the lower ones: ties go to the first place.
    keyed = np.full(blocks_held * window, np.iinfo(np.uint64).max)
    keyed[:grams] = mix(rolled) >> np.uint64(32) << np.uint64(32) | np.arange(grams, dtype=np.uint64)
    grid = keyed.reshape(-1, window)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    least = np.minimum(behind[:starts], ahead[window - 1:window - 1 + starts])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(starts, bool)
    for end in offsets[1:-1]:
        inside[max(0, end - length + 1):end] = False
    at = np.flatnonzero(inside)
    if not len(at):
        return empty, empty, empty
    new = np.flatnonzero((np.diff(place[at], prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))
    return place[at[new]], at[new], at[np.append(new[1:], len(at)) - 1]


def repeated_within(data: np.ndarray, row: np.ndarray, half: np.ndarray, first: np.ndarray, last: np.ndarray,
                    length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose strings all start at another anchor of their text too, and those of them that need not go on."""
    def as_before(*keys: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([key[1:] == key[:-1] for key in keys])

    order = np.lexsort((half, row))
    again = as_before(row[order], half[order])
    at = order[np.append(again, False) | np.append(False, again)] if len(order) else order
    if not len(at):
        return at, at
    whole = range_hashes(data, first[at], last[at] + length, _OTHER_CODES)
    order = np.lexsort((at, whole, half[at], row[at]))
    at, whole = at[order], whole[order]
    again = as_before(row[at], half[at], whole)
    return np.sort(at[np.append(again, False) | np.append(False, again)]), at[np.append(False, again)]


def _anchor_rows(documents: DataFrame, length: int) -> DataFrame:
    """Anchors of each text; rows without a half string hold starts of strings that occur twice within the text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_bytes(batch["text"])
            place, first, last = anchors(data, offsets, length)
            row = np.searchsorted(offsets, place, side="right") - 1
            half = range_hashes(data, place, place + length - length // 2) if len(place) else np.zeros(0, np.uint64)
            settled, spare = repeated_within(data, row, half, first, last, length)
            going = np.ones(len(row), bool)
            going[spare] = False
            # Starts that adjoin make one row.
            new = np.append(True, (first[settled][1:] != last[settled][:-1] + 1) | (np.diff(row[settled]) != 0))[:len(settled)]
            low, high = settled[new], settled[np.append(new[1:], True)[:len(settled)]]
            for at, end, known in ((np.flatnonzero(going),) * 2 + (False,), (low, high, True)):
                base = offsets[row[at]]
                yield pa.RecordBatch.from_pydict({
                    **{name: batch[name].take(pa.array(row[at])) for name in KEY},
                    "half": pa.nulls(len(at), pa.int64()) if known else half[at].view(np.int64),
                    "place": (place[at] - base).astype(np.int32),
                    "first": (first[at] - base).astype(np.int32), "last": (last[end] - base).astype(np.int32)})

    return documents.mapInArrow(rows, "doc long, version long, half long, place int, first int, last int")


def _runs(held: DataFrame, length: int, partitions: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at the anchors of each task's texts, one row per partition."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, limit=1 << 24):
            found: dict[int, dict[tuple, list]] = {}
            for doc, version, text, places in zip(*(batch[n].to_pylist() for n in (*KEY, "text")), batch["anchors"]):
                raw = (text or "").encode()
                fields = places.values
                for half, place, first, last in zip(*(fields.field(k).to_pylist() for k in range(4))):
                    suffix = (raw[place:last + length], raw[first:place], place - last)
                    found.setdefault(half % partitions, {}).setdefault(suffix, []).append((doc, version, place))
            for partition, suffixes in found.items():
                ordered = sorted(suffixes)
                shared, rest = front_code([s[0] for s in ordered])
                at = [suffixes[s] for s in ordered]
                yield pa.RecordBatch.from_pydict({
                    "partition": pa.array([partition], pa.int32()), "shared": pa.array([shared], pa.list_(pa.int32())),
                    "rest": [rest], "before": [[s[1] for s in ordered]],
                    "least": pa.array([[s[2] for s in ordered]], pa.list_(pa.int32())),
                    "copies": pa.array([[len(p) for p in at]], pa.list_(pa.int32())),
                    "docs": [[d for p in at for d, _, _ in p]], "versions": [[v for p in at for _, v, _ in p]],
                    "places": pa.array([[x for p in at for _, _, x in p]], pa.list_(pa.int32()))})

    return held.mapInArrow(send, "partition int, shared array<int>, rest array<binary>, before array<binary>, "
                                 "least array<int>, copies array<int>, docs array<long>, versions array<long>, "
                                 "places array<int>")


def repeated_starts(group: list[tuple[bytes, bytes, int, int]], length: int) -> list[np.ndarray]:
    """Which strings of each suffix occur twice, by distance from their start to the anchor.

    The group holds (suffix, bytes before it, least distance, copies) of
    suffixes that share a half string; distances run up to the number of bytes
    before the anchor.
    """
    marks = [np.full(len(before) + 1, copies > 1) for _, before, _, copies in group]
    if len(group) > 1 and not all(copies > 1 for *_, copies in group):
        for distance in range(max(len(before) for _, before, _, _ in group) + 1):
            seen: dict[bytes, int] = {}
            for k, (suffix, before, least, _) in enumerate(group):
                if least <= distance <= len(before):
                    string = before[len(before) - distance:] + suffix[:length - distance]
                    other = seen.setdefault(string, k)
                    if other != k:
                        marks[k][distance] = marks[other][distance] = True
    for mark, (_, _, least, _) in zip(marks, group):
        mark[:least] = False
    return marks


def _merge(runs: DataFrame, length: int) -> DataFrame:
    """Repeated stretches (doc, version, start, end) from all runs of each partition."""
    half = length - length // 2

    def merge(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_pylist() for name in table.column_names if name != "partition"}
        owners = [np.cumsum([0, *copies]) for copies in columns["copies"]]
        out: dict[str, list] = {"doc": [], "version": [], "start": [], "end": []}

        def close(group: dict[tuple, list]) -> None:
            members = [(suffix, before, least, sum(owners[r][i + 1] - owners[r][i] for r, i in held))
                       for (suffix, before, least), held in group.items()]
            for mark, held in zip(repeated_starts(members, length), group.values()):
                steps = np.flatnonzero(np.diff(np.concatenate([[0], mark.astype(np.int8), [0]])))
                for low, high in steps.reshape(-1, 2).tolist():
                    for run, item in held:
                        for k in range(owners[run][item], owners[run][item + 1]):
                            place = columns["places"][run][k]
                            out["doc"].append(columns["docs"][run][k])
                            out["version"].append(columns["versions"][run][k])
                            out["start"].append(place - high + 1)
                            out["end"].append(place - low + length)

        group: dict[tuple, list] = {}
        for run, item, shared, suffix in merge_runs(list(zip(columns["shared"], columns["rest"]))):
            if shared < half and group:
                close(group)
                group = {}
            key = suffix, columns["before"][run][item], columns["least"][run][item]
            group.setdefault(key, []).append((run, item))
        close(group)
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    return runs.groupBy("partition").applyInArrow(merge, "doc long, version long, start long, end long")


def repeated_anchors(found: DataFrame) -> DataFrame:
    """Per row the anchors whose half string occurs again: ``anchors`` to merge (n of them), and ``crowded`` ones.

    Rows with equal keys are equal, so their anchors are collected once.
    """
    twice = found.groupBy("half").agg(F.count("*").alias("n")).where("n > 1") \
        .select("half", (F.col("n") > CROWD).alias("crowd"))
    return found.join(twice, "half").groupBy(*KEY).agg(
        F.collect_set(F.when(~F.col("crowd"), F.struct("half", "place", "first", "last"))).alias("anchors"),
        F.collect_set(F.when(F.col("crowd"), F.struct("place", "first", "last"))).alias("crowded"),
        F.count_if(~F.col("crowd")).alias("n"))


def ranges(place: np.ndarray, first: np.ndarray, last: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of each anchor where their distance to it is a multiple of ``width``.

    Returns the anchor's row, the first and last start of each range, and the
    least distance that a range at this place can have.
    """
    low = (place - last) // width
    counts = (place - first) // width - low + 1
    row = np.repeat(np.arange(len(place)), counts)
    near = (low[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * width
    return row, np.maximum(first[row], place[row] - near - width + 1), np.minimum(last[row], place[row] - near), near


def _range_rows(documents: DataFrame, length: int, width: int) -> DataFrame:
    """Ranges of starts at the crowded anchors, with hashes of the text that all strings of a range share and of all its text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, offsets = text_bytes(batch["text"])
            held = batch["crowded"]
            text = np.repeat(np.arange(len(held)), held.value_lengths().to_numpy())
            place, first, last = (held.flatten().field(k).to_numpy().astype(np.int64) + offsets[text] for k in range(3))
            inside = last + length <= offsets[text + 1]
            text, place, first, last = (x[inside] for x in (text, place, first, last))
            for at in range(0, len(place), 1 << 14):
                part = slice(at, at + (1 << 14))
                row, low, high, near = ranges(place[part], first[part], last[part], width)
                base, anchor = offsets[text[part]][row], place[part][row]
                common = range_hashes(data, anchor - near, anchor - near - width + 1 + length)
                whole = range_hashes(data, low, high + length, _OTHER_CODES)
                yield pa.RecordBatch.from_pydict({
                    **{name: batch[name].take(pa.array(text[part][row])) for name in KEY}, "place": (anchor - base).astype(np.int32),
                    "first": (low - base).astype(np.int32), "last": (high - base).astype(np.int32),
                    "common": common.view(np.int64), "whole": whole.view(np.int64)})

    return documents.mapInArrow(rows, "doc long, version long, place int, first int, last int, common long, whole long")


def _count_crowded(texts: DataFrame, length: int, folder: str) -> DataFrame:
    """Repeated stretches (doc, version, start, end) at the crowded anchors of texts.

    Of ranges with the same text one goes on to the next width, on behalf of all.
    """
    stretches, looked_at = [], texts
    for width in sorted({length // 2, max(2, length // 25), 1}, reverse=True):
        _range_rows(looked_at, length, width).write.parquet(f"{folder}/ranges-{width}")
        found = texts.sparkSession.read.parquet(f"{folder}/ranges-{width}")
        kinds = found.groupBy("common", "whole").agg(
            F.count("*").alias("n"), F.min(F.struct(*KEY, "place", "first", "last")).alias("one"))
        stretches.append(found.join(kinds.where("n > 1").select("common", "whole"), ["common", "whole"]).select(
            *KEY, F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end")))
        several = kinds.groupBy("common").agg(F.count("*").alias("kinds")).where("kinds > 1").select("common")
        crowded = kinds.join(several, "common").select("one.*").groupBy(*KEY).agg(
            F.collect_list(F.struct("place", "first", "last")).alias("crowded"))
        looked_at = texts.drop("crowded").join(crowded, [*KEY])
    return reduce(DataFrame.union, stretches)


def remove_repeats(documents: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Per document (doc_id, text): n_bytes, n_removed, n_spans and kept_sha256 of what remains.

    ``with_text`` adds the remaining bytes, which may cut characters apart.
    Null counts as empty; texts shorter than ``length`` bytes keep everything;
    doc_id may repeat or be null: each row counts as a text of its own.  An
    empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "repeats")
    texts = documents.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"),
                             F.xxhash64("doc_id", "text").alias("version"), "doc_id", "text")
    long = texts.where(F.octet_length("text") >= length)
    _anchor_rows(long, length).write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    # Texts with repeated half strings are stored beside their anchors, since several steps read them.
    long.select(*KEY, "text").join(repeated_anchors(found), [*KEY]).write.parquet(f"{folder}/held")
    held = spark.read.parquet(f"{folder}/held")
    suffixes, crowds = held.agg(F.sum("n"), F.count_if(F.size("crowded") > 0)).first()
    partitions = 1 + (suffixes or 0) // PARTITION_SUFFIXES
    runs = _runs(held.where("n > 0").select(*KEY, "text", "anchors"), length, partitions)
    _merge(runs, length).write.parquet(f"{folder}/stretches")
    stretches = spark.read.parquet(f"{folder}/stretches").union(found.where("half IS NULL").select(
        *KEY, F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("end")))
    if crowds:
        crowded = held.where(F.size("crowded") > 0).select(*KEY, "text", "crowded")
        stretches = stretches.union(_count_crowded(crowded, length, folder))
    stretches = stretches.groupBy(*KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("stretches"))

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for doc, text, found in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), batch["stretches"]):
                raw, kept, done, spans, last = (text or "").encode(), [], 0, 0, -1
                pairs = zip(*(found.values.field(k).to_pylist() for k in (0, 1))) if found.is_valid else ()
                for start, end in sorted(pairs):
                    if start > done or last < 0:
                        kept.append(raw[done:start])
                        spans += 1
                    done = last = max(done, end)
                kept.append(raw[done:])
                rest = b"".join(kept)
                rows.append((doc, len(raw), len(raw) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
            columns = list(zip(*rows))[:5 + with_text]
            yield pa.RecordBatch.from_arrays([pa.array(c) if k else pa.array(c, pa.int64()) for k, c in enumerate(columns)],
                                             [field.split()[0] for field in schema.split(", ")])

    return texts.join(stretches, [*KEY], "left").mapInArrow(cut, schema)
