"""Personal data: fixed formats, and identifiers found by bootstrapped context patterns.

Emails, IP addresses, card and phone numbers are found by their format.  They
then serve as seeds: the words in front of them are patterns, and every other
token with a digit is a possible identifier.  Patterns and instances form a
graph that is scored in rounds until no pattern is added: a pattern counts as reliable when enough of the
instances it introduces are known, and an instance becomes known when reliable
patterns introduce it.  Occurrences of new instances behind reliable patterns
are reported as kind ``context``.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .spans import SPANS, SPANS_ARROW, counted, overlaps, written
from .words import blocks

KINDS = ("email", "ip", "card", "phone", "context")
LEAST_KNOWN = 3
LEAST_SHARE = 0.6

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A digit run either starts a match at its first digit or not at all.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERED = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(_LUHN_DOUBLED[v] for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of an address format, found from each @ outwards, so that long runs of letters cost one pass."""
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        start = at - len(head) + len(head.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def find_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the four formats, each leftmost and without overlaps of its own kind."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _patterns(text: str, start: int) -> list[str]:
    """The last word, and the last two words, in front of a place."""
    before = text[max(0, start - 100):start].lower().split()[-2:]
    return [" ".join(before[-n:]) for n in range(1, len(before) + 1)]


def _scan(documents: DataFrame) -> DataFrame:
    """Per document the format spans and all tokens with a digit, each with its patterns."""
    place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("instance", pa.string()),
                       ("patterns", pa.list_(pa.string())), ("seed", pa.bool_())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            formats, places = [], []
            for text in batch["text"].to_pylist():
                text = text or ""
                found = find_formats(text)
                tokens = [(m.start(), m.end(), False) for m in _NUMBERED.finditer(text)
                          if not overlaps(found, m.start(), m.end())]
                formats.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                places.append([{"start": a, "end": b, "instance": text[a:b], "patterns": _patterns(text, a), "seed": s}
                               for a, b, s in tokens + [(a, b, True) for a, _, b in found]])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "formats": pa.array(formats, SPANS_ARROW),
                                              "places": pa.array(places, pa.list_(place))})

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id long, formats {SPANS}, places array<struct<start:long,end:long,instance:string,"
              "patterns:array<string>,seed:boolean>>")


def learn_patterns(edges: DataFrame) -> DataFrame:
    """Reliable patterns from a graph of (pattern, instance, seed).

    A pattern is reliable when it introduces at least LEAST_KNOWN different
    known instances and they are LEAST_SHARE of all that it introduces.  Known
    instances only grow in number, so reliable patterns stay so, and the rounds
    end with the first that adds none.
    """
    graph = edges.groupBy("pattern", "instance").agg(F.max("seed").alias("seed")).checkpoint()
    known = graph.where("seed").select("instance").distinct()
    before = 0
    for _ in itertools.count():
        marked = graph.join(known.withColumn("known", F.lit(True)), "instance", "left")
        scored = marked.groupBy("pattern").agg(F.count("known").alias("known"), F.count("*").alias("introduced"))
        reliable = scored.where((F.col("known") >= LEAST_KNOWN)
                                & (F.col("known") >= LEAST_SHARE * F.col("introduced"))).select("pattern").checkpoint()
        now = reliable.count()
        if now == before:
            return reliable
        before = now
        known = known.union(graph.join(reliable, "pattern").select("instance")).distinct().checkpoint()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): ``formats`` and ``spans``, arrays of (start, kind, end); kinds number KINDS.

    ``spans`` holds the formats and what the learned patterns add.  Null and
    empty texts have no spans; repeated rows are reported once each.
    """
    folder = scratch_path(documents.sparkSession, "personal-data")
    _scan(documents).write.parquet(folder)
    scanned = documents.sparkSession.read.parquet(folder)
    places = scanned.select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*")
    reliable = learn_patterns(places.select(F.explode("patterns").alias("pattern"), "instance", "seed"))
    context = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    added = places.where("not seed").withColumn("pattern", F.explode("patterns")).join(reliable, "pattern") \
        .groupBy("doc_id").agg(F.collect_set(context).alias("added"))
    return scanned.join(added, "doc_id", "left").select(
        "doc_id", "formats", F.concat("formats", F.coalesce("added", F.array().cast(SPANS))).alias("spans"))


def report(found: DataFrame) -> DataFrame:
    """Counts per format, the digest of the format spans and all spans as text."""
    counts = [counted(F.col("formats"), k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(written(F.col("formats"), KINDS), 256).alias("base_sha256"),
                        written(F.col("spans"), KINDS).alias("spans"))
