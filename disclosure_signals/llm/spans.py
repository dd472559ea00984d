"""Spans found in texts, as columns: arrays of (start, kind, end) in code points, kinds by number."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:long,kind:int,end:long>>"
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))


def written(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def counted(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def overlaps(found: list[tuple[int, int, int]], start: int, end: int) -> bool:
    """Whether any (start, kind, end) in ``found`` shares a character with start to end."""
    return any(s < end and start < e for s, _, e in found)
