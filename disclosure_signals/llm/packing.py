"""Packing token streams into training sequences of several context sizes.

Every document's ids (with an end id) are cut into full windows of the largest
context.  What remains is routed to the smallest tier that holds it.  A
remainder of the largest tier opens a long window whose gap is filled from the
shorter tiers, longest pieces first; a short tier with enough waiting pieces is
packed into sequences of its own size in the same way, once they can be filled.  Pieces may be cut to
fit exactly, so sequences need no padding: what a task has left at its end is
closed into sequences of falling powers of two.

Sequences of one size form step groups of equal token counts.  A task holds
only the waiting pieces of its tiers, whatever its input's size.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .tokens import encoder
from .words import blocks

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long")
WAITING = 64
STEP_TOKENS = 1 << 16


class Packer:
    """Packs (key, ids) documents into sequences; ``closed`` collects rows of finished sequences."""

    def __init__(self, context: int, first_id: int):
        if context & (context - 1):
            raise ValueError("the largest context must be a power of two")
        self.tiers = [context >> k for k in range(context.bit_length()) if context >> k >= min(context, 128)]
        self.waiting = {tier: deque() for tier in self.tiers}
        self.closed: list[tuple] = []
        self._first_id, self._sequences, self._of_size = first_id, 0, {}

    def add(self, key: int | None, ids: np.ndarray) -> None:
        top = self.tiers[0]
        full = len(ids) - len(ids) % top
        for start in range(0, full, top):
            self._close([(key, start, ids[start:start + top], len(ids))], top)
        if full < len(ids):
            self._wait((key, full, ids[full:], len(ids)))
        for tier in self.tiers:
            while len(self.waiting[tier]) > (0 if tier == top else WAITING) and self._held() >= tier:
                self._close(self._fill(tier), tier)

    def finish(self) -> None:
        """Close what is left, in sequences of falling powers of two."""
        while held := self._held():
            size = min(self.tiers[0], 1 << (held.bit_length() - 1))
            self._close(self._fill(size), size)

    def _held(self) -> int:
        return sum(len(piece[2]) for pool in self.waiting.values() for piece in pool)

    def _wait(self, piece: tuple) -> None:
        self.waiting[min(t for t in self.tiers if t >= len(piece[2]))].append(piece)

    def _fill(self, size: int) -> list[tuple]:
        """Waiting pieces of exactly ``size`` ids together, from the tier of that size downwards, then upwards."""
        chosen, gap = [], size
        order = [t for t in self.tiers if t <= size] + [t for t in reversed(self.tiers) if t > size]
        for tier in order:
            while gap and self.waiting[tier]:
                key, start, ids, total = self.waiting[tier].popleft()
                chosen.append((key, start, ids[:gap], total))
                if len(ids) > gap:
                    self._wait((key, start + gap, ids[gap:], total))
                gap -= len(chosen[-1][2])
        return chosen

    def _close(self, pieces: list[tuple], size: int) -> None:
        number = self._first_id + self._sequences
        self._sequences += 1
        nth = self._of_size[size] = self._of_size.get(size, -1) + 1
        group = self._first_id + (nth // max(1, STEP_TOKENS // size)) * 64 + size.bit_length()
        offset = 0
        for key, start, ids, total in pieces:
            self.closed.append((key, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset, size, group, ids))
            offset += len(ids)


def pack_documents(documents: DataFrame, vocabulary: str, context: int = 1024, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document (doc_id, text) in a sequence of at most ``context`` ids.

    ``start`` is the piece's place in its document and ``offset`` its place in
    the sequence; ``with_ids`` adds the ids themselves.  A null or empty text
    is its end id alone; repeated rows are packed once each; an empty table
    gives no rows.
    """
    schema = PIECES + (", ids array<int>" if with_ids else "")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(context, TaskContext.get().partitionId() << 40)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.closed))[:9 + with_ids] if packer.closed else [[]] * (9 + with_ids)
            packer.closed = []
            kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
            names = [field.split()[0] for field in schema.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for block in blocks(batches):
            ids, offsets = encoder(vocabulary).encode(block["text"])
            for row, key in enumerate(block["doc_id"].to_pylist()):
                packer.add(key, np.append(ids[offsets[row]:offsets[row + 1]], np.uint32(end_id)))
            yield rows()
        packer.finish()
        yield rows()

    return documents.select("doc_id", "text").mapInArrow(pack, schema)
