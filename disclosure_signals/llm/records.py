"""Length-delimited binary records of token ids, with an offset index for shuffled reads.

A record is framed as

    length of the data    unsigned 64-bit, little-endian
    masked CRC-32C of the eight length bytes
    data                  doc_id (signed 64-bit), bytes per id (one byte: 2 or 4), then the ids, unsigned
    masked CRC-32C of the data

so any reader of this widespread framing can use the files.  The index is a
Parquet table with one row per record; a file counts only if the index names
it, so files of failed task attempts do no harm.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import encoder
from .words import blocks

INDEX = "doc_id long, file string, position long, size long, n_tokens long"
LANE = 512


def _step_table() -> np.ndarray:
    """CRC-32C of every 16-bit value, from a zero start."""
    crc = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        crc = (crc >> np.uint32(1)) ^ (np.uint32(0x82F63B78) * (crc & np.uint32(1)))
    return crc


_STEP = _step_table()


def _run(crc: np.ndarray, columns: np.ndarray) -> np.ndarray:
    for column in columns:
        crc = (crc >> np.uint32(16)) ^ _STEP[(crc ^ column) & np.uint32(0xFFFF)]
    return crc


_HALVES = [_run(np.arange(1 << 16, dtype=np.uint32) << np.uint32(shift), np.zeros(LANE // 2, np.uint32))
           for shift in (0, 16)]


def masked_crcs(records: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each record of at least four bytes.

    Records are cut into lanes that advance together, two bytes a step; zeros
    in front of a record do not change a checksum that starts from zero.
    """
    if not records:
        return np.zeros(0, np.uint32)
    sizes = np.array([len(r) for r in records])
    lanes = -(-sizes // LANE)
    ends = np.cumsum(lanes)
    padded = np.zeros(ends[-1] * LANE, np.uint8)
    for record, end, size in zip(records, (ends * LANE).tolist(), sizes.tolist()):
        padded[end - size:end] = np.frombuffer(record, np.uint8)
    head = (ends * LANE - sizes)[:, None] + np.arange(4)
    padded[head] ^= 0xFF
    each = _run(np.zeros(ends[-1], np.uint32), np.ascontiguousarray(padded.view("<u2").reshape(-1, LANE // 2).T))
    crc = np.zeros(len(records), np.uint32)
    for k in range(lanes.max()):
        on = np.flatnonzero(lanes > k)
        moved = _HALVES[0][crc[on] & np.uint32(0xFFFF)] ^ _HALVES[1][crc[on] >> np.uint32(16)]
        crc[on] = moved ^ each[(ends - lanes)[on] + k]
    crc = ~crc
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)


def frame(records: list[bytes]) -> list[bytes]:
    """Each record with its length and both checksums around it."""
    lengths = [struct.pack("<Q", len(r)) for r in records]
    return [b"".join((length, of_length.tobytes(), record, of_record.tobytes()))
            for length, of_length, record, of_record in zip(
                lengths, masked_crcs(lengths), records, masked_crcs(records))]


def write_records(documents: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Write the ids of every document (doc_id, text), in ascending doc_id order, and return the index.

    Files are named in doc_id order.  ``folder`` is a location that driver and
    executors share.  A null or empty text is its end id alone; repeated rows
    are written once each; a null doc_id is written as -1.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.records"
        position = 0
        width = 2 if max(encoder(vocabulary).size, end_id + 1) <= 1 << 16 else 4
        end = end_id.to_bytes(width, "little")
        with store.open_output_stream(f"{root}/{name}") as out:
            for block in blocks(batches):
                ids, offsets = encoder(vocabulary).encode(block["text"])
                keys = [-1 if key is None else key for key in block["doc_id"].to_pylist()]
                ids = ids.astype(f"<u{width}")
                framed = frame([struct.pack("<qB", key, width) + ids[a:b].tobytes() + end
                                for key, a, b in zip(keys, offsets[:-1], offsets[1:])])
                sizes = np.array([len(f) for f in framed])
                out.write(b"".join(framed))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(keys, pa.int64()), "file": pa.array([name] * len(keys)),
                    "position": position + np.cumsum(sizes) - sizes, "size": sizes, "n_tokens": np.diff(offsets) + 1})
                position += int(sizes.sum())

    index = f"{folder}/index"
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, INDEX).write.parquet(index)
    return documents.sparkSession.read.parquet(index)


def read_records(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """Read records back as (doc_id, file, position, ids), ids as little-endian 32-bit values.

    ``rows`` are the index rows to read, in any order and choice, such as a
    shuffled sample; all by default.  Both checksums of every record are
    verified and a damaged record stops the job.
    """
    wanted = rows if rows is not None else spark.read.parquet(f"{folder}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                raw = []
                for file, position, size in zip(*(part[c].to_pylist() for c in ("file", "position", "size"))):
                    if file != name:
                        name, source = file, store.open_input_file(f"{root}/{file}")
                    raw.append(source.read_at(size, position))
                data = [r[12:-4] for r in raw]
                if frame(data) != raw:
                    raise ValueError(f"damaged record in {name}")
                ids = [np.frombuffer(d, f"<u{d[8]}", offset=9).astype("<u4").tobytes() for d in data]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([struct.unpack_from("<q", d)[0] for d in data], pa.int64()),
                    "file": part["file"], "position": part["position"], "ids": pa.array(ids, pa.binary())})

    return wanted.select("file", "position", "size").mapInArrow(
        read, "doc_id long, file string, position long, ids binary")


def locate_records(records: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``start``, the number of ids in all records before this one."""
    counted = records.withColumn("n_tokens", F.expr("octet_length(ids) div 4")).drop("ids")
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = counted.groupBy("file").agg(F.sum("n_tokens").alias("held")) \
        .select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))) \
        .join(files, "file").withColumn("start", F.col("start") + F.col("base")).drop("base")
