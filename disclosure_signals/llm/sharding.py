"""Dealing documents to shards by jump consistent hashing.

The shard follows from the document's key and the number of shards alone, with
no table to keep; when a shard is appended, only the rows that move into it
change their place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key among ``shards`` (Lamping and Veach, 2014)."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = keys.astype(np.uint64)
    place, jump = np.full(len(key), -1, np.int64), np.zeros(len(key), np.int64)
    while (moving := jump < shards).any():
        place = np.where(moving, jump, place)
        key = key * np.uint64(2862933555777941757) + np.uint64(1)
        leap = (place + 1) * (float(1 << 31) / ((key >> np.uint64(33)).astype(np.float64) + 1))
        jump = np.where(moving, leap.astype(np.int64), jump)
    return place.astype(np.int32)


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Per document: size, text_crc32, law, shard, its slot there, and its shard were there one more.

    Slots count each shard's documents from 0 in the order of doc_id.  A null
    text has size 1 and the checksum of no bytes; a null doc_id is a key like
    any other; repeated rows get a slot each.
    """
    @F.arrow_udf("struct<shard int, grown_shard int>")
    def place(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False).view(np.uint64)
        return pa.StructArray.from_arrays([pa.array(jump_hash(values, n)) for n in (shards, shards + 1)],
                                          ["shard", "grown_shard"])

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    narrow = documents.select("doc_id", (F.octet_length(body) + 1).cast("long").alias("size"),
                              F.crc32(body).alias("text_crc32"))
    staged = scratch_path(documents.sparkSession, "shards")
    (narrow.repartitionByRange("doc_id").select("*", F.spark_partition_id().alias("part"),
                                                place(F.xxhash64("doc_id")).alias("place"))
     .write.parquet(staged))
    placed = documents.sparkSession.read.parquet(staged).select(
        "doc_id", "size", "text_crc32", "part", "place.shard", "place.grown_shard")
    # One row per part and shard: the slots taken by earlier parts.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    taken = placed.groupBy("part", "shard").count() \
        .select("part", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("taken"))
    within = Window.partitionBy("part", "shard").orderBy("doc_id", "text_crc32")
    return placed.withColumn("nth", F.row_number().over(within)).join(taken, ["part", "shard"]).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("taken") + F.col("nth") - 1).alias("slot"), "grown_shard")
