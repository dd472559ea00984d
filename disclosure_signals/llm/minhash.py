"""Near-duplicate groups by one-permutation MinHash with confirmed links.

1. One hash per shingle fills the bins of a signature; an empty bin takes the
   value of a filled one chosen by an order of its own (optimal densification).
2. Bands of bins are bucket keys.  Documents with equal shingle sets take part
   once.
3. Every bucket links its members to one centre, so candidate edges grow with
   the members and not with their pairs.  The centre is the member that shares
   most buckets with others, as the source of edited copies does.
4. Edges are confirmed on the full shingle sets and joined to components.
5. In buckets that still hold several components, the members outside the
   largest one are compared with all others in blocks, so that no link hides
   behind a centre that is too far from both of its ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .components import connected_components
from .words import blocks, distinct, mix, shingle_hashes, split_words, text_bytes

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
BLOCK = 1024

_donors = np.argsort(np.random.default_rng(20170706).random((BINS, BINS)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """One-permutation signature of a sorted, non-empty array of distinct shingle hashes."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    filled, first = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint64)
    values[filled] = shingles[first]
    has = np.zeros(BINS, bool)
    has[filled] = True
    empty = np.flatnonzero(~has)
    if len(empty):
        donors = _donors[empty]
        values[empty] = values[donors[np.arange(len(empty)), has[donors].argmax(axis=1)]]
    return values


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """Bucket keys, one per band, of each signature."""
    bands = signatures.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * np.uint64(3) + bands[:, :, row])
    return keys


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    hashes, offsets = shingle_hashes(split_words(*text_bytes(texts)), size)
    return [distinct(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def _sketch(documents: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = _sets(batch["text"], size)
            full = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if full:
                for i, row in zip(full, band_keys(np.stack([signature(sets[i]) for i in full])).view(np.int64)):
                    keys[i] = row
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "content": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                "bands": pa.array(keys, pa.list_(pa.int64()))})

    return documents.mapInArrow(sketch, "doc_id long, n_shingles long, content binary, bands array<long>")


def _stars(members: DataFrame) -> DataFrame:
    """Edges (a, b) from each bucket's centre to its other members."""
    reach = members.groupBy("id").agg(F.sum("held").alias("reach"))
    ranked = members.join(reach, "id")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("reach", (-F.col("id")).alias("order"))).alias("best")) \
        .select("bucket", (-F.col("best.order")).alias("a"))
    return members.join(centres, "bucket").select("a", F.col("id").alias("b")).where("a != b").distinct()


def _scattered(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of buckets that hold several components; ``apart`` marks those outside the bucket's largest one."""
    labelled = members.where("held > 2").join(labels, "id", "left") \
        .select("bucket", "id", "held", F.coalesce("component", "id").alias("component"))
    parts = labelled.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.count("*").alias("parts"), F.sum("count").alias("all"), F.max(F.struct("count", "component")).alias("main")) \
        .where("parts > 1")
    return labelled.join(parts, "bucket").select(
        "bucket", "id", "held", (F.col("all") - F.col("main.count")).alias("n_apart"), "component",
        (F.col("component") != F.col("main.component")).alias("apart"))


def _search(scattered: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of different components, each row of one block against one of another."""
    def block(count: str) -> tuple[Column, Column]:
        """A row's own block among those that ``count`` rows fill, and all of them."""
        width = F.ceil(F.col(count) / BLOCK).cast("int")
        return F.pmod(F.xxhash64("id"), width).cast("int"), F.explode(F.sequence(F.lit(0), width - 1))

    (own_i, every_i), (own_j, every_j) = block("n_apart"), block("held")
    sides = scattered.where("apart").select("bucket", "id", "component", "apart", own_i.alias("i"), every_j.alias("j")) \
        .union(scattered.select("bucket", "id", "component", F.lit(False), every_i.alias("i"), own_j.alias("j")))

    def compare(table: pa.Table) -> pa.Table:
        apart = table["apart"].to_numpy()
        ids, parts = table["id"].to_numpy(), table["component"].to_numpy()
        values = [np.asarray(v.values) for v in table["shingles"]]
        others = np.flatnonzero(~apart)
        found: list[tuple[int, int]] = []
        if len(others) and apart.any():
            sizes = np.array([len(values[i]) for i in others])
            joined = np.concatenate([values[i] for i in others])
            starts = np.cumsum(sizes) - sizes
            for q in np.flatnonzero(apart):
                at = np.searchsorted(values[q], joined)
                at[at == len(values[q])] = 0
                shared = np.add.reduceat((values[q][at] == joined).astype(np.int64), starts)
                near = (100 * shared >= percent * (sizes + len(values[q]) - shared)) & (parts[others] != parts[q])
                _, first = np.unique(parts[others][near], return_index=True)
                found += [(int(ids[q]), int(b)) for b in ids[others][near][first]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return sides.join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, text): n_shingles, component_id and kept.

    Documents are linked when their sets of distinct shingles of ``words``
    words have a Jaccard similarity of at least ``percent``; the component is
    the smallest doc_id reachable over links, and that document is kept.  A
    text with fewer words is one shingle; empty and null texts have none and
    are linked with nothing; rows with a null doc_id are left out; repeated
    rows are one document; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    narrow = documents.select("doc_id", "text").where("doc_id is not null")
    sketches = stored(_sketch(narrow, words), "sketches")
    distinct = sketches.where("n_shingles > 0").groupBy("content").agg(F.min(F.struct("doc_id", "bands")).alias("row"))
    buckets = distinct.select(F.col("row.doc_id").alias("id"), F.explode("row.bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    members = stored(buckets.join(shared, "bucket"), "members")
    edges = stored(_stars(members), "edges")

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_pydict({
                "id": batch["doc_id"],
                "shingles": pa.array([np.sort(s.view(np.int64)) for s in _sets(batch["text"], words)],
                                     pa.list_(pa.int64()))})

    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    sets = stored(narrow.join(wanted, "doc_id", "left_semi").mapInArrow(shingle_sets, "id long, shingles array<long>")
                  .dropDuplicates(["id"]), "sets")
    one, two = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - both
    links = stored(edges.join(one, "a").join(two, "b").where(100 * both >= percent * union).select("a", "b"), "links")
    labels = connected_components(links)
    more = stored(_search(_scattered(members, labels), sets, percent), "more")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    groups = distinct.select("content", F.col("row.doc_id").alias("id")).join(labels, "id", "left") \
        .select("content", F.coalesce("component", "id").alias("component"))
    return sketches.join(groups, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))

