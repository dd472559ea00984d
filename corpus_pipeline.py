"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all documents
that the stage before it kept.  All but the last return the columns of
``documents``; a stage's result is written to the shared folder and read again,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from disclosure_signals.llm import exact_dedup, minhash, packing, tiling, toxicity
from disclosure_signals.session import scratch_path
from disclosure_signals.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.fit(docs, load_table(spark, base_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles."""
    extra = minhash.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; fewer than five words in a row may be chance and don't count."""
    leaks = tiling.find_leaks(docs, load_table(spark, base_dir, "benchmark")).where("words >= 5").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of at most 1024 ids."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    folder = scratch_path(spark, "corpus")
    docs = load_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
