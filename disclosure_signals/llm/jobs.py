"""One function per query over a folder of tables: documents, labels and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import load_table
from . import (exact_dedup, minhash, mixing, packing, personal_data, records, secrets, sharding, suffix_dedup, tiling,
               toxicity)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fifth of documents."""
    documents = load_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(documents, load_table(spark, base_dir, "labels").where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return packing.pack_documents(load_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    return exact_dedup.deduplicate(load_table(spark, base_dir, "documents")) \
        .withColumnRenamed("digest", "text_sha256")


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of every document, written as framed binary records and read back from the files."""
    folder = scratch_path(spark, "records")
    records.write_records(load_table(spark, base_dir, "documents"), _vocabulary("word_bpe_49k.json"), 2, folder)
    stored = records.read_records(spark, folder)
    return records.locate_records(stored.withColumn("ids_crc32", F.crc32("ids"))) \
        .select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items whose words a document holds to four fifths, in any order."""
    return tiling.find_leaks(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in eight shards, and its shard were there nine."""
    return sharding.shard_documents(load_table(spark, base_dir, "documents"), 8)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by four fifths of their two-word shingles."""
    return minhash.near_duplicates(load_table(spark, base_dir, "documents"), words=2)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, by format and by learned context."""
    return personal_data.report(personal_data.find_personal_data(load_table(spark, base_dir, "documents")))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by format and by the tagger trained on them."""
    documents = load_table(spark, base_dir, "documents")
    return secrets.report(secrets.find_secrets(documents, secrets.fit(documents)))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    return suffix_dedup.remove_repeats(load_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document, those labelled good more readily."""
    weight = F.when(F.col("quality") == 1, 2.0).otherwise(0.5)
    quality = load_table(spark, base_dir, "labels").select("doc_id", weight.alias("weight"))
    return mixing.mix_sources(load_table(spark, base_dir, "documents"), quality)
