"""Exact deduplication as a stream with state on disk.

Every delivery of documents is landed as narrow rows (digest of the normalised
text, identifier, length, content locator) that a stream folds into one state
entry per digest.  The state lives in RocksDB, is checkpointed in the shared
folder and never expires, so a text is recognised however long ago it came.
A digest only proposes a match: rows whose digest was seen before are compared
byte by byte with the content that the entry's locator names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

_FINGERPRINTS = "digest string, doc_id long, n_chars long, locator string"
_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A delivery is one batch: stores left open afterwards would only hold disk, some megabytes a partition.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # One bound on native memory for all stores of an executor, instead of buffers for each.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalised(text: Column) -> Column:
    """The text without spaces and U+0009..U+000D; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _better(row: Column) -> Column:
    """Orders rows of equal texts: most code points first, then the smallest doc_id."""
    return F.struct(row["n_chars"].alias("n_chars"), (-row["doc_id"]).alias("order"), row["locator"].alias("locator"))


def update_state(spark: SparkSession, landed: str, checkpoint: str) -> DataFrame:
    """Fold all fingerprint files not seen yet into the keyed state, and read the state.

    Returns one row per digest: keep_id, locator and group_size.  A restart
    with the same folders continues where the last run stopped.
    """
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        arrivals = spark.readStream.schema(_FINGERPRINTS).parquet(f"{landed}/*")
        entries = arrivals.groupBy("digest").agg(F.max(_better(arrivals)).alias("best"), F.count("*").alias("rows"))
        query = (entries.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).format("noop").start())
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        best = F.col("value").getField("max")
        # Stored, since every read of the state opens all its stores again, under the settings of that moment.
        stored = scratch_path(spark, "state-entries")
        state.select(F.col("key.digest").alias("digest"), (-best["order"]).alias("keep_id"), best["locator"].alias("locator"),
                     F.col("value").getField("count").alias("group_size")).write.parquet(stored)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.parquet(stored)


def deduplicate(documents: DataFrame, state_folder: str | None = None, archive: DataFrame | None = None,
                digest=lambda text: F.sha2(text, 256)) -> DataFrame:
    """Per document (doc_id, text): digest, keep_id, group_size, kept.

    Of equal texts the one with most code points stays, then the smallest
    doc_id.  ``state_folder`` carries the state over to later deliveries; then
    ``archive`` must hold all documents delivered so far.  Null texts are
    empty texts, all of which are equal; rows that repeat a doc_id with equal
    texts are one document and share their verdict; an empty table gives no
    rows.  ``digest`` must give hexadecimal text.  Texts that share a digest but differ in any byte form groups of
    their own.
    """
    spark = documents.sparkSession
    folder = state_folder or scratch_path(spark, "exact-dedup")
    content = normalised(F.col("text"))

    def located(frame: DataFrame) -> DataFrame:
        return frame.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                            F.input_file_name().alias("locator"), content.alias("content")) \
            .withColumn("digest", digest(F.col("content")))

    delivery = scratch_path(spark, "delivery").rsplit("/", 1)[1]
    landed = f"{folder}/landed/{delivery}"
    located(documents).select("digest", "doc_id", "n_chars", "locator").write.parquet(landed)
    state = update_state(spark, f"{folder}/landed", f"{folder}/checkpoint")

    hits = state.where("group_size > 1")
    # At most 16**5 numbers, whatever the input: they spare most other texts the way through the joins below.
    prefix = F.conv(F.substring("digest", 1, 5), 16, 10).cast("int")
    likely = hits.select(prefix.alias("prefix")).distinct()
    known = located(archive if archive is not None else documents).withColumn("prefix", prefix) \
        .join(F.broadcast(likely), "prefix", "left_semi")
    originals = known.join(hits.select("digest", F.col("keep_id").alias("doc_id"), "locator"),
                           ["digest", "doc_id", "locator"]) \
        .select("digest", F.col("content").alias("original")).dropDuplicates(["digest"])
    # Rows whose bytes differ from the kept text's, although their digests agree.
    others = known.join(originals, "digest").where("content != original").select(
        "digest", "doc_id", "content", _better(known).alias("rank"))
    regrouped = others.groupBy("digest", "content").agg(F.max("rank").alias("best"), F.count("*").alias("size"))
    strays = others.join(regrouped, ["digest", "content"]).select(
        "digest", "doc_id", (-F.col("best.order")).alias("other_id"), "size").distinct().checkpoint()
    missing = strays.dropDuplicates(["digest", "other_id"]).groupBy("digest").agg(F.sum("size").alias("strayed"))
    return (spark.read.parquet(landed).join(state.drop("locator"), "digest")
            .join(strays, ["digest", "doc_id"], "left").join(missing, "digest", "left")
            .select("doc_id", "digest", F.coalesce("other_id", "keep_id").alias("keep_id"),
                    F.coalesce("size", F.col("group_size") - F.coalesce("strayed", F.lit(0))).alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of repeated rows of one document one stays."""
    digest = F.sha2(normalised(F.col("text")), 256)
    dropped = deduplicate(documents).where("not kept").select(
        F.col("doc_id").alias("_dropped_id"), F.col("digest").alias("_dropped_digest")).distinct()
    # Longer than any column's name, so it replaces none.
    name = "_" * max(map(len, documents.columns)) + "digest"
    marked = documents.withColumn(name, digest)
    return marked.join(dropped, (marked["doc_id"] == dropped["_dropped_id"])
                       & (marked[name] == dropped["_dropped_digest"]), "left_anti") \
        .dropDuplicates(["doc_id", name]).drop(name)
