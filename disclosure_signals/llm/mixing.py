"""Mixing sources to target weights by sampling documents without replacement.

A source that is wanted more than once gives all its documents once for each
complete epoch; the rest of its budget is a weighted sample.  Every document
draws an exponential key scaled by its quality weight, and the smallest keys
are taken until the budget is spent (Efraimidis and Spirakis, 2006).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import running_totals
from .words import count_words

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: No source, and no document, is taken more often than this.
MOST_EPOCHS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most: int = MOST_EPOCHS) -> DataFrame:
    """Per source of ``sizes`` (source, size): source, source_size and target; the targets add up to all sizes.

    Sources share the total by weight.  What would exceed ``most`` times a
    source's size is shared among the others by weight, until none exceeds it:
    a source gets its weight times one common level, or its bound if that is
    less.  Sources fill up in the order of bound / weight, so the level follows
    from running totals in that order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = running_totals(totals.withColumns({"last": F.col("source").isNull(), "one": F.lit(1)}),
                            ["last", "source"], "one")
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (F.col("before") % len(weights)).cast("int"))
    bounded = ranked.select("source", "source_size", weight.cast("long").alias("weight"),
                            (F.col("source_size") * most).alias("bound")) \
        .withColumns({"fills_at": F.col("bound") / F.col("weight"), "last": F.col("source").isNull()})
    order = ["fills_at", "last", "source"]
    filled = running_totals(bounded, order, "bound").withColumnRenamed("before", "full")
    filled = running_totals(filled, order, "weight")
    total, shares = filled.agg(F.sum("source_size"), F.sum("weight")).first()
    # The level if exactly the sources before this one are full; it holds for the first source it does not fill.
    level = (F.lit(total) - F.col("full")) / (F.lit(shares) - F.col("before"))
    common = filled.where(F.col("fills_at") >= level).agg(F.min_by(level, F.struct(*order))).first()[0]
    return filled.select("source", "source_size",
                         F.least(F.col("bound"), F.col("weight") * F.lit(common).cast("double")).alias("target"))


def sampling_key(key: Column, weight: Column, seed: int = 0) -> Column:
    """An exponential draw of rate ``weight`` that follows from ``key`` alone: the smallest are taken first."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + F.lit(0.5)) / float(1 << 53)
    return -F.log(uniform) / weight


def mix_sources(documents: DataFrame, quality: DataFrame | None = None, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                most: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target and ``taken``, the words that the mix takes of it.

    ``quality`` (doc_id, weight) makes documents likelier to be in the last,
    incomplete epoch; those it lacks weigh 1.  The document at which a source's
    budget ends gives only the words still missing, so each source meets its
    target to the word.  Null texts and texts without words have size 0 and
    are never taken; a null source is a source of its own, the last one.
    Repeated rows are documents of their own, a null doc_id is a key like any
    other, and an empty table gives an empty result.
    """
    @F.arrow_udf("long")
    def size(texts: pa.Array) -> pa.Array:
        return pa.array(count_words(texts))

    narrow = documents.select("doc_id", "source", size("text").alias("size"))
    if quality is None:
        keyed = narrow.withColumn("weight", F.lit(1.0))
    else:
        listed = quality.groupBy("doc_id").agg(F.max("weight").alias("weight"))
        keyed = narrow.join(listed, "doc_id", "left").fillna(1.0, ["weight"])
    drawn = running_totals(keyed.withColumn("draw", sampling_key(F.col("doc_id"), F.col("weight"), seed)).drop("weight"),
                           ["source", "draw", "doc_id", "size"], "size", within="source")
    targets = source_targets(drawn, weights, most).withColumnRenamed("source", "of")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return drawn.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))).alias("taken"))
