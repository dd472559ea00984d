"""A four-class exhibit sentiment model learned with Spark ML from analyst labels."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import count_terms
from ..operators.sentiment import Lexicon

# Words learned per polarity, those that tell positive from negative texts best.
WORDS_PER_POLARITY = 200
LEAST_STANDARD_ERRORS = 3.0


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words that occur in clearly more positive than negative labelled texts, and the reverse."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit("[\\p{L}-]+"), 0)))
    sides = labelled.where(F.col("analyst_label").isin("POSITIVE", "NEGATIVE"))
    total = sides.agg(F.count_if(F.col("analyst_label") == "POSITIVE").alias("p"), F.count(F.lit(1)).alias("n")).first()
    share = (total["p"] + 1) / (total["n"] + 2)
    seen = sides.select("analyst_label", words.alias("term")).groupBy("term").agg(
        F.count_if(F.col("analyst_label") == "POSITIVE").alias("p"), F.count(F.lit(1)).alias("n"))
    lead = (F.col("p") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    scored = seen.select("term", lead.alias("lead"))
    chosen = [scored.where(side * F.col("lead") > LEAST_STANDARD_ERRORS)
              .orderBy(-side * F.col("lead"), "term").limit(WORDS_PER_POLARITY).collect() for side in (1, -1)]
    return Lexicon(*[[r["term"] for r in rows] for rows in chosen])


def _features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    p = count_terms(F.col("body"), lexicon.positive).cast("double")
    n = count_terms(F.col("body"), lexicon.negative).cast("double")
    return df.withColumn("_p", p).withColumn("_n", n) \
        .withColumn("_pn", F.log1p("_p") - F.log1p("_n")) \
        .withColumn("_mix", F.log1p(F.least("_p", "_n"))) \
        .withColumn("_lang", F.coalesce(F.col("lang"), F.lit("none")))


def build_pipeline() -> Pipeline:
    tokens = RegexTokenizer(inputCol="body", outputCol="_tokens", pattern="[^\\p{L}-]+", toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 14)
    idf = IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2)
    lang = StringIndexer(inputCol="_lang", outputCol="_lang_idx", handleInvalid="keep")
    label = StringIndexer(inputCol="analyst_label", outputCol="_label", stringOrderType="alphabetAsc")
    vec = VectorAssembler(inputCols=["_tfidf", "_p", "_n", "_pn", "_mix", "_lang_idx"], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            maxIter=100, regParam=0.05, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[tokens, tf, idf, lang, label, vec, lr])


def train_and_predict(exhibits: DataFrame) -> DataFrame:
    """Fit on labelled exhibits; predict label and its probability for unlabelled ones."""
    featured = _features(exhibits, learn_lexicon(exhibits.where(F.col("analyst_label").isNotNull())))
    train = featured.where(F.col("analyst_label").isNotNull())
    model = build_pipeline().fit(train)
    index_labels = model.stages[4].labels
    mapping = F.create_map(*[x for i, lab in enumerate(index_labels) for x in (F.lit(float(i)), F.lit(lab))])
    scored = model.transform(featured.where(F.col("analyst_label").isNull()).drop("analyst_label")
                             .withColumn("analyst_label", F.lit(index_labels[0])))
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        "exhibit_id",
        F.element_at(mapping, F.col("prediction")).alias("predicted_label"),
        F.array_max(probs).cast("double").alias("confidence"))
