"""A title-to-seniority model for titles the service cannot answer.

Trained with Spark ML on the service's known answers (titles with a level 1 to 7): the
title is folded (Unicode NFKC, white space runs made one space, lower case), split into
words and word pairs and hashed into a sparse vector; a multinomial logistic regression
predicts the level. Folding first makes case, spacing and Unicode-form variants of a
known title share its features and hence its prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cachewise.functions.keys import norm_title
from cachewise.operators.materialize import scratch_path
from cachewise.plans import context
from cachewise.sources import tables


def title_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="folded", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=False)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="f_words", numFeatures=1 << 14)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="f_pairs", numFeatures=1 << 14)
    features = VectorAssembler(inputCols=["f_words", "f_pairs"], outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=100, regParam=1e-4
    )
    return Pipeline(stages=[words, pairs, tf_words, tf_pairs, features, lr])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on ``(title, seniority)`` rows with levels 1 to 7."""
    data = labelled.filter(F.col("seniority").between(1, 7)).select(
        norm_title("title").alias("folded"), F.col("seniority").cast("double").alias("label")
    )
    return title_pipeline().fit(data)


def predict(model: PipelineModel, titles: DataFrame) -> DataFrame:
    """``(title, predicted)`` for distinct titles; ``predicted`` is an integer 1 to 7."""
    scored = model.transform(titles.select("title").distinct().withColumn("folded", norm_title("title")))
    return scored.select("title", F.least(F.greatest(F.col("prediction").cast("int"), F.lit(1)), F.lit(7)).alias("predicted"))


def title_level_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train on the service's known answers, save the model, and predict a level for
    every distinct title of the decoded postings."""
    model = train(tables.title_levels(spark, folder))
    target = model_dir or scratch_path(spark, "title-level-model")
    model.write().overwrite().save(target)
    reloaded = PipelineModel.load(target)
    titles = context.decoded(spark, folder).filter(F.col("title").isNotNull()).select("title")
    return predict(reloaded, titles)
