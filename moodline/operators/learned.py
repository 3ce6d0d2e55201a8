"""A polarity model that is learned from labelled texts, stored, and used from the store.

Multinomial logistic regression over the words of a text. Features are hashed, so the
model has a fixed size and training sends only sums of that size to the driver.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.text import tokens

LABELS = [config.NEUTRAL, config.POSITIVE, config.NEGATIVE]


def _words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("__words", tokens(F.coalesce("text", F.lit(""))))


def train(labelled: DataFrame, path: str, features: int = 1 << 17, steps: int = 60, penalty: float = 0.01) -> None:
    """Learn from (text, polarity) and store the model in the new folder ``path``.

    Each label also gets one empty text, so that a table in which some or all
    labels are missing gives a model too.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("polarity").isin(LABELS)).select("text", "polarity")
    texts = _words(known.unionByName(spark.createDataFrame([("", x) for x in LABELS], "text string, polarity string")))
    place = F.array_position(F.array(*map(F.lit, LABELS)), F.col("polarity")) - 1
    hashed = HashingTF(inputCol="__words", outputCol="__features", numFeatures=features, binary=True)
    prepared = hashed.transform(texts).select(place.cast("double").alias("__label"), "__features").persist()
    try:
        learner = LogisticRegression(
            featuresCol="__features", labelCol="__label", predictionCol="__place", maxIter=steps, regParam=penalty
        )
        model = learner.fit(prepared)
    finally:
        prepared.unpersist()
    PipelineModel([hashed, model]).write().save(path)


def label(texts: DataFrame, path: str) -> DataFrame:
    """Add ``polarity``, as the model stored at ``path`` tells it from ``text``."""
    model = PipelineModel.load(path)
    found = model.transform(_words(texts))
    polarity = F.element_at(F.array(*map(F.lit, LABELS)), F.col("__place").cast("int") + 1)
    return found.select(*texts.columns, polarity.alias("polarity"))
