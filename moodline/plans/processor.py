"""Processor jobs over the raw-post log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.scoring import Lexicon, score
from moodline.operators import learned, processor
from moodline.operators.rawlog import timed_posts as timed
from moodline.session import new_folder
from moodline.sources import tables
from moodline.sources.topics import decode_raw_posts

KEY = ["msg_partition", "msg_offset"]


def load_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.load(tables.lexicon(spark, tables_dir))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(tables.raw_topic(spark, tables_dir))


def raw_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message decoded with the fixed post schema; nothing dropped."""
    return decode_raw_posts(_raw(spark, tables_dir))


def timed_posts(spark: SparkSession, tables_dir: str, clock: str | None = config.REPLAY_CLOCK) -> DataFrame:
    """Every raw message with its event time, falling back to the clock."""
    return timed(_raw(spark, tables_dir), clock)


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts with cleaned text; NULL and empty results dropped."""
    cleaned = processor.clean_posts(decode_raw_posts(_raw(spark, tables_dir)))
    return cleaned.select(*KEY, "text")


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and labels of every cleaned raw post."""
    cleaned = processor.clean_posts(decode_raw_posts(_raw(spark, tables_dir)))
    scored = processor.score_posts(cleaned, load_lexicon(spark, tables_dir), key_cols=KEY)
    return scored.select(*KEY, "polarity_v", "polarity", "subjectivity_v", "subjectivity")


def score_raw_topic(spark: SparkSession, tables_dir: str, clock: str | None = config.REPLAY_CLOCK) -> DataFrame:
    """The processor's output rows: key, cleaned text, ts and labelled scores."""
    return processor.process_raw_posts(_raw(spark, tables_dir), load_lexicon(spark, tables_dir), clock)


def processor_drop_counts(spark: SparkSession, tables_dir: str, clock: str | None = config.REPLAY_CLOCK) -> DataFrame:
    """Raw messages kept, dropped for NULL text, dropped as empty, and with imputed time."""
    return processor.processor_drop_counts(_raw(spark, tables_dir), clock)


def custom_scorer(spark: SparkSession, tables_dir: str, model=None) -> DataFrame:
    """Cleaned raw posts scored by a pluggable model instead of the lexicon.

    ``model`` maps a pandas Series of texts to a DataFrame with
    ``polarity_v`` and ``subjectivity_v``; the default is the lexicon
    model run in Python, which must agree with the built-in scorer.
    """
    from moodline.operators.custom import LexiconModel, score_with_model

    if model is None:
        model = LexiconModel.from_frame(tables.lexicon(spark, tables_dir))
    cleaned = processor.clean_posts(decode_raw_posts(_raw(spark, tables_dir)))
    scored = score_with_model(cleaned, "text", model)
    return scored.select(*KEY, "text", "polarity_v", "polarity", "subjectivity_v", "subjectivity")


def train_sentiment_model(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, measurement: str = config.MEASUREMENT
) -> DataFrame:
    """Learn polarity from the stored posts, store the model, and label the raw posts with it.

    Labels of the lexicon's rules stand in for those that people would give.
    The model sees texts and labels only.
    """
    path = model_dir or f"{new_folder(spark, 'sentiment-model')}/model"
    stored = tables.spread(tables.points(spark, tables_dir)).where(F.col("measurement") == measurement)
    labelled = score(stored.select("write_seq", "text"), "text", load_lexicon(spark, tables_dir), key_cols=["write_seq"])
    learned.train(labelled, path)
    return learned.label(clean_posts(spark, tables_dir), path).select(*KEY, "polarity")
