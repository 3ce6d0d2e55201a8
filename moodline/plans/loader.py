"""Loader jobs over the scored-post log, and the jobs that end in points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.timeutil import truncate_to_millis
from moodline.operators import extractor, loader, processor
from moodline.plans.processor import load_lexicon
from moodline.sources import tables

POINT_OUTPUT = ["measurement", "point_time", "polarity_cat", "subjectivity_cat", "polarity_val", "subjectivity_val", "text"]


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The loader first collapses redelivered copies by message identity; that
    # shuffle already spreads the messages over all cores.
    return tables.scored_topic(spark, tables_dir)


def scored_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct scored message decoded into typed fields."""
    return loader.scored_topic_scan(_scored(spark, tables_dir))


def load_scored_points(
    spark: SparkSession,
    tables_dir: str,
    measurement: str = config.MEASUREMENT,
    load_time: str | None = config.REPLAY_CLOCK,
) -> DataFrame:
    """Accepted scored messages as points keyed by message identity."""
    return loader.load_points(_scored(spark, tables_dir), measurement, load_time)


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected scored messages with the reason."""
    return loader.load_rejects(_scored(spark, tables_dir))


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed and failed message totals of the loader."""
    return loader.load_stats(_scored(spark, tables_dir))


def scored_log_replay_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from a scored message's landing to its stored point, per micro-batch, for sizing triggers."""
    return loader.replay_latency(tables.spread(_scored(spark, tables_dir)), tables.load_batches(spark, tables_dir))


def scored_to_points(scored: DataFrame, key_cols: list[str], measurement: str = config.MEASUREMENT) -> DataFrame:
    """Scored posts straight to points, as if they had crossed the scored log.

    The log carries ``ts`` with millisecond precision, so point_time is ts
    cut down to whole milliseconds; labels and scores map to tags and fields.
    """
    return scored.select(
        *key_cols,
        F.lit(measurement).alias("measurement"),
        truncate_to_millis(F.col("ts")).alias("point_time"),
        F.col("polarity").alias("polarity_cat"),
        F.col("subjectivity").alias("subjectivity_cat"),
        F.col("polarity_v").alias("polarity_val"),
        F.col("subjectivity_v").alias("subjectivity_val"),
        "text",
    )


def loader_backlog(spark: SparkSession, tables_dir: str, now: str = "2027-01-01T00:00:00Z") -> DataFrame:
    """Messages that wait for the loader at the end of each hour, to set log retention and alerts."""
    return loader.backlog(_scored(spark, tables_dir), tables.load_batches(spark, tables_dir), now)


def direct_sink_points(
    spark: SparkSession,
    tables_dir: str,
    clock: str | None = config.REPLAY_CLOCK,
    measurement: str = config.MEASUREMENT,
) -> DataFrame:
    """Raw messages scored and turned into points in one job, without the scored log."""
    raw = tables.spread(tables.raw_topic(spark, tables_dir))
    scored = processor.process_raw_posts(raw, load_lexicon(spark, tables_dir), clock)
    return scored_to_points(scored, ["msg_partition", "msg_offset"], measurement)


def feed_posts_scored(
    spark: SparkSession,
    tables_dir: str,
    clock: str | None = config.REPLAY_CLOCK,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """Feed lines -> kept, timed, cleaned and scored posts keyed by line_id."""
    lines = tables.spread(tables.feed_lines(spark, tables_dir))
    return score_feed(extractor.extract_posts(lines, keyword, language, collection), load_lexicon(spark, tables_dir), clock)


def score_feed(posts: DataFrame, lexicon, clock: str | None) -> DataFrame:
    timed = processor.with_event_time(posts, clock)
    cleaned = processor.clean_posts(timed)
    return processor.score_posts(cleaned, lexicon, key_cols=["line_id"])


def feed_to_points(
    spark: SparkSession,
    tables_dir: str,
    clock: str | None = config.REPLAY_CLOCK,
    measurement: str = config.MEASUREMENT,
) -> DataFrame:
    """End to end: feed lines to points keyed by line_id, without the message logs."""
    return scored_to_points(feed_posts_scored(spark, tables_dir, clock), ["line_id"], measurement)


def feed_sentiment_per_minute(spark: SparkSession, tables_dir: str, clock: str | None = config.REPLAY_CLOCK) -> DataFrame:
    """Average sentiment per minute straight from the feed lines."""
    scored = feed_posts_scored(spark, tables_dir, clock)
    agg = scored.groupBy(F.window("ts", "1 minute").alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity_v").alias("avg_polarity"),
        F.avg("subjectivity_v").alias("avg_subjectivity"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "posts", "avg_polarity", "avg_subjectivity")
