"""Processor: from raw-post messages to scored posts.

Decode the fixed post schema, give each post an event time (its parsed
``created_at``, else the processing clock, flagged as imputed), drop posts
without text, clean the text, drop posts whose cleaned text is empty, then
score and label the cleaned text. The whole chain is one narrow plan: no
shuffle, no Python, and it runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.scoring import Lexicon, score
from moodline.functions.text import clean_text
from moodline.functions.timeparse import parse_event_time
from moodline.operators.fence import evaluate_once
from moodline.sources.topics import decode_raw_posts

SCORED_COLUMNS = ["text", "ts", "polarity_v", "polarity", "subjectivity_v", "subjectivity"]


def clock_column(clock: str | Column | None) -> Column:
    """The processing time: a column or a fixed ISO-8601 instant when given, else now."""
    if clock is None:
        return F.current_timestamp()
    if isinstance(clock, Column):
        return clock
    parsed = parse_event_time(F.lit(clock))
    return parsed


def with_event_time(posts: DataFrame, clock: str | None = None, source_col: str = "created_at") -> DataFrame:
    """Add ``ts`` (parsed event time, else the clock) and ``ts_imputed``."""
    parsed = parse_event_time(source_col)
    return posts.withColumn("ts_imputed", parsed.isNull()).withColumn(
        "ts", F.coalesce(parsed, clock_column(clock))
    )


def clean_posts(posts: DataFrame) -> DataFrame:
    """Drop NULL text, clean the rest, drop texts that clean to ''.

    Each text is cleaned once; the emptiness test reuses the cleaned value.
    """
    others = [c for c in posts.columns if c != "text"]
    cleaned = evaluate_once(
        posts, others, {"text": clean_text(F.col("text"))}, where=lambda p: p["text"] != F.lit("")
    )
    return cleaned.select(*posts.columns)


def score_posts(posts: DataFrame, lexicon: Lexicon, key_cols: list[str] | None = None) -> DataFrame:
    """Add polarity_v, polarity, subjectivity_v, subjectivity from ``text``."""
    return score(posts, "text", lexicon, key_cols=key_cols)


def process_raw_posts(
    messages: DataFrame,
    lexicon: Lexicon,
    clock: str | None = None,
    watermark: str | None = config.WATERMARK_DELAY,
    key_cols: tuple[str, ...] = ("msg_partition", "msg_offset"),
) -> DataFrame:
    """Raw-post messages -> key columns, cleaned text, ts and labelled scores.

    The watermark on ``ts`` bounds the state of any stateful step a caller
    adds; on its own it drops nothing, since the chain is stateless.
    """
    decoded = decode_raw_posts(messages)
    timed = with_event_time(decoded, clock)
    if watermark and timed.isStreaming:
        timed = timed.withWatermark("ts", watermark)
    scored = score_posts(clean_posts(timed), lexicon, key_cols=list(key_cols))
    return scored.select(*key_cols, *SCORED_COLUMNS)


def encode_scored(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scored posts -> ``value``: the six fields in order as one UTF-8 JSON message.

    ``ts`` is written in UTC with milliseconds; NULL fields are omitted.
    """
    value = F.to_json(
        F.struct(*SCORED_COLUMNS),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX", "timeZone": "UTC"},
    )
    return scored.select(*(keep or []), F.encode(value, "UTF-8").alias("value"))


def processor_drop_counts(messages: DataFrame, clock: str | None = None) -> DataFrame:
    """One row: messages, null_text, empty_after_clean, kept, imputed_time."""
    decoded = decode_raw_posts(messages)
    timed = with_event_time(decoded, clock)
    # Each text is cleaned once to decide its fate.
    fate = F.when(F.col("text").isNull(), F.lit("null_text")).when(
        clean_text(F.col("text")) == "", F.lit("empty_after_clean")
    ).otherwise(F.lit("kept"))
    flagged = evaluate_once(timed, ["ts_imputed"], {"fate": fate})
    is_kept = F.col("fate") == "kept"
    return flagged.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("fate") == "null_text").alias("null_text"),
        F.count_if(F.col("fate") == "empty_after_clean").alias("empty_after_clean"),
        F.count_if(is_kept).alias("kept"),
        F.count_if(is_kept & F.col("ts_imputed")).alias("imputed_time"),
    )
