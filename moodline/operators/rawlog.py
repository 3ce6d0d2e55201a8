"""Analytics over the raw-post message log: lateness, arrival lag, retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.timeutil import utc_day
from moodline.operators.processor import with_event_time
from moodline.operators.scan import running_max_before
from moodline.sources.topics import decode_raw_posts

BROKER_ORDER = ["published_at", "msg_partition", "msg_offset"]


def timed_posts(messages: DataFrame, clock: str | None = None) -> DataFrame:
    """Every message with created_at, its event time ``ts`` and ``ts_imputed``."""
    timed = with_event_time(decode_raw_posts(messages), clock)
    return timed.select("msg_partition", "msg_offset", "created_at", "ts", "ts_imputed")


def late_arrivals(messages: DataFrame, delay_seconds: float = 10.0) -> DataFrame:
    """Messages whose event time is more than ``delay`` behind the greatest
    event time of all messages before them in broker order.

    Messages without a parseable time take no part.
    """
    timed = with_event_time(decode_raw_posts(messages), clock=None)
    real = timed.where(~F.col("ts_imputed")).select(*BROKER_ORDER, "ts")
    scanned = running_max_before(real, BROKER_ORDER, "ts", "max_ts_before")
    lag = (F.unix_micros("max_ts_before") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    late = scanned.where(F.unix_micros("ts") < F.unix_micros("max_ts_before") - F.lit(int(delay_seconds * 1_000_000)))
    return late.select("msg_partition", "msg_offset", "ts", "max_ts_before", lag.alias("lag_seconds"))


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of arrival: message count and approximate p50/p95/p99 of
    published_at - event time in seconds (messages with a parseable time)."""
    timed = with_event_time(decode_raw_posts(messages), clock=None).where(~F.col("ts_imputed"))
    lag = (F.unix_micros("published_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = timed.groupBy(utc_day(F.col("published_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q")
    )
    return agg.select("day", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def dedupe_raw_posts(messages: DataFrame) -> DataFrame:
    """One row per distinct msg_value: its first delivery in broker order and its copies.

    Values are told apart by their SHA-256, so that no message body is shuffled.
    """
    first = messages.groupBy(F.sha2("msg_value", 256).alias("digest")).agg(
        F.min(F.struct(*BROKER_ORDER)).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return first.select(
        F.col("first.msg_partition").alias("msg_partition"),
        F.col("first.msg_offset").alias("msg_offset"),
        F.col("first.published_at").alias("published_at"),
        "copies",
    )
