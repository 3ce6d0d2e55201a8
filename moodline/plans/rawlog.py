"""Jobs over the raw-post log as a broker delivered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.operators import rawlog
from moodline.sources import tables


def late_arrivals(spark: SparkSession, tables_dir: str, delay_seconds: float = 10.0) -> DataFrame:
    """Raw posts a watermark of ``delay_seconds`` would treat as late, in broker order."""
    return rawlog.late_arrivals(tables.raw_topic(spark, tables_dir), delay_seconds)


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily percentiles of creation-to-arrival delay."""
    return rawlog.arrival_lag_quantiles(tables.spread(tables.raw_topic(spark, tables_dir)))


def dedupe_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message value with its first delivery and number of copies."""
    return rawlog.dedupe_raw_posts(tables.raw_topic(spark, tables_dir))


DEDUPE_RAW_POSTS_SQL = r"""
SELECT arg_min(msg_partition, (published_at, msg_partition, msg_offset)) AS msg_partition,
       arg_min(msg_offset, (published_at, msg_partition, msg_offset)) AS msg_offset,
       min(published_at) AS published_at,
       count(*) AS copies
FROM raw_topic GROUP BY msg_value
"""
