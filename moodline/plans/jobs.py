"""Batch runs of the three stages that write their outputs.

Each run reads the landed tables of ``tables_dir`` and writes a new folder
``out_dir``; an existing folder is refused rather than overwritten, so a run
never removes data it did not create. Runs are deterministic: the same
input and settings write the same tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moodline import config
from moodline.operators import extractor, processor
from moodline.plans.processor import load_lexicon
from moodline.sources import tables
from moodline.streaming.sinks import LoaderSink


def run_extractor(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Feed lines -> raw-post messages (line_id, key NULL, UTF-8 JSON value)."""
    posts = extractor.extract_posts(tables.spread(tables.feed_lines(spark, tables_dir)))
    extractor.encode_raw_post(posts).write.mode("errorifexists").parquet(out_dir)


def run_processor(spark: SparkSession, tables_dir: str, out_dir: str, clock: str | None = None) -> None:
    """Raw-post log -> scored posts with their encoded messages."""
    raw = tables.spread(tables.raw_topic(spark, tables_dir))
    scored = processor.process_raw_posts(raw, load_lexicon(spark, tables_dir), clock)
    processor.encode_scored(scored, keep=scored.columns).write.mode("errorifexists").parquet(out_dir)


def run_loader(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    measurement: str = config.MEASUREMENT,
    load_time: str | None = None,
) -> None:
    """Scored-post log -> points (partitioned by UTC day), rejects and totals under ``out_dir``.

    The whole log is loaded as one batch (batch 0) through the same sink as
    the streaming loader; ``out_dir`` must not hold an earlier load.
    """
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(f"{out_dir}/progress")
        raise FileExistsError(f"{out_dir} already holds a load; choose a new folder")
    except AnalysisException:
        pass
    sink = LoaderSink(f"{out_dir}/points", f"{out_dir}/rejects", f"{out_dir}/progress", measurement, load_time)
    sink(tables.scored_topic(spark, tables_dir), 0)
