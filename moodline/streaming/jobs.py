"""The pipeline as checkpointed streaming queries.

Each ``start_*`` function builds one streaming query and starts it; the
caller chooses the trigger (``{"availableNow": True}`` drains what has
landed and stops, ``{"processingTime": "10 seconds"}`` runs continuously).
Each ``read_*`` function reads what a query has committed so far.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from moodline import config
from moodline.functions.scoring import Lexicon
from moodline.functions.timeutil import utc_day
from moodline.operators import extractor, processor
from moodline.operators.custom import score_row_by_row
from moodline.operators.points import of_series
from moodline.plans.loader import score_feed, scored_to_points
from moodline.sources.topics import decode_raw_posts
from moodline.streaming.sinks import ChangelogSink, LoaderSink, SnapshotSink, apply_changelog, latest_snapshot, read_or_empty, write_batch

RAW_POST_READ_SCHEMA = "text STRING, created_at STRING"
POINT_COLUMNS_BY_KEY = ["measurement", "point_time", "polarity_cat", "subjectivity_cat", "polarity_val", "subjectivity_val", "text"]


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_cols: tuple[str, ...] = ()):
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    return writer.option("path", path)


def _start_scoring(
    source: DataFrame,
    build: Callable[[DataFrame], DataFrame],
    lexicon: Lexicon,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None,
    partition_cols: tuple[str, ...] = (),
) -> StreamingQuery:
    """Write the scored rows that ``build`` makes of ``source``.

    A lexicon too large for the scoring expression is joined instead, which
    needs whole micro-batches; each then replaces an earlier run of itself.
    """
    if lexicon.inline:
        return _start(_file_sink(build(source), out_dir, checkpoint, partition_cols), trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(build(batch), out_dir, batch_id, partition_cols)

    return _start(source.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


# Extractor -----------------------------------------------------------------


def start_extractor(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> StreamingQuery:
    """Feed lines -> keyless raw-post messages (line_id, key, value) in ``out_dir``."""
    posts = extractor.extract_posts(lines, keyword, language, collection)
    messages = extractor.encode_raw_post(posts)
    return _start(_file_sink(messages, out_dir, checkpoint), trigger)


def read_raw_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed raw-post messages decoded back to line_id, text, created_at."""
    m = spark.read.parquet(out_dir)
    post = F.from_json(F.col("value").cast("string"), RAW_POST_READ_SCHEMA)
    return m.select("line_id", post["text"].alias("text"), post["created_at"].alias("created_at"))


# Processor -----------------------------------------------------------------


def start_processor(
    messages: DataFrame,
    lexicon: Lexicon,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock: str | None = None,
) -> StreamingQuery:
    """Raw-post log -> scored posts with their encoded message in ``out_dir``.

    The watermark of 10 seconds on ``ts`` is set; nothing stateful follows,
    so it drops no row. Each micro-batch reports, in the query progress,
    ``processor_in.messages`` and ``processor_out.posts`` (messages read,
    posts kept).
    """
    messages = messages.observe("processor_in", F.count(F.lit(1)).alias("messages"))

    def build(posts: DataFrame) -> DataFrame:
        scored = processor.process_raw_posts(posts, lexicon, clock)
        if posts.isStreaming:
            scored = scored.observe("processor_out", F.count(F.lit(1)).alias("posts"))
        return processor.encode_scored(scored, keep=scored.columns)

    return _start_scoring(messages, build, lexicon, out_dir, checkpoint, trigger)


def read_scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("msg_partition", "msg_offset", *processor.SCORED_COLUMNS)


# Loader --------------------------------------------------------------------


def start_loader(
    messages: DataFrame,
    base_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    measurement: str = config.MEASUREMENT,
    load_time: str | None = None,
) -> StreamingQuery:
    """Scored-post log -> points, rejects and per-batch progress under ``base_dir``.

    Each micro-batch reports ``loader_in.messages`` in the query progress;
    the exact processed and failed totals are in the progress table.
    """
    messages = messages.observe("loader_in", F.count(F.lit(1)).alias("messages"))
    sink = LoaderSink(f"{base_dir}/points", f"{base_dir}/rejects", f"{base_dir}/progress", measurement, load_time)
    # Judged as part of the stream, messages are parsed by a plan that is analysed once and not for each micro-batch.
    writer = sink.judge(messages).writeStream.foreachBatch(sink.store).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_loaded_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/points").select("msg_partition", "msg_offset", *POINT_COLUMNS_BY_KEY)


def read_loaded_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    schema = "msg_partition INT, msg_offset BIGINT, reason STRING"
    return read_or_empty(spark, f"{base_dir}/rejects", schema).select("msg_partition", "msg_offset", "reason")


def read_loader_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed and failed totals summed over the per-batch progress reports."""
    stats = spark.read.parquet(f"{base_dir}/progress")
    return stats.agg(F.sum("processed").cast("long").alias("processed"), F.sum("failed").cast("long").alias("failed"))


# Jobs that end in points ---------------------------------------------------


def _with_day(points: DataFrame) -> DataFrame:
    return points.withColumn("day", utc_day(F.col("point_time")))


def start_feed_to_points(
    lines: DataFrame,
    lexicon: Lexicon,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock: str | None = None,
    measurement: str = config.MEASUREMENT,
) -> StreamingQuery:
    """Feed lines -> points keyed by line_id, one query, partitioned by UTC day."""

    def build(batch: DataFrame) -> DataFrame:
        scored = score_feed(extractor.extract_posts(batch), lexicon, clock)
        return _with_day(scored_to_points(scored, ["line_id"], measurement))

    return _start_scoring(lines, build, lexicon, out_dir, checkpoint, trigger, ("day",))


def start_direct_sink(
    messages: DataFrame,
    lexicon: Lexicon,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    clock: str | None = None,
    measurement: str = config.MEASUREMENT,
) -> StreamingQuery:
    """Raw-post log -> points without the scored log, partitioned by UTC day."""

    def build(batch: DataFrame) -> DataFrame:
        scored = processor.process_raw_posts(batch, lexicon, clock)
        return _with_day(scored_to_points(scored, ["msg_partition", "msg_offset"], measurement))

    return _start_scoring(messages, build, lexicon, out_dir, checkpoint, trigger, ("day",))


def read_points_by(spark: SparkSession, out_dir: str, key: list[str]) -> DataFrame:
    return spark.read.parquet(out_dir).select(*key, *POINT_COLUMNS_BY_KEY)


# Aggregations over a stream of points --------------------------------------


def start_category_counts(
    points: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    measurement: str = config.MEASUREMENT,
    tag: str = "polarity_cat",
) -> StreamingQuery:
    """Running count per tag value; complete mode writes the whole table every trigger."""
    counts = of_series(points, measurement).groupBy(tag).agg(F.count(F.lit(1)).alias("points"))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(SnapshotSink(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_snapshot(spark, out_dir)


def _window_agg(points: DataFrame, measurement: str, width: str) -> DataFrame:
    return (
        of_series(points, measurement)
        .groupBy(F.window("point_time", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("polarity_val").alias("avg_polarity"),
            F.avg("subjectivity_val").alias("avg_subjectivity"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts", "avg_polarity", "avg_subjectivity")
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks and checkpoint only its changes.

    The session's own settings are put back; a query keeps those it started with.
    """
    prefix = "spark.sql.streaming.stateStore"
    settings = {
        f"{prefix}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_window_updates(
    points: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    measurement: str = config.MEASUREMENT,
    width: str = "1 minute",
) -> StreamingQuery:
    """Per-window sentiment in update mode without a watermark: each trigger
    emits the windows it changed. No row is ever dropped, so every window stays
    in the state, which is therefore kept on disk."""
    writer = (
        _window_agg(points, measurement, width)
        .writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    with state_on_disk(points.sparkSession):
        return _start(writer, trigger)


def read_window_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The windows after applying every emitted update, the latest winning."""
    return apply_changelog(spark, out_dir, ["window_start"])


def start_window_append(
    points: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    measurement: str = config.MEASUREMENT,
    width: str = "1 minute",
    delay: str = config.WATERMARK_DELAY,
) -> StreamingQuery:
    """Per-window sentiment in append mode: a window is written once, when the
    watermark (max event time seen minus ``delay``) passes its end; rows older
    than the watermark are dropped and state stays bounded."""
    agg = _window_agg(points.withWatermark("point_time", delay), measurement, width)
    return _start(_file_sink(agg, out_dir, checkpoint), trigger)


# Raw posts with event-time state -------------------------------------------


def timed_raw_posts(messages: DataFrame, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Decoded raw posts with a parseable event time, watermarked on it.

    Posts whose time is imputed from the clock are left out before the
    watermark: a fallback to processing time would otherwise push the
    watermark to the present and make every real post look late.
    """
    timed = processor.with_event_time(decode_raw_posts(messages), clock=None)
    return timed.where(~F.col("ts_imputed")).withWatermark("ts", delay)


def start_late_data_window(
    messages: DataFrame,
    lexicon: Lexicon,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    width: str = "1 minute",
    delay: str = config.WATERMARK_DELAY,
) -> StreamingQuery:
    """Average sentiment per minute over the raw log; rows later than the watermark are dropped.

    A lexicon too large for the scoring expression is broadcast to the tasks,
    as a join with it would need state of its own before the window.
    """
    posts = timed_raw_posts(messages, delay)
    cleaned = processor.clean_posts(posts)
    scored = processor.score_posts(cleaned, lexicon) if lexicon.inline else score_row_by_row(cleaned, "text", lexicon.frame)
    agg = (
        scored.groupBy(F.window("ts", width).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("polarity_v").alias("avg_polarity"),
            F.avg("subjectivity_v").alias("avg_subjectivity"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "posts", "avg_polarity", "avg_subjectivity")
    )
    return _start(_file_sink(agg, out_dir, checkpoint), trigger)


def start_late_count_window(
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    width: str = "1 minute",
    delay: str = config.WATERMARK_DELAY,
) -> StreamingQuery:
    """Posts per minute of event time, append mode, with the watermark dropping late rows."""
    posts = timed_raw_posts(messages, delay)
    counts = posts.groupBy(F.window("ts", width).alias("w")).agg(F.count(F.lit(1)).alias("posts"))
    out = counts.select(F.col("w.start").alias("window_start"), "posts")
    return _start(_file_sink(out, out_dir, checkpoint), trigger)


class WatermarkDropCounter(StreamingQueryListener):
    """Running totals, per query, of micro-batches, input rows and rows that
    stateful operators dropped as later than the watermark.

    Only totals and the last batch id are kept, so memory stays constant on
    a stream that runs for months; a progress event of a batch already
    counted is ignored.
    """

    def __init__(self):
        self._lock = threading.Lock()
        self._totals: dict[str, tuple[int, int, int, int]] = {}

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        dropped = sum(int(op.numRowsDroppedByWatermark) for op in p.stateOperators)
        key = str(p.id)
        with self._lock:
            last, batches, rows, drops = self._totals.get(key, (-1, 0, 0, 0))
            if int(p.batchId) > last:
                self._totals[key] = (int(p.batchId), batches + 1, rows + int(p.numInputRows), drops + dropped)

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass

    def totals(self, query_id: str) -> tuple[int, int, int]:
        """(micro-batches, input rows, dropped rows) seen for one query."""
        with self._lock:
            _, batches, rows, drops = self._totals.get(query_id, (-1, 0, 0, 0))
            return batches, rows, drops


def run_pipeline(
    messages: DataFrame,
    lexicon: Lexicon,
    checkpoint: str,
    output: str = "files",
    path: str | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str | None = None,
    trigger: dict | None = None,
    clock: str | None = None,
) -> StreamingQuery:
    """The processor end to end: read, parse, clean, score, encode, write.

    ``output`` picks the sink: "files" (scored folder at ``path``), "kafka"
    (topic ``kafka_topic``) or "console" (print each micro-batch).
    """
    from moodline.streaming.sinks import to_console, to_kafka

    if output == "files":
        if path is None:
            raise ValueError("the files output needs a path")
        return start_processor(messages, lexicon, path, checkpoint, trigger, clock)
    scored = processor.process_raw_posts(messages, lexicon, clock)
    encoded = processor.encode_scored(scored).withColumn("key", F.lit(None).cast("binary"))
    if output == "kafka":
        if not (kafka_servers and kafka_topic):
            raise ValueError("the kafka output needs servers and a topic")
        return to_kafka(encoded, kafka_servers, kafka_topic, checkpoint, trigger)
    if output == "console":
        return to_console(encoded.select(F.col("value").cast("string").alias("value")), checkpoint, trigger)
    raise ValueError(f"unknown output {output!r}")
