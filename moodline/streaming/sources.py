"""Streaming readers of landed files and of broker topics."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sources.tables import FEED_LINES, POINTS, RAW_TOPIC, SCHEMAS


def landed_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of ``table`` under ``path``, oldest first, with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return landed_stream(spark, path, FEED_LINES, files_per_batch)


def text_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """New JSON-lines text files of feed events, one event per line (see ``tables.landed_text``)."""
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed message-log files (raw or scored posts share one schema)."""
    return landed_stream(spark, path, RAW_TOPIC, files_per_batch)


def published_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The messages that the extractor or the processor writes to ``path``, as a message log.

    A raw post's offset is the number of its feed line; a scored post keeps
    the identity of its raw post. A message is published when its file lands.
    """
    reader = spark.readStream.schema("line_id BIGINT, msg_partition INT, msg_offset BIGINT, value BINARY")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path).select(
        F.coalesce("msg_offset", "line_id").alias("msg_offset"),
        F.coalesce("msg_partition", F.lit(0)).alias("msg_partition"),
        F.col("_metadata.file_modification_time").alias("published_at"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def points_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return landed_stream(spark, path, POINTS, files_per_batch)


def since_first_start(messages: DataFrame, checkpoint: str, now: datetime | None = None) -> DataFrame:
    """Leave the backlog of a log alone: only messages published at or after the job's first start.

    The time of the first start is kept beside the job's ``checkpoint``. A
    restart uses it again, so messages that arrive while the job is down are
    read. ``now`` replaces the clock in replays.
    """
    spark, path = messages.sparkSession, f"{checkpoint.rstrip('/')}_first_start"
    try:
        known = spark.read.parquet(path).agg(F.min("started_at")).first()[0]
    except AnalysisException:
        known = None
    if known is None:
        known = now or datetime.now(timezone.utc)
        spark.createDataFrame([(known,)], "started_at timestamp").write.mode("append").parquet(path)
    return messages.where(F.col("published_at") >= F.lit(known))


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A broker topic as a message log (needs the Spark Kafka connector on the classpath).

    Broker columns map onto the log schema: partition, offset, timestamp,
    key and value become msg_partition, msg_offset, published_at, msg_key
    and msg_value, so every log operator applies unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("timestamp").alias("published_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
