"""The tables of the workload and their declared schemas.

``tables_dir`` is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Only the declared columns are selected, so Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "feed_lines"
RAW_TOPIC = "raw_topic"
SCORED_TOPIC = "scored_topic"
POINTS = "sentiment_points"
LEXICON = "sentiment_lexicon"
NEXT_LEXICON = "sentiment_lexicon_next"
LOAD_BATCHES = "load_batches"

SCHEMAS = {
    FEED_LINES: "line_id BIGINT, received_at TIMESTAMP, line STRING",
    RAW_TOPIC: "msg_offset BIGINT, msg_partition INT, published_at TIMESTAMP, msg_key BINARY, msg_value BINARY",
    SCORED_TOPIC: "msg_offset BIGINT, msg_partition INT, published_at TIMESTAMP, msg_key BINARY, msg_value BINARY",
    POINTS: (
        "write_seq BIGINT, loaded_at TIMESTAMP, measurement STRING, point_time TIMESTAMP, "
        "polarity_cat STRING, subjectivity_cat STRING, polarity_val DOUBLE, subjectivity_val DOUBLE, text STRING"
    ),
    LEXICON: "word STRING, polarity INT, subjectivity INT",
    NEXT_LEXICON: "word STRING, polarity INT, subjectivity INT",
    LOAD_BATCHES: (
        "write_id BIGINT, batch_id BIGINT, msg_partition INT, first_offset BIGINT, last_offset BIGINT, stored_at TIMESTAMP"
    ),
}

POINT_COLUMNS = [
    "write_seq",
    "loaded_at",
    "measurement",
    "point_time",
    "polarity_cat",
    "subjectivity_cat",
    "polarity_val",
    "subjectivity_val",
    "text",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    A large table is split by the file scan into many tasks and is returned
    unchanged. A small file of one Parquet row group is read by one task;
    redistributing its rows lets the per-row work that follows (JSON
    decoding, scoring) use every core.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        scan_tasks = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (Spark Connect) keep the scan as it is.
        return df
    if scan_tasks < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared columns, in declared order."""
    columns = [c.strip().split(" ")[0] for c in SCHEMAS[name].split(",")]
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)


def raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RAW_TOPIC)


def scored_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED_TOPIC)


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, POINTS)


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEXICON)


def next_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, NEXT_LEXICON)


def load_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOAD_BATCHES)


def landed_text(spark: SparkSession, path: str) -> DataFrame:
    """Feed events landed as JSON-lines text files, one event per line.

    Each row carries the raw ``line``, the file it came from and the file's
    modification time as ``received_at``; every extractor operator takes
    this shape as it takes the ``feed_lines`` table.
    """
    from pyspark.sql import functions as F

    return spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
