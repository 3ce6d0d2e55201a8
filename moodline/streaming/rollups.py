"""Minute, hour and day figures of the stored series, kept current while points arrive.

A point written again replaces the earlier one, and a late point counts in
its own windows. Both belong to the UTC day of their ``point_time``, so each
micro-batch works out the figures of the days that it touches anew, from the
points of those days alone. ``writes`` holds the points by day and
micro-batch, ``figures`` the results; a micro-batch that runs again replaces
its own folders and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline import config
from moodline.functions.timeutil import utc_day
from moodline.operators.points import POINT_IDENTITY
from moodline.streaming.sinks import write_batch

VALUES = ["polarity_val", "subjectivity_val"]
LEVELS = {"minute": "1 minute", "hour": "1 hour", "day": "1 day"}
SUMS = ["posts", "polarity", "subjectivity", "positive", "negative"]


def window_sums(points: DataFrame) -> DataFrame:
    """Sums per measurement and window of each level; longer windows add up the shorter ones."""
    latest = points.groupBy("day", *POINT_IDENTITY).agg(F.max_by(F.struct(*VALUES), "write_seq").alias("p"))
    rows = latest.select(
        "day",
        "measurement",
        F.col("point_time").alias("window_start"),
        F.lit(1).cast("long").alias("posts"),
        F.col("p.polarity_val").alias("polarity"),
        F.col("p.subjectivity_val").alias("subjectivity"),
        *(
            F.when(F.col("polarity_cat") == label, 1).otherwise(0).cast("long").alias(name)
            for name, label in (("positive", config.POSITIVE), ("negative", config.NEGATIVE))
        ),
    )
    levels = []
    for level, width in LEVELS.items():
        start = F.window("window_start", width).start.alias("window_start")
        rows = rows.groupBy("day", "measurement", start).agg(*(F.sum(c).alias(c) for c in SUMS))
        levels.append(rows.withColumn("level", F.lit(level)))
    minutes, hours, days = levels
    return minutes.unionByName(hours).unionByName(days)


class RollupSink:
    """Brings the figures below ``base_dir`` up to date with each micro-batch of points."""

    def __init__(self, base_dir: str):
        self.base_dir = base_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        points = batch.select("write_seq", *POINT_IDENTITY, *VALUES, utc_day(F.col("point_time")).alias("day"))
        if points.isEmpty():
            return
        write_batch(points, f"{self.base_dir}/writes", batch_id, ("day",))
        written = spark.read.parquet(f"{self.base_dir}/writes").where(F.col("batch_id") <= batch_id)
        # One row per calendar day; the condition lets Spark prune the other days' folders while it runs.
        touched = written.where(F.col("batch_id") == batch_id).select("day").distinct()
        current = written.join(F.broadcast(touched), "day", "left_semi")
        write_batch(window_sums(current), f"{self.base_dir}/figures", batch_id, ("day",))


def start_rollups(points: DataFrame, base_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the figures of a stream of points in tables below ``base_dir``."""
    writer = points.writeStream.foreachBatch(RollupSink(base_dir)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_rollups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current figures: measurement, level, window_start, posts, means and numbers of positive and negative points."""
    figures = spark.read.parquet(f"{base_dir}/figures")
    newest = figures.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return figures.join(F.broadcast(newest), ["day", "batch_id"]).select(
        "measurement",
        "level",
        "window_start",
        "posts",
        (F.col("polarity") / F.col("posts")).alias("avg_polarity"),
        (F.col("subjectivity") / F.col("posts")).alias("avg_subjectivity"),
        "positive",
        "negative",
    )
