"""Upkeep of the points store that the loader fills.

The loader leaves one folder per day and micro-batch. A rewrite of whole
days (:func:`compact`, :func:`merge`) puts their rows into a new folder
under ``rewritten`` and then adds one small file to ``rewrites``, which names
for each day the folder that counts and the last micro-batch it covers.
That file appears in one step, so :func:`read_points` sees each day either
before or after the rewrite, also when a job stops part-way. Replaced files
stay until the deployment deletes them. One upkeep job runs at a time;
loaders may go on writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.timeutil import utc_day
from moodline.operators.loader import POINT_FIELDS, classify_messages, rejects_of
from moodline.operators.points import POINT_IDENTITY
from moodline.streaming.sinks import read_or_empty, write_batch

REWRITES = "day DATE, folder STRING, last_batch BIGINT, number BIGINT"
FILE_BYTES = 256 * 1024 * 1024


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rewritten day, the folder that counts and the last micro-batch it covers."""
    rewrites = read_or_empty(spark, f"{base_dir}/rewrites", REWRITES)
    latest = rewrites.groupBy("day").agg(F.max(F.struct("number", "folder", "last_batch")).alias("r"))
    # One row per calendar day, however many points there are.
    return F.broadcast(latest.select("day", "r.folder", "r.last_batch"))


def _live(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows that count, with their day, micro-batch (NULL once rewritten) and file."""
    file = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_bytes")]
    loaded = spark.read.parquet(f"{base_dir}/points").select("*", *file).withColumn("batch_id", F.col("batch_id").cast("long"))
    if read_or_empty(spark, f"{base_dir}/rewrites", REWRITES).isEmpty():
        return loaded
    current = _current(spark, base_dir)
    newer = loaded.join(current, "day", "left").where("last_batch is null or batch_id > last_batch")
    rewritten = spark.read.parquet(f"{base_dir}/rewritten").select("*", *file)
    kept = rewritten.join(current, ["day", "folder"]).withColumn("batch_id", F.lit(None).cast("long"))
    return newer.select(*loaded.columns).unionByName(kept.select(*loaded.columns))


def read_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored point once, with its UTC ``day``."""
    return _live(spark, base_dir).drop("batch_id", "file", "file_bytes")


def last_loaded_batch(spark: SparkSession, base_dir: str) -> int:
    """The last micro-batch that the loader has written completely (-1 if none)."""
    done = read_or_empty(spark, f"{base_dir}/progress_loaded", "batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    return -1 if done is None else int(done)


def _rewrite(rows: DataFrame, base_dir: str, last_batch: int) -> None:
    """Make ``rows`` the whole content of their days up to micro-batch ``last_batch``."""
    spark = rows.sparkSession
    folder = uuid.uuid4().hex
    path = f"{base_dir}/rewritten/folder={folder}"
    rows.write.partitionBy("day").parquet(path)
    number = read_or_empty(spark, f"{base_dir}/rewrites", REWRITES).agg(F.max("number")).first()[0] or 0
    days = spark.read.parquet(path).select("day").distinct()
    named = days.select("day", F.lit(folder).alias("folder"), F.lit(last_batch).cast("long").alias("last_batch"))
    named.withColumn("number", F.lit(number + 1).cast("long")).coalesce(1).write.mode("append").parquet(f"{base_dir}/rewrites")


def _files_per_day(live: DataFrame) -> DataFrame:
    files = live.groupBy("day", "file").agg(
        F.count(F.lit(1)).alias("points"), F.max("file_bytes").alias("bytes"), F.max("batch_id").alias("batch_id")
    )
    return files.groupBy("day").agg(
        F.sum("points").alias("points"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.count("batch_id").alias("loaded_files"),
    )


def compact(spark: SparkSession, base_dir: str, now: str, last_batch: int | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Gather the files of every day that ended at or before ``now`` into files of about ``file_bytes``.

    Only micro-batches up to ``last_batch`` (by default the last one loaded
    completely) are gathered. Returns one row per day: day, closed, points,
    files_before, files_after. A second run changes no file.
    """
    last_batch = last_loaded_batch(spark, base_dir) if last_batch is None else last_batch
    settled = _live(spark, base_dir).where(F.col("batch_id").isNull() | (F.col("batch_id") <= last_batch))
    closed = F.date_add("day", 1) <= utc_day(F.lit(now).cast("timestamp"))
    wanted = F.ceil(F.col("bytes") / file_bytes)
    # One row per day reaches the driver.
    crowded = _files_per_day(settled).where(closed & (F.col("loaded_files") > 0) & (F.col("files") > wanted))
    crowded = spark.createDataFrame(crowded.select("day", wanted.alias("slices")).collect(), "day DATE, slices BIGINT")
    before = spark.createDataFrame(_files_per_day(_live(spark, base_dir)).select("day", "files").collect(), "day DATE, files_before BIGINT")
    if not crowded.isEmpty():
        rows = settled.drop("batch_id", "file", "file_bytes")
        part = F.pmod(F.xxhash64(*rows.columns), F.col("slices"))
        dealt = rows.join(F.broadcast(crowded), "day").withColumn("slice", part).repartition("day", "slice")
        _rewrite(dealt.select(*rows.columns), base_dir, last_batch)
    after = _files_per_day(_live(spark, base_dir)).join(F.broadcast(before), "day")
    return after.select("day", closed.alias("closed"), "points", "files_before", F.col("files").alias("files_after"))


def start_series(points: DataFrame, base_dir: str) -> None:
    """Write stored points as a new series: one point per identity, the greatest write_seq winning."""
    fields = F.struct(*POINT_FIELDS)
    latest = points.groupBy(*POINT_IDENTITY).agg(F.max_by(fields, "write_seq").alias("p")).select("p.*")
    days = latest.withColumn("day", utc_day(F.col("point_time"))).hint("rebalance", "day")
    write_batch(days, f"{base_dir}/points", 0, ("day",))


def merge(messages: DataFrame, base_dir: str, measurement: str) -> None:
    """Load scored messages into a series made by :func:`start_series`.

    A point written again replaces the earlier one.

    Later messages win over earlier ones and over stored points. Only the
    days that the messages touch are rewritten. Points without a time get
    the message's. Rejected messages go to ``rejects`` with their reason.
    """
    spark = messages.sparkSession
    # Copies of a message are one write; only the rejects have to collapse them.
    classified = classify_messages(messages, measurement, F.col("published_at"), deduplicate=False, keep=("published_at",))
    write_batch(rejects_of(classified).distinct(), f"{base_dir}/rejects", 0)
    written = F.struct("published_at", "msg_partition", "msg_offset")
    new = classified.where("reason is null").withColumn("day", utc_day(F.col("point_time")))
    new = new.select("day", *POINT_FIELDS, written.alias("written"))
    days = F.broadcast(new.select("day").distinct())
    stored = read_points(spark, base_dir).join(days, "day", "left_semi")
    # Stored points have no such order and so come first.
    both = new.unionByName(stored.select("day", *POINT_FIELDS), allowMissingColumns=True)
    order = F.struct(F.col("written").isNotNull().alias("is_new"), "written")
    latest = both.groupBy("day", *POINT_IDENTITY).agg(F.max_by(F.struct(*POINT_FIELDS), order).alias("p"))
    _rewrite(latest.select("day", "p.*").hint("rebalance", "day"), base_dir, last_batch=0)
