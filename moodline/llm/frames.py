"""Small helpers on DataFrames shared by the corpus operators."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def shared_folder(df: DataFrame) -> str:
    """The folder all executors share, from ``spark.checkpoint.dir``.

    Only a session that runs in one process may go without the setting: it
    then gets a new temporary folder, which serves as checkpoint folder too.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="moodline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def durable(df: DataFrame) -> DataFrame:
    """Compute a small frame once and keep it in the shared folder."""
    shared_folder(df)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Compute a large frame once and keep it as a Parquet table in the shared folder."""
    path = f"{shared_folder(df)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def source_key(source: str = "source") -> Column:
    """A source's name as a key that is never null and keeps null apart from any name."""
    return F.when(F.col(source).isNull(), F.lit("~")).otherwise(F.concat(F.lit("="), F.col(source).cast("string")))


def shuffled(seed: int, *columns: str) -> Column:
    """A repeatable pseudo-random 64-bit number for each row's values."""
    return F.xxhash64(F.lit(seed), *columns)


def sampled(most: int, rows: int, seed: int, column: str) -> Column:
    """Whether a row belongs to a repeatable random sample of about ``most`` out of ``rows`` rows."""
    below = min(int(most / max(rows, 1) * 2**63), 2**63 - 1)
    return F.shiftrightunsigned(shuffled(seed, column), 1) <= F.lit(below)


def top_bits(number: Column, bits: int) -> Column:
    """The highest bits of a 64-bit number, so that buckets follow its unsigned order."""
    return F.shiftrightunsigned(number, 64 - bits).cast("int") if bits else F.lit(0)


def bits_for(rows: int, rows_per_bucket: int = 50_000, least: int = 10, most: int = 24) -> int:
    """Bits that deal ``rows`` into buckets of at most about ``rows_per_bucket``."""
    return min(most, max(least, (rows // rows_per_bucket).bit_length()))


def shipped(df: DataFrame, model: object) -> Callable[[], object]:
    """Broadcast an object of this package; workers call the result to get it.

    It is sent as bytes that carry its class along, as executors need not have this library.
    """
    sent = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(sent.value)
