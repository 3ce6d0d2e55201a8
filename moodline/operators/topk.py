"""Exact top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    split_col: str,
    buckets: int = 64,
) -> DataFrame:
    """The first k rows of each group under ``order``, with ``rank`` 1..k.

    Rows of a group are first split into ``buckets`` by a hash of
    ``split_col`` and the top k of every bucket is kept; the global top k of
    a group is among those candidates, so the final ranking sees at most
    ``buckets * k`` rows per group however large the group is. ``order``
    must be a total order (end it with a unique column) for exact ties.
    """
    bucket = F.pmod(F.xxhash64(F.col(split_col)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, "__bucket").orderBy(*order)
    candidates = (
        df.withColumn("__bucket", bucket)
        .withColumn("__r", F.row_number().over(local))
        .where(F.col("__r") <= k)
        .drop("__bucket", "__r")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)
