"""Shards that each hold the same mixture of sources as the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import bits_for, shuffled, source_key, top_bits


def stratified_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Deal documents into shards by proportional stratified interleaving.

    The rows of each source are put into a seeded random order. A row's
    fractional rank is its place in that order divided by the number of rows
    of the source; sorted by it, the sources are spread evenly over the whole
    sequence, which is then cut into ``n_shards`` runs. Row counts differ by
    at most one, and every shard has each source's share within about a row.

    Ranks come from counts per bucket of the order plus a rank inside the
    bucket, so no source and no shard is ever sorted in one task; the number
    of buckets follows the number of rows.

    Returns one row per input row: doc_id, source, shard (from 0), slot (the
    place in the shard, gapless from 0), n_bytes and text_crc32 of the text in
    UTF-8. A null source is a source of its own, a null text counts as empty,
    repeated rows are dealt one by one; other columns are ignored. With fewer
    rows than shards some shards stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        source_key().alias("stratum"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shuffled(seed, "doc_id").alias("draw"),
    )
    n_rows = docs.count()
    bits = bits_for(n_rows)
    rows = rows.withColumn("bucket", top_bits(F.col("draw"), bits))
    counts = rows.groupBy("stratum", "bucket").agg(F.count("*").alias("n"))
    through = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "stratum",
        "bucket",
        F.coalesce(F.sum("n").over(through), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("stratum")).alias("of_stratum"),
    )
    # Unsigned order of the draw within a bucket equals its signed order: all top bits agree.
    in_bucket = Window.partitionBy("stratum", "bucket").orderBy("draw", "doc_id", "text_crc32")
    ranked = (
        rows.withColumn("place", F.row_number().over(in_bucket))
        .join(starts, ["stratum", "bucket"])
        .withColumn("fraction", (F.col("before") + F.col("place") - 0.5) / F.col("of_stratum"))
        .withColumn("span", F.floor(F.col("fraction") * (1 << bits)).cast("int"))
        .select("doc_id", "source", "stratum", "n_bytes", "text_crc32", "draw", "fraction", "span")
    )
    spans = ranked.groupBy("span").agg(F.count("*").alias("n"))
    # One row per span: at most a few million for any table.
    span_starts = spans.select(
        "span",
        F.coalesce(
            F.sum("n").over(Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
    )
    in_span = Window.partitionBy("span").orderBy("fraction", "stratum", "draw", "doc_id", "text_crc32")
    position = F.col("before") + F.row_number().over(in_span) - 1
    shard = F.expr(f"cast((position * {n_shards}) div {max(n_rows, 1)} as int)")
    first = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    return (
        ranked.join(span_starts, "span")
        .withColumn("position", position)
        .withColumn("shard", shard)
        .select("doc_id", "source", "shard", (F.col("position") - first).alias("slot"), "n_bytes", "text_crc32")
    )
