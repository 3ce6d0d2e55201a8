"""Mixing sources to target weights."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import WORD, durable, shuffled, source_key


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, split by weight.

    No source gives over ``most`` times its own words; what it cannot give is
    shared again among the others by weight.
    """
    left, found = share * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i, s in enumerate(sizes) if s]
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        for i in full or open_:
            found[i] = most * sizes[i] if full else unit * weights[i]
            left -= found[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return found


def split_quotas(quotas: Sequence[int], n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks to shards: an array of shards by sources.

    The shards are halved again and again. At each node one
    multivariate-hypergeometric draw decides how many blocks of each source go
    left, so that shards get near equal numbers of blocks, every source's
    quota is met exactly, and each shard is a fair sample of the mixture.
    """
    quotas = np.asarray(quotas, np.int64)
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    size = int(quotas.sum()) * left // n_shards
    drawn = rng.multivariate_hypergeometric(quotas, size, method="marginals") if len(quotas) else quotas
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, n_shards - left, rng)])


def allocation(
    docs: DataFrame,
    weights: Sequence[float],
    share: float,
    most: int = 2,
    n_shards: int = 8,
    seed: int = 0,
    docs_per_block: int = 64,
    most_blocks: int = 1 << 16,
) -> DataFrame:
    """Decide how often each document is taken, and for which output shards.

    Sources, in the order of their names by code point with null last, get
    ``weights`` in turn. A source's documents are dealt into blocks by a
    seeded hash. Passes over the whole source come first; the last, partial
    pass goes through the blocks in order and takes each document that still
    fits, until the target is met or no document is small enough. A
    splitting tree assigns the drawn blocks to output shards.

    Only one row per source comes to the driver; the blocks of a source are at
    most ``most_blocks``.

    Returns one row per input row: doc_id, size (words), source_size, target
    (of its source), shards (one entry for each time the document is taken,
    at most ``most``). A null source is a source of its own, a null text has
    no words; rows that repeat a doc_id are taken alike. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select(
        "doc_id",
        source_key().alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(shuffled(seed, "doc_id"), 1).alias("draw"),
    )
    rows = durable(rows)
    spark = docs.sparkSession
    # UTF-8 bytes sort as code points do; the key puts null last.
    totals = sorted(
        rows.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect(),
        key=lambda r: (r["key"] == "~", r["key"].encode()),
    )
    wanted = targets([r["size"] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    blocks_of = {r["key"]: min(most_blocks, -(-r["n"] // docs_per_block)) for r in totals}
    placed = rows.join(
        F.broadcast(spark.createDataFrame(list(blocks_of.items()), "key string, n_blocks int")), "key"
    ).select("doc_id", "key", "size", "draw", F.pmod("draw", "n_blocks").cast("int").alias("block"))
    passes = {r["key"]: int(t // r["size"]) if r["size"] else 0 for r, t in zip(totals, wanted)}
    ranges, split = last_pass(placed, {r["key"]: t - passes[r["key"]] * r["size"] for r, t in zip(totals, wanted)})
    sources = spark.createDataFrame(
        [(r["key"], r["size"], float(t), passes[r["key"]], ranges[r["key"]], split[r["key"]]) for r, t in zip(totals, wanted)],
        "key string, source_size long, target double, passes int, "
        "ranges array<struct<after: int, until: int, least: int, room: double>>, split map<int, double>",
    )
    with_source = placed.join(F.broadcast(sources), "key").withColumn("room", F.expr("split[block]"))
    columns = ["doc_id", "key", "block", "size", "source_size", "target", "passes", "more"]
    fits = "exists(ranges, r -> block > r.after and block < r.until and size between r.least and r.room)"

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group, group["more"], _ = filled(group)
        return group[columns]

    schema = "doc_id long, key string, block int, size long, source_size long, target double, passes int, more boolean"
    decided = (
        with_source.where("room is null")
        .withColumn("more", F.expr(fits))
        .select(*columns)
        .unionByName(with_source.where("room is not null").drop("ranges", "split").groupBy("key", "block").applyInPandas(fill, schema))
    )
    so_far = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = durable(
        decided.groupBy("key", "block", "passes")
        .agg(F.max(F.col("more").cast("int")).alias("used"))
        .withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy("block")) - 1)
        .withColumn("used_before", F.coalesce(F.sum("used").over(so_far), F.lit(0)))
        .withColumn("of_source", F.count("*").over(Window.partitionBy("key")))
        .withColumn("drawn", F.expr("passes + used"))
    )
    quotas = sorted(map(tuple, blocks.groupBy("key").agg(F.sum("drawn")).collect()))
    dealt = split_quotas([q for _, q in quotas], n_shards, np.random.default_rng(seed)).cumsum(axis=0)
    ends = spark.createDataFrame(
        [(k, dealt[:, i].tolist()) for i, (k, _) in enumerate(quotas)], "key string, ends array<long>"
    )
    # The k-th pass over a source follows the one before it in the source's sequence of drawn blocks.
    place = "k * of_source + if(k < passes, place, used_before)"
    shards = F.expr(f"if(drawn > 0, transform(sequence(0, drawn - 1), k -> size(filter(ends, e -> e <= {place}))), array())")
    blocks = blocks.join(F.broadcast(ends), "key").select("key", "block", shards.alias("drawn_shards"))
    return decided.join(blocks, ["key", "block"]).select(
        "doc_id", "size", "source_size", "target", F.expr("if(more, drawn_shards, slice(drawn_shards, 1, passes))").alias("shards")
    )


def filled(block: pd.DataFrame) -> tuple[pd.DataFrame, list[bool], float]:
    """The block in drawn order, which of its documents still fit one after the other, and the room left."""
    block = block.sort_values(["draw", "doc_id"])
    room, keep = float(block["room"].iloc[0]), []
    for size in block["size"]:
        keep.append(bool(size <= room))
        room -= size if keep[-1] else 0
    return block, keep, room


def last_pass(placed: DataFrame, rooms: dict[str, float]) -> tuple[dict[str, list[tuple]], dict[str, dict[int, float]]]:
    """Take each document that still fits, block by block, until a source's room is used up or nothing fits.

    Whole ranges of blocks are decided at once: up to the block where the room
    runs short, every document fits that is no larger than the room at the
    range's start. That block is filled one document at a time, and what is
    left goes on to the next range.

    Returns by source the ranges (after, until, least and largest size) and the
    room at the start of each block between them.
    """
    spark = placed.sparkSession
    ranges: dict[str, list[tuple]] = {k: [] for k in rooms}
    split: dict[str, dict[int, float]] = {k: {} for k in rooms}
    so_far = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    # Texts without words are taken along in the first range only, as they fill no room.
    open_, least = [(k, -1, float(room)) for k, room in rooms.items() if room > 0], 0
    while open_:
        state = F.broadcast(spark.createDataFrame(open_, "key string, after int, start double"))
        short = {
            r["key"]: r["first"]
            for r in placed.join(state, "key")
            .where(f"block > after and size between {least} and start")
            .groupBy("key", "block", "start")
            .agg(F.sum("size").alias("words"))
            .withColumn("reached", F.sum("words").over(so_far))
            .where("reached > start")
            .groupBy("key")
            .agg(F.min(F.struct("block", F.expr("start - reached + words").alias("room"))).alias("first"))
            .collect()
        }
        for key, after, room in open_:
            ranges[key].append((after, short[key]["block"] if key in short else 2**31 - 1, least, room))
        if not short:
            break
        for key, first in short.items():
            split[key][first["block"]] = first["room"]
        state = spark.createDataFrame([(k, f["block"], f["room"]) for k, f in short.items()], "key string, block int, room double")

        def left(group: pd.DataFrame) -> pd.DataFrame:
            return group[["key", "block"]].head(1).assign(room=filled(group)[2])

        rest = placed.join(F.broadcast(state), ["key", "block"]).groupBy("key", "block").applyInPandas(left, "key string, block int, room double")
        open_, least = [tuple(r) for r in rest.collect() if r["room"] >= 1], 1
    return ranges, split


def mixture(docs: DataFrame, weights: Sequence[float], share: float, seed: int = 0, **settings) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document occurs as often as it is taken. Rows lie by output shard and in
    a seeded random order inside it. See ``allocation`` for the settings.
    """
    taken = (
        allocation(docs, weights, share, seed=seed, **settings)
        .dropDuplicates(["doc_id"])
        .select(F.col("doc_id").alias("_taken_id"), F.posexplode("shards").alias("_copy", "_shard"))
        .withColumn("_order", shuffled(seed + 1, "_taken_id", "_copy"))
    )
    return (
        docs.join(taken, docs["doc_id"].eqNullSafe(taken["_taken_id"]))
        .repartitionByRange("_shard", "_order")
        .sortWithinPartitions("_shard", "_order")
        .select(*(docs[c] for c in docs.columns))
    )
