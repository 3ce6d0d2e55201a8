"""Exact deduplication of texts, safe for texts that repeat a huge number of times."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import WHITE_SPACE, durable, shuffled


def sha256(body: Column) -> Column:
    return F.sha2(body, 256)


def exact_duplicates(docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Find, for every document, the copy of its text that stays.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; of equal texts the smallest ``doc_id``
    stays.

    Copies are combined in three steps: inside each input partition, then
    within (digest, salt) groups, then over the salts of a digest. The whole
    text is part of the grouping key in each step, so that texts which share
    a digest are still told apart, and a text that makes up a third of the
    table reaches the last step as at most ``salts`` rows.

    Returns one row per input row: doc_id, keep_id, group_size, kept, digest.
    A null text counts as empty. A null doc_id never stays where its group has
    another; rows that repeat a doc_id count in ``group_size`` and share its
    fate. Other columns of the input are ignored; an empty table gives an
    empty result.
    """
    body = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, " ")
    texts = docs.select("doc_id", body.alias("body")).withColumn("digest", digest(F.col("body")))
    salted = (
        texts.withColumn("salt", F.pmod(shuffled(0, "doc_id"), F.lit(salts)).cast("int"))
        .groupBy("digest", "salt", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    winners = (
        salted.repartition("digest")
        .groupBy("digest", "body")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    by_digest = durable(
        winners.groupBy("digest")
        .agg(
            F.count("*").alias("texts"),
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
        .where("group_size > 1")
    )
    # A document whose digest no other one has is its own group and needs no match.
    alone = by_digest.where("texts = 1").drop("texts")
    found = texts.drop("body").join(alone, "digest", "left")
    shared = by_digest.where("texts > 1").select("digest")
    if not shared.isEmpty():
        told_apart = winners.join(shared, "digest", "left_semi")
        found = found.join(shared, "digest", "left_anti").unionByName(
            texts.join(told_apart, ["digest", "body"]).drop("body")
        )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )
