"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage is a function (spark, docs, sf_dir) -> DataFrame on the documents
that the stage before it kept. All but the last return the columns of
``docs``. Every row is a document of its own, also where a doc_id repeats or
is null. Texts may be null; an empty table passes through.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import bpe, exact_dedup, langid, mixing, queries, simhash
from moodline.llm.frames import written


def without(docs: DataFrame, decisions: DataFrame, dropped: str) -> DataFrame:
    """Documents but for those whose decision is to be dropped.

    The dropped ids are written first: their size then tells Spark whether the
    texts have to be shuffled.
    """
    ids = written(decisions.where(dropped).select(F.col("doc_id").alias("_dropped")).distinct())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_dropped"]), "left_anti")


def row_by_row(stage: Callable) -> Callable:
    """Let a stage that decides by doc_id decide on each row.

    If a doc_id repeats or is null, the rows are numbered in the order of
    their ids, null last, in a written table; the stage sees these numbers,
    and its result has the ids again.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
            return stage(spark, docs, sf_dir)
        # The place keeps rows of one id, or of none, from all going to one task.
        placed = docs.withColumn("_place", F.monotonically_increasing_id())
        ordered = placed.orderBy(F.col("doc_id").asc_nulls_last(), "_place").drop("_place")
        numbered = written(ordered.withColumnRenamed("doc_id", "_own_id").withColumn("doc_id", F.monotonically_increasing_id()))
        kept = stage(spark, numbered, sf_dir).drop("doc_id").withColumnRenamed("_own_id", "doc_id")
        return kept.select(*docs.columns)

    return run


@row_by_row
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go.

    Where no document tells its language, all that have a letter stay.
    """
    known = langid.learn(docs)
    if not known.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = langid.identify(docs, known)
    return without(docs, found, f"lang_pred = '{langid.UNDETERMINED}'")


@row_by_row
def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without(docs, exact_dedup.exact_duplicates(docs), "not kept")


@row_by_row
def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without(docs, simhash.near_duplicates(docs), "not doc_id <=> component_id")


@row_by_row
def weighted_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights; a document may occur twice."""
    return mixing.mixture(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, most=queries.MOST_REPEATS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again: doc_id, n_tokens, ids and decoded_sha256, the digest of the decoded text."""
    return bpe.encode_and_decode(docs, queries.vocabulary_path())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", no_near_duplicates),
    ("source mixing", weighted_mixture),
    ("tokenisation", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
