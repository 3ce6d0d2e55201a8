"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes (spark, tables_dir) and reads whole tables. Where a model
is trained, a checksum of the id decides which rows it learns from, so that
the others can measure it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    alignment,
    bpe,
    collocations,
    exact_dedup,
    hmm,
    html_text,
    langid,
    mixing,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold(folds: int, column: str = "doc_id") -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary_path() -> str:
    return tokenizer_file("byte_bpe_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors of the largest inner product with every twentieth vector."""
    return vector_search.search(table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0", k=20, scale=64.0)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the copy of its text that stays, and how many copies there are."""
    found = exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts, each with the table's mixture of sources."""
    return sharding.stratified_shards(table(spark, tables_dir, "documents"), 8).select(
        "doc_id",
        (F.col("n_bytes") + 1).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, tables_dir, "pages")
    return html_text.extract(pages, html_text.learn(pages)).withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the labels is held out."""
    docs, labels = (table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = toxicity.toxicity(docs, toxicity.learn(docs, labels.where(fold(5) != 0)))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mixture of the sources takes from each document."""
    dealt = mixing.allocation(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return dealt.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-probability under the language model; a seventh of the documents is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (fold(7) != 2).alias("train"))
    scored = hmm.score_texts(docs)
    return scored.withColumn("held_out", fold(7) == 2)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    return bpe.round_trip(table(spark, tables_dir, "documents"), vocabulary_path())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out."""
    docs = table(spark, tables_dir, "documents")
    found = langid.identify(docs, langid.learn(docs.where(fold(4) != 2)))
    return found.withColumn("held_out", fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score", "languages")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer go together in every document."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether they exceed a context of 1,024."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return collocations.mine(table(spark, tables_dir, "documents"), top=2000)
