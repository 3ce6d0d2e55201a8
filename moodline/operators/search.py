"""A word index over stored posts, so that a search reads only the posts of its terms.

The index table is split into folders by a hash of the word and sorted by
word within each file: a lookup opens one folder and, in it, only the row
groups that can hold the word. Common words are spread over several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodline.functions.text import tokens
from moodline.operators.fence import evaluate_once

# Added to each index row: the number of words in its text.
LENGTH = "words_in_text"
INDEX_COLUMNS = ["token", "write_seq", "polarity_cat", "point_time", "occurrences"]
BUCKETS = 64


def _bucket(token: Column) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int")


def index_rows(points: DataFrame) -> DataFrame:
    """One row per point and word in its text, with the number of occurrences.

    The words of a text are sorted and their runs counted within the row.
    """
    point = ["write_seq", "polarity_cat", "point_time"]
    words = evaluate_once(points, point, {"words": F.array_sort(tokens(F.coalesce("text", F.lit(""))))})
    starts = F.expr(
        "filter(transform(words, (w, i) -> CASE WHEN i = 0 OR w != get(words, i - 1) THEN i END), i -> i IS NOT NULL)"
    )
    runs = evaluate_once(words, [*point, "words"], {"starts": starts})
    counted = F.expr(
        "transform(starts, (s, i) -> named_struct('token', words[s], "
        "'occurrences', CAST(coalesce(get(starts, i + 1), size(words)) - s AS BIGINT)))"
    )
    return runs.select(*point, F.size("words").alias(LENGTH), F.inline(counted)).select(*INDEX_COLUMNS, LENGTH)


def write_index(points: DataFrame, path: str) -> None:
    """Write the index of all points as a new table at ``path``, and their number of texts and words beside it."""
    rows = index_rows(points).withColumn("bucket", _bucket(F.col("token")))
    order = ["bucket", "token", "write_seq"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)
    words = F.size(tokens(F.coalesce("text", F.lit("")))).alias("words")
    totals = points.select(words).agg(F.count(F.lit(1)).alias("texts"), F.sum("words").alias("words"))
    totals.write.parquet(f"{path.rstrip('/')}_totals")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    schema = "token STRING, write_seq BIGINT, polarity_cat STRING, point_time TIMESTAMP, occurrences BIGINT, words_in_text INT, bucket INT"
    return spark.read.schema(schema).parquet(path)


def find_posts(index: DataFrame, terms: list[str], polarity: str | None = None) -> DataFrame:
    """write_seq of the points whose text holds every term, optionally with one polarity label."""
    wanted = sorted({t.lower() for t in terms})
    if not wanted:
        raise ValueError("a search in the index needs a term")
    if polarity is not None:
        index = index.where(F.col("polarity_cat") == polarity)
    found = None
    for term in wanted:
        posts = index.where((F.col("bucket") == _bucket(F.lit(term))) & (F.col("token") == term)).select("write_seq")
        found = posts if found is None else found.join(posts, "write_seq", "left_semi")
    return found


def rank_posts(
    spark: SparkSession, path: str, terms: list[str], k: int, polarity: str | None = None, saturation: float = 1.2, length: float = 0.75
) -> DataFrame:
    """The k points that match the terms best (BM25), from the index at ``path``: rank, write_seq, score.

    Only the index rows of the terms are read. How rare a term is counts over
    all points, whatever their label.
    """
    wanted = sorted({t.lower() for t in terms})
    buckets = [r[0] for r in spark.range(1).select(F.explode(F.array(*(_bucket(F.lit(t)) for t in wanted)))).collect()]
    hits = read_index(spark, path).where(F.col("bucket").isin(buckets) & F.col("token").isin(wanted))
    totals = spark.read.parquet(f"{path.rstrip('/')}_totals").first()
    texts, mean = totals["texts"], (totals["words"] or 0) / max(totals["texts"], 1)
    # One row per term.
    held = hits.groupBy("token").agg(F.count(F.lit(1)).alias("held"))
    if polarity is not None:
        hits = hits.where(F.col("polarity_cat") == polarity)
    rarity = F.ln(1 + (F.lit(texts) - F.col("held") + 0.5) / (F.col("held") + 0.5))
    size = saturation * (1 - length + length * F.col(LENGTH) / F.lit(mean or 1.0))
    score = rarity * (saturation + 1) * F.col("occurrences") / (F.col("occurrences") + size)
    scored = hits.join(F.broadcast(held), "token").groupBy("write_seq").agg(F.round(F.sum(score), 6).alias("score"))
    best = scored.orderBy(F.desc("score"), "write_seq").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "write_seq")).alias("rank"), "write_seq", "score")
