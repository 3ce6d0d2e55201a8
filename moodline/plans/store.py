"""Jobs that write a table of their own and return what it holds.

``out_dir`` is a new folder; by default one below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline import config
from moodline.operators import search
from moodline.operators.loader import POINT_FIELDS
from moodline.session import new_folder
from moodline.sources import tables
from moodline.streaming import store


def search_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index all stored posts by word, for searches that need not read every text."""
    path = out_dir or new_folder(spark, "search-index")
    search.write_index(tables.spread(tables.points(spark, tables_dir)), path)
    return search.read_index(spark, path).select(*search.INDEX_COLUMNS)


def ranked_search(
    spark: SparkSession,
    tables_dir: str,
    terms: tuple[str, ...] = ("hawks", "comets", "overtime"),
    polarity: str | None = config.NEGATIVE,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """The k posts that match the terms best, found in the word index at ``index_dir`` (by default a new one).

    The texts are then fetched by their k numbers, so the scan skips the files and row groups without them.
    """
    path = index_dir or new_folder(spark, "search-index")
    points = tables.points(spark, tables_dir)
    if index_dir is None:
        search.write_index(tables.spread(points), path)
    best = search.rank_posts(spark, path, list(terms), k, polarity).collect()
    ranked = spark.createDataFrame(best, "rank INT, write_seq BIGINT, score DOUBLE")
    found = points.where(F.col("write_seq").isin([r["write_seq"] for r in best]))
    return found.join(F.broadcast(ranked), "write_seq").select("rank", "write_seq", "point_time", "text", "score")


def merge_scored_log(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, measurement: str = config.MEASUREMENT
) -> DataFrame:
    """The stored series after loading the scored log into it, later writes replacing earlier ones."""
    base = out_dir or new_folder(spark, "series")
    store.start_series(tables.points(spark, tables_dir), base)
    store.merge(tables.scored_topic(spark, tables_dir), base, measurement)
    return store.read_points(spark, base).select(*POINT_FIELDS)
