"""Extractor jobs over landed feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline import config
from moodline.operators import extractor
from moodline.sources import tables


def extract_feed_posts(
    spark: SparkSession,
    tables_dir: str,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """New English posts mentioning the keyword: line_id, text, created_at."""
    lines = tables.spread(tables.feed_lines(spark, tables_dir))
    return extractor.extract_posts(lines, keyword, language, collection)


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line as typed feed-event fields, with a ``parsed`` flag."""
    return extractor.feed_scan(tables.spread(tables.feed_lines(spark, tables_dir)))


def feed_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines were kept, and why each other line was dropped."""
    return extractor.feed_drop_reasons(tables.spread(tables.feed_lines(spark, tables_dir)))


def feed_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared languages of keyword posts and how many pass the language check."""
    return extractor.feed_language_mix(tables.spread(tables.feed_lines(spark, tables_dir)))


def standing_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword posts that their authors have neither deleted nor reworded out of scope."""
    return extractor.standing_posts(tables.spread(tables.feed_lines(spark, tables_dir)))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, distinct lines and kept posts per feed author, to spot floods and replays."""
    return extractor.author_activity(tables.spread(tables.feed_lines(spark, tables_dir)))


def keyword_matches(spark: SparkSession, tables_dir: str, keyword: str = config.KEYWORD) -> DataFrame:
    """Kept posts by how the keyword occurs: hashtag, whole word, inside a URL or inside a word."""
    return extractor.keyword_matches(tables.spread(tables.feed_lines(spark, tables_dir)), keyword)


def text_preview(spark: SparkSession, tables_dir: str, length: int = 40) -> DataFrame:
    """The progress preview printed for each post the extractor sends."""
    return extractor.text_previews(extract_feed_posts(spark, tables_dir), length)


EXTRACT_FEED_POSTS_SQL = r"""
WITH parsed AS (
  SELECT line_id, json(line) AS j
  FROM feed_lines
  WHERE json_valid(line) AND json_type(json(line)) = 'OBJECT'
)
SELECT line_id,
       json_extract_string(j, '$.commit.record.text') AS text,
       CASE WHEN json_type(j, '$.commit.record.createdAt') = 'VARCHAR'
            THEN json_extract_string(j, '$.commit.record.createdAt') END AS created_at
FROM parsed
WHERE json_type(j, '$.kind') = 'VARCHAR' AND json_extract_string(j, '$.kind') = 'commit'
  AND json_type(j, '$.commit.operation') = 'VARCHAR' AND json_extract_string(j, '$.commit.operation') = 'create'
  AND json_type(j, '$.commit.collection') = 'VARCHAR'
  AND json_extract_string(j, '$.commit.collection') = 'app.bsky.feed.post'
  AND json_type(j, '$.commit.record') = 'OBJECT'
  AND json_type(j, '$.commit.record.text') = 'VARCHAR'
  AND contains(lower(json_extract_string(j, '$.commit.record.text')), 'nba')
  AND coalesce(list_contains(CASE WHEN json_type(j, '$.commit.record.langs') = 'ARRAY'
                                  THEN json_extract_string(j, '$.commit.record.langs[*]') END, 'en'), false)
"""

TEXT_PREVIEW_SQL = (
    "SELECT line_id, substring(text, 1, 40) || '...' AS preview FROM ("
    + EXTRACT_FEED_POSTS_SQL
    + ")"
)
