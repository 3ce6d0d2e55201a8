"""Dashboard and search jobs over the stored points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline import config
from moodline.functions.scoring import Lexicon
from moodline.operators import points as ops
from moodline.plans.processor import load_lexicon
from moodline.sources import tables

M = config.MEASUREMENT


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.points(spark, tables_dir)


def _points_for_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points for jobs that tokenise every text: the scan is spread over all cores."""
    return tables.spread(tables.points(spark, tables_dir))


def sentiment_per_minute(spark: SparkSession, tables_dir: str, measurement: str = M, width: str = "1 minute") -> DataFrame:
    return ops.sentiment_per_window(_points(spark, tables_dir), measurement, width)


def sentiment_per_hour(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.sentiment_per_window(_points(spark, tables_dir), measurement, "1 hour")


def positive_last_hour(
    spark: SparkSession, tables_dir: str, now: str = config.DASHBOARD_NOW, lookback: str = "1 hour",
    measurement: str = M, polarity_cat: str = config.POSITIVE,
) -> DataFrame:
    recent = ops.in_lookback(_points(spark, tables_dir), now, lookback)
    return ops.tag_filter(recent, measurement, polarity_cat=polarity_cat)


def recent_points(spark: SparkSession, tables_dir: str, now: str = config.DASHBOARD_NOW, lookback: str = "1 hour") -> DataFrame:
    return ops.recent_points(_points(spark, tables_dir), now, lookback)


def tag_filter(
    spark: SparkSession, tables_dir: str, measurement: str = M,
    polarity_cat: str = config.NEGATIVE, subjectivity_cat: str = config.SUBJECTIVE,
) -> DataFrame:
    return ops.tag_filter(_points(spark, tables_dir), measurement, polarity_cat=polarity_cat, subjectivity_cat=subjectivity_cat)


def category_counts(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.category_counts(_points(spark, tables_dir), measurement, "polarity_cat")


def subjectivity_counts(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.category_counts(_points(spark, tables_dir), measurement, "subjectivity_cat")


def post_search(
    spark: SparkSession, tables_dir: str, terms: tuple[str, ...] = ("tonight", "great"), polarity: str | None = None
) -> DataFrame:
    found = ops.post_search(_points(spark, tables_dir), list(terms), polarity)
    return found.select("write_seq", "point_time", "polarity_cat", "text")


def negative_posts_about(spark: SparkSession, tables_dir: str, term: str = "hawks", polarity: str = config.NEGATIVE) -> DataFrame:
    found = ops.post_search(_points(spark, tables_dir), [term], polarity)
    return found.select("write_seq", "point_time", "polarity_val", "text")


def point_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.point_upsert(_points(spark, tables_dir))


def label_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.label_consistency_check(_points(spark, tables_dir))


def daily_sentiment_summary(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.daily_sentiment_summary(_points(spark, tables_dir), measurement)


def category_counts_per_minute(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.category_counts_per_minute(_points(spark, tables_dir), measurement)


def label_crosstab(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.label_crosstab(_points(spark, tables_dir), measurement)


def score_histogram(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.score_histogram(_points(spark, tables_dir), measurement)


def rolling_sentiment(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.rolling_sentiment(_points(spark, tables_dir), measurement, "10 minutes", "5 minutes")


def busiest_minutes(spark: SparkSession, tables_dir: str, measurement: str = M, k: int = 10) -> DataFrame:
    return ops.busiest_minutes(_points(spark, tables_dir), measurement, k)


def volume_spikes(spark: SparkSession, tables_dir: str, measurement: str = M, factor: float = 3.0, minimum: int = 10) -> DataFrame:
    return ops.volume_spikes(_points(spark, tables_dir), measurement, factor, minimum)


def trending_terms(spark: SparkSession, tables_dir: str, measurement: str = M, k: int = 10) -> DataFrame:
    """What is suddenly talked about, and in what mood."""
    return ops.trending_terms(_points_for_text(spark, tables_dir), measurement, k)


def top_terms_by_label(spark: SparkSession, tables_dir: str, measurement: str = M, k: int = 20) -> DataFrame:
    return ops.top_terms_by_label(_points_for_text(spark, tables_dir), measurement, k=k)


def duplicate_posts(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.duplicate_posts(_points(spark, tables_dir), measurement)


def lexicon_coverage(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.lexicon_coverage(_points_for_text(spark, tables_dir), load_lexicon(spark, tables_dir), measurement)


def lexicon_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lexicon_hit_counts(_points_for_text(spark, tables_dir), load_lexicon(spark, tables_dir))


def rescore_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rescore_points(_points_for_text(spark, tables_dir), load_lexicon(spark, tables_dir))


def lexicon_diff(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    """Labels that would change with the next version of the lexicon, per day, before its rollout."""
    new = Lexicon.load(tables.next_lexicon(spark, tables_dir))
    return ops.lexicon_diff(_points_for_text(spark, tables_dir), load_lexicon(spark, tables_dir), new, measurement)


def suggest_lexicon_words(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    """Slang and sports terms the lexicon lacks, with the mood of the posts that use them."""
    return ops.suggest_lexicon_words(_points_for_text(spark, tables_dir), load_lexicon(spark, tables_dir), measurement)


def last_hour_summary(spark: SparkSession, tables_dir: str, now: str = config.DASHBOARD_NOW, measurement: str = M) -> DataFrame:
    return ops.last_hour_summary(_points(spark, tables_dir), measurement, now, "1 hour")


def sentiment_share_per_hour(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.sentiment_share_per_hour(_points(spark, tables_dir), measurement)


def approx_distinct_texts(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.approx_distinct_texts(_points(spark, tables_dir), measurement)


def approx_polarity_quantiles(spark: SparkSession, tables_dir: str, measurement: str = M) -> DataFrame:
    return ops.approx_polarity_quantiles(_points(spark, tables_dir), measurement)


# Reference SQL (DuckDB) over a view ``sentiment_points``. Buckets are
# computed from epoch microseconds so they are UTC whatever the time zone.
_SERIES = "FROM sentiment_points WHERE measurement = 'feed_post'"
_DAY = "(DATE '1970-01-01' + CAST(epoch_us(point_time) // 86400000000 AS INTEGER))"


def _bucket(seconds: int) -> str:
    return f"to_timestamp((epoch_us(point_time) // {seconds * 1_000_000}) * {seconds})"


SENTIMENT_PER_MINUTE_SQL = f"""
SELECT {_bucket(60)} AS window_start, {_bucket(60)} + INTERVAL 1 MINUTE AS window_end,
       count(*) AS posts, avg(polarity_val) AS avg_polarity, avg(subjectivity_val) AS avg_subjectivity
{_SERIES} GROUP BY 1, 2
"""

SENTIMENT_PER_HOUR_SQL = f"""
SELECT {_bucket(3600)} AS window_start, {_bucket(3600)} + INTERVAL 1 HOUR AS window_end,
       count(*) AS posts, avg(polarity_val) AS avg_polarity, avg(subjectivity_val) AS avg_subjectivity
{_SERIES} GROUP BY 1, 2
"""

_POINT_COLS = "write_seq, loaded_at, measurement, point_time, polarity_cat, subjectivity_cat, polarity_val, subjectivity_val, text"
_LAST_HOUR = "point_time >= TIMESTAMPTZ '2026-12-25 23:00:00+00' AND point_time < TIMESTAMPTZ '2026-12-26 00:00:00+00'"

RECENT_POINTS_SQL = f"SELECT {_POINT_COLS} FROM sentiment_points WHERE {_LAST_HOUR}"

POSITIVE_LAST_HOUR_SQL = (
    f"SELECT {_POINT_COLS} FROM sentiment_points WHERE {_LAST_HOUR} "
    "AND measurement = 'feed_post' AND polarity_cat = 'Positive'"
)

TAG_FILTER_SQL = (
    f"SELECT {_POINT_COLS} {_SERIES} AND polarity_cat = 'Negative' AND subjectivity_cat = 'Subjective'"
)

CATEGORY_COUNTS_SQL = f"SELECT polarity_cat, count(*) AS points {_SERIES} GROUP BY 1"

SUBJECTIVITY_COUNTS_SQL = f"SELECT subjectivity_cat, count(*) AS points {_SERIES} GROUP BY 1"

_TOKENS = "regexp_extract_all(lower(text), '[a-z]+(''[a-z]+)?')"

POST_SEARCH_SQL = f"""
SELECT write_seq, point_time, polarity_cat, text FROM sentiment_points
WHERE list_contains({_TOKENS}, 'tonight') AND list_contains({_TOKENS}, 'great')
"""

NEGATIVE_POSTS_ABOUT_SQL = f"""
SELECT write_seq, point_time, polarity_val, text FROM sentiment_points
WHERE list_contains({_TOKENS}, 'hawks') AND polarity_cat = 'Negative'
"""

POINT_UPSERT_SQL = f"""
SELECT {_POINT_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY measurement, polarity_cat, subjectivity_cat, point_time
                               ORDER BY write_seq DESC) AS rn
  FROM sentiment_points) WHERE rn = 1
"""

_EXPECTED = """
  CASE WHEN polarity_val > 0 THEN 'Positive' WHEN polarity_val = 0 THEN 'Neutral' ELSE 'Negative' END AS expected_polarity,
  CASE WHEN subjectivity_val >= 0.5 THEN 'Subjective' ELSE 'Objective' END AS expected_subjectivity
"""

LABEL_CONSISTENCY_CHECK_SQL = f"""
SELECT write_seq, polarity_cat, expected_polarity, subjectivity_cat, expected_subjectivity FROM (
  SELECT write_seq, polarity_cat, subjectivity_cat, {_EXPECTED} FROM sentiment_points)
WHERE polarity_cat IS DISTINCT FROM expected_polarity OR subjectivity_cat IS DISTINCT FROM expected_subjectivity
"""

DAILY_SENTIMENT_SUMMARY_SQL = f"""
SELECT {_DAY} AS day, count(*) AS posts, avg(polarity_val) AS avg_polarity, avg(subjectivity_val) AS avg_subjectivity,
       count(*) FILTER (WHERE polarity_cat = 'Positive') AS positive,
       count(*) FILTER (WHERE polarity_cat = 'Neutral') AS neutral,
       count(*) FILTER (WHERE polarity_cat = 'Negative') AS negative,
       count(*) FILTER (WHERE subjectivity_cat = 'Subjective') AS subjective
{_SERIES} GROUP BY 1
"""

CATEGORY_COUNTS_PER_MINUTE_SQL = f"""
SELECT {_bucket(60)} AS window_start, polarity_cat, count(*) AS points {_SERIES} GROUP BY 1, 2
"""

LABEL_CROSSTAB_SQL = f"""
SELECT 'pair' AS level, polarity_cat, subjectivity_cat, count(*) AS points {_SERIES} GROUP BY 2, 3
UNION ALL
SELECT 'polarity', polarity_cat, NULL, count(*) {_SERIES} GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*) {_SERIES}
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT coalesce(CAST(floor(TRY_CAST(CAST(polarity_val AS VARCHAR) AS DECIMAL(38, 18)) * 10) / 10 AS DOUBLE),
                floor(polarity_val / 0.1) * 0.1) AS bin_low,
       count(*) AS points
{_SERIES} GROUP BY 1
"""

ROLLING_SENTIMENT_SQL = f"""
WITH b AS (SELECT epoch_us(point_time) // 300000000 AS k, polarity_val {_SERIES}),
w AS (SELECT k AS s, polarity_val FROM b UNION ALL SELECT k - 1 AS s, polarity_val FROM b)
SELECT to_timestamp(s * 300) AS window_start, to_timestamp(s * 300 + 600) AS window_end,
       count(*) AS posts, avg(polarity_val) AS avg_polarity
FROM w GROUP BY s
"""

BUSIEST_MINUTES_SQL = f"""
WITH m AS (SELECT {_bucket(60)} AS window_start, count(*) AS posts, avg(polarity_val) AS avg_polarity {_SERIES} GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, window_start) AS INTEGER) AS rank, window_start, posts, avg_polarity
FROM m ORDER BY posts DESC, window_start LIMIT 10
"""

VOLUME_SPIKES_SQL = f"""
WITH h AS (SELECT epoch_us(point_time) // 3600000000 AS k, count(*) AS posts {_SERIES} GROUP BY 1),
b AS (SELECT a.k, a.posts, coalesce(sum(p.posts), 0) / 24.0 AS baseline
      FROM h a LEFT JOIN h p ON p.k >= a.k - 24 AND p.k < a.k GROUP BY a.k, a.posts)
SELECT to_timestamp(k * 3600) AS hour_start, posts, CAST(baseline AS DOUBLE) AS baseline
FROM b WHERE posts >= 10 AND posts >= 3 * baseline
"""

DUPLICATE_POSTS_SQL = f"""
SELECT text, count(*) AS points, min(point_time) AS first_time, max(point_time) AS last_time
{_SERIES} AND text <> '' GROUP BY text HAVING count(*) >= 2
"""

LAST_HOUR_SUMMARY_SQL = f"""
SELECT count(*) AS posts, avg(polarity_val) AS avg_polarity, avg(subjectivity_val) AS avg_subjectivity,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE polarity_cat = 'Positive')) / count(*) END AS positive_share,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE polarity_cat = 'Neutral')) / count(*) END AS neutral_share,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE polarity_cat = 'Negative')) / count(*) END AS negative_share
{_SERIES} AND {_LAST_HOUR}
"""

SENTIMENT_SHARE_PER_HOUR_SQL = f"""
SELECT {_bucket(3600)} AS window_start, count(*) AS posts,
       (count(*) FILTER (WHERE polarity_cat = 'Positive')) / count(*) AS positive_share,
       (count(*) FILTER (WHERE polarity_cat = 'Negative')) / count(*) AS negative_share
{_SERIES} GROUP BY 1
"""

LEXICON_HIT_COUNTS_SQL = f"""
WITH t AS (SELECT write_seq, unnest({_TOKENS}) AS word FROM sentiment_points),
h AS (SELECT t.write_seq, t.word, count(*) AS hits FROM t JOIN sentiment_lexicon l ON t.word = l.word GROUP BY 1, 2)
SELECT word, sum(hits) AS hits, count(*) AS points FROM h GROUP BY word
"""

LEXICON_COVERAGE_SQL = f"""
WITH p AS (
  SELECT point_time, len(list_intersect({_TOKENS}, (SELECT list(word) FROM sentiment_lexicon))) > 0 AS hit
  {_SERIES})
SELECT {_DAY} AS day, count(*) AS posts, count(*) FILTER (WHERE NOT hit) AS no_hit_posts,
       (count(*) FILTER (WHERE NOT hit)) / count(*) AS no_hit_share
FROM p GROUP BY 1
"""

TOP_TERMS_BY_LABEL_SQL = f"""
WITH t AS (
  SELECT DISTINCT write_seq, polarity_cat, unnest({_TOKENS}) AS token
  {_SERIES} AND polarity_cat IN ('Positive', 'Negative')),
c AS (SELECT polarity_cat, token, count(*) AS points FROM t WHERE length(token) >= 3 GROUP BY 1, 2),
r AS (SELECT polarity_cat, CAST(row_number() OVER (PARTITION BY polarity_cat ORDER BY points DESC, token) AS INTEGER) AS rank,
             token, points FROM c)
SELECT * FROM r WHERE rank <= 20
"""
