"""Jobs whose answer SQL can state, against that SQL run on DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from moodline.plans import dashboard, extractor, rawlog

CASES = [
    (extractor.extract_feed_posts, extractor.EXTRACT_FEED_POSTS_SQL),
    (extractor.text_preview, extractor.TEXT_PREVIEW_SQL),
    (dashboard.sentiment_per_minute, dashboard.SENTIMENT_PER_MINUTE_SQL),
    (dashboard.sentiment_per_hour, dashboard.SENTIMENT_PER_HOUR_SQL),
    (dashboard.recent_points, dashboard.RECENT_POINTS_SQL),
    (dashboard.positive_last_hour, dashboard.POSITIVE_LAST_HOUR_SQL),
    (dashboard.tag_filter, dashboard.TAG_FILTER_SQL),
    (dashboard.category_counts, dashboard.CATEGORY_COUNTS_SQL),
    (dashboard.subjectivity_counts, dashboard.SUBJECTIVITY_COUNTS_SQL),
    (dashboard.post_search, dashboard.POST_SEARCH_SQL),
    (dashboard.negative_posts_about, dashboard.NEGATIVE_POSTS_ABOUT_SQL),
    (dashboard.point_upsert, dashboard.POINT_UPSERT_SQL),
    (dashboard.label_consistency_check, dashboard.LABEL_CONSISTENCY_CHECK_SQL),
    (dashboard.daily_sentiment_summary, dashboard.DAILY_SENTIMENT_SUMMARY_SQL),
    (dashboard.category_counts_per_minute, dashboard.CATEGORY_COUNTS_PER_MINUTE_SQL),
    (dashboard.label_crosstab, dashboard.LABEL_CROSSTAB_SQL),
    (dashboard.score_histogram, dashboard.SCORE_HISTOGRAM_SQL),
    (dashboard.rolling_sentiment, dashboard.ROLLING_SENTIMENT_SQL),
    (dashboard.busiest_minutes, dashboard.BUSIEST_MINUTES_SQL),
    (dashboard.volume_spikes, dashboard.VOLUME_SPIKES_SQL),
    (dashboard.duplicate_posts, dashboard.DUPLICATE_POSTS_SQL),
    (dashboard.last_hour_summary, dashboard.LAST_HOUR_SUMMARY_SQL),
    (dashboard.sentiment_share_per_hour, dashboard.SENTIMENT_SHARE_PER_HOUR_SQL),
    (dashboard.lexicon_hit_counts, dashboard.LEXICON_HIT_COUNTS_SQL),
    (dashboard.lexicon_coverage, dashboard.LEXICON_COVERAGE_SQL),
    (dashboard.top_terms_by_label, dashboard.TOP_TERMS_BY_LABEL_SQL),
    (rawlog.dedupe_raw_posts, rawlog.DEDUPE_RAW_POSTS_SQL),
]

TABLES = ["feed_lines", "raw_topic", "scored_topic", "sentiment_points", "sentiment_lexicon"]


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is None:
            t = t.tz_localize("UTC")
        if t == t.normalize() and not hasattr(v, "hour"):
            return t.value // 1000
        return (t.tz_convert("UTC") - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: repr(tuple(round(v, 6) if isinstance(v, float) else v for v in r)))


def same_rows(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, tables_dir, job, sql):
    got = job(spark, tables_dir).toPandas()
    want = run_sql(tables_dir, sql)
    assert list(got.columns) == list(want.columns)
    assert same_rows(rows(got), rows(want))
