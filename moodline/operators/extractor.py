"""Extractor: from landed feed events to raw-post messages.

A feed line is kept when it is a JSON object whose kind is 'commit', whose
commit creates a record in the post collection, whose record text is a
JSON string containing the keyword (case-insensitive substring, so a hit
inside a word or a URL counts) and whose declared languages include the
language exactly ('en-US' or 'EN' are not 'en'). Everything else is skipped
without error, with the first failed check recorded as its drop reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline import config
from moodline.functions.text import preview, tokens
from moodline.sources.feed import decode_feed

DROP_REASONS = [
    "malformed",
    "not_commit",
    "not_create",
    "other_collection",
    "no_record",
    "bad_text",
    "no_keyword",
    "not_english",
]


def _differs(value: Column, expected: str) -> Column:
    return F.coalesce(value != F.lit(expected), F.lit(True))


def _mentions(text: Column, keyword: str) -> Column:
    return F.coalesce(F.contains(F.lower(text), F.lit(keyword.lower())), F.lit(False))


def _declares(langs: Column, language: str) -> Column:
    return F.coalesce(F.array_contains(langs, F.lit(language)), F.lit(False))


def drop_reason(
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> Column:
    """First failed check of a decoded feed line, or 'kept'."""
    return (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(_differs(F.col("kind"), "commit"), F.lit("not_commit"))
        .when(_differs(F.col("operation"), "create"), F.lit("not_create"))
        .when(_differs(F.col("collection"), collection), F.lit("other_collection"))
        .when(~F.col("record_is_object"), F.lit("no_record"))
        .when(F.col("text_state") == "other", F.lit("bad_text"))
        .when(~_mentions(F.col("text"), keyword), F.lit("no_keyword"))
        .when(~_declares(F.col("declared"), language), F.lit("not_english"))
        .otherwise(F.lit("kept"))
    )


def keep_condition(
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> Column:
    """True exactly when :func:`drop_reason` is 'kept'."""
    return (
        F.col("parsed")
        & (F.col("kind") == "commit")
        & (F.col("operation") == "create")
        & (F.col("collection") == collection)
        & record_passes(keyword, language)
    )


def record_passes(keyword: str = config.KEYWORD, language: str = config.LANGUAGE) -> Column:
    """True when the event's record has a string text that mentions the keyword, in the language."""
    return (
        F.coalesce(F.col("text_state") == "string", F.lit(False))
        & _mentions(F.col("text"), keyword)
        & _declares(F.col("declared"), language)
    )


def may_be_kept(line: Column, keyword: str = config.KEYWORD, collection: str = config.POST_COLLECTION) -> Column:
    """A cheap test on the raw line that every kept line passes.

    JSON can write a character of the text or of the collection name only as
    itself or as an escape, which begins with a backslash. So a line whose
    text mentions the keyword contains the lower-cased keyword in its
    lower-cased raw form, or some backslash; likewise for the collection
    name. Lines failing this test are skipped before the (far costlier) JSON
    parse.
    """
    escaped = F.contains(line, F.lit("\\"))
    return escaped | (
        F.contains(F.lower(line), F.lit(keyword.lower())) & F.contains(line, F.lit(collection))
    )


FEED_SCAN_COLUMNS = ["line_id", "received_at", "parsed", "did", "kind", "operation", "collection", "created_at", "text", "langs"]


def feed_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of landed feed lines; ``parsed`` flags lines that are JSON objects."""
    return decode_feed(lines).select(*FEED_SCAN_COLUMNS)


def extract_posts(
    lines: DataFrame,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """Kept posts: line_id, text (unchanged) and created_at (string or NULL).

    Repeated lines are kept as separate posts; extra input columns other
    than the raw line pass through untouched.
    """
    passthrough = [c for c in lines.columns if c not in ("line", "received_at")]
    candidates = lines.where(may_be_kept(F.col("line"), keyword, collection))
    decoded = decode_feed(candidates)
    kept = decoded.where(keep_condition(keyword, language, collection))
    return kept.select(*passthrough, "text", "created_at")


def standing_posts(
    lines: DataFrame,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """Keyword posts that still stand at the end of the feed, in their latest wording.

    The latest event of a post (greatest time_us, then line_id) decides: a
    deleted post is gone, and one edited so that it fails the record checks
    is left out. Events without an author, a record key or an integer time
    are skipped. Texts that fail are not shuffled.
    """
    named = F.contains(F.col("line"), F.lit(collection)) | F.contains(F.col("line"), F.lit("\\"))
    events = decode_feed(lines.select("line_id", "line").where(named)).where(
        (F.col("kind") == "commit")
        & (F.col("collection") == collection)
        & F.col("operation").isin("create", "update", "delete")
        & F.col("did").isNotNull()
        & F.col("rkey").isNotNull()
        & F.col("time_us").isNotNull()
    )
    stands = (F.col("operation") != "delete") & record_passes(keyword, language)
    post = F.when(stands, F.struct("text", "created_at"))
    latest = events.groupBy("did", "rkey").agg(F.max(F.struct("time_us", "line_id", post.alias("post"))).alias("last"))
    return latest.where("last.post is not null").select("did", "rkey", "last.post.text", "last.post.created_at")


def feed_drop_reasons(
    lines: DataFrame,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """Lines per drop reason ('kept' included); the counts sum to the input rows."""
    decoded = decode_feed(lines.select("line"))
    return decoded.groupBy(drop_reason(keyword, language, collection).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def feed_language_mix(
    lines: DataFrame,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """Declared languages of posts that pass every check but the language one."""
    decoded = decode_feed(lines.select("line").where(may_be_kept(F.col("line"), keyword, collection)))
    reason = drop_reason(keyword, language, collection)
    candidates = decoded.withColumn("reason", reason).where(F.col("reason").isin("kept", "not_english"))
    langs_text = (
        F.when(F.col("langs_state") == "array", F.array_join(F.col("langs"), ","))
        .when(F.col("langs_state") == "absent", F.lit("<missing>"))
        .when(F.col("langs_state") == "null", F.lit("<null>"))
        .otherwise(F.lit("<other>"))
    )
    return candidates.groupBy(langs_text.alias("langs_text")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("reason") == "kept").alias("kept"),
    )


def text_previews(posts: DataFrame, length: int = 40) -> DataFrame:
    """line_id and the first ``length`` code points of each post's text plus '...'."""
    return posts.select("line_id", preview(F.col("text"), length).alias("preview"))


def encode_raw_post(posts: DataFrame) -> DataFrame:
    """Keyless raw-post messages: ``key`` NULL, ``value`` UTF-8 JSON {text, created_at}.

    A NULL created_at is written as JSON null, as the message schema has
    both fields.
    """
    value = F.to_json(F.struct("text", "created_at"), {"ignoreNullFields": "false"})
    keep = [c for c in posts.columns if c not in ("text", "created_at")]
    return posts.select(*keep, F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def author_activity(
    lines: DataFrame,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """Per author (did): landed lines, distinct lines, and posts the extractor kept.

    A line repeated verbatim counts in ``lines`` each time but once in
    ``distinct_lines``; an author whose lines are mostly repeats is replaying
    or posting automated updates. Lines without a string did are left out.
    """
    decoded = decode_feed(lines.select("line")).where(F.col("did").isNotNull())
    return decoded.groupBy("did").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.sha2("line", 256)).alias("distinct_lines"),
        F.count_if(keep_condition(keyword, language, collection)).alias("kept_posts"),
    )


def keyword_matches(
    lines: DataFrame,
    keyword: str = config.KEYWORD,
    language: str = config.LANGUAGE,
    collection: str = config.POST_COLLECTION,
) -> DataFrame:
    """How the keyword occurs in the posts the extractor keeps.

    The extractor matches the keyword as a case-insensitive substring, which
    also admits it inside longer words ('unbalanced') and inside URLs. Each
    kept post gets the first kind that applies: 'hashtag' (#keyword as a
    whole tag), 'word' (a token equal to the keyword), 'url' (inside an
    http link), else 'inside_word'. One row per kind: match_kind, posts.
    """
    kw = keyword.lower()
    text = F.lower(F.col("text"))
    tag = F.regexp_like(text, F.lit(f"(^|[^a-z0-9_])#{_regex_quote(kw)}($|[^a-z0-9_])"))
    word = F.array_contains(tokens(F.col("text")), F.lit(kw))
    url = F.regexp_like(text, F.lit(f"http\\S*{_regex_quote(kw)}"))
    kind = (
        F.when(tag, F.lit("hashtag"))
        .when(word, F.lit("word"))
        .when(url, F.lit("url"))
        .otherwise(F.lit("inside_word"))
    )
    posts = extract_posts(lines, keyword, language, collection)
    return posts.groupBy(kind.alias("match_kind")).agg(F.count(F.lit(1)).alias("posts"))


def _regex_quote(value: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in value)
