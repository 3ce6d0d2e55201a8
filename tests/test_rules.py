"""Hand-written rows for the exact rules and their traps.

All rows below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from moodline.functions.scoring import Lexicon, score
from moodline.functions.timeparse import parse_event_time
from moodline.operators import extractor, processor

LEXICON = [("great", 800, 750), ("good", 600, 500), ("bad", -600, 500), ("awful", -1000, 1000), ("solid", 200, 300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.load(spark.createDataFrame(LEXICON, "word string, polarity int, subjectivity int"))


@pytest.mark.parametrize(
    "text,polarity,subjectivity,labels",
    [
        ("great game", 0.8, 0.75, ("Positive", "Subjective")),
        ("awful defense", -1.0, 1.0, ("Negative", "Subjective")),
        ("tipoff at eight", 0.0, 0.0, ("Neutral", "Objective")),
        ("not good", -0.3, 0.5, ("Negative", "Subjective")),
        ("very good", 0.78, 0.65, ("Positive", "Subjective")),
        ("good start bad finish", 0.0, 0.5, ("Neutral", "Subjective")),
        ("solid pass", 0.2, 0.3, ("Positive", "Objective")),
        ("never very awful", 0.5, 1.0, ("Positive", "Subjective")),
        ("very very great", 1.0, 0.975, ("Positive", "Subjective")),
        ("GREAT Good", 0.7, 0.625, ("Positive", "Subjective")),
        ("", 0.0, 0.0, ("Neutral", "Objective")),
    ],
)
def test_scoring_cases(spark, lexicon, text, polarity, subjectivity, labels):
    df = spark.createDataFrame([(1, text)], "id long, text string")
    for force_join in (False, True):
        r = score(df, "text", lexicon, key_cols=["id"], force_join=force_join).collect()[0]
        assert (r["polarity_v"], r["subjectivity_v"]) == (polarity, subjectivity)
        assert (r["polarity"], r["subjectivity"]) == labels


def test_rounding_is_half_away_from_zero(spark):
    lex = Lexicon.load(spark.createDataFrame([("a", 1, 1), ("b", 0, 0), ("c", -1, 0)], "word string, polarity int, subjectivity int"))
    df = spark.createDataFrame([(1, "a b b b b b b b"), (2, "c b b b b b b b")], "id long, text string")
    got = {r["id"]: r["polarity_v"] for r in score(df, "text", lex).collect()}
    # 0.001 / 8 = 0.000125 exactly: rounds to 0.000125; one hit in 2000 tokens is exercised below.
    assert got == {1: 0.000125, 2: -0.000125}
    df = spark.createDataFrame([(1, "a " + "b " * 1)], "id long, text string")
    assert score(df, "text", lex).collect()[0]["polarity_v"] == 0.0005


@pytest.mark.parametrize(
    "raw,cleaned",
    [
        ("http://a b", " b"),
        ("http://a", None),
        ("http://a http://b", " "),
        ("HTTP://A", "HTTP://A"),
        ("http", "http"),
        ("xhttpd y", "x y"),
        ("a\r\n\tb", "a b"),
        ("a 　b", "a 　b"),
        ("a \x0b\x0c b", "a b"),
    ],
)
def test_clean_posts(spark, raw, cleaned):
    df = spark.createDataFrame([(raw,)], "text string")
    rows = processor.clean_posts(df).collect()
    assert (rows[0]["text"] if rows else None) == cleaned


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-12-01T10:00:00.123456789+02:00", datetime(2024, 12, 1, 8, 0, 0, 123456)),
        ("2024-12-01T10:00:00Z", datetime(2024, 12, 1, 10)),
        ("2024-12-01 10:00:00", datetime(2024, 12, 1, 10)),
        ("2024-12-01", datetime(2024, 12, 1)),
        ("2024-12-01T10:00:00.5-08:00", datetime(2024, 12, 1, 18, 0, 0, 500000)),
        ("junk", None),
        ("", None),
        ("1733040000", None),
        ("2026-13-45T99:00:00Z", None),
        ("Dec 25 2026 9pm", None),
        (" 2024-12-01T10:00:00Z", None),
        ("2024-1-1", None),
        ("2024-12-01\n", None),
        (None, None),
    ],
)
def test_event_time_grammar(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_event_time(F.col("s")).alias("t")).collect()[0]["t"]
    assert got == expected


def test_event_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-12-01T10:00:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        micros = df.select(F.unix_micros(parse_event_time(F.col("s")))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros == int(datetime(2024, 12, 1, 10, tzinfo=timezone.utc).timestamp() * 1_000_000)


def _feed(spark, lines):
    return spark.createDataFrame([(i, datetime(2026, 1, 1), line) for i, line in enumerate(lines)], "line_id long, received_at timestamp, line string")


def _post(text=None, langs=None, kind="commit", op="create", coll="app.bsky.feed.post", created="2026-01-01T00:00:00Z", extra=""):
    import json

    record = {"createdAt": created}
    if text is not None:
        record["text"] = text
    if langs is not ...:
        record["langs"] = langs
    return json.dumps({"kind": kind, "commit": {"operation": op, "collection": coll, "record": record}}) + extra


def test_extractor_keeps_and_drops(spark):
    lines = [
        _post("unbalanced", ["fr", "en"]),  # substring hit, en among langs: kept
        _post("NBA", ["en-US"]),
        _post("NBA", []),
        _post("NBA", None),
        _post("NBA", ...),
        _post("NBA", "en"),
        _post("NBA", ["en"], op="update"),
        _post("NBA", ["en"], kind="identity"),
        _post("N B A", ["en"]),
        _post("see https://x.test/nba", ["en"]),  # keyword inside a URL counts
        "﻿" + _post("NBA", ["en"]),
        _post("NBA", ["en"])[:20],
        "null",
        "[]",
        _post(12, ["en"]),
    ]
    kept = {r["line_id"] for r in extractor.extract_posts(_feed(spark, lines)).collect()}
    assert kept == {0, 9}
    reasons = {r["reason"]: r["lines"] for r in extractor.feed_drop_reasons(_feed(spark, lines)).collect()}
    assert reasons == {"kept": 2, "not_english": 5, "not_create": 1, "not_commit": 1, "no_keyword": 1, "malformed": 4, "bad_text": 1}


def test_raw_message_decoding(spark):
    values = [b'{bad', b'{"text":12}', b'{"text":"\\u00e9t\\u00e9","created_at":null}', b"", None, b"[1]", b'{"text":"caf\xe9"}']
    df = spark.createDataFrame([(0, i, datetime(2026, 1, 1), None, v) for i, v in enumerate(values)], "msg_partition int, msg_offset long, published_at timestamp, msg_key binary, msg_value binary")
    from moodline.sources.topics import decode_raw_posts

    got = [(r["text"], r["created_at"]) for r in decode_raw_posts(df).orderBy("msg_offset").collect()]
    assert got == [(None, None), ("12", None), ("été", None), (None, None), (None, None), (None, None), ("caf�", None)]


def test_scored_json_round_trip(spark, lexicon):
    df = spark.createDataFrame(
        [(0, 0, datetime(2024, 12, 1, 10, 0, 0, 123456), "good", None)],
        "msg_partition int, msg_offset long, ts timestamp, text string, created_at string",
    )
    scored = score(df, "text", lexicon)
    value = processor.encode_scored(scored).collect()[0]["value"].decode()
    assert value == '{"text":"good","ts":"2024-12-01T10:00:00.123Z","polarity_v":0.6,"polarity":"Positive","subjectivity_v":0.5,"subjectivity":"Subjective"}'


def test_inline_and_join_scoring_agree_on_stored_texts(spark, small):
    words = spark.read.parquet(f"{small}/sentiment_lexicon.parquet")
    inline = Lexicon.load(words)
    joined = Lexicon.load(words, inline_max_words=10)
    assert inline.inline and not joined.inline
    points = spark.read.parquet(f"{small}/sentiment_points.parquet").select("write_seq", "text")
    a = score(points, "text", inline).select("write_seq", "polarity_v", "subjectivity_v", "polarity", "subjectivity")
    b = score(points, "text", joined, key_cols=["write_seq"]).select("write_seq", "polarity_v", "subjectivity_v", "polarity", "subjectivity")
    assert a.count() == b.count() == points.count()
    assert a.exceptAll(b).count() == 0


def test_hashed_lookup_finds_every_word_of_a_large_lexicon(spark):
    # A made-up lexicon of 3,000 words built from a rule, larger than any bucket.
    words = [(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", (i % 2001) - 1000, i % 1001) for i in range(3000)]
    lex = Lexicon.load(spark.createDataFrame(words, "word string, polarity int, subjectivity int"))
    texts = spark.createDataFrame([(i, w) for i, (w, _, _) in enumerate(words)], "id long, text string")
    got = {r["id"]: (r["polarity_v"], r["subjectivity_v"]) for r in score(texts, "text", lex).collect()}
    assert got == {i: (p / 1000, s / 1000) for i, (_, p, s) in enumerate(words)}


def test_lexicon_hits_keep_apostrophe_tokens(spark):
    from moodline.operators.points import lexicon_hit_counts

    lex = Lexicon.load(spark.createDataFrame([("don't", -100, 100), ("good", 600, 500)], "word string, polarity int, subjectivity int"))
    pts = spark.createDataFrame([(1, "Don't stop, good GOOD"), (2, "dont good")], "write_seq long, text string")
    got = {r["word"]: (r["hits"], r["points"]) for r in lexicon_hit_counts(pts, lex).collect()}
    assert got == {"don't": (1, 1), "good": (3, 2)}


def test_escaped_keyword_and_collection_are_still_found(spark):
    # Made-up events whose keyword or collection name is written with JSON escapes.
    lines = [
        '{"kind":"commit","commit":{"operation":"create","collection":"app.bsky.feed.post","record":{"text":"\\u004eBA tonight","langs":["en"]}}}',
        '{"kind":"commit","commit":{"operation":"create","collection":"app.bsky.feed.p\\u006fst","record":{"text":"nba","langs":["en"]}}}',
        '{"kind":"commit","commit":{"operation":"create","collection":"app.bsky.feed.post","record":{"text":"tennis","langs":["en"]}}}',
    ]
    kept = {r["line_id"]: r["text"] for r in extractor.extract_posts(_feed(spark, lines)).collect()}
    assert kept == {0: "NBA tonight", 1: "nba"}


def test_empty_lexicon_scores_every_post_neutral(spark):
    lex = Lexicon.load(spark.createDataFrame([], "word string, polarity int, subjectivity int"))
    df = spark.createDataFrame([(1, "great game"), (2, "")], "id long, text string")
    got = {r["id"]: (r["polarity_v"], r["subjectivity_v"], r["polarity"], r["subjectivity"]) for r in score(df, "text", lex).collect()}
    assert got == {1: (0.0, 0.0, "Neutral", "Objective"), 2: (0.0, 0.0, "Neutral", "Objective")}


def test_lexicon_usage_jobs_agree_on_both_lexicon_paths(spark, small):
    from moodline.operators.points import lexicon_coverage, lexicon_hit_counts

    words = spark.read.parquet(f"{small}/sentiment_lexicon.parquet")
    points = spark.read.parquet(f"{small}/sentiment_points.parquet")
    inline, joined = Lexicon.load(words), Lexicon.load(words, inline_max_words=10)
    for job in (lambda lex: lexicon_hit_counts(points, lex), lambda lex: lexicon_coverage(points, lex, "feed_post")):
        a, b = job(inline), job(joined)
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0


def test_histogram_bins_by_shortest_decimal_text(spark):
    from moodline.operators.points import score_histogram

    t = datetime(2026, 1, 1)
    values = [-0.3, -0.25, 0.3, 0.35, 1.0, 1.5, 0.10000000149011612, -0.0, 3e25]
    pts = spark.createDataFrame(
        [(i, t, "feed_post", t, "Neutral", "Objective", v, 0.0, "") for i, v in enumerate(values)],
        "write_seq long, loaded_at timestamp, measurement string, point_time timestamp, polarity_cat string, "
        "subjectivity_cat string, polarity_val double, subjectivity_val double, text string",
    )
    got = {r["bin_low"]: r["points"] for r in score_histogram(pts, "feed_post").collect()}
    assert got[-0.3] == 2 and got[0.3] == 2 and got[1.0] == 1 and got[1.5] == 1 and got[0.1] == 1 and got[0.0] == 1
    assert sum(got.values()) == len(values) and None not in got
