"""Property checks of the scorer and the loader on generated input (all made up for the tests)."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from moodline.functions.scoring import Lexicon, score
from tests import expected as ref

WORDS = {"great": (800, 750), "good": (600, 500), "bad": (-600, 500), "awful": (-1000, 1000), "meh": (0, 1000), "ok": (1, 3)}
VOCAB = list(WORDS) + ["very", "not", "no", "never", "game", "Great", "VERY", "don't", "x"]
SEPARATORS = [" ", "  ", "\t", ", ", "!", "'", "\n", "-"]

texts = st.lists(
    st.tuples(st.sampled_from(VOCAB), st.sampled_from(SEPARATORS)).map(lambda p: p[0] + p[1]), max_size=12
).map("".join)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(texts, min_size=1, max_size=40))
def test_scores_follow_the_rules(spark, batch):
    lexicon = Lexicon.load(spark.createDataFrame([(w, p, s) for w, (p, s) in WORDS.items()], "word string, polarity int, subjectivity int"))
    df = spark.createDataFrame(list(enumerate(batch)), "id long, text string")
    for row in score(df, "text", lexicon).collect():
        p, s = ref.score(batch[row["id"]], WORDS)
        assert (row["polarity_v"], row["subjectivity_v"]) == (p, s)
        assert -1.0 <= row["polarity_v"] <= 1.0 and 0.0 <= row["subjectivity_v"] <= 1.0
        assert row["polarity"] == ref.polarity_label(p) and row["subjectivity"] == ref.subjectivity_label(s)


values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-5, 5),
    st.floats(-2, 2, allow_nan=False),
    st.sampled_from(["0.35", "x", "", "-1.5", "1e3", " 2"]),
    st.lists(st.integers(0, 2), max_size=2),
)
messages = st.one_of(
    st.dictionaries(st.sampled_from(["text", "ts", "polarity_v", "polarity", "subjectivity_v", "subjectivity"]), values).map(
        lambda d: json.dumps(d).encode()
    ),
    st.sampled_from([b"", b"{bad", b"null", b"[1]", b"\xff\xfe", b'"s"']),
)


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


time_strings = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}" if sep else f"{y}-{mo}-{d}{zone}",
    st.integers(1000, 9999).map(str),
    _two(0, 13),
    _two(0, 32),
    st.sampled_from(["T", " ", "", "t", "  "]),
    _two(0, 24),
    _two(0, 60),
    _two(0, 60),
    st.one_of(st.just(""), st.integers(1, 10).flatmap(lambda n: st.text("0123456789", min_size=n, max_size=n).map(lambda t: "." + t))),
    st.sampled_from(["", "Z", "+02:00", "-08:00", "+14:00", "+5:30", "z", "UTC", "+0200"]),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(time_strings, min_size=1, max_size=60))
def test_event_time_grammar_matches_plain_parser(spark, batch):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    from moodline.functions.timeparse import parse_event_time

    df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "id long, s string")
    got = {r["id"]: r["us"] for r in df.select("id", F.unix_micros(parse_event_time("s")).alias("us")).collect()}
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for i, text in enumerate(batch):
        want = ref.parse_time(text)
        want_us = None
        if want is not None:
            delta = want - epoch
            want_us = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
        assert got[i] == want_us, text
