"""Malformed JSON, odd keywords, odd scores and messages out of order. All input is made up for the tests."""

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodline.operators import custom, extractor, points
from moodline.sources import topics
from moodline.streaming import __main__ as commands
from moodline.streaming import jobs


def feed_line(text="go nba", langs=("en",)):
    record = {"text": text, "langs": list(langs), "createdAt": "2026-10-01T00:00:00Z"}
    return json.dumps({"kind": "commit", "commit": {"operation": "create", "collection": "app.bsky.feed.post", "record": record}})


def lines(spark, *values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string").withColumn(
        "received_at", F.lit("2026-10-01").cast("timestamp")
    )


def log(spark, *values, offsets=None):
    rows = [(o, 0, bytearray(v.encode())) for o, v in zip(offsets or range(len(values)), values)]
    frame = spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_value binary")
    return frame.withColumn("published_at", F.lit("2026-10-01").cast("timestamp"))


def test_only_whole_json_objects_are_parsed(spark):
    good = feed_line()
    found = extractor.feed_scan(lines(spark, good, good + " x", good + "}", "﻿" + good, '{"a":1,"a":2}', "", "[]")).orderBy("line_id")
    assert [r["parsed"] for r in found.collect()] == [True, False, False, False, True, False, False]


def test_raw_posts_need_strict_json(spark):
    values = ['{"text":"x"}', '{"text":"x"} junk', "{'text':'x'}", '{"text":NaN}', '{"text":"a","text":"b"}']
    found = topics.decode_raw_posts(log(spark, *values)).orderBy("msg_offset").collect()
    assert [r["text"] for r in found] == ["x", None, None, None, "b"]


@pytest.mark.parametrize(
    "value", ["1.50", "1e2", "-0.0", '{"b":1,"a":2.50}', '["x \\" 1.0, 2",{"c":-3.10}]', "true", "1" * 50]
)
def test_other_values_give_their_json_text(spark, value):
    message = f'{{"x":{{"text":7.0}}, "text": {value} ,"ts":{value},"created_at":{value},"polarity":"say \\"text\\":1.0"}}'
    raw = topics.decode_raw_posts(log(spark, message)).first()
    scored = topics.decode_scored_messages(log(spark, message)).first()
    assert (raw["text"], raw["created_at"], scored["text"], scored["ts"]) == (value,) * 4
    assert scored["polarity"] == 'say "text":1.0'


def test_a_long_text_beside_a_number(spark):
    text = "\\u00e9 \\n \\\\ 1.50 " * 20_000
    found = topics.decode_raw_posts(log(spark, f'{{"text":"{text}","created_at":1.50}}')).first()
    assert (found["text"], found["created_at"]) == (json.loads(f'"{text}"'), "1.50")


def test_a_language_counts_in_a_mixed_array(spark):
    frame = lines(spark, feed_line(langs=["en", 1]), feed_line(langs=["en", None]), feed_line(langs=["de", 1]))
    assert [r["line_id"] for r in extractor.extract_posts(frame).orderBy("line_id").collect()] == [0, 1]
    assert [r["langs"] for r in extractor.feed_scan(frame).collect()] == [None, None, None]


@pytest.mark.parametrize("keyword", ["a/b", '"go"', "a\\b"])
def test_escaped_keywords_are_found(spark, keyword):
    frame = lines(spark, feed_line(f"we {keyword} now"), feed_line(f"we {keyword} now").replace("/", "\\/"))
    reasons = {r["reason"]: r["lines"] for r in extractor.feed_drop_reasons(frame, keyword=keyword).collect()}
    assert extractor.extract_posts(frame, keyword=keyword).count() == reasons["kept"] == 2


def test_histogram_borders(spark):
    values = [0.3, 0.2999999999999999, -1e-20, 3e25, 0.0, -0.1, 0.7]
    frame = spark.createDataFrame([("m", v) for v in values], "measurement string, polarity_val double")
    found = {r["bin_low"]: r["points"] for r in points.score_histogram(frame, "m").collect()}
    assert found == {0.3: 1, 0.2: 1, -0.1: 2, 3e25: 1, 0.0: 1, 0.7: 1}


def test_one_failing_text_loses_only_its_own_score(spark):
    def model(texts):
        if texts.str.contains("bad").any():
            raise ValueError
        return pd.DataFrame({"polarity_v": 0.5, "subjectivity_v": 0.5}, index=texts.index)

    frame = spark.createDataFrame([("fine",), ("bad",), ("good",)], "text string").coalesce(1)
    found = {r["text"]: r["polarity_v"] for r in custom.score_with_model(frame, "text", model).collect()}
    assert found == {"fine": 0.5, "bad": 0.0, "good": 0.5}


def test_a_stored_model_is_loaded_once_per_task(spark, scratch):
    """The model counts its loads in a file; the texts come in batches of three."""
    path, loads = os.path.join(scratch, "model.json"), os.path.join(scratch, "loads")
    with open(path, "w") as f:
        json.dump({"good": 1.0, "bad": -1.0}, f)

    def load(local):
        with open(local) as f, open(loads, "a") as log_:
            words = json.load(f)
            log_.write("x")
        return lambda texts: pd.DataFrame({"polarity_v": texts.map(words), "subjectivity_v": 1.0})

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        frame = spark.createDataFrame([("good",), ("bad",), ("new",), (None,)] * 10, "text string").coalesce(1)
        found = custom.score_with_stored_model(frame, "text", path, load).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {r["text"]: r["polarity"] for r in found} == {"good": "Positive", "bad": "Negative", "new": "Neutral", None: "Neutral"}
    with open(loads) as f:
        assert f.read() == "x"


def test_commands_pass_offsets_and_limits_to_the_broker(monkeypatch):
    asked = []
    monkeypatch.setattr(commands.sources, "kafka_log_stream", lambda spark, *options: asked.append(options))
    for job in ("start_loader", "run_pipeline"):
        monkeypatch.setattr(commands.jobs, job, lambda *_, **__: None)
    monkeypatch.setattr(commands.Lexicon, "load", lambda _: None)
    spark = type("NoSpark", (), {"read": type("Reader", (), {"parquet": staticmethod(lambda _: None)})})
    common = ["--input", "log", "--output", "out", "--checkpoint", "c", "--lexicon", "l", "--kafka", "host"]
    for more in (["processor"], ["loader"], ["processor", "--starting-offsets", "earliest", "--max-messages", "7"]):
        commands.start(spark, commands.arguments().parse_args(more[:1] + common + more[1:]))
    assert asked == [("host", "log", "latest", None), ("host", "log", "earliest", 100), ("host", "log", "earliest", 7)]
