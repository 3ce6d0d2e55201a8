"""Streaming jobs on small hand-made inputs (all rows are made up for the tests)."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from moodline.functions.scoring import Lexicon
from moodline.streaming import jobs, sources

LOG_SCHEMA = "msg_offset long, msg_partition int, published_at timestamp, msg_key binary, msg_value binary"
POINT_SCHEMA = (
    "write_seq long, loaded_at timestamp, measurement string, point_time timestamp, polarity_cat string, "
    "subjectivity_cat string, polarity_val double, subjectivity_val double, text string"
)


def _land(spark, rows, schema, path, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(path, name))
    # Move the single part file up into the watched folder with a rising modification time.
    folder = os.path.join(path, name)
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    target = os.path.join(path, f"{name}.parquet")
    os.rename(os.path.join(folder, part), target)
    stamp = 1_700_000_000 + int(name.split("-")[-1])
    os.utime(target, (stamp, stamp))


def _point(seq, t):
    return (seq, t, "feed_post", t, "Positive", "Objective", 0.5, 0.1, "x")


def test_late_row_is_dropped_only_by_the_windowed_count(spark, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    batches = [
        [datetime(2026, 1, 1, 12, 0, 5), datetime(2026, 1, 1, 12, 5, 0)],
        [datetime(2026, 1, 1, 12, 6, 0)],
        [datetime(2026, 1, 1, 12, 0, 10)],
    ]
    seq = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            seq += 1
            rows.append(_point(seq, t))
        _land(spark, rows, POINT_SCHEMA, os.path.join(scratch, "stage"), f"batch-{i}")
        os.rename(os.path.join(scratch, "stage", f"batch-{i}.parquet"), os.path.join(landing, f"batch-{i}.parquet"))
    out = os.path.join(scratch, "windows")
    q = jobs.start_window_append(
        sources.points_stream(spark, landing, 1), out, os.path.join(scratch, "ckpt"), {"availableNow": True}
    )
    q.awaitTermination()
    dropped = sum(op["numRowsDroppedByWatermark"] for p in q.recentProgress for op in p["stateOperators"])
    windows = {r["window_start"]: r["posts"] for r in spark.read.parquet(out).collect()}
    assert windows == {datetime(2026, 1, 1, 12, 0): 1}
    assert dropped == 1


def _msg(offset, value, partition=0):
    return (offset, partition, datetime(2026, 1, 1, 0, 0, offset % 60), None, value)


def test_processor_restart_neither_loses_nor_repeats(spark, scratch, small):

    raw = spark.read.parquet(f"{small}/raw_topic.parquet").orderBy("msg_partition", "msg_offset")
    landing = os.path.join(scratch, "raw")
    rows = raw.collect()
    chunks = [rows[i : i + 50] for i in range(0, len(rows), 50)]
    lexicon = Lexicon.load(spark.read.parquet(f"{small}/sentiment_lexicon.parquet"))
    out, ckpt = os.path.join(scratch, "scored"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    for i, chunk in enumerate(chunks):
        _land(spark, chunk, raw.schema, os.path.join(scratch, "stage"), f"part-{i}")
        os.rename(os.path.join(scratch, "stage", f"part-{i}.parquet"), os.path.join(landing, f"part-{i}.parquet"))
        if i == 1:
            q = jobs.start_processor(sources.log_stream(spark, landing, 1), lexicon, out, ckpt, {"availableNow": True}, "2027-01-01T00:00:00Z")
            q.awaitTermination()
    q = jobs.start_processor(sources.log_stream(spark, landing, 1), lexicon, out, ckpt, {"availableNow": True}, "2027-01-01T00:00:00Z")
    q.awaitTermination()
    from moodline.operators.processor import process_raw_posts

    batch = process_raw_posts(raw, lexicon, "2027-01-01T00:00:00Z")
    streamed = jobs.read_scored(spark, out)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_lookback_prunes_day_partitions_of_the_point_store(spark, scratch, small):
    from moodline.functions.timeutil import utc_day
    from moodline.operators.points import recent_points

    store = os.path.join(scratch, "points")
    pts = spark.read.parquet(f"{small}/sentiment_points.parquet")
    pts.withColumn("day", utc_day(F.col("point_time"))).write.partitionBy("day").parquet(store)
    stored = spark.read.parquet(store)
    got = recent_points(stored, "2026-12-26T00:00:00Z", "1 hour")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    want = recent_points(pts, "2026-12-26T00:00:00Z", "1 hour")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merge_points_lets_the_later_write_win(spark):
    from moodline.operators.points import merge_points

    t = datetime(2026, 1, 1, 12)
    old = spark.createDataFrame([_point(1, t), (2, t, "feed_post", t, None, "Objective", 0.0, 0.0, "a")], POINT_SCHEMA)
    new = spark.createDataFrame([(3, t, "feed_post", t, "Positive", "Objective", 0.9, 0.2, "b"), (4, t, "feed_post", t, None, "Objective", 0.0, 0.1, "c")], POINT_SCHEMA)
    merged = {r["write_seq"]: r["text"] for r in merge_points(old, new).collect()}
    assert merged == {3: "b", 4: "c"}


def test_pipeline_runner_writes_scored_files(spark, scratch, small):
    raw = spark.read.parquet(f"{small}/raw_topic.parquet")
    landing = os.path.join(scratch, "raw")
    raw.write.parquet(landing)
    lexicon = Lexicon.load(spark.read.parquet(f"{small}/sentiment_lexicon.parquet"))
    out = os.path.join(scratch, "scored")
    q = jobs.run_pipeline(
        sources.log_stream(spark, landing), lexicon, os.path.join(scratch, "ckpt"), "files", out,
        trigger={"availableNow": True}, clock="2027-01-01T00:00:00Z",
    )
    q.awaitTermination()
    values = spark.read.parquet(out).select(F.col("value").cast("string")).collect()
    assert values and all(json.loads(v[0]).keys() <= {"text", "ts", "polarity_v", "polarity", "subjectivity_v", "subjectivity"} for v in values)


def test_json_lines_text_feed_batch_and_stream(spark, scratch, small):
    from moodline.operators import extractor
    from moodline.sources import tables

    folder = os.path.join(scratch, "feed_text")
    os.makedirs(folder)
    lines = [r["line"] for r in spark.read.parquet(f"{small}/feed_lines.parquet").orderBy("line_id").collect()]
    with open(os.path.join(folder, "part-0.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(line.replace("\n", " ") for line in lines) + "\n")
    batch = extractor.extract_posts(tables.landed_text(spark, folder))
    assert batch.columns == ["source_file", "text", "created_at"]
    want = extractor.extract_posts(spark.read.parquet(f"{small}/feed_lines.parquet")).select("text", "created_at")
    assert batch.select("text", "created_at").exceptAll(want).count() == 0
    assert want.exceptAll(batch.select("text", "created_at")).count() == 0
    out = os.path.join(scratch, "raw_posts")
    q = jobs.start_extractor(sources.text_feed_stream(spark, folder), out, os.path.join(scratch, "ckpt"), {"availableNow": True})
    q.awaitTermination()
    assert spark.read.parquet(out).count() == want.count()


def test_processor_reports_observed_counts_per_micro_batch(spark, scratch, small):
    raw = spark.read.parquet(f"{small}/raw_topic.parquet")
    landing = os.path.join(scratch, "raw")
    raw.write.parquet(landing)
    lexicon = Lexicon.load(spark.read.parquet(f"{small}/sentiment_lexicon.parquet"))
    q = jobs.start_processor(
        sources.log_stream(spark, landing), lexicon, os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"),
        {"availableNow": True}, "2027-01-01T00:00:00Z",
    )
    q.awaitTermination()
    observed = [p["observedMetrics"] for p in q.recentProgress if p["numInputRows"] > 0]
    assert sum(int(o["processor_in"]["messages"]) for o in observed) == raw.count()
    kept = jobs.read_scored(spark, os.path.join(scratch, "out")).count()
    assert sum(int(o["processor_out"]["posts"]) for o in observed) == kept


def test_streams_score_with_a_lexicon_too_large_to_inline(spark, scratch, small):
    from moodline.plans import loader as plans
    from moodline.plans import processor

    clock, drain = "2027-01-01T00:00:00Z", {"availableNow": True}
    lexicon = Lexicon.load(spark.read.parquet(f"{small}/sentiment_lexicon.parquet"), inline_max_words=10)
    assert not lexicon.inline
    for table in ("raw_topic", "feed_lines"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(os.path.join(scratch, table))
    raw = sources.log_stream(spark, os.path.join(scratch, "raw_topic"))
    feed = sources.feed_stream(spark, os.path.join(scratch, "feed_lines"))
    runs = [
        (jobs.start_processor, raw, processor.score_raw_topic),
        (jobs.start_direct_sink, raw, plans.direct_sink_points),
        (jobs.start_feed_to_points, feed, plans.feed_to_points),
    ]
    for i, (start, source, batch) in enumerate(runs):
        out = os.path.join(scratch, f"out-{i}")
        start(source, lexicon, out, os.path.join(scratch, f"state-{i}"), drain, clock).awaitTermination()
        want = batch(spark, small)
        got = spark.read.parquet(out).select(want.columns)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0


def _land_all(spark, batches, schema, scratch):
    """One file per micro-batch, in order; returns the folder."""
    landing = os.path.join(scratch, "in")
    os.makedirs(landing, exist_ok=True)
    first = len(os.listdir(landing))
    for i, rows in enumerate(batches, first):
        _land(spark, rows, schema, os.path.join(scratch, "stage"), f"batch-{i}")
        os.rename(os.path.join(scratch, "stage", f"batch-{i}.parquet"), os.path.join(landing, f"batch-{i}.parquet"))
    return landing


@pytest.mark.parametrize("fillers", [0, 25_000])
def test_average_sentiment_of_closed_windows(spark, scratch, fillers):
    """The last file holds a post for the first minute, which the watermark (00:02:49, from the file before) has passed."""
    posts = [
        [("00:00:05", "good"), ("00:00:50", "bad, good"), ("00:00:55", "http://x.y")],
        [("00:02:00", "great http://x.y"), ("00:02:59", "nothing")],
        [("00:03:00", "nothing")],
        [("00:00:30", "good"), ("00:03:30", "bad")],
    ]
    batches, offset = [], 0
    for rows in posts:
        batches.append([])
        for time, text in rows:
            offset += 1
            batches[-1].append(_msg(offset, json.dumps({"text": text, "created_at": f"2026-01-01T{time}Z"}).encode()))
    words = [("good", 600, 400), ("bad", -700, 600), ("great", 800, 800)] + [(f"w{i}", 1, 1) for i in range(fillers)]
    lexicon = Lexicon.load(spark.createDataFrame(words, "word string, polarity int, subjectivity int"))
    assert lexicon.inline == (fillers == 0)
    log, out = sources.log_stream(spark, _land_all(spark, batches, LOG_SCHEMA, scratch), 1), os.path.join(scratch, "windows")
    jobs.start_late_data_window(log, lexicon, out, os.path.join(scratch, "ckpt"), {"availableNow": True}).awaitTermination()
    found = spark.read.parquet(out).orderBy("window_start").collect()
    assert [(r["window_start"], r["posts"]) for r in found] == [(datetime(2026, 1, 1, 0, 0), 2), (datetime(2026, 1, 1, 0, 2), 2)]
    assert [(r["avg_polarity"], r["avg_subjectivity"]) for r in found] == [pytest.approx((0.275, 0.45)), pytest.approx((0.4, 0.4))]


def test_window_updates_go_on_from_state_on_disk(spark, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before, noon = spark.conf.get(key, None), datetime(2026, 1, 1, 12, 0)
    for run in range(2):
        landing = _land_all(spark, [[_point(2 * run, noon)], [_point(2 * run + 1, noon)]], POINT_SCHEMA, scratch)
        points, out = sources.points_stream(spark, landing, 1), os.path.join(scratch, "changes")
        q = jobs.start_window_updates(points, out, os.path.join(scratch, "ckpt"), {"availableNow": True})
        q.awaitTermination()
        assert any("rocksdb" in name for op in q.recentProgress[-1]["stateOperators"] for name in op["customMetrics"])
        assert [(r["window_start"], r["posts"]) for r in jobs.read_window_state(spark, out).collect()] == [(noon, 2 * run + 2)]
    assert spark.conf.get(key, None) == before


def test_a_first_start_leaves_the_backlog_alone(spark, scratch):
    """Published at seconds 1 to 6; the job starts at second 3, stops, and more messages arrive before it goes on."""
    checkpoint = os.path.join(scratch, "ckpt")
    for rows, now in (((1, 2, 3, 4), datetime(2026, 1, 1, 0, 0, 3)), ((5, 6), None)):
        landing = _land_all(spark, [[_msg(i, b"{}") for i in rows]], LOG_SCHEMA, scratch)
        new = sources.since_first_start(sources.log_stream(spark, landing), checkpoint, now)
        out = os.path.join(scratch, "out")
        q = new.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out)
        q.awaitTermination()
    assert sorted(r["msg_offset"] for r in spark.read.parquet(out).collect()) == [3, 4, 5, 6]
