"""Backlog, trends, ranked search and stored figures against plain loops."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from moodline.operators import search
from moodline.plans import dashboard, loader, store as plans
from moodline.sources import tables
from moodline.streaming import rollups
from tests import expected as ref

HOUR = timedelta(hours=1)


def _utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def _tokens(text):
    return re.findall(r"[a-z]+(?:'[a-z]+)?", (text or "").lower())


def test_loader_backlog(spark, tables_dir):
    now = datetime(2027, 1, 1, tzinfo=timezone.utc)
    writes = ref.rows(tables_dir, "load_batches")
    messages = {}
    for m in ref.rows(tables_dir, "scored_topic"):
        covered = [
            _utc(w["stored_at"])
            for w in writes
            if w["msg_partition"] == m["msg_partition"] and w["first_offset"] <= m["msg_offset"] <= w["last_offset"]
        ]
        messages[m["msg_partition"], m["msg_offset"]] = _utc(m["published_at"]), min(covered, default=None)
    first = min(p for p, _ in messages.values())
    end = first.replace(minute=0, second=0, microsecond=0)
    end += HOUR * (end < first)
    want = []
    while end <= now:
        waiting = [p for p, s in messages.values() if p <= end and (s is None or s > end)]
        landed = sum(end - HOUR < p <= end for p, _ in messages.values())
        stored = sum(s is not None and end - HOUR < s <= end for _, s in messages.values())
        oldest = (end - min(waiting)).total_seconds() if waiting else None
        want.append((end, landed, stored, len(waiting), oldest))
        end += HOUR
    got = [(_utc(r[0]), *r[1:]) for r in loader.loader_backlog(spark, tables_dir).orderBy("hour_end").collect()]
    assert got == want


def test_trending_terms(spark, tables_dir):
    posts, held, moods = Counter(), defaultdict(Counter), defaultdict(list)
    for p in ref.rows(tables_dir, "sentiment_points"):
        if p["measurement"] == "feed_post":
            day = _utc(p["point_time"]).date()
            posts[day] += 1
            for token in set(_tokens(p["text"])):
                held[day][token] += 1
                moods[day, token].append(p["polarity_val"])
    want = []
    for day, n in posts.items():
        before = [day - timedelta(days=i) for i in range(1, 8)]
        m, risen = sum(posts[d] for d in before), []
        for token, a in held[day].items() if m else ():
            b = sum(held[d][token] for d in before if d in held)
            if a * m > b * n:
                r = (a + b) / (n + m)
                score = 2 * (a * math.log(a / (n * r)) + (b * math.log(b / (m * r)) if b else 0))
                risen.append((-round(score, 6), token, a))
        want += [(day, i, t, a, -s) for i, (s, t, a) in enumerate(sorted(risen)[:10], 1)]
    got = dashboard.trending_terms(spark, tables_dir).collect()
    assert sorted(r[:3] for r in got) == sorted(w[:3] for w in want)
    score = {w[:3]: w[3:] for w in want}
    for r in got:
        assert (r["posts"], r["score"]) == pytest.approx(score[r[:3]], abs=2e-6)
        assert r["avg_polarity"] == pytest.approx(sum(moods[r["day"], r["token"]]) / r["posts"])


def test_ranked_search(spark, tables_dir, scratch):
    terms = ["hawks", "the"]
    texts = {p["write_seq"]: (_tokens(p["text"]), p) for p in ref.rows(tables_dir, "sentiment_points")}
    n, mean = len(texts), sum(len(t) for t, _ in texts.values()) / len(texts)
    held = {w: sum(w in t for t, _ in texts.values()) for w in terms}
    found = []
    for seq, (words, p) in texts.items():
        if p["polarity_cat"] == "Negative" and set(words) & set(terms):
            size = 1.2 * (0.25 + 0.75 * len(words) / mean)
            score = sum(
                math.log(1 + (n - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * words.count(w) / (words.count(w) + size) for w in terms
            )
            found.append((-round(score, 6), seq))
    want = [(i, seq, texts[seq][1]["text"], -s) for i, (s, seq) in enumerate(sorted(found)[:10], 1)]
    got = plans.ranked_search(spark, tables_dir, ("Hawks", "the", "the")).orderBy("rank").collect()
    assert [(r["rank"], r["write_seq"], r["text"]) for r in got] == [w[:3] for w in want]
    assert [r["score"] for r in got] == pytest.approx([w[3] for w in want], abs=2e-6)


def test_ranked_search_reads_the_terms_only(spark, tables_dir, scratch):
    path = os.path.join(scratch, "index")
    search.write_index(tables.points(spark, tables_dir), path)
    assert search.rank_posts(spark, path, ["nosuchword"], 5).count() == 0
    plan = search.rank_posts(spark, path, ["hawks"], 5)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(token,hawks)" in plan


def test_figures_follow_late_and_repeated_points(spark, tables_dir, scratch):
    """Three micro-batches, the last of them twice, as after a stop."""
    points = tables.points(spark, tables_dir)
    sink = rollups.RollupSink(os.path.join(scratch, "figures"))
    for batch in (0, 1, 2, 2):
        sink(points.where(F.floor(F.col("write_seq") % 100 / 34) == batch), batch)
    latest = {}
    for p in sorted(ref.rows(tables_dir, "sentiment_points"), key=lambda p: p["write_seq"]):
        latest[p["measurement"], p["polarity_cat"], p["subjectivity_cat"], p["point_time"]] = p
    want = defaultdict(list)
    for p in latest.values():
        at = _utc(p["point_time"])
        minute = at.replace(second=0, microsecond=0)
        for level, start in (("minute", minute), ("hour", minute.replace(minute=0)), ("day", minute.replace(minute=0, hour=0))):
            want[p["measurement"], level, start].append(p)
    got = rollups.read_rollups(spark, sink.base_dir).collect()
    assert len(got) == len(want)
    for r in got:
        ps = want[r["measurement"], r["level"], _utc(r["window_start"])]
        counts = (len(ps), *(sum(p["polarity_cat"] == c for p in ps) for c in ("Positive", "Negative")))
        assert (r["posts"], r["positive"], r["negative"]) == counts
        assert r["avg_polarity"] == pytest.approx(sum(p["polarity_val"] for p in ps) / len(ps), abs=1e-9)
        assert r["avg_subjectivity"] == pytest.approx(sum(p["subjectivity_val"] for p in ps) / len(ps), abs=1e-9)
