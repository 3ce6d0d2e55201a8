"""Jobs on the standing feed posts, the lexicon, the search index and the points store."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timezone

import pytest
from moodline.operators import search
from moodline.operators.points import post_search
from moodline.plans import dashboard, extractor, loader, store as plans
from moodline.sources import tables
from moodline.streaming import store
from tests import expected as ref

SERIES = "feed_post"


def _key(r, *names):
    return tuple(r[n] for n in names)


def _utc(ts):
    return ts if ts is None or ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def test_standing_posts(spark, tables_dir):
    last = {}
    for r in ref.rows(tables_dir, "feed_lines"):
        env = ref._object(r["line"])
        commit = env.get("commit") if env else None
        if not isinstance(commit, dict) or env.get("kind") != "commit" or commit.get("collection") != "app.bsky.feed.post":
            continue
        did, rkey, time = env.get("did"), commit.get("rkey"), env.get("time_us")
        if not isinstance(did, str) or not isinstance(rkey, str) or type(time) is not int:
            continue
        if commit.get("operation") in ("create", "update", "delete"):
            last[did, rkey] = max(last.get((did, rkey), (-1, -1, None)), (time, r["line_id"], commit), key=lambda e: e[:2])
    want = set()
    for (did, rkey), (_, _, commit) in last.items():
        record = commit.get("record")
        if commit["operation"] == "delete" or not isinstance(record, dict) or not isinstance(record.get("text"), str):
            continue
        if "nba" in record["text"].lower() and isinstance(record.get("langs"), list) and "en" in record["langs"]:
            created = record.get("createdAt")
            want.add((did, rkey, record["text"], created if isinstance(created, str) else None))
    got = extractor.standing_posts(spark, tables_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def _points(tables_dir):
    return [p for p in ref.rows(tables_dir, "sentiment_points") if p["measurement"] == SERIES]


def _lexicon(tables_dir, name):
    return {r["word"]: (r["polarity"], r["subjectivity"]) for r in ref.rows(tables_dir, name)}


def test_lexicon_diff(spark, tables_dir):
    old, new = _lexicon(tables_dir, "sentiment_lexicon"), _lexicon(tables_dir, "sentiment_lexicon_next")
    want = Counter()
    for p in _points(tables_dir):
        (p1, s1), (p2, s2) = ref.score(p["text"], old), ref.score(p["text"], new)
        pairs = [("polarity", ref.polarity_label(p1), ref.polarity_label(p2))]
        pairs.append(("subjectivity", ref.subjectivity_label(s1), ref.subjectivity_label(s2)))
        want.update((_utc(p["point_time"]).astimezone(timezone.utc).date(), *x) for x in pairs if x[1] != x[2])
    got = dashboard.lexicon_diff(spark, tables_dir).collect()
    assert {_key(r, "day", "label_kind", "old_label", "new_label"): r["points"] for r in got} == want


def test_suggested_words(spark, tables_dir):
    lexicon = _lexicon(tables_dir, "sentiment_lexicon")
    moods = defaultdict(list)
    for p in _points(tables_dir):
        words = set(ref.tokens(p["text"]))
        if words & set(lexicon):
            for w in words - set(lexicon) - {"very", "not", "no", "never"}:
                moods[w].append(ref.score(p["text"], lexicon)[0])
    got = {r["token"]: r for r in dashboard.suggest_lexicon_words(spark, tables_dir).collect()}
    assert set(got) == set(moods)
    for word, values in moods.items():
        r = got[word]
        assert _key(r, "posts", "positive", "negative") == (len(values), sum(v > 0 for v in values), sum(v < 0 for v in values))
        assert r["avg_polarity"] == pytest.approx(sum(values) / len(values), abs=1e-9)


def test_replay_latency(spark, tables_dir):
    writes = sorted(ref.rows(tables_dir, "load_batches"), key=lambda b: (b["stored_at"], b["write_id"]))
    landed = {_key(m, "msg_partition", "msg_offset"): m["published_at"] for m in ref.rows(tables_dir, "scored_topic")}
    accepted = {_key(r, "msg_partition", "msg_offset") for r in loader.load_scored_points(spark, tables_dir).collect()}
    delays = defaultdict(list)
    for part, offset in accepted:
        for b in writes:
            if b["msg_partition"] == part and b["first_offset"] <= offset <= b["last_offset"]:
                delays[b["batch_id"]].append((b["stored_at"] - landed[part, offset]).total_seconds())
                break
    got = {r["batch_id"]: r for r in loader.scored_log_replay_latency(spark, tables_dir).collect()}
    assert set(got) == set(delays)
    for batch, values in delays.items():
        assert got[batch]["points"] == len(values) and got[batch]["max_delay"] == pytest.approx(max(values))
        assert got[batch]["avg_delay"] == pytest.approx(sum(values) / len(values))


def test_search_index(spark, tables_dir, scratch):
    path = os.path.join(scratch, "index")
    got = plans.search_index(spark, tables_dir, path).collect()
    points = ref.rows(tables_dir, "sentiment_points")
    want = {(w, p["write_seq"]): n for p in points for w, n in Counter(ref.tokens(p["text"])).items()}
    assert len(got) == len(want) and {_key(r, "token", "write_seq"): r["occurrences"] for r in got} == want
    index = search.read_index(spark, path)
    found = search.find_posts(index, ["Hawks", "the"], "Negative")
    full = post_search(tables.points(spark, tables_dir), ["hawks", "the"], "Negative").select("write_seq")
    assert sorted(found.collect()) == sorted(full.collect())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(token,hawks)" in plan


def test_merging_the_scored_log(spark, tables_dir, scratch):
    fields = ["measurement", "point_time", "polarity_cat", "subjectivity_cat", "polarity_val", "subjectivity_val", "text"]
    want = {}
    for p in sorted(ref.rows(tables_dir, "sentiment_points"), key=lambda p: p["write_seq"]):
        want[_key(p, *fields[:4])] = _key(p, *fields[4:])
    landed = {_key(m, "msg_partition", "msg_offset"): m for m in ref.rows(tables_dir, "scored_topic")}
    loaded = loader.load_scored_points(spark, tables_dir, load_time="1900-01-01T00:00:00Z").collect()
    for r in sorted(loaded, key=lambda r: (landed[r[0], r[1]]["published_at"], r[0], r[1])):
        time = _utc(r["point_time"])
        time = landed[r[0], r[1]]["published_at"] if time.year == 1900 else time
        want[r["measurement"], time, r["polarity_cat"], r["subjectivity_cat"]] = _key(r, *fields[4:])
    want = {(k[0], _utc(k[1]), *k[2:]): v for k, v in want.items()}

    def content(df):
        rows = df.select(*fields).collect()
        found = {(r[0], _utc(r[1]), r[2], r[3]): tuple(r[4:]) for r in rows}
        assert len(found) == len(rows)
        return found

    base = os.path.join(scratch, "series")
    assert content(plans.merge_scored_log(spark, tables_dir, base)) == want
    assert spark.read.parquet(f"{base}/rejects").count() == loader.load_rejects(spark, tables_dir).count()
    store.merge(tables.scored_topic(spark, tables_dir), base, SERIES)
    assert content(store.read_points(spark, base)) == want
