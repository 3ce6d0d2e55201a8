"""Each job against a plain-Python derivation from the raw table rows."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import timezone

import pytest

from moodline.plans import extractor, loader, processor, rawlog
from tests import expected as ref


def _utc(ts):
    return None if ts is None else ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def test_extract_feed_posts(spark, tables_dir):
    got = {r["line_id"]: (r["text"], r["created_at"]) for r in extractor.extract_feed_posts(spark, tables_dir).collect()}
    want = {}
    for r in ref.rows(tables_dir, "feed_lines"):
        if ref.drop_reason(r["line"]) == "kept":
            e = ref.feed_event(r["line"])
            want[r["line_id"]] = (e["text"], e["created_at"])
    assert got == want


def test_feed_scan(spark, tables_dir):
    got = {r["line_id"]: r for r in extractor.feed_scan(spark, tables_dir).collect()}
    lines = ref.rows(tables_dir, "feed_lines")
    assert len(got) == len(lines)
    for r in lines:
        e = ref.feed_event(r["line"])
        g = got[r["line_id"]]
        if e is None:
            assert not g["parsed"] and g["kind"] is None and g["text"] is None and g["langs"] is None
            continue
        assert g["parsed"]
        for key in ("did", "kind", "operation", "collection", "created_at", "text"):
            assert g[key] == e[key], (r["line_id"], key)
        assert (None if g["langs"] is None else list(g["langs"])) == e["langs"], r["line_id"]


def test_feed_drop_reasons(spark, tables_dir):
    got = {r["reason"]: r["lines"] for r in extractor.feed_drop_reasons(spark, tables_dir).collect()}
    want = Counter(ref.drop_reason(r["line"]) for r in ref.rows(tables_dir, "feed_lines"))
    assert got == dict(want)
    assert got["kept"] == extractor.extract_feed_posts(spark, tables_dir).count()


def test_feed_language_mix(spark, tables_dir):
    got = {r["langs_text"]: (r["posts"], r["kept"]) for r in extractor.feed_language_mix(spark, tables_dir).collect()}
    want: dict[str, list[int]] = {}
    for r in ref.rows(tables_dir, "feed_lines"):
        reason = ref.drop_reason(r["line"])
        if reason not in ("kept", "not_english"):
            continue
        e = ref.feed_event(r["line"])
        key = {"array": None, "absent": "<missing>", "null": "<null>"}.get(e["langs_state"], "<other>")
        if e["langs_state"] == "array":
            key = ",".join(e["langs"])
        slot = want.setdefault(key, [0, 0])
        slot[0] += 1
        slot[1] += reason == "kept"
    assert got == {k: tuple(v) for k, v in want.items()}


def test_text_preview_keeps_code_points(spark, tables_dir):
    got = {r["line_id"]: r["preview"] for r in extractor.text_preview(spark, tables_dir).collect()}
    for r in ref.rows(tables_dir, "feed_lines"):
        if ref.drop_reason(r["line"]) == "kept":
            assert got[r["line_id"]] == ref.feed_event(r["line"])["text"][:40] + "..."


def test_raw_topic_scan(spark, tables_dir):
    got = {(r["msg_partition"], r["msg_offset"]): (r["text"], r["created_at"]) for r in processor.raw_topic_scan(spark, tables_dir).collect()}
    msgs = ref.rows(tables_dir, "raw_topic")
    assert len(got) == len(msgs)
    for m in msgs:
        assert got[(m["msg_partition"], m["msg_offset"])] == ref.raw_post(m["msg_value"]), m


def test_timed_posts(spark, tables_dir):
    got = {(r["msg_partition"], r["msg_offset"]): (r["ts"], r["ts_imputed"]) for r in processor.timed_posts(spark, tables_dir).collect()}
    for m in ref.rows(tables_dir, "raw_topic"):
        _, created = ref.raw_post(m["msg_value"])
        parsed = ref.parse_time(created)
        ts, imputed = got[(m["msg_partition"], m["msg_offset"])]
        assert imputed == (parsed is None), (created, ts)
        assert _utc(ts) == (parsed or ref.CLOCK), (created, ts)


def _expected_scored(tables_dir):
    lexicon = ref.lexicon_of(tables_dir)
    out = {}
    for m in ref.rows(tables_dir, "raw_topic"):
        text, created = ref.raw_post(m["msg_value"])
        if text is None:
            continue
        cleaned = ref.clean(text)
        if cleaned == "":
            continue
        p, s = ref.score(cleaned, lexicon)
        ts = ref.parse_time(created) or ref.CLOCK
        out[(m["msg_partition"], m["msg_offset"])] = (
            cleaned, ts, p, ref.polarity_label(p), s, ref.subjectivity_label(s)
        )
    return out


def test_score_raw_topic(spark, tables_dir):
    want = _expected_scored(tables_dir)
    got = {
        (r["msg_partition"], r["msg_offset"]): (
            r["text"], _utc(r["ts"]), r["polarity_v"], r["polarity"], r["subjectivity_v"], r["subjectivity"]
        )
        for r in processor.score_raw_topic(spark, tables_dir).collect()
    }
    assert got == want


def test_processor_drop_counts(spark, tables_dir):
    got = processor.processor_drop_counts(spark, tables_dir).collect()[0].asDict()
    null_text = empty = kept = imputed = 0
    msgs = ref.rows(tables_dir, "raw_topic")
    for m in msgs:
        text, created = ref.raw_post(m["msg_value"])
        if text is None:
            null_text += 1
        elif ref.clean(text) == "":
            empty += 1
        else:
            kept += 1
            imputed += ref.parse_time(created) is None
    assert got == {"messages": len(msgs), "null_text": null_text, "empty_after_clean": empty, "kept": kept, "imputed_time": imputed}


def _expected_loader(tables_dir):
    seen = {}
    for m in ref.rows(tables_dir, "scored_topic"):
        seen[(m["msg_partition"], m["msg_offset"])] = m["msg_value"]
    return {k: ref.loader_row(v) for k, v in seen.items()}


def test_load_scored_points_rejects_and_stats(spark, tables_dir):
    want = _expected_loader(tables_dir)
    points = {(r["msg_partition"], r["msg_offset"]): r.asDict() for r in loader.load_scored_points(spark, tables_dir).collect()}
    rejects = {(r["msg_partition"], r["msg_offset"]): r["reason"] for r in loader.load_rejects(spark, tables_dir).collect()}
    assert rejects == {k: reason for k, (reason, _) in want.items() if reason}
    assert set(points) == {k for k, (reason, _) in want.items() if reason is None}
    for k, p in points.items():
        expected = want[k][1]
        for field, value in expected.items():
            actual = _utc(p[field]) if field == "point_time" else p[field]
            assert actual == value, (k, field, actual, value)
    stats = loader.load_stats(spark, tables_dir).collect()[0]
    assert (stats["processed"], stats["failed"]) == (len(points), len(rejects))


def test_feed_to_points_matches_rows_scored_by_hand(spark, tables_dir):
    lexicon = ref.lexicon_of(tables_dir)
    want = {}
    for r in ref.rows(tables_dir, "feed_lines"):
        if ref.drop_reason(r["line"]) != "kept":
            continue
        e = ref.feed_event(r["line"])
        cleaned = ref.clean(e["text"])
        if cleaned == "":
            continue
        p, s = ref.score(cleaned, lexicon)
        ts = ref.parse_time(e["created_at"]) or ref.CLOCK
        ts = ts.replace(microsecond=ts.microsecond // 1000 * 1000)
        want[r["line_id"]] = (ts, ref.polarity_label(p), ref.subjectivity_label(s), p, s, cleaned)
    got = {
        r["line_id"]: (_utc(r["point_time"]), r["polarity_cat"], r["subjectivity_cat"], r["polarity_val"], r["subjectivity_val"], r["text"])
        for r in loader.feed_to_points(spark, tables_dir).collect()
    }
    assert got == want


def test_custom_scorer_hook_reproduces_the_builtin_scorer(spark, tables_dir):
    custom = {(r["msg_partition"], r["msg_offset"]): (r["polarity_v"], r["subjectivity_v"], r["polarity"]) for r in processor.custom_scorer(spark, tables_dir).collect()}
    builtin = {(r["msg_partition"], r["msg_offset"]): (r["polarity_v"], r["subjectivity_v"], r["polarity"]) for r in processor.score_posts(spark, tables_dir).collect()}
    assert custom == builtin


def test_late_arrivals_brute_force(spark, tables_dir):
    msgs = []
    for m in ref.rows(tables_dir, "raw_topic"):
        ts = ref.parse_time(ref.raw_post(m["msg_value"])[1])
        if ts is not None:
            msgs.append((m["published_at"], m["msg_partition"], m["msg_offset"], ts))
    msgs.sort(key=lambda x: (x[0], x[1], x[2]))
    want, best = {}, None
    for pub, part, off, ts in msgs:
        if best is not None and (best - ts).total_seconds() > 10:
            want[(part, off)] = (ts, best, (best - ts).total_seconds())
        best = ts if best is None else max(best, ts)
    got = {
        (r["msg_partition"], r["msg_offset"]): (_utc(r["ts"]), _utc(r["max_ts_before"]), r["lag_seconds"])
        for r in rawlog.late_arrivals(spark, tables_dir).collect()
    }
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == want[k][1]
        assert got[k][2] == pytest.approx(want[k][2], abs=1e-6)


def test_arrival_lag_quantiles_within_rank_error(spark, tables_dir):
    per_day: dict = {}
    for m in ref.rows(tables_dir, "raw_topic"):
        ts = ref.parse_time(ref.raw_post(m["msg_value"])[1])
        if ts is None:
            continue
        lag = (m["published_at"] - ts).total_seconds()
        per_day.setdefault(m["published_at"].astimezone(timezone.utc).date(), []).append(lag)
    got = {r["day"]: r for r in rawlog.arrival_lag_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(per_day)
    for day, lags in per_day.items():
        lags.sort()
        n = len(lags)
        assert got[day]["messages"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(lags) if abs(v - got[day][col]) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9, (day, col)


def test_author_activity(spark, tables_dir):
    got = {r["did"]: (r["lines"], r["distinct_lines"], r["kept_posts"]) for r in extractor.author_activity(spark, tables_dir).collect()}
    want: dict[str, list] = {}
    for r in ref.rows(tables_dir, "feed_lines"):
        e = ref.feed_event(r["line"])
        if e is None or e["did"] is None:
            continue
        slot = want.setdefault(e["did"], [0, set(), 0])
        slot[0] += 1
        slot[1].add(r["line"])
        slot[2] += ref.drop_reason(r["line"]) == "kept"
    assert got == {k: (v[0], len(v[1]), v[2]) for k, v in want.items()}


def test_scored_topic_scan(spark, tables_dir):
    got = {(r["msg_partition"], r["msg_offset"]): r for r in loader.scored_topic_scan(spark, tables_dir).collect()}
    seen = {(m["msg_partition"], m["msg_offset"]): m["msg_value"] for m in ref.rows(tables_dir, "scored_topic")}
    assert set(got) == set(seen)
    for key, value in seen.items():
        g = got[key]
        obj = None
        if value is not None:
            try:
                parsed = json.loads(value.decode("utf-8"))
                obj = parsed if isinstance(parsed, dict) else None
            except (UnicodeDecodeError, ValueError):
                obj = None
        assert g["is_object"] == (obj is not None), key
        obj = obj or {}
        for field in ("text", "ts", "polarity", "subjectivity"):
            assert g[field] == ref.json_text(obj.get(field)), (key, field)
        for field in ("polarity_v", "subjectivity_v"):
            v = obj.get(field)
            want = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            assert g[field] == want, (key, field)


def test_feed_sentiment_per_minute(spark, tables_dir):
    lexicon = ref.lexicon_of(tables_dir)
    windows: dict = {}
    for r in ref.rows(tables_dir, "feed_lines"):
        if ref.drop_reason(r["line"]) != "kept":
            continue
        e = ref.feed_event(r["line"])
        cleaned = ref.clean(e["text"])
        if cleaned == "":
            continue
        p, s = ref.score(cleaned, lexicon)
        ts = ref.parse_time(e["created_at"]) or ref.CLOCK
        start = ts.replace(second=0, microsecond=0)
        windows.setdefault(start, []).append((p, s))
    got = {_utc(r["window_start"]): (r["posts"], r["avg_polarity"], r["avg_subjectivity"]) for r in loader.feed_sentiment_per_minute(spark, tables_dir).collect()}
    assert set(got) == set(windows)
    for start, scores in windows.items():
        n, ap, asub = got[start]
        assert n == len(scores)
        assert ap == pytest.approx(sum(p for p, _ in scores) / n, abs=1e-12)
        assert asub == pytest.approx(sum(s for _, s in scores) / n, abs=1e-12)


def test_rescore_points(spark, tables_dir):
    from moodline.plans import dashboard

    lexicon = ref.lexicon_of(tables_dir)
    want = {}
    for r in ref.rows(tables_dir, "sentiment_points"):
        p, s = ref.score(r["text"] or "", lexicon)
        lp, ls = ref.polarity_label(p), ref.subjectivity_label(s)
        if lp != r["polarity_cat"] or ls != r["subjectivity_cat"]:
            want[r["write_seq"]] = (lp, ls, p, s)
    got = {r["write_seq"]: (r["new_polarity"], r["new_subjectivity"], r["new_polarity_v"], r["new_subjectivity_v"]) for r in dashboard.rescore_points(spark, tables_dir).collect()}
    assert got == want


def test_approximate_daily_figures_stay_within_their_bounds(spark, tables_dir):
    from moodline.plans import dashboard

    per_day: dict = {}
    for r in ref.rows(tables_dir, "sentiment_points"):
        if r["measurement"] != "feed_post":
            continue
        per_day.setdefault(r["point_time"].astimezone(timezone.utc).date(), []).append(r)
    distinct = {r["day"]: r for r in dashboard.approx_distinct_texts(spark, tables_dir).collect()}
    quantiles = {r["day"]: r for r in dashboard.approx_polarity_quantiles(spark, tables_dir).collect()}
    assert set(distinct) == set(per_day) == set(quantiles)
    for day, pts in per_day.items():
        exact = len({p["text"] for p in pts})
        assert distinct[day]["posts"] == len(pts) == quantiles[day]["posts"]
        assert abs(distinct[day]["distinct_texts"] - exact) <= 0.05 * exact
        values = sorted(p["polarity_val"] for p in pts)
        n = len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == quantiles[day][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (day, col)


def test_keyword_matches(spark, tables_dir):
    import re

    want: Counter = Counter()
    for r in ref.rows(tables_dir, "feed_lines"):
        if ref.drop_reason(r["line"]) != "kept":
            continue
        text = ref.feed_event(r["line"])["text"].lower()
        if re.search(r"(^|[^a-z0-9_])#nba($|[^a-z0-9_])", text):
            want["hashtag"] += 1
        elif "nba" in ref.tokens(text):
            want["word"] += 1
        elif re.search(r"http[^ \t\n\x0b\f\r]*nba", text):
            want["url"] += 1
        else:
            want["inside_word"] += 1
    got = {r["match_kind"]: r["posts"] for r in extractor.keyword_matches(spark, tables_dir).collect()}
    assert got == dict(want)
