"""Plain-Python statements of the pipeline rules, row by row.

They re-derive every answer from the raw table rows with the standard
library only, so the Spark plans can be checked against an independent,
obviously-correct version.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pyarrow.parquet as pq

WS = " \t\n\x0b\f\r"
URL = re.compile(r"http[^ \t\n\x0b\f\r]+")
WS_RUN = re.compile(r"[ \t\n\x0b\f\r]+")
TOKEN = re.compile(r"[a-z]+(?:'[a-z]+)?")
TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
CLOCK = datetime(2027, 1, 1, tzinfo=timezone.utc)


def rows(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac or ".")[1:7].ljust(6, "0")) if frac else 0
        value = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), micros, tzinfo=timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        value -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def clean(text: str) -> str:
    return WS_RUN.sub(" ", URL.sub("", text))


def tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def mean6(values: list[Fraction]) -> float:
    if not values:
        return 0.0
    q = sum(values, Fraction(0)) / len(values) * 1_000_000
    k = (abs(q) + Fraction(1, 2)).__floor__()
    return (k if q >= 0 else -k) / 1_000_000


def score(text: str, lexicon: dict[str, tuple[int, int]]) -> tuple[float, float]:
    toks = tokens(text)
    ps, ss = [], []
    for i, t in enumerate(toks):
        if t not in lexicon:
            continue
        p, s = Fraction(lexicon[t][0], 1000), Fraction(lexicon[t][1], 1000)
        prev = toks[i - 1] if i >= 1 else None
        prev2 = toks[i - 2] if i >= 2 else None
        boosted = prev == "very"
        if boosted:
            p = max(Fraction(-1), min(Fraction(1), p * Fraction(13, 10)))
            s = max(Fraction(0), min(Fraction(1), s * Fraction(13, 10)))
        if prev in ("not", "no", "never") or (boosted and prev2 in ("not", "no", "never")):
            p = p * Fraction(-1, 2)
        ps.append(p)
        ss.append(s)
    return mean6(ps), mean6(ss)


def polarity_label(v: float) -> str:
    return "Positive" if v > 0 else ("Neutral" if v == 0 else "Negative")


def subjectivity_label(v: float) -> str:
    return "Subjective" if v >= 0.5 else "Objective"


def lexicon_of(tables_dir: str) -> dict[str, tuple[int, int]]:
    return {r["word"]: (r["polarity"], r["subjectivity"]) for r in rows(tables_dir, "sentiment_lexicon")}


def _object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def feed_event(line: str):
    """(parsed, fields) of one landed feed line under the feed-event rules."""
    env = _object(line)
    if env is None:
        return None
    commit = env.get("commit") if isinstance(env.get("commit"), dict) else None
    record = commit.get("record") if commit is not None and isinstance(commit.get("record"), dict) else None

    def s(obj, key):
        return obj.get(key) if obj is not None and isinstance(obj.get(key), str) else None

    if record is None:
        text = langs = None
        text_state = langs_state = None
    else:
        if "text" not in record:
            text, text_state = "", "absent"
        elif isinstance(record["text"], str):
            text, text_state = record["text"], "string"
        else:
            text, text_state = None, "other"
        if "langs" not in record:
            langs, langs_state = [], "absent"
        elif record["langs"] is None:
            langs, langs_state = None, "null"
        elif isinstance(record["langs"], list) and all(isinstance(x, str) for x in record["langs"]):
            langs, langs_state = record["langs"], "array"
        else:
            langs, langs_state = None, "other"
    return {
        "did": s(env, "did"),
        "kind": s(env, "kind"),
        "operation": s(commit, "operation"),
        "collection": s(commit, "collection"),
        "record": record is not None,
        "text": text,
        "text_state": text_state,
        "langs": langs,
        "langs_state": langs_state,
        "created_at": s(record, "createdAt"),
    }


def drop_reason(line: str) -> str:
    e = feed_event(line)
    if e is None:
        return "malformed"
    if e["kind"] != "commit":
        return "not_commit"
    if e["operation"] != "create":
        return "not_create"
    if e["collection"] != "app.bsky.feed.post":
        return "other_collection"
    if not e["record"]:
        return "no_record"
    if e["text_state"] == "other":
        return "bad_text"
    if "nba" not in e["text"].lower():
        return "no_keyword"
    if not (e["langs"] and "en" in e["langs"]):
        return "not_english"
    return "kept"


def json_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def raw_post(value: bytes | None):
    """(text, created_at) of a raw-post message."""
    if value is None:
        return None, None
    obj = _object(value.decode("utf-8", errors="replace"))
    if obj is None:
        return None, None
    return json_text(obj.get("text")), json_text(obj.get("created_at"))


def loader_row(value: bytes | None):
    """(reason, point fields) of one scored message."""
    if value is None:
        return "not_json", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None

    def num(key):
        if key not in obj:
            return True, 0.0
        v = obj[key]
        if isinstance(v, bool) or v is None:
            return False, None
        if isinstance(v, (int, float)):
            return True, float(v)
        if isinstance(v, str) and DECIMAL.fullmatch(v):
            return True, float(v)
        return False, None

    okp, p = num("polarity_v")
    oks, s = num("subjectivity_v")
    if not (okp and oks):
        return "bad_score", None
    pol = obj.get("polarity")
    sub = obj.get("subjectivity")
    return None, {
        "measurement": "feed_post",
        "point_time": parse_time(json_text(obj.get("ts"))) or CLOCK,
        "polarity_cat": "Neutral" if pol is None else json_text(pol),
        "subjectivity_cat": "Objective" if sub is None else json_text(sub),
        "polarity_val": p,
        "subjectivity_val": s,
        "text": "" if obj.get("text") is None else json_text(obj.get("text")),
    }
