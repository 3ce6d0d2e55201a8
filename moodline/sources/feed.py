"""Decoding of landed feed events.

A landed line is one JSON event of the post feed. It is parsed once into a
VARIANT (never with an inferred schema) and cast level by level to the
declared feed-event shape::

    {did, kind, commit: {operation, collection, record: {text, langs, createdAt}}}

Each level is NULL when the JSON at that place is not an object, so a cut
line, a bare ``null``, an array or a line starting with a byte-order mark
simply yields ``parsed = false`` instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.jsonval import (
    is_json_null,
    is_string_array,
    json_integer,
    json_string,
    keep_last_of_repeated_keys,
    object_fields_sql,
    parse_whole_json,
    string_elements,
)

# Declared feed-event shape, one struct per object level.
ENVELOPE_FIELDS = ["did", "kind", "time_us", "commit"]
COMMIT_FIELDS = ["operation", "collection", "rkey", "record"]
RECORD_FIELDS = ["text", "langs", "createdAt"]

# Columns of a decoded feed event.
DECODED_COLUMNS = [
    "parsed",
    "did",
    "kind",
    "time_us",
    "operation",
    "collection",
    "rkey",
    "record_is_object",
    "text_state",
    "text",
    "langs_state",
    "langs",
    "declared",
    "created_at",
]


def _text_state(r: str) -> str:
    """'absent', 'string' or 'other' for record.text of an object record."""
    v = f"{r}.text"
    return (
        f"CASE WHEN {r} IS NULL THEN CAST(NULL AS STRING) WHEN {v} IS NULL THEN 'absent' "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN 'string' ELSE 'other' END"
    )


def _langs_state(r: str) -> str:
    """'absent', 'null', 'array' (of strings) or 'other' for record.langs."""
    v = f"{r}.langs"
    return (
        f"CASE WHEN {r} IS NULL THEN CAST(NULL AS STRING) WHEN {v} IS NULL THEN 'absent' "
        f"WHEN {is_json_null(v)} THEN 'null' WHEN coalesce({is_string_array(v)}, false) THEN 'array' "
        f"ELSE 'other' END"
    )


def decoded_fields(env: str, commit: str, record: str) -> dict[str, Column]:
    """The decoded feed-event fields from the three object levels (SQL references)."""
    sql = {
        "parsed": f"{env} IS NOT NULL",
        "did": json_string(f"{env}.did"),
        "kind": json_string(f"{env}.kind"),
        "time_us": json_integer(f"{env}.time_us"),
        "operation": json_string(f"{commit}.operation"),
        "collection": json_string(f"{commit}.collection"),
        "rkey": json_string(f"{commit}.rkey"),
        "record_is_object": f"{record} IS NOT NULL",
        "text_state": _text_state(record),
        "text_v": f"{record}.text",
        "langs_state": _langs_state(record),
        "langs_v": f"{record}.langs",
        "declared": string_elements(f"{record}.langs"),
        "created_at": json_string(f"{record}.createdAt"),
    }
    return {name: F.expr(text) for name, text in sql.items()}


def _finish(staged: DataFrame, passthrough: list[str]) -> DataFrame:
    text = F.expr(
        "CASE WHEN text_state = 'string' THEN variant_get(text_v, '$', 'string') "
        "WHEN text_state = 'absent' THEN '' END"
    )
    langs = F.expr(
        "CASE WHEN langs_state = 'array' THEN try_variant_get(langs_v, '$', 'array<string>') "
        "WHEN langs_state = 'absent' THEN CAST(array() AS array<string>) END"
    )
    return staged.select(
        *passthrough,
        "parsed",
        "did",
        "kind",
        "time_us",
        "operation",
        "collection",
        "rkey",
        "record_is_object",
        "text_state",
        text.alias("text"),
        "langs_state",
        langs.alias("langs"),
        "declared",
        "created_at",
    )


def decode_feed(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Append the decoded feed-event columns to each landed line.

    ``text`` is record.text when it is a JSON string, '' when the key is
    absent and NULL otherwise; ``langs`` is the array when it holds strings,
    [] when absent and NULL otherwise; ``declared`` holds the strings of any
    array. Values are kept exactly. Each line is
    parsed once, however many fields later steps test.
    """
    from moodline.operators.fence import evaluate_once

    passthrough = [c for c in df.columns]
    # One level per step, each behind the fence: the line is parsed once and
    # every object level is cast once, however many fields read it.
    keep_last_of_repeated_keys(df)
    pair, whole = parse_whole_json(f"`{line_col}`").values()
    staged = evaluate_once(df, passthrough, {"__pair": F.expr(pair)})
    staged = evaluate_once(staged, passthrough, {"__env": F.expr(object_fields_sql(f"({whole})", ENVELOPE_FIELDS))})
    staged = evaluate_once(staged, passthrough + ["__env"], {"__commit": F.expr(object_fields_sql("__env.commit", COMMIT_FIELDS))})
    staged = evaluate_once(
        staged, passthrough + ["__env", "__commit"], {"__record": F.expr(object_fields_sql("__commit.record", RECORD_FIELDS))}
    )
    staged = evaluate_once(staged, passthrough, decoded_fields("__env", "__commit", "__record"))
    return _finish(staged, passthrough)
