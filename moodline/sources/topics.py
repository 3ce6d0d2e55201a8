"""Decoding of message-log records (raw posts and scored posts).

A log record carries ``msg_partition``, ``msg_offset``, ``published_at``, a
``msg_key`` that producers never set, and ``msg_value``: UTF-8 JSON bytes.
Bytes that are not valid UTF-8 are repaired to U+FFFD before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.jsonval import (
    fields_as_written_sql,
    is_json_null,
    is_json_number,
    json_number,
    json_string,
    json_text,
    keep_last_of_repeated_keys,
    object_fields_sql,
    parse_whole_json,
    sql_literal,
)

# Fields of a scored-post message, in encoding order.
SCORED_FIELDS = ["text", "ts", "polarity_v", "polarity", "subjectivity_v", "subjectivity"]

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def message_text(value: Column) -> Column:
    """Cast message bytes to a string, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_raw_posts(df: DataFrame) -> DataFrame:
    """Raw-post messages -> msg_partition, msg_offset, published_at, text, created_at.

    A JSON string gives its value, any other non-null value its JSON text.
    The key is discarded. A value that is empty, invalid or not a JSON
    object gives NULL text and created_at; nothing is dropped.
    """
    from moodline.operators.fence import evaluate_once

    keys = ["msg_partition", "msg_offset", "published_at"]
    fields = ["text", "created_at"]
    keep_last_of_repeated_keys(df)
    pair, whole = parse_whole_json("__text").values()
    staged = evaluate_once(df, keys, {"__text": message_text(F.col("msg_value"))})
    staged = evaluate_once(staged, keys + ["__text"], {"__pair": F.expr(pair)})
    staged = evaluate_once(staged, keys + ["__text"], {"__obj": F.expr(object_fields_sql(f"({whole})", fields))})
    written = fields_as_written_sql("__text", "__obj", fields)
    return evaluate_once(staged, keys, {f: F.expr(json_text(f"__obj.{f}", f"({written}).{f}")) for f in fields})


def decode_scored_messages(df: DataFrame) -> DataFrame:
    """Scored-post messages -> typed fields plus the facts the loader needs.

    Adds ``utf8_ok`` (bytes were valid UTF-8), ``json_ok`` (valid JSON),
    ``is_object``, string fields (``text``, ``ts``, ``polarity``,
    ``subjectivity``: a string's value or other JSON text), number fields
    (``polarity_v``, ``subjectivity_v``: JSON numbers only), and per score
    its ``*_state``: 'absent', 'null', 'number', 'numeric_text' or 'other',
    with ``*_num`` its numeric reading.
    """
    from moodline.operators.fence import evaluate_once

    cols = list(df.columns)
    keep_last_of_repeated_keys(df)
    pair, whole = parse_whole_json("CAST(msg_value AS STRING)").values()
    staged = evaluate_once(
        df,
        cols,
        {
            "__utf8_ok": F.expr("coalesce(is_valid_utf8(CAST(msg_value AS STRING)), false)"),
            "__pair": F.expr(f"CASE WHEN is_valid_utf8(CAST(msg_value AS STRING)) THEN {pair} END"),
        },
    )
    staged = evaluate_once(staged, cols + ["__utf8_ok"], {"__v": F.expr(whole)})
    staged = evaluate_once(staged, cols + ["__utf8_ok", "__v"], {"__obj": F.expr(object_fields_sql("__v", SCORED_FIELDS))})
    text_fields = ["text", "ts", "polarity", "subjectivity"]
    written = fields_as_written_sql("CAST(msg_value AS STRING)", "__obj", text_fields)

    def state(name: str) -> str:
        v = f"__obj.{name}"
        return (
            f"CASE WHEN __obj IS NULL THEN CAST(NULL AS STRING) WHEN {v} IS NULL THEN 'absent' "
            f"WHEN {is_json_null(v)} THEN 'null' WHEN {is_json_number(v)} THEN 'number' "
            f"WHEN schema_of_variant({v}) = 'STRING' AND variant_get({v}, '$', 'string') RLIKE {sql_literal(_DECIMAL_TEXT)} "
            f"THEN 'numeric_text' ELSE 'other' END"
        )

    def numeric(name: str) -> str:
        v = f"__obj.{name}"
        return f"coalesce({json_number(v)}, try_cast({json_string(v)} AS DOUBLE))"

    sql = {
        "utf8_ok": "__utf8_ok",
        "json_ok": "__v IS NOT NULL",
        "is_object": "__obj IS NOT NULL",
        "text": json_text("__obj.text", f"({written}).text"),
        "ts": json_text("__obj.ts", f"({written}).ts"),
        "polarity_v": json_number("__obj.polarity_v"),
        "polarity": json_text("__obj.polarity", f"({written}).polarity"),
        "subjectivity_v": json_number("__obj.subjectivity_v"),
        "subjectivity": json_text("__obj.subjectivity", f"({written}).subjectivity"),
        "polarity_state": state("polarity_v"),
        "polarity_num": numeric("polarity_v"),
        "subjectivity_state": state("subjectivity_v"),
        "subjectivity_num": numeric("subjectivity_v"),
    }
    return evaluate_once(staged, cols, {name: F.expr(text) for name, text in sql.items()})
