"""Type-aware access to JSON values held as Spark VARIANT.

Feed events and scored messages are parsed once with ``try_parse_json``.
The helpers below then answer the questions the pipeline needs without
parsing again: is a value an object, is a field absent or JSON ``null``,
is it a string or a number, and what is its JSON text.

A field read through :func:`object_fields` is SQL ``NULL`` when the key is
absent and a VARIANT holding JSON ``null`` when the key is present with a
null value; the helpers keep that distinction.

Helpers take the SQL text of a VARIANT expression (such as ``__obj.text``)
and return SQL text, so a whole decoded record is one expression per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def sql_literal(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# schema_of_variant names of JSON numbers.
NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse_whole_json(text: str) -> dict[str, str]:
    """Two steps, as SQL by column name, that turn a whole text into a VARIANT or NULL.

    The parser stops after the first value and would accept text behind it.
    The text is therefore parsed as the first of two array elements: only if
    it is exactly one JSON value does the closing mark come second.
    """
    return {
        "__pair": f"try_variant_get(try_parse_json(concat('[', {text}, ',\"#end\"]')), '$', 'array<variant>')",
        "__json": "CASE WHEN size(__pair) = 2 AND try_variant_get(__pair[1], '$', 'string') = '#end' THEN __pair[0] END",
    }


def keep_last_of_repeated_keys(df: DataFrame) -> None:
    """Let JSON objects repeat a key, the last value counting, as JSON parsers commonly do."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def object_fields_sql(value: str, fields: list[str]) -> str:
    """A VARIANT cast to a struct of VARIANT fields, or NULL if it is not an object.

    Keys are matched exactly (case-sensitive); absent keys give SQL NULL.
    """
    spec = ", ".join(f"`{name}`: variant" for name in fields)
    return f"try_variant_get({value}, '$', 'struct<{spec}>')"


def object_fields(value: Column, fields: list[str]) -> Column:
    spec = ", ".join(f"`{name}`: variant" for name in fields)
    return F.try_variant_get(value, "$", f"struct<{spec}>")


def is_json_null(v: str) -> str:
    """True when the value is present and is JSON null."""
    return f"({v} IS NOT NULL AND is_variant_null({v}))"


def json_string(v: str) -> str:
    """The value when it is a JSON string, else NULL (numbers are not strings)."""
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"


#: Two characters that no valid text uses; they mark where a number begins and ends.
NUMBER_MARKS = "\ufdd0", "\ufdd1"


def fields_as_written_sql(text: str, obj: str, fields: list[str]) -> str:
    """The JSON text of those fields of an object that are no strings, as a struct of strings.

    A parsed number has lost its spelling (``1.50`` becomes ``1.5``). The
    numbers of the message are therefore put in quotes, between two marks,
    and the message is read once more. Only messages with such a field take
    this step; others give NULL. ``json_text`` removes the marks.
    """
    begin, end = NUMBER_MARKS
    strings_and_numbers = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
    marked = f"replace({text}, '{begin}', {sql_literal(chr(92) + 'ufdd0')})"
    marked = f"regexp_replace({marked}, {sql_literal(strings_and_numbers)}, '$1{begin}$2{end}')"
    for old, new in ((begin + end, ""), (begin, f'"{begin}'), (end, f'{end}"')):
        marked = f"replace({marked}, '{old}', '{new}')"
    other = " OR ".join(
        f"({obj}.{f} IS NOT NULL AND NOT is_variant_null({obj}.{f}) AND schema_of_variant({obj}.{f}) <> 'STRING')" for f in fields
    )
    schema = ", ".join(f"{f} STRING" for f in fields)
    return f"CASE WHEN {other} THEN from_json({marked}, '{schema}') END"


def json_text(v: str, written: str) -> str:
    """A JSON string's value, or the JSON text of any other non-null value.

    ``written`` is the field in the struct of :func:`fields_as_written_sql`.
    """
    plain, (begin, end) = written, NUMBER_MARKS
    for mark in (f'"{begin}', f'{end}"', begin, end):
        plain = f"replace({plain}, '{mark}', '')"
    return (
        f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN CAST(NULL AS STRING) "
        f"WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') "
        f"ELSE {plain} END"
    )


def is_json_number(v: str) -> str:
    return f"({v} IS NOT NULL AND schema_of_variant({v}) RLIKE '{NUMBER_TYPES}')"


def json_number(v: str) -> str:
    """The value of a JSON number as DOUBLE, else NULL (numeric strings stay NULL)."""
    return f"CASE WHEN {is_json_number(v)} THEN try_variant_get({v}, '$', 'double') END"


def json_integer(v: str) -> str:
    """The value of a JSON number written as an integer, as BIGINT, else NULL."""
    return f"CASE WHEN schema_of_variant({v}) = 'BIGINT' THEN variant_get({v}, '$', 'bigint') END"


def is_string_array(v: str) -> str:
    """True for a JSON array whose elements are all strings (or that is empty)."""
    return f"forall(try_variant_get({v}, '$', 'array<variant>'), x -> schema_of_variant(x) = 'STRING')"


def string_elements(v: str) -> str:
    """The strings of a JSON array, whatever else it holds; NULL for any other value."""
    return (
        f"transform(filter(try_variant_get({v}, '$', 'array<variant>'), x -> schema_of_variant(x) = 'STRING'), "
        "x -> variant_get(x, '$', 'string'))"
    )
