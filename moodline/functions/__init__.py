"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it runs inside whole-stage code generation on the executors.
"""

from moodline.functions.jsonval import json_number, json_string, json_text, object_fields
from moodline.functions.text import clean_text, preview, tokens
from moodline.functions.timeparse import parse_event_time
from moodline.functions.timeutil import utc_day

__all__ = [
    "clean_text",
    "json_number",
    "json_string",
    "json_text",
    "object_fields",
    "parse_event_time",
    "preview",
    "tokens",
    "utc_day",
]
