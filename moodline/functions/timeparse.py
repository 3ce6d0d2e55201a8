"""Strict ISO-8601 event-time parsing.

An event time is accepted when it is a date ``yyyy-MM-dd``, optionally
followed by ``T`` or one space and ``HH:mm:ss`` with an optional fraction of
1 to 9 digits, then optionally ``Z`` or an offset ``+hh:mm`` / ``-hh:mm``.
No zone means UTC and a bare date means its midnight UTC. Fractions beyond
microseconds are cut off. Anything else -- words, epoch digits, month 13,
leading blanks, a trailing line break -- is NULL, never an error, so a bad
time string cannot fail a job running with ANSI mode on.

Spark's own string-to-timestamp cast is more lenient (it trims blanks and
accepts one-digit months), so the text is first checked against the grammar
and then rebuilt in a canonical form that always carries its zone; the
result therefore does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAMMAR = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_event_time(text: Column | str) -> Column:
    """TIMESTAMP of a strict ISO-8601 string (a column name or Column), or NULL."""
    text = F.col(text) if isinstance(text, str) else text
    date, rest = F.substring(text, 1, 10), F.substring(text, 11, 30)
    timed = F.substring(rest, 1, 1).isin("T", " ")
    zoned = F.contains(rest, F.lit("Z")) | F.contains(rest, F.lit("+")) | F.contains(rest, F.lit("-"))
    canonical = F.concat(date, F.when(timed, F.lit("")).otherwise("T00:00:00"), rest, F.when(zoned, F.lit("")).otherwise("Z"))
    return F.when(text.rlike(GRAMMAR), F.try_to_timestamp(canonical))
