"""Post text: cleaning, tokenisation and previews.

White space throughout means exactly space, tab, LF, vertical tab, form feed
and CR -- Java's ``\\s`` -- so no-break, ideographic and zero-width spaces are
ordinary characters. Nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'http' followed by at least one non-white-space character, anywhere in a
# word and case-sensitive: the URL rule of the cleaner.
URL_PATTERN = r"http\S+"
WHITESPACE_RUN = r"\s+"
# A token is a run of ASCII letters, optionally with one apostrophe part.
TOKEN_PATTERN = r"[a-z]+(?:'[a-z]+)?"


def clean_text(text: Column) -> Column:
    """Delete URLs, then turn every white-space run (LF and CR included) into one space.

    Replacing LF and CR by spaces before collapsing runs gives the same
    result as collapsing directly, since both are white space; the cleaner
    therefore needs two regex passes, not three.
    """
    return F.regexp_replace(F.regexp_replace(text, URL_PATTERN, ""), WHITESPACE_RUN, " ")


def tokens(text: Column) -> Column:
    """Matches of the token pattern, left to right, in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def preview(text: Column, length: int) -> Column:
    """First ``length`` code points of the text followed by '...'."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))
