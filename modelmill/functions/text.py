"""String expressions shared by the prompt, profiling and label code.

Two definitions of whitespace are used. Corpus profiles and filters trim only the space character, like SQL's
``trim``. Prompts and labels are stripped using the full Unicode whitespace set.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    ltrim,
    rtrim,
    size,
    split,
    substring_index,
    trim,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ASCII_WHITE_SPACE_RUN = r"\s+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def strip_left(text: Column | str) -> Column:
    return ltrim(text, lit(WHITE_SPACE))


def strip_right(text: Column | str) -> Column:
    return rtrim(text, lit(WHITE_SPACE))


def has_content(text: Column | str) -> Column:
    """Check whether the text contains any non-space character, including a newline. Returns false for null."""
    return trim(null_to_empty(text)) != ""


def before(text: Column | str, delimiter: str) -> Column:
    """Return the text before the first ``delimiter``, or the whole text if it is not found."""
    return substring_index(text, delimiter, 1)


def after(text: Column | str, delimiter: str) -> Column:
    """Return the text after the first ``delimiter``, or an empty string if it is not found."""
    return null_to_empty(get(split(text, re.escape(delimiter), 2), 1))


def word_count(text: Column | str) -> Column:
    """Count words by trimming spaces and splitting on ASCII whitespace. Empty text counts as one word."""
    return size(split(trim(null_to_empty(text)), ASCII_WHITE_SPACE_RUN))
