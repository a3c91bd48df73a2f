"""Column expressions for raw text: trimming, field splitting and word splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space when trimming a field:
# space, tab, line feed, carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim white space (including carriage returns and tabs) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_fields(c: Column | str, sep_regex: str, trim: bool = True) -> Column:
    """Split a line into all its fields, trailing empty fields included."""
    parts = F.split(_col(c), sep_regex, -1)
    return F.transform(parts, strip) if trim else parts


def words(c: Column | str, sep_regex: str = " ") -> Column:
    """Non-empty pieces of a line split on ``sep_regex`` (a single space by default)."""
    return F.filter(F.split(_col(c), sep_regex, -1), lambda w: w != "")


def words_space_tab(c: Column | str) -> Column:
    """Non-empty pieces of a line split on spaces and tabs, case kept."""
    return words(c, "[ \t]")


def lower_whitespace_tokens(c: Column | str) -> Column:
    """Lower-case and split at every single white-space character.

    Empty pieces between adjacent separators are kept; trailing empty pieces
    are dropped, which is how a Java ``String.split`` behaves. An empty text has
    nothing to split at and is one empty token. Null stays null.
    """
    parts = F.split(F.lower(_col(c)), "[ \t\n\r\f\u000b]", -1)
    # Drop trailing empty strings: keep the prefix up to the last non-empty piece.
    last = F.array_max(
        F.transform(parts, lambda w, i: F.when(w != "", i + 1).otherwise(F.lit(0)))
    )
    return F.when(_col(c).isNull(), F.lit(None)).when(_col(c) == "", F.array(F.lit(""))).otherwise(
        F.when(F.coalesce(last, F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
            F.slice(parts, 1, F.coalesce(last, F.lit(0)))
        )
    )


def regex_word_tokens(c: Column | str) -> Column:
    """Lower-case and take the runs of ASCII letters, digits and underscore, which is
    faster than splitting at all else. Null stays null."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit("[a-z0-9_]+"), F.lit(0))
