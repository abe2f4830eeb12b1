"""String rules used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col

# A value made only of the characters U+0000 to U+0020 (the empty string included).
BLANK_PATTERN = r"\A[\x00-\x20]*\z"


def split_words(text) -> Column:
    """Split on single spaces (U+0020 only) with the classic ``String.split(" ")`` rule.

    Leading and inner empty tokens stay, trailing empty tokens are dropped, an empty
    string gives ``[""]``, an all-space string gives ``[]`` and null gives null.
    Tabs and other characters stay inside tokens.
    """
    c = as_col(text)
    trimmed = F.rtrim(c)  # rtrim removes trailing U+0020 only
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def field_at(tokens, index: int) -> Column:
    """0-based element of an array, null when the array is too short (never an error)."""
    return F.get(as_col(tokens), F.lit(index))


def is_blank(text) -> Column:
    """True when the string is null or made only of characters U+0000 to U+0020."""
    c = as_col(text)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def normalize_null(text) -> Column:
    """Null for null, blank, or any-case ``null`` strings; other values unchanged.

    Nothing is trimmed: ``" null"`` and ``" US "`` stay as they are.
    """
    c = as_col(text)
    return F.when(is_blank(c) | (F.lower(c) == "null"), F.lit(None).cast("string")).otherwise(c)


def is_empty(value, kind: str = "string") -> Column:
    """Emptiness by column kind: strings are empty when blank, arrays and maps when
    they have no elements; any null is empty."""
    c = as_col(value)
    if kind == "string":
        return is_blank(c)
    if kind in ("array", "map"):
        return c.isNull() | (F.size(c) == 0)
    return c.isNull()


def is_not_empty(value, kind: str = "string") -> Column:
    return ~is_empty(value, kind)


def tab_join(left, right) -> Column:
    """``left<TAB>right``; null when either side is null (nulls are never skipped)."""
    return F.concat(as_col(left), F.lit("\t"), as_col(right))


def prefixed(prefix: str, value) -> Column:
    """``prefix`` followed by the value as text."""
    return F.concat(F.lit(prefix), as_col(value).cast("string"))


def contains_text(text, needle: str) -> Column:
    """Case-sensitive substring test on raw text; null text never matches."""
    c = as_col(text)
    return F.coalesce(c.contains(needle), F.lit(False))
