"""Text column expressions: tokenizing, cleaning and lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's white-space class, spelled out so every engine reads it alike.
WHITESPACE = " \\t\\n\\x0B\\f\\r"


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def split_tokens(value: Column, sep: str = " ") -> Column:
    """Split at every occurrence of ``sep`` as Java's ``String.split`` does.

    Empty tokens at the end of the text are dropped; leading and inner empty
    tokens are kept. An empty text gives one empty token, a text made only of
    separators gives none.
    """
    quoted = _quote(sep)
    stripped = F.regexp_replace(value, f"(?:{quoted})+\\z", "")
    return (F.when(value == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, quoted, -1)))


def letters_only(value: Column) -> Column:
    """Delete every character that is not an ASCII letter or white space."""
    return F.regexp_replace(value, f"[^A-Za-z{WHITESPACE}]", "")


def text_before(value: Column, sep: str = ",") -> Column:
    """The text before the first ``sep`` (all of it when absent), spaces trimmed."""
    return F.trim(F.substring_index(value, sep, 1))


def whole_number(value: Column) -> Column:
    """Text to long when it is an optionally signed run of digits (spaces trimmed), else null."""
    trimmed = F.trim(value)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def lenient_whole_number(value: Column) -> Column:
    """Read a typed-in amount leniently as a whole number.

    Surrounding spaces are removed; digits with an optional fractional part
    are truncated to the whole part (``4500.50`` gives 4500). Anything else,
    such as grouped forms, words or empty text, gives null.
    """
    trimmed = F.trim(value)
    whole = F.regexp_extract(trimmed, r"^([0-9]+)(\.[0-9]+)?\z", 1)
    return F.when(whole != "", whole.try_cast("bigint"))


def lenient_int(value: Column) -> Column:
    """Text to int through a decimal, so fractions truncate and malformed text is null."""
    return value.try_cast("decimal(38,18)").try_cast("int")
