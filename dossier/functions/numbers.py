"""Typed integers from text as people type it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After trimming surrounding blanks: an optional sign, then ASCII decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def trim_blanks(text: Column) -> Column:
    """Remove surrounding blanks: spaces, tabs and line ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def is_integer_text(text: Column) -> Column:
    """True when the text is an integer, false when not, NULL for NULL text."""
    return trim_blanks(text).rlike(INTEGER_TEXT)


def integer_value(text: Column, dtype: str = "bigint") -> Column:
    """The integer the text spells, or NULL when it is not one or does not fit `dtype`."""
    trimmed = trim_blanks(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), F.regexp_replace(trimmed, r"^\+", "").try_cast(dtype))
