"""Predicates for the different kinds of missing value."""

from __future__ import annotations

from pyspark.sql import Column

from fieldsheet.functions.names import as_col

# White space characters, as Java's \s defines them.
BLANK_TEXT = r"^[ \t\n\x0B\f\r]+$"


def is_null_or_empty(c: Column | str) -> Column:
    """NULL or exactly ''; white space and sentinels such as 'NA' do not match."""
    c = as_col(c)
    return c.isNull() | (c == "")


def is_blank(c: Column | str) -> Column:
    """Non-empty text made only of white space."""
    return as_col(c).rlike(BLANK_TEXT)
