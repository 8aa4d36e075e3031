"""Predicates and normalisation helpers for raw, untrimmed strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import ColumnOrName, as_column, is_true

# Matches any character except Unicode whitespace and the four ASCII separator control characters.
_VISIBLE_CHARACTER = r"(?U)[^\s\x1c-\x1f]"


def non_empty(text: ColumnOrName) -> Column:
    """Check whether the string is neither null nor empty. Whitespace counts as non-empty."""
    return is_true(as_column(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only whitespace."""
    return ~is_true(as_column(text).rlike(_VISIBLE_CHARACTER))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def id_number(identifier: ColumnOrName) -> Column:
    """Extract an identifier's digits as a string without leading zeros, or null if none remain."""
    return empty_to_null(F.regexp_replace(identifier, "^[^1-9]+|[^0-9]+", ""))
