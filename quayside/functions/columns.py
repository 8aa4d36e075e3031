"""Small helpers for building column expressions."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def equals(value: ColumnOrName, text: str) -> Column:
    """Compare the value to ``text`` with null-safe equality, so the negation is true for nulls."""
    return as_column(value).eqNullSafe(text)


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether at least one condition is true."""
    return reduce(or_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions for each row. The conditions must not be null."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given.

    The names must not contain commas.
    """
    joined = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.array_remove(F.split(joined, ","), "")


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct, using the keyword names as field names."""
    return F.struct(*[as_column(value).alias(name) for name, value in fields.items()])


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, passed to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def single_bit_mask(bit_index: Column) -> Column:
    """Return a long with only the bit at ``bit_index`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_index.bitwiseAND(63).cast("int")
    )
