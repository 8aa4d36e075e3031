"""Rounding and aggregation helpers for monetary amounts, tonnage and rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quayside.functions.columns import ColumnOrName, as_column, named_struct

LEDGER_TYPE = DecimalType(38, 6)

_LEDGER_LIMIT = 1e22


def rounded(value: ColumnOrName, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimal places by scaling in double precision.

    Published figures follow this rule. Spark's ``round`` and ``bround`` use a double's decimal string
    representation and give different results near ties. Adding zero normalises negative zero.
    """
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def total(value: ColumnOrName) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_rows(condition: ColumnOrName | None = None) -> Column:
    """Count the rows in a group, weighted by the ``weight`` column and optionally filtered by a condition."""
    return total(
        "weight" if condition is None else F.when(as_column(condition), F.col("weight"))
    )


def to_ledger_decimal(value: ColumnOrName) -> Column:
    """Convert a double to a decimal with scale 6 to avoid floating-point drift in sums and balances.

    Spark's cast converts via a string, so magnitudes below 1e9 take a fast path via integer millionths.
    """
    value = as_column(value)
    millionths = F.rint(value * 1e6).cast("long").cast(DecimalType(18, 0))
    fast_path = (millionths * F.lit(Decimal("0.000001"))).cast(LEDGER_TYPE)
    return F.when(F.abs(value) < 1e9, fast_path).otherwise(value.cast(LEDGER_TYPE))


def decimal_sum(value: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Aggregate values into an optionally weighted partial decimal sum that merges without rounding error.

    Values too large for the decimal sum, including infinities, accumulate separately as a double.
    """
    value = as_column(value)
    in_range = F.abs(value) < _LEDGER_LIMIT
    amount = to_ledger_decimal(value)
    if weight is not None:
        weight = as_column(weight)
        amount = F.when(weight == 1, amount).otherwise(amount * weight)
        value = value * weight
    return named_struct(
        exact=total(F.when(in_range, amount)), excess=total(F.when(~in_range, value))
    )


def merge_decimal_sums(partial_sums: ColumnOrName) -> Column:
    """Aggregate partial :func:`decimal_sum` results into one."""
    partial_sums = as_column(partial_sums)
    return named_struct(
        exact=total(partial_sums["exact"]), excess=total(partial_sums["excess"])
    )


def decimal_sum_to_double(sum_struct: Column) -> Column:
    """Convert a :func:`decimal_sum` result to a double."""
    return sum_struct["exact"].cast("double") + sum_struct["excess"]


def exact_sum(value: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Sum a group using decimal arithmetic and return a double, or 0 for empty input.

    Unlike a floating-point sum, the result does not depend on summation order or partitioning.
    """
    return decimal_sum_to_double(decimal_sum(value, weight))


def exact_mean(value: ColumnOrName) -> Column:
    """Average a group's non-null values using :func:`exact_sum`, returning null if there are none."""
    return F.try_divide(exact_sum(value), F.count(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any threshold."""
    return F.nanvl(value, F.lit(None).cast("double"))


def log_bucket(value: ColumnOrName, buckets_per_log_unit: int) -> Column:
    """Return an order-preserving bucket index on a signed logarithmic scale."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * buckets_per_log_unit)


def clamp(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to a range. Nulls are preserved, unlike with ``least`` and ``greatest``."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
