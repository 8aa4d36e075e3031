"""Date parsing, calendar month arithmetic, and UTC helpers independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.columns import ColumnOrName, as_column, is_true

MICROS_PER_HOUR = 3_600_000_000

_DATE = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-M-d`` string, returning null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def is_month(text: ColumnOrName) -> Column:
    """Check whether the string is a valid ``yyyy-MM`` month."""
    return is_true(as_column(text).rlike(_MONTH))


def month_number(text: ColumnOrName) -> Column:
    """Convert a ``yyyy-MM`` string to months since January of year 0, or null if it is invalid."""
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    return F.when(is_month(text), year * 12 + month - 1)


def month_label(number: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    number = as_column(number)
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def period_number(instant: ColumnOrName, hours: float) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``hours`` hours that contains a timestamp."""
    micros = F.unix_micros(instant)
    period_micros = F.lit(int(hours * MICROS_PER_HOUR))
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, 24).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
