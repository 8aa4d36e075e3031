"""Column expressions for parsing CSV lines.

``from_csv`` silently repairs malformed quoting and requires the same column order for all rows. That does
not suit deliveries, where malformed lines must be detected and column order varies by file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one quoted or unquoted field and its trailing comma, anchored at the end of the previous match.
_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first unclosed quote."""
    quoted_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def has_balanced_quotes(line: Column, fields: Column) -> Column:
    """Check whether :func:`split_fields` consumed the whole line."""
    return ~line.contains('"') | (F.array_join(fields, ",") == line)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def is_decimal_number(text: Column) -> Column:
    """Check whether the entire string is a number with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_NUMBER)
