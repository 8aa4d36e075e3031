"""Parse delivered CSV lines into typed rows.

The first line of each file is its header. It is parsed once per file and joined to the file's data
lines, so lines can be parsed in any partition and no file has to fit into a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import nested_literal
from quayside.functions.dates import utc_date
from quayside.functions.delimited import (
    is_decimal_number,
    has_balanced_quotes,
    split_fields,
    unquote,
)
from quayside.functions.numeric import total
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import filter_by_rank_range
from quayside.scaling.sizing import materialize_summary
from quayside.sources import schemas
from quayside.sources.csv_extracts import marker_to_null, typed_field

FILE_KEY = ["file_name", "extract_name"]
PROVENANCE_COLUMNS = ["line_id", *FILE_KEY, "landed_at", "line_no"]

# Rejection reasons. The first three are structural errors.
NO_HEADER = "no_header"
OPEN_QUOTE = "open_quote"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
MISSING_VALUE = "missing_value"


def _columns_for_extract(selector: Callable[[StructType], list[str]]) -> Column:
    """Return an array of the column names that ``selector`` picks from each row's extract schema."""
    columns_by_extract = {
        name: selector(schema) for name, schema in schemas.EXTRACTS.items()
    }
    return nested_literal(columns_by_extract, "map<string, array<string>>")[
        F.col("extract_name")
    ]


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return the header lines with their actual (``found``) and ``expected`` column names."""
    return (
        lines.where(
            (F.col("line_no") == 1) & F.col("extract_name").isin(*schemas.EXTRACTS)
        )
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("found", F.transform("fields", unquote))
        .withColumn("expected", _columns_for_extract(lambda schema: schema.names))
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its extract schema and report missing, extra and reordered columns."""
    missing = F.array_except("expected", "found")
    extra = F.array_except("found", "expected")
    is_reordered = F.array_intersect("found", "expected") != F.array_intersect(
        "expected", "found"
    )
    return _parse_headers(lines).select(
        *FILE_KEY,
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        is_reordered.alias("reordered"),
        (is_reordered | (F.size(missing) + F.size(extra) > 0)).alias("drifted"),
    )


def _get_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's field count, schema-to-header index mapping and numeric column indices."""
    line_text = F.col("line_text")
    valid_headers = _parse_headers(lines).where(
        (line_text != "") & has_balanced_quotes(line_text, F.col("fields"))
    )
    numeric_columns = _columns_for_extract(
        lambda schema: [
            field.name for field in schema if field.dataType == schemas.NUMBER
        ]
    )

    def find_indices(names: Column | str, array_column: str) -> Column:
        return F.transform(
            names, lambda name: F.array_position(array_column, name).cast("int") - 1
        )

    layouts = valid_headers.select(
        *FILE_KEY,
        "line_id",
        F.size("found").alias("width"),
        F.when(
            F.col("found") != F.col("expected"),
            find_indices("expected", array_column="found"),
        ).alias("moved_to"),
        find_indices(numeric_columns, array_column="expected").alias("number_places"),
    )
    return filter_by_rank_range(layouts, FILE_KEY, ["line_id"]).drop("line_id")


def _align_fields_to_schema(line_text: Column, fields: Column) -> Column:
    """Return a line's unquoted fields in schema order. Null markers become null, except in verbatim extracts.

    This loops over the array. With one expression per column, the generated method would be too large
    for the JVM to compile, and thirty times slower.
    """
    ordered = F.coalesce(
        F.transform("moved_to", lambda index: F.get(fields, index)), fields
    )
    unquoted = F.when(line_text.contains('"'), F.transform(ordered, unquote)).otherwise(
        ordered
    )
    is_verbatim = F.col("extract_name").isin(*schemas.VERBATIM_EXTRACTS)
    return F.when(is_verbatim, unquoted).otherwise(
        F.transform(unquoted, marker_to_null)
    )


def validate_lines(
    lines: DataFrame,
    extracts: Sequence[str] = tuple(schemas.EXTRACTS),
    complete_only: bool = False,
) -> DataFrame:
    """Parse and validate the non-empty data lines of the given extracts.

    An accepted line has a null ``reason`` and its ``values`` as strings, in schema order. A rejected
    line has a reason and retains its ``line_text``. With ``complete_only``, lines containing any null
    value are also rejected.
    """
    lines = lines.where(F.col("extract_name").isin(*extracts))
    line_text = F.col("line_text")
    fields = F.col("fields")
    numeric_values = F.transform("number_places", lambda index: F.get("values", index))
    reason = (
        F.when(F.col("width").isNull(), NO_HEADER)
        .when(~has_balanced_quotes(line_text, fields), OPEN_QUOTE)
        .when(F.size(fields) != F.col("width"), FIELD_COUNT)
        .when(
            F.exists(
                numeric_values, lambda value: (value != "") & ~is_decimal_number(value)
            ),
            BAD_NUMBER,
        )
    )
    if complete_only:
        reason = reason.when(F.exists("values", F.isnull), MISSING_VALUE)
    data_lines = lines.where((F.col("line_no") != 1) & (line_text != ""))
    return (
        lookup_join(
            data_lines,
            materialize_summary(_get_file_layouts(lines)),
            FILE_KEY,
            keys_from=lines,
        )
        .withColumn("fields", split_fields(line_text))
        .withColumn("values", _align_fields_to_schema(line_text, fields))
        .select(*PROVENANCE_COLUMNS, line_text, "values", reason.alias("reason"))
        .withColumn("line_text", F.when(F.col("reason").isNotNull(), line_text))
    )


def validate_rate_revisions(lines: DataFrame) -> DataFrame:
    """Run :func:`validate_lines` on standard rates, requiring a destination, code and rate."""
    return validate_lines(lines, ["mfn_rates"], complete_only=True)


def cast_field(extract: str, column: str) -> Column:
    """Cast one field of an accepted line to the type declared in the extract schema."""
    schema = schemas.EXTRACTS[extract]
    return typed_field(F.get("values", schema.names.index(column)), schema[column])


def get_accepted_rows(validated_lines: DataFrame, extract: str) -> DataFrame:
    """Return one extract's accepted lines as provenance columns followed by typed schema columns."""
    accepted_lines = validated_lines.where(
        (F.col("extract_name") == extract) & F.col("reason").isNull()
    )
    typed_columns = [
        cast_field(extract, name) for name in schemas.EXTRACTS[extract].names
    ]
    return accepted_lines.select(*PROVENANCE_COLUMNS, *typed_columns)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return validated_lines.where(F.col("reason").isNotNull()).drop("values")


def load_report(lines: DataFrame, validated_lines: DataFrame) -> DataFrame:
    """Count each file's data lines by validation outcome. Files without data get a row of zeros."""
    reason = F.col("reason")
    counts = validated_lines.groupBy(FILE_KEY).agg(
        F.count("*").alias("data_lines"),
        F.count_if(reason.isNull()).alias("loaded"),
        F.count_if(reason.isin(NO_HEADER, OPEN_QUOTE, FIELD_COUNT)).alias("bad_shape"),
        F.count_if(reason == BAD_NUMBER).alias("bad_number"),
    )
    files = (
        lines.where(F.col("extract_name").isin(*schemas.EXTRACTS))
        .select(FILE_KEY)
        .distinct()
    )
    return files.join(counts, FILE_KEY, "left").fillna(0)


def compute_file_control_totals(validated_lines: DataFrame) -> DataFrame:
    """Compute loaded and rejected line counts and the invoice total per trading file and UTC landing date."""
    is_accepted = F.col("reason").isNull()
    invoice_amount = F.when(is_accepted, cast_field("trading", "invoice_amount_usd"))
    return validated_lines.groupBy(
        utc_date("landed_at").alias("landed_date"), "file_name"
    ).agg(
        F.count_if(is_accepted).alias("loaded"),
        F.count_if(~is_accepted).alias("rejected"),
        total(invoice_amount).alias("invoice_amount_usd"),
    )


def compute_daily_control_totals(file_totals: DataFrame) -> DataFrame:
    """Roll up the output of :func:`compute_file_control_totals` by landing date."""
    return file_totals.groupBy("landed_date").agg(
        F.count_distinct("file_name").alias("files"),
        *[
            total(name).alias(name)
            for name in ("loaded", "rejected", "invoice_amount_usd")
        ],
    )
