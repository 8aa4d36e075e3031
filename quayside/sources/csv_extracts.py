"""Read source system extracts from CSV files with a header row.

These readers expect complete, well-formed extracts and fail fast otherwise. Deliveries that may contain
malformed lines go through :mod:`quayside.operators.deliveries`, which quarantines those lines.
"""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quayside.functions.delimited import has_balanced_quotes, split_fields
from quayside.functions.text import empty_to_null
from quayside.sources import schemas
from quayside.sources.tables import without_nan


@cache
def _missing_marker_literals() -> list[Column]:
    return [F.lit(marker) for marker in schemas.MISSING_MARKERS]


def marker_to_null(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~text.isin(_missing_marker_literals()), text)


def typed_field(text: Column, field: StructField) -> Column:
    """Cast a raw CSV field to its declared type and name. Empty numeric fields become null."""
    value = (
        text
        if field.dataType == schemas.TEXT
        else empty_to_null(text).cast(field.dataType)
    )
    return value.alias(field.name)


def _cast_field_strict(field: StructField) -> Column:
    """Like :func:`typed_field`, but raise an error for invalid numbers regardless of ANSI mode."""
    text = F.col(field.name)
    if field.dataType == schemas.TEXT:
        return text
    cast_error = F.raise_error(F.concat(F.lit(f"Not a number in {field.name}: "), text))
    return F.coalesce(
        text.try_cast(field.dataType), F.when(text != "", cast_error)
    ).alias(field.name)


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    line = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    return (
        not spark.read.text(path)
        .where(~has_balanced_quotes(line, split_fields(line)))
        .isEmpty()
    )


def read_extract(
    spark: SparkSession, path: str, schema: StructType, *, verbatim: bool = False
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, using the declared schema.

    Columns are matched by name and extra columns are ignored. Strings are preserved, so HS codes keep
    their zeros. Files are split across tasks unless a quoted field contains a line break; a large
    extract with multiline fields should be delivered as many files.
    """
    multiline = _has_quoted_line_breaks(spark, path)
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
    )
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    if not verbatim:
        raw_df = raw_df.withColumns(
            {name: marker_to_null(F.col(name)) for name in schema.names}
        )
    return without_nan(raw_df.select([_cast_field_strict(field) for field in schema]))


def read_flag_extract(
    spark: SparkSession, path: str, schema: StructType = schemas.LOGISTICS
) -> DataFrame:
    """Read an extract of document flags, keeping ``N/A`` and empty strings as values rather than nulls."""
    return read_extract(spark, path, schema, verbatim=True).fillna("")


def read_named_extract(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the seven extracts by name, using its schema and missing-value handling."""
    reader = read_flag_extract if name in schemas.VERBATIM_EXTRACTS else read_extract
    return reader(spark, path, schemas.EXTRACTS[name])


def read_code_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union ``product_master.csv`` and both tariff schedules, keeping HS codes as strings."""
    column_renames = {
        "product_master": {"commodity_code_hs": "hs_code"},
        "mfn_rates": {"standard_duty_rate_pct": "rate_pct"},
        "fta_rates": {"preferential_duty_rate_pct": "rate_pct"},
    }
    extracts = (
        read_named_extract(spark, f"{folder}/{name}.csv", name)
        .withColumnsRenamed(renames)
        .withColumn("extract_name", F.lit(name))
        for name, renames in column_renames.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), extracts
    ).select(
        "extract_name",
        "material_code",
        "product",
        "product_group",
        "country_of_origin",
        "destination_country",
        "hs_code",
        "fta_scheme",
        "rate_pct",
    )
