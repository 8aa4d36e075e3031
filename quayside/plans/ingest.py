"""Load delivered CSV lines into typed bronze tables and quarantine malformed lines.

Each job overwrites its tables with all deliveries in ``extract_lines``, so reruns are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import deliveries
from quayside.sources import schemas
from quayside.sources.sinks import write_tables
from quayside.sources.tables import read_table
from quayside.sources.workspace import cached, output_folder


def _load_bronze_tables(
    lines: DataFrame,
    extracts: Sequence[str],
    bronze_dir: str,
    quarantine: str,
    with_report: bool = False,
) -> dict[str, DataFrame]:
    """Parse the lines once and write a table per extract, a quarantine table and an optional load report."""
    with cached(deliveries.validate_lines(lines, extracts)) as validated_df:
        outputs = {
            name: deliveries.get_accepted_rows(validated_df, name) for name in extracts
        }
        outputs[f"quarantine/{quarantine}"] = deliveries.get_rejected_lines(
            validated_df
        )
        if with_report:
            outputs["load_report"] = deliveries.load_report(lines, validated_df)
        return write_tables(outputs, bronze_dir)


def bronze_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all seven extracts and return loaded and rejected line counts per file."""
    lines = read_table(spark, data_dir, "extract_lines")
    bronze_dir = output_folder(spark, out_dir, "bronze")
    return _load_bronze_tables(
        lines, list(schemas.EXTRACTS), bronze_dir, "all", with_report=True
    )["load_report"]


def _ingest_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None, extract: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "extract_lines")
    bronze_tables = _load_bronze_tables(
        lines, [extract], output_folder(spark, out_dir, "bronze"), extract
    )
    return bronze_tables[extract].select("line_id", *schemas.EXTRACTS[extract].names)


def ingest_trading_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the trading extract files, parsing missing-value markers as null."""
    return _ingest_extract(spark, data_dir, out_dir, "trading")


def ingest_logistics_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the logistics extract files, preserving N/A and empty strings as literal values."""
    return _ingest_extract(spark, data_dir, out_dir, "logistics")


def ingest_tariff_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the MFN and FTA tariff extract files, keeping HS codes as strings."""
    rate_columns = {
        "mfn_rates": "standard_duty_rate_pct",
        "fta_rates": "preferential_duty_rate_pct",
    }
    lines = read_table(spark, data_dir, "extract_lines")
    bronze_tables = _load_bronze_tables(
        lines, list(rate_columns), output_folder(spark, out_dir, "bronze"), "tariffs"
    )
    standard_df, preferential_df = (
        bronze_tables[name].withColumnRenamed(rate_column, "rate_pct")
        for name, rate_column in rate_columns.items()
    )
    return preferential_df.unionByName(standard_df, allowMissingColumns=True).select(
        "line_id",
        "extract_name",
        "country_of_origin",
        "destination_country",
        "hs_code",
        "fta_scheme",
        "rate_pct",
    )


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered header columns for each delivered file."""
    return deliveries.detect_header_drift(read_table(spark, data_dir, "extract_lines"))
