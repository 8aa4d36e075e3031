"""Write silver tables and return DataFrames read back from storage."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import policy
from quayside.operators import silver
from quayside.sources import schemas
from quayside.sources.sinks import write_table, write_tables
from quayside.sources.tables import Tables, open_tables, read_table
from quayside.sources.workspace import output_folder

_PASSED_THROUGH = ("risk_position", "freight_cost", "mfn_rates", "fta_rates")


def build_silver_tables(tables: Tables, as_of: date) -> dict[str, DataFrame]:
    """Build all ten silver tables, keyed by table name."""
    return {
        "contract": silver.build_silver_contract(tables.trading),
        "shipment": silver.build_silver_shipment(tables.trading),
        "invoice": silver.build_silver_invoice(tables.trading),
        "document": silver.build_silver_document(tables.logistics),
        "product_hs": silver.build_silver_product_hs(tables.product_master, as_of),
        "counterparty": silver.build_silver_counterparty(tables.trading),
        **{
            name: silver.build_silver_passthrough(tables[name], schemas.EXTRACTS[name])
            for name in _PASSED_THROUGH
        },
    }


def write_silver(
    tables: Tables, silver_dir: str, as_of: date, file_format: str
) -> dict[str, DataFrame]:
    """Write all ten silver tables and return DataFrames read back from storage."""
    return write_tables(build_silver_tables(tables, as_of), silver_dir, file_format)


def count_output_rows(layer: str, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per output with its ``layer``, ``output_name`` and ``row_count``."""
    count_dfs = (
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
        )
        for name, df in outputs.items()
    )
    return reduce(DataFrame.union, count_dfs)


def silver_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = policy.AS_OF_DATE,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all ten silver tables and return their row counts."""
    silver_dir = output_folder(spark, out_dir, "silver")
    return count_output_rows(
        "silver",
        write_silver(open_tables(spark, data_dir), silver_dir, as_of, file_format),
    )


def silver_contract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the contract terms with standardised column names."""
    contracts_df = silver.build_silver_contract(read_table(spark, data_dir, "trading"))
    return write_table(contracts_df, output_folder(spark, out_dir, "silver/contract"))


def silver_shipment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the shipments with parsed dates and their BL, quantity and LC checks."""
    shipments_df = silver.build_silver_shipment(read_table(spark, data_dir, "trading"))
    return write_table(shipments_df, output_folder(spark, out_dir, "silver/shipment"))


def silver_invoice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the invoices with a letter of credit availability flag."""
    invoices_df = silver.build_silver_invoice(read_table(spark, data_dir, "trading"))
    return write_table(invoices_df, output_folder(spark, out_dir, "silver/invoice"))


def silver_document(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the logistics rows with a boolean availability flag for each document type."""
    documents_df = silver.build_silver_document(
        read_table(spark, data_dir, "logistics")
    )
    return write_table(documents_df, output_folder(spark, out_dir, "silver/document"))


def silver_product_hs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = policy.AS_OF_DATE,
) -> DataFrame:
    """Write the materials with flags for missing and expired HS codes."""
    product_hs_df = silver.build_silver_product_hs(
        read_table(spark, data_dir, "product_master"), as_of
    )
    return write_table(
        product_hs_df, output_folder(spark, out_dir, "silver/product_hs")
    )


def silver_counterparty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the distinct counterparties with their names and brokers."""
    counterparties_df = silver.build_silver_counterparty(
        read_table(spark, data_dir, "trading")
    )
    return write_table(
        counterparties_df, output_folder(spark, out_dir, "silver/counterparty")
    )
