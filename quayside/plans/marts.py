"""Data marts for analysts and dashboards: the star schema, rollups, approximate aggregates and samples."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import freight, rollups, sampling, shipments, silver, star
from quayside.sources.sinks import write_table, write_tables
from quayside.sources.tables import open_tables, read_table
from quayside.sources.workspace import output_folder


def star_schema_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write three fact tables and three dimension tables, and return the denormalized shipments."""
    star_tables = star.build_star_schema(open_tables(spark, data_dir))
    return star.denormalise_shipments(
        write_tables(star_tables, output_folder(spark, out_dir, "star"))
    )


def trade_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cube of value and volume by month, product, destination and incoterm."""
    cube = rollups.trade_cube(read_table(spark, data_dir, "trading"))
    return write_table(cube, output_folder(spark, out_dir, "marts/trade_cube"))


def monthly_product_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly value with its prior-month, prior-year and year-to-date values."""
    return rollups.compute_monthly_product_trend(read_table(spark, data_dir, "trading"))


def lc_bl_lag_histogram(
    spark: SparkSession, data_dir: str, bin_days: int = 5
) -> DataFrame:
    """Return a histogram of shipments by the lag in days from bill of lading to letter of credit."""
    shipment_df = silver.build_silver_shipment(read_table(spark, data_dir, "trading"))
    return shipments.compute_lc_bl_lag_histogram(shipment_df, bin_days)


def approx_distinct_traders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write contract and buyer sketches per destination and month, and return approximate distinct counts."""
    sketches = rollups.trader_sketches(read_table(spark, data_dir, "trading"))
    saved_sketches = write_table(
        sketches, output_folder(spark, out_dir, "marts/trader_sketches")
    )
    return rollups.estimate_distinct_counts(saved_sketches)


def approx_freight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate freight rate quantiles per destination."""
    return freight.estimate_freight_quantiles(
        read_table(spark, data_dir, "freight_cost")
    )


def approx_heavy_flows(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Return the most frequent (material, origin, discharge port) flows."""
    return rollups.find_frequent_flows(
        read_table(spark, data_dir, "trading"), min_share
    )


def audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of shipments, stratified by business unit and destination."""
    return sampling.audit_sample(
        read_table(spark, data_dir, "trading"), one_in=one_in, seed=seed
    )
