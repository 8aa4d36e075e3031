"""Jobs that train a model on the input tables and score every row."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.models.anomalies import rank_anomalies
from quayside.models.features import FIRST_TEST_MONTH
from quayside.models.forecast import forecast_destination_volumes
from quayside.models.freight_rate import predict_freight_rates
from quayside.models.hs_suggestion import suggest_hs_codes
from quayside.models.missing_coo import predict_missing_coo
from quayside.models.sailing import FIRST_TEST_DAY, forecast_sailings
from quayside.models.segments import segment_buyers
from quayside.sources.tables import open_tables, read_table


def freight_rate_model(
    spark: SparkSession, data_dir: str, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Predict each shipment's freight rate, so that unbilled shipments also get a cost estimate."""
    tables = open_tables(spark, data_dir)
    return predict_freight_rates(tables.trading, tables.freight_cost, first_test_month)


def missing_coo_model(
    spark: SparkSession, data_dir: str, first_test_month: str = FIRST_TEST_MONTH
) -> DataFrame:
    """Predict the probability that each shipment is missing its certificate of origin."""
    tables = open_tables(spark, data_dir)
    return predict_missing_coo(tables.trading, tables.logistics, first_test_month)


def sailing_forecast(
    spark: SparkSession,
    data_dir: str,
    first_test_day: date = FIRST_TEST_DAY,
    test_days: int = 14,
) -> DataFrame:
    """Predict, at each workflow update, the probability that the shipment sails within a week."""
    return forecast_sailings(
        read_table(spark, data_dir, "logistics_updates"), first_test_day, test_days
    )


def hs_code_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an HS code for every material from its name and group."""
    return suggest_hs_codes(read_table(spark, data_dir, "product_master"))


def counterparty_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster buyers into segments, to help decide the level of review for each segment."""
    tables = open_tables(spark, data_dir)
    return segment_buyers(tables.trading, tables.logistics, segments)


def destination_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2024-08",
    history: int = 21,
    horizon: int = 3,
) -> DataFrame:
    """Forecast monthly tonnage per destination after the training window, alongside the actuals."""
    trading = read_table(spark, data_dir, "trading")
    return forecast_destination_volumes(trading, first_month, history, horizon)


def shipment_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all shipments by anomaly score, based on price, quantity, route, costs and documents."""
    tables = open_tables(spark, data_dir)
    return rank_anomalies(tables.trading, tables.logistics, tables.freight_cost)
