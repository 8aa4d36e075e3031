"""Publish a report and return its entries, read back from the written document."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import policy
from quayside.plans import gold
from quayside.sources.documents import flatten_bundle, entries
from quayside.sources.tables import open_tables
from quayside.sources.workspace import output_folder


def _flatten_report(report: gold.Published) -> DataFrame:
    return entries(report.document).drop("ordinal")


def trade_overview_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish contract value and volume by product, buyer, incoterm, port, payment term and month."""
    gold_dir = output_folder(spark, out_dir, "gold")
    return entries(
        gold.publish_trade_overview(open_tables(spark, data_dir), gold_dir).document
    )


def document_compliance_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish customs document completion rates and order counts by stage gate."""
    gold_dir = output_folder(spark, out_dir, "gold")
    return _flatten_report(
        gold.publish_document_compliance(open_tables(spark, data_dir), gold_dir)
    )


def shipment_monitoring_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish missing bills of lading, quantity variance and late letters of credit."""
    gold_dir = output_folder(spark, out_dir, "gold")
    return _flatten_report(
        gold.publish_shipment_monitoring(open_tables(spark, data_dir), gold_dir)
    )


def hs_governance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = policy.AS_OF_DATE,
) -> DataFrame:
    """Publish the count and traded volume of materials without a valid HS code."""
    gold_dir = output_folder(spark, out_dir, "gold")
    return _flatten_report(
        gold.publish_hs_governance(open_tables(spark, data_dir), gold_dir, as_of)
    )


def duty_exposure_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish estimated freight, duty and landed cost, with the top products and lanes by cost burden."""
    gold_dir = output_folder(spark, out_dir, "gold")
    return _flatten_report(
        gold.publish_duty_exposure(open_tables(spark, data_dir), gold_dir)
    )


def fta_opportunity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish potential savings from forwarder-quoted preferential rates, by destination."""
    gold_dir = output_folder(spark, out_dir, "gold")
    return _flatten_report(
        gold.publish_fta_opportunity(open_tables(spark, data_dir), gold_dir)
    )


def fta_optimization_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish FTA savings lost to missing certificates of origin, based on the tariff schedules."""
    gold_dir = output_folder(spark, out_dir, "gold")
    report = gold.publish_fta_optimization(open_tables(spark, data_dir), gold_dir)
    return report.document.select("hs_fta_optimization.*").drop("note", "detail")


def trade_risk_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish shipment counts by risk band, and Red shipment counts by buyer, product and port."""
    gold_dir = output_folder(spark, out_dir, "gold")
    counts_df = _flatten_report(
        gold.publish_trade_risk(open_tables(spark, data_dir), gold_dir)
    )
    return counts_df.withColumn("value", F.col("value").cast("long"))


def dashboard_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = policy.AS_OF_DATE,
) -> DataFrame:
    """Publish all seven reports and the dashboard bundle that combines them."""
    gold_dir = output_folder(spark, out_dir, "gold")
    reports = gold.publish_reports(open_tables(spark, data_dir), gold_dir, as_of)
    return flatten_bundle(gold.write_report_bundle(reports, gold_dir, as_of))
