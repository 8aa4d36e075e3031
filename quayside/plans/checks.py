"""Data quality, join key and cross-system reconciliation checks on the source extracts."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import policy
from quayside.operators import (
    classification,
    documents,
    freight,
    quality,
    reconciliation,
    tariffs,
)
from quayside.plans.joined import get_shipments_with_rates
from quayside.sources import schemas
from quayside.sources.sinks import write_tables
from quayside.sources.tables import open_tables, read_table
from quayside.sources.workspace import output_folder

# Join key for each table joined to trading.
JOIN_KEYS = {
    "logistics": "shipment_id",
    "freight_cost": "shipment_id",
    "risk_position": "contract_ref",
    "product_master": "material_code",
}


def validate_trading(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and quarantined trading shipments separately, and return the rule violations."""
    validated_df = quality.validate_trading(read_table(spark, data_dir, "trading"))
    is_valid = F.size("broken_rules") == 0
    output_tables = {
        "accepted": validated_df.where(is_valid).drop("broken_rules"),
        "quarantined": validated_df.where(~is_valid),
    }
    written_tables = write_tables(
        output_tables, output_folder(spark, out_dir, "validated")
    )
    rule_col = F.explode("broken_rules").alias("rule")
    return written_tables["quarantined"].select("shipment_id", rule_col, "copies")


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seven extracts to catch bad source data early."""
    tables = open_tables(spark, data_dir)
    return quality.profile_columns({name: tables[name] for name in schemas.EXTRACTS})


def key_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched, orphaned and duplicate join keys between trading and each joined table."""
    tables = open_tables(spark, data_dir)
    coverage_dfs = (
        quality.compute_key_coverage(
            tables.trading, tables[table_name], join_key
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name, join_key in JOIN_KEYS.items()
    )
    return reduce(DataFrame.union, coverage_dfs)


def shipment_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphaned logistics rows to shipments by numeric ID or sales order."""
    tables = open_tables(spark, data_dir)
    return quality.repair_shipment_keys(tables.logistics, tables.trading)


def limit_utilisation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and recomputed limit utilisation for open contracts."""
    tables = open_tables(spark, data_dir)
    return reconciliation.compute_limit_utilisation(
        tables.risk_position, tables.trading
    )


def document_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose stage gate is inconsistent with their missing document count."""
    return documents.check_document_readiness(read_table(spark, data_dir, "logistics"))


def reconcile_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the trading and logistics records for each shipment."""
    tables = open_tables(spark, data_dir)
    return reconciliation.reconcile_systems(tables.trading, tables.logistics)


def invoice_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice amounts against quantity times unit price."""
    return reconciliation.reconcile_invoices(read_table(spark, data_dir, "trading"))


def tariff_coverage(
    spark: SparkSession, data_dir: str, origin: str = policy.HOME_ORIGIN
) -> DataFrame:
    """Report tariff schedule coverage and shipment counts by destination and HS code."""
    tables = open_tables(spark, data_dir)
    return tariffs.tariff_coverage(
        tables.trading,
        tables.product_master,
        tables.mfn_rates,
        tables.fta_rates,
        origin,
    )


def duty_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the USD impact of differences between forwarders' duty rates and the standard schedule."""
    tables = open_tables(spark, data_dir)
    return reconciliation.reconcile_duty_rates(
        tables.freight_cost, tables.trading, tables.product_master, tables.mfn_rates
    )


def hs_validity_gaps(
    spark: SparkSession, data_dir: str, as_of: date = policy.AS_OF_DATE
) -> DataFrame:
    """List gaps and overlaps in each material's HS code validity periods."""
    tables = open_tables(spark, data_dir)
    validity_df = classification.validity_windows(
        tables.product_master, tables.product_history
    )
    return classification.hs_validity_gaps(validity_df, as_of)


def lc_reuse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List letters of credit used by more than one contract."""
    return reconciliation.find_reused_letters_of_credit(
        read_table(spark, data_dir, "trading")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipment price outliers relative to the material's median, since they can misstate duty."""
    return reconciliation.find_price_outliers(
        read_table(spark, data_dir, "trading", F.col("price_usd_per_mt") > 0)
    )


def double_billing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments with multiple freight bills and the potentially overbilled amount."""
    tables = open_tables(spark, data_dir)
    return freight.find_double_billed_shipments(tables.freight_cost, tables.trading)


def position_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open contracts without a risk position, and positions without an open contract."""
    tables = open_tables(spark, data_dir)
    return reconciliation.find_position_gaps(tables.risk_position, tables.trading)


def logistics_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List conflicting stages, statuses and flags across each shipment's logistics rows."""
    return reconciliation.find_logistics_conflicts(
        read_table(spark, data_dir, "logistics")
    )


def doubtful_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List preferential rates in use that exceed the standard rate or have no matching standard rate."""
    tables = open_tables(spark, data_dir)
    return tariffs.find_suspect_preferential_rates(
        get_shipments_with_rates(tables), tables.logistics
    )


def preference_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shipments quoted a preferential rate that their origin, HS code or documents do not support."""
    tables = open_tables(spark, data_dir)
    return tariffs.find_unsupported_claims(
        get_shipments_with_rates(tables),
        tables.freight_cost,
        tables.logistics,
        tables.fta_rates,
    )
