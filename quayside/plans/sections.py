"""Individual report KPIs, breakdowns and intermediate results, for a notebook or dashboard tile.

These jobs are read-only and scan only the columns they need.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside import policy
from quayside.operators import (
    classification,
    documents,
    duty,
    fta,
    overview,
    risk,
    shipments,
    silver,
    tariffs,
)
from quayside.plans import joined
from quayside.sources.tables import open_tables, read_table


def _load_silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.build_silver_shipment(read_table(spark, data_dir, "trading"))


def _load_landed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.get_landed_costs(open_tables(spark, data_dir), weighted=True)


def _load_fta_potential(
    spark: SparkSession, data_dir: str, all_eligible: bool
) -> DataFrame:
    return joined.get_quoted_preferences(
        open_tables(spark, data_dir), all_eligible, weighted=True
    )


def _load_shipments_with_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.get_shipments_with_tariffs(open_tables(spark, data_dir))


def _load_shipments_with_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined.get_shipments_with_risk_bands(
        open_tables(spark, data_dir), weighted=True
    )


def trade_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total contract value, total tonnage, and counts of contracts and LC-backed trades."""
    return overview.compute_trade_kpis(read_table(spark, data_dir, "trading"))


def value_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by invoiced value."""
    return overview.aggregate_value_by_product(read_table(spark, data_dir, "trading"))


def top_counterparties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` counterparties by invoiced value."""
    return overview.top_counterparties(read_table(spark, data_dir, "trading"), k)


def incoterm_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per incoterm."""
    return overview.count_trades_by_incoterm(read_table(spark, data_dir, "trading"))


def top_discharge_ports(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` discharge ports by tonnage."""
    return overview.get_top_discharge_ports(read_table(spark, data_dir, "trading"), k)


def payment_term_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades per payment term."""
    return overview.payment_term_mix(read_table(spark, data_dir, "trading"))


def monthly_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the invoiced value per shipment month."""
    return overview.monthly_value(read_table(spark, data_dir, "trading"))


def document_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document type's completion rate over the orders that require it."""
    return documents.compute_document_completion(
        read_table(spark, data_dir, "logistics")
    )


def missing_document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents flagged as missing."""
    return documents.missing_document_count(read_table(spark, data_dir, "logistics"))


def orders_by_stage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per stage gate."""
    return documents.orders_by_stage_gate(read_table(spark, data_dir, "logistics"))


def status_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that are delivered but not closed."""
    return documents.count_status_mismatches(read_table(spark, data_dir, "logistics"))


def document_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bill of lading and letter of credit availability flags for each shipment."""
    return _load_silver_shipments(spark, data_dir).select(
        "shipment_id", "bl_available", "lc_available"
    )


def quantity_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance between loaded and contracted quantity for each shipment."""
    return _load_silver_shipments(spark, data_dir).select(
        "shipment_id", "qty_variance_mt", "qty_variance_pct"
    )


def lc_bl_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag from BL date to LC issue date and the backdating flag for each shipment."""
    return _load_silver_shipments(spark, data_dir).select(
        "shipment_id", "lc_bl_lag_days", "lc_backdated_vs_bl"
    )


def missing_bl_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments without a bill of lading."""
    return shipments.compute_missing_bl_kpis(_load_silver_shipments(spark, data_dir))


def quantity_variance_kpis(
    spark: SparkSession,
    data_dir: str,
    tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT,
) -> DataFrame:
    """Count the shipments whose quantity variance exceeds the tolerance."""
    return shipments.compute_quantity_variance_kpis(
        _load_silver_shipments(spark, data_dir), tolerance_pct
    )


def pending_sailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that have not sailed."""
    return shipments.count_pending_sailing(read_table(spark, data_dir, "logistics"))


def shipments_by_load_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per load port."""
    return shipments.count_shipments_by_load_port(
        _load_silver_shipments(spark, data_dir)
    )


def lc_backdating_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the letters of credit issued on or after the bill of lading date."""
    return shipments.compute_lc_backdating_kpis(_load_silver_shipments(spark, data_dir))


def hs_kpis(
    spark: SparkSession, data_dir: str, as_of: date = policy.AS_OF_DATE
) -> DataFrame:
    """Count the materials with a missing or expired HS code."""
    product_hs_df = silver.build_silver_product_hs(
        read_table(spark, data_dir, "product_master"), as_of
    )
    return classification.hs_kpis(product_hs_df)


def volume_missing_hs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the traded tonnage of each product with a missing HS code."""
    tables = open_tables(spark, data_dir)
    product_hs_df = silver.build_silver_product_hs(tables.product_master)
    return classification.volume_missing_hs(tables.trading, product_hs_df)


def duty_exposure_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average freight, duty and port costs, and the total landed cost."""
    return duty.compute_duty_exposure_kpis(_load_landed_costs(spark, data_dir))


def top_products_by_burden(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Return the top ``k`` products by freight and duty as a percentage of invoiced value."""
    return duty.top_products_by_burden(_load_landed_costs(spark, data_dir), k)


def top_lanes_by_burden(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Return the top ``k`` destinations by freight and duty as a percentage of invoiced value."""
    return duty.top_lanes_by_burden(_load_landed_costs(spark, data_dir), k)


def fta_kpis(
    spark: SparkSession, data_dir: str, all_eligible: bool = False
) -> DataFrame:
    """Count missing certificates of origin and sum potential savings from quoted preferential rates."""
    return fta.fta_kpis(_load_fta_potential(spark, data_dir, all_eligible))


def fta_by_country(
    spark: SparkSession, data_dir: str, all_eligible: bool = False
) -> DataFrame:
    """Rank destinations by potential savings from quoted preferential rates."""
    return fta.aggregate_fta_by_country(
        _load_fta_potential(spark, data_dir, all_eligible)
    )


def tariff_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each shipment's HS code, tariff rates and certificate of origin status."""
    return _load_shipments_with_tariffs(spark, data_dir).select(
        "shipment_id",
        *tariffs.FTA_KEY,
        "hs_code_known",
        "coo_present",
        "standard_duty_rate_pct",
        "preferential_duty_rate_pct",
        "fta_rate_found",
        "is_fta_available",
    )


def duty_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duty paid on each shipment according to the tariff schedules."""
    duty_df = tariffs.with_duty_paid(_load_shipments_with_tariffs(spark, data_dir))
    return duty_df.select(
        "shipment_id", "is_fta_available", "coo_present", "duty_paid_usd"
    )


def missed_saving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duty each shipment could have saved with a certificate of origin."""
    savings_df = tariffs.with_missed_saving(
        _load_shipments_with_tariffs(spark, data_dir)
    )
    return savings_df.select(
        "shipment_id", "is_fta_available", "coo_present", "saving_opportunity_usd"
    )


def fta_optimization_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the missed duty savings from unclaimed preferential rates."""
    return tariffs.compute_fta_optimization_kpis(
        joined.get_shipments_with_tariffs(open_tables(spark, data_dir), weighted=True)
    )


def rag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shipments per risk band (Green, Amber and Red)."""
    return risk.rag_distribution(_load_shipments_with_risk_bands(spark, data_dir))


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the high-risk (Red) shipments and the positions near their risk limit."""
    tables = open_tables(spark, data_dir)
    return risk.compute_risk_kpis(
        joined.get_shipments_with_risk_bands(tables, weighted=True),
        tables.risk_position,
    )


def high_risk_counterparties(
    spark: SparkSession, data_dir: str, k: int = 8
) -> DataFrame:
    """Return the top ``k`` counterparties by high-risk (Red) shipment count."""
    return risk.high_risk_counterparties(
        _load_shipments_with_risk_bands(spark, data_dir), k
    )


def high_risk_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by high-risk (Red) shipment count."""
    return risk.high_risk_products(_load_shipments_with_risk_bands(spark, data_dir))


def high_risk_ports(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Return the top ``k`` discharge ports by high-risk (Red) shipment count."""
    return risk.high_risk_ports(_load_shipments_with_risk_bands(spark, data_dir), k)


def risk_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's risk score and band."""
    return risk.select_risk_detail(
        joined.get_shipments_with_risk_bands(open_tables(spark, data_dir))
    )
