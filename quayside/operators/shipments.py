"""Shipment and bill-of-lading monitoring. ``shipment`` is the silver shipment table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions.columns import equals, is_true
from quayside.functions.numeric import exact_mean, percent, rounded
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    combine_summaries,
    aggregate_metrics,
    summarise,
)


def exceeds_tolerance(tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT) -> Column:
    """Return whether the absolute variance between loaded and contracted quantity exceeds the tolerance."""
    return is_true(F.abs("qty_variance_pct") > tolerance_pct)


def _has_lc_and_bl() -> Column:
    return F.col("lc_available") & F.col("bl_available")


def _load_port_breakdown() -> Breakdown:
    return Breakdown("load_port", {"count": F.count("shipment_id")})


def build_monitoring_summary(
    shipment: DataFrame,
    logistics: DataFrame,
    tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT,
) -> DataFrame:
    """Build one nested row of monitoring KPIs and shipment counts by load port."""
    return combine_summaries(
        compute_shipment_kpis(shipment, tolerance_pct),
        count_pending_sailing(logistics),
        summarise(shipment, by_load_port=_load_port_breakdown()),
    )


def shipment_metrics(tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT) -> Metrics:
    """Return the aggregate expressions for all BL, quantity and LC metrics."""
    missing_bl_count = F.count_if(~F.col("bl_available"))
    applicable_count = F.count_if(_has_lc_and_bl())
    backdated_count = F.count_if("lc_backdated_vs_bl")
    return {
        "missing_bl_date_count": missing_bl_count,
        "missing_bl_pct": rounded(percent(missing_bl_count, F.count("*")), 1),
        "qty_variance_exception_count": F.count_if(exceeds_tolerance(tolerance_pct)),
        "avg_qty_variance_pct": rounded(exact_mean(F.abs("qty_variance_pct"))),
        "lc_bl_applicable_count": applicable_count,
        "lc_backdated_count": backdated_count,
        "lc_backdated_pct": F.coalesce(
            rounded(percent(backdated_count, applicable_count), 1), F.lit(0.0)
        ),
    }


def compute_shipment_kpis(
    shipment: DataFrame, tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT
) -> DataFrame:
    """Aggregate :func:`shipment_metrics` into one row."""
    return aggregate_metrics(shipment, shipment_metrics(tolerance_pct))


def compute_missing_bl_kpis(shipment: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of shipments without a BL date."""
    return compute_shipment_kpis(shipment).select(
        "missing_bl_date_count", "missing_bl_pct"
    )


def compute_quantity_variance_kpis(
    shipment: DataFrame, tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT
) -> DataFrame:
    """Return one row with the count of out-of-tolerance shipments and the mean absolute variance."""
    kpis = compute_shipment_kpis(shipment, tolerance_pct)
    return kpis.select("qty_variance_exception_count", "avg_qty_variance_pct")


def compute_lc_backdating_kpis(shipment: DataFrame) -> DataFrame:
    """Return one row counting shipments with both an LC and a BL, and the number and percentage backdated."""
    kpis = compute_shipment_kpis(shipment)
    return kpis.select(
        "lc_bl_applicable_count", "lc_backdated_count", "lc_backdated_pct"
    )


def sailing_metrics(final_stage: str = policy.FINAL_STAGE) -> Metrics:
    """Return the metric that counts logistics rows not yet at the final stage."""
    return {"pending_vessel_sailed": F.count_if(~equals("stage_gate", final_stage))}


def count_pending_sailing(
    logistics: DataFrame, final_stage: str = policy.FINAL_STAGE
) -> DataFrame:
    """Aggregate :func:`sailing_metrics` into one row."""
    return aggregate_metrics(logistics, sailing_metrics(final_stage))


def count_shipments_by_load_port(shipment: DataFrame) -> DataFrame:
    """Count shipments per load port."""
    return _load_port_breakdown().of(shipment)


def select_lc_bl_lags(shipment: DataFrame) -> DataFrame:
    """Select the BL-to-LC lag in days for shipments that have both documents and both dates."""
    shipments_with_lag = shipment.where(
        F.col("lc_available") & F.col("lc_bl_lag_days").isNotNull()
    )
    return shipments_with_lag.select("shipment_id", "lc_bl_lag_days")


def compute_lc_bl_lag_histogram(shipment: DataFrame, bin_days: int = 5) -> DataFrame:
    """Compute a histogram of BL-to-LC lags. Zero is a bin edge, so no bin mixes on-time and backdated LCs."""
    bin_start = (F.floor(F.col("lc_bl_lag_days") / bin_days) * bin_days).cast("int")
    return (
        select_lc_bl_lags(shipment)
        .groupBy(
            bin_start.alias("from_days"), (bin_start + bin_days - 1).alias("to_days")
        )
        .agg(F.count("*").alias("shipments"))
    )


def select_shipment_detail(shipment: DataFrame) -> DataFrame:
    """Select shipment columns for display, with dates as ISO strings and LC timing as a status label."""
    lc_timing_status = (
        F.when(~_has_lc_and_bl(), "N/A")
        .when(F.col("lc_backdated_vs_bl"), "Backdated")
        .otherwise("OK")
    )
    return shipment.select(
        "shipment_id",
        "contract_ref",
        "vessel",
        "load_port",
        "discharge_port",
        "shipment_month",
        F.col("bl_date").cast("string"),
        "bl_quantity_mt",
        "quantity_mt",
        "qty_variance_pct",
        "bl_available",
        "lc_number",
        F.col("lc_issue_date").cast("string"),
        lc_timing_status.alias("lc_backdated_vs_bl"),
    )
