"""Potential free trade agreement (FTA) savings from the preferential rates quoted by forwarders.

These rates come from the freight bills and may differ from the official tariff schedules in
:mod:`quayside.operators.tariffs`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import exact_sum, rounded, count_rows, total
from quayside.functions.trade import has_scheme, is_missing, preference_saving
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    aggregate_metrics,
    summarise,
)
from quayside.scaling.joins import pairing_join, weighted_join, with_weight


def compute_fta_potential(
    freight_cost: DataFrame,
    trading: DataFrame,
    logistics: DataFrame,
    all_eligible: bool = False,
    *,
    weighted: bool = False,
) -> DataFrame:
    """Compute FTA eligibility, a missing-certificate flag and the potential saving for billed shipments.

    A shipment is eligible if its bill specifies an FTA scheme or ``all_eligible`` is set. The saving is
    the value of the preferential rate, whether or not it is claimed. If only totals are needed,
    set ``weighted`` to collapse identical rows into one row with a ``weight``.
    """
    join = weighted_join if weighted else pairing_join
    invoices = trading.select("shipment_id", "invoice_amount_usd")
    certificates = logistics.select("shipment_id", "certificate_of_origin_flag")
    bills_with_invoices = join(
        freight_cost,
        invoices,
        "shipment_id",
        "inner",
        keys_from=(freight_cost, trading),
    )
    joined_df = join(
        bills_with_invoices,
        certificates,
        "shipment_id",
        keys_from=(freight_cost, logistics),
    )
    return with_potential_saving(joined_df, all_eligible).select(
        "shipment_id",
        "discharge_country",
        "fta_scheme",
        "fta_eligible",
        is_missing("certificate_of_origin").alias("coo_missing"),
        "potential_saving_usd",
        *(["weight"] if weighted else []),
    )


def with_potential_saving(
    joined_df: DataFrame, all_eligible: bool = False
) -> DataFrame:
    """Add ``fta_eligible`` and ``potential_saving_usd`` to freight bills already joined to their invoices."""
    is_eligible = F.lit(True) if all_eligible else has_scheme()
    saving = F.when(is_eligible, rounded(preference_saving())).otherwise(0.0)
    return joined_df.withColumns(
        {"fta_eligible": is_eligible, "potential_saving_usd": saving}
    )


def opportunity_metrics(weight: Column, missing_coo_count: Column) -> Metrics:
    """Return FTA opportunity aggregates for :func:`with_potential_saving` output.

    Each row represents ``weight`` shipments, of which ``missing_coo_count`` lack a certificate of origin.
    """
    is_eligible = F.col("fta_eligible")
    return {
        "coo_completion_pct": rounded(
            (1 - F.try_divide(total(missing_coo_count), total(weight))) * 100, 1
        ),
        "shipments_missing_coo": total(missing_coo_count),
        "fta_eligible_shipments": total(F.when(is_eligible, weight)),
        "fta_eligible_missing_coo": total(F.when(is_eligible, missing_coo_count)),
        "total_potential_saving_usd": _total_potential_saving(weight),
    }


def _total_potential_saving(weight: Column) -> Column:
    return rounded(exact_sum("potential_saving_usd", weight))


def _kpis() -> Metrics:
    return opportunity_metrics(
        F.col("weight"), F.when(F.col("coo_missing"), F.col("weight"))
    )


def _country_breakdown() -> Breakdown:
    metrics = {
        "shipments": count_rows(),
        "missing_coo": count_rows("coo_missing"),
        "potential_saving_usd": _total_potential_saving(F.col("weight")),
    }
    return Breakdown("discharge_country", metrics, ranked=True)


def build_opportunity_summary(potential_savings: DataFrame) -> DataFrame:
    """Return overall KPIs and a breakdown of eligible shipments by destination as a single nested row."""
    eligible_country = F.when(F.col("fta_eligible"), F.col("discharge_country"))
    weighted_df = with_weight(potential_savings).withColumn(
        "discharge_country", eligible_country
    )
    return summarise(weighted_df, _kpis(), by_country_opportunity=_country_breakdown())


def fta_kpis(potential_savings: DataFrame) -> DataFrame:
    """Return the FTA KPIs as a single row. A certificate counts as complete unless it is reported missing."""
    return aggregate_metrics(with_weight(potential_savings), _kpis())


def aggregate_fta_by_country(potential_savings: DataFrame) -> DataFrame:
    """Aggregate eligible shipments by destination, sorted by potential saving in descending order."""
    return _country_breakdown().of(with_weight(potential_savings).where("fta_eligible"))
