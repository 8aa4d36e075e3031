"""Worklists, scorecards and analyses for the compliance, trade-finance and logistics teams."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside import policy
from quayside.operators import (
    classification,
    counterparties,
    deliveries,
    documents,
    freight,
    network,
    rescoring,
    risk,
    scorecards,
    tariffs,
    turnaround,
    workflow,
    worklists,
)
from quayside.operators.scorecards import Headline
from quayside.plans import joined
from quayside.scaling.sizing import materialize_summary
from quayside.sources.sinks import write_table
from quayside.sources.tables import open_tables, read_table
from quayside.sources.workspace import output_folder

HEADLINES = (
    Headline(
        "customs_document_compliance", "k2_completion_pct", target=95, watch_limit=75
    ),
    Headline("shipment_bl_monitoring", "missing_bl_pct", target=5, watch_limit=10),
    Headline("hs_code_governance", "hs_coverage_pct", target=95, watch_limit=80),
    Headline(
        "duty_exposure", "avg_freight_duty_pct_of_invoice", target=18, watch_limit=22
    ),
    Headline("fta_opportunity", "coo_completion_pct", target=90, watch_limit=80),
    Headline("trade_risk_score", "red_pct", target=2, watch_limit=5),
)

# (target, watch limit) for the remaining KPI tiles. Count and amount thresholds assume a few hundred shipments.
_TILE_LIMITS = {
    "customs_document_compliance": {
        **{
            f"{document}_completion_pct": (95, 75)
            for document in policy.DOCUMENTS
            if document != "k2"
        },
        "missing_document_count": (50, 200),
        "sap_complete_lct_open_count": (0, 20),
    },
    "shipment_bl_monitoring": {
        "missing_bl_date_count": (20, 40),
        "qty_variance_exception_count": (10, 40),
        "avg_qty_variance_pct": (0.75, 1.5),
        "pending_vessel_sailed": (40, 120),
        "lc_bl_applicable_count": (100, 50),
        "lc_backdated_count": (3, 15),
        "lc_backdated_pct": (2, 10),
    },
    "hs_code_governance": {
        "products_missing_hs": (0, 2),
        "products_hs_expired": (0, 2),
    },
    "duty_exposure": {
        "avg_freight_cost_per_mt": (60, 90),
        "avg_export_duty_per_mt": (60, 120),
        "avg_port_cost_per_mt": (8, 12),
        "total_estimated_landed_cost_usd": (2e9, 2.5e9),
    },
    "fta_opportunity": {
        "shipments_missing_coo": (40, 80),
        "fta_eligible_shipments": (200, 100),
        "fta_eligible_missing_coo": (0, 20),
        "total_potential_saving_usd": (2e7, 1e7),
        "total_saving_opportunity_usd": (0, 1e6),
        "shipments_with_missed_saving": (0, 20),
        "shipments_fta_available": (100, 50),
        "shipments_unknown_hs": (0, 20),
    },
    "trade_risk_score": {
        "high_risk_shipment_count": (8, 20),
        "near_limit_contracts": (5, 20),
    },
}

PAGE_TILES = (
    *[headline for headline in HEADLINES if headline.kpi != "red_pct"],
    *[
        Headline(report, kpi, *limits)
        for report, tiles in _TILE_LIMITS.items()
        for kpi, limits in tiles.items()
    ],
)

_RATING = ("value", "target", "watch_limit", "status")


def kpi_scorecard(
    spark: SparkSession,
    data_dir: str,
    headlines: Sequence[Headline] = HEADLINES,
    as_of: date = policy.AS_OF_DATE,
) -> DataFrame:
    """Classify each report's headline KPI as On Target, Watch or At Risk."""
    return scorecards.evaluate_kpis(
        open_tables(spark, data_dir), headlines, as_of
    ).select("report", "kpi", *_RATING)


def page_scorecards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    headlines: Sequence[Headline] = (),
    as_of: date = policy.AS_OF_DATE,
) -> DataFrame:
    """Evaluate and write the KPI tiles shown at the top of the six detail pages.

    ``headlines`` overrides the default thresholds of matching KPIs. Output is JSON Lines, partitioned by report.
    """
    targets_by_kpi = {target.kpi: target for target in (*PAGE_TILES, *headlines)}
    kpis_df = scorecards.evaluate_kpis(
        open_tables(spark, data_dir), list(targets_by_kpi.values()), as_of
    )
    scorecards_df = kpis_df.select("report", "section", "label", *_RATING).repartition(
        "report"
    )
    return write_table(
        scorecards_df,
        output_folder(spark, out_dir, "gold/scorecards"),
        "json",
        partition_by="report",
    )


def monthly_compliance_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document, BL and LC compliance by month and business unit."""
    tables = open_tables(spark, data_dir)
    return scorecards.compute_monthly_compliance(tables.trading, tables.logistics)


def exception_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List open exceptions for non-cancelled shipments across all source systems."""
    tables = open_tables(spark, data_dir)
    return worklists.build_exception_worklist(
        tables.trading, tables.logistics, tables.product_master, tables.risk_position
    )


def coo_recovery_worklist(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """List the top ``k`` shipments per destination by potential saving from a certificate of origin."""
    tables = open_tables(spark, data_dir)
    return worklists.build_coo_recovery_worklist(
        joined.get_shipments_with_rates(tables), tables.logistics, k
    )


def hs_reclassification_worklist(
    spark: SparkSession, data_dir: str, as_of: date = policy.AS_OF_DATE
) -> DataFrame:
    """List materials with a missing, expired or expiring HS code, along with their shipment totals."""
    tables = open_tables(spark, data_dir)
    return worklists.build_hs_reclassification_worklist(
        tables.trading, tables.product_master, as_of
    )


def counterparty_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipment volume and risk scores by counterparty."""
    tables = open_tables(spark, data_dir)
    base_scores_df = joined.get_base_risk_scores(tables)
    return counterparties.counterparty_scorecard(
        rescoring.compute_shipment_scores(base_scores_df, tables.logistics)
    )


def exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counterparties by open position and compute their cumulative share of the total."""
    return counterparties.exposure_concentration(
        read_table(spark, data_dir, "risk_position")
    )


def counterparty_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve counterparty accounts linked by shared names into identity groups."""
    return counterparties.identity_groups(read_table(spark, data_dir, "trading"))


def counterparty_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate document risk between counterparties that share a broker."""
    tables = open_tables(spark, data_dir)
    return network.propagate_document_risk(tables.trading, tables.logistics)


def risk_factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Red shipments per risk factor, and how many would no longer be Red if it were resolved."""
    return risk.compute_risk_factor_breakdown(
        joined.get_shipments_with_risk_bands(
            open_tables(spark, data_dir), weighted=True
        )
    )


def missing_document_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each combination of missing mandatory documents."""
    return documents.count_missing_document_patterns(
        read_table(spark, data_dir, "logistics")
    )


def fta_scheme_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute preference utilisation and duty savings by FTA scheme and month."""
    tables = open_tables(spark, data_dir)
    return tariffs.compute_fta_scheme_utilisation(
        joined.get_shipments_with_rates(tables), tables.logistics
    )


def tariff_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duty impact of incoming standard rate revisions on open shipments, by destination."""
    tables = open_tables(spark, data_dir)
    validated_df = deliveries.validate_rate_revisions(tables.extract_lines)
    revisions_df = tariffs.get_latest_revisions(
        deliveries.get_accepted_rows(validated_df, "mfn_rates")
    )
    rate_changes_df = tariffs.compute_rate_changes(tables.mfn_rates, revisions_df)
    return tariffs.compute_tariff_change_impact(
        tables.trading,
        tables.product_master,
        tables.logistics,
        materialize_summary(rate_changes_df),
        tables.fta_rates,
    )


def hs_code_at_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipment's point-in-time HS code and duty rate with the current values."""
    tables = open_tables(spark, data_dir)
    validity_df = classification.validity_windows(
        tables.product_master, tables.product_history
    )
    return classification.hs_code_at_shipment(
        tables.trading, tables.product_master, validity_df, tables.mfn_rates
    )


def stage_backlog_ageing(
    spark: SparkSession, data_dir: str, as_of: date = policy.AS_OF_DATE
) -> DataFrame:
    """Aggregate the count and value of shipments yet to sail by load port, stage and age band."""
    tables = open_tables(spark, data_dir)
    return workflow.compute_backlog_ageing(tables.trading, tables.logistics, as_of)


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times and count backward transitions for each stage gate."""
    intervals_df = workflow.build_stage_intervals(
        read_table(spark, data_dir, "logistics_updates")
    )
    return workflow.compute_stage_dwell_times(intervals_df)


def customs_process_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's next, furthest and skipped customs checkpoints."""
    tables = open_tables(spark, data_dir)
    return workflow.trace_process_checkpoints(
        joined.get_shipments_with_rates(tables), tables.logistics
    )


def document_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnaround times for missing documents, treating outstanding ones as right-censored."""
    return turnaround.compute_document_turnaround(
        read_table(spark, data_dir, "logistics_updates")
    )


def forwarder_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each forwarder bills above the median rate for the same route."""
    tables = open_tables(spark, data_dir)
    return freight.benchmark_forwarders(tables.freight_cost, tables.trading)
