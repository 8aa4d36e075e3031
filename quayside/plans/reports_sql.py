"""DuckDB reference queries for the report entries."""

from quayside.plans import sections_sql as sections
from quayside.plans.sql_fragments import union_all


def _unpivot_metrics_sql(metrics_query: str, section: str = "kpi") -> str:
    return f"""
    SELECT '{section}' AS section, label, value
    FROM (SELECT CAST(COLUMNS(*) AS DOUBLE) FROM ({metrics_query}))
    UNPIVOT INCLUDE NULLS (value FOR label IN (COLUMNS(*)))
    """


def _breakdown_sql(section: str, query: str) -> str:
    return f"""
    SELECT '{section}' AS section, label, CAST(figure AS DOUBLE) AS value
    FROM ({query}) entries(label, figure)
    """


def _country_breakdown_sql(metric: str) -> str:
    query = f"SELECT discharge_country, {metric} FROM ({sections.FTA_BY_COUNTRY})"
    return _breakdown_sql(f"country_{metric}", query)


_OVERVIEW_ENTRIES = union_all(
    _unpivot_metrics_sql(sections.TRADE_KPIS),
    _breakdown_sql("by_product", sections.VALUE_BY_PRODUCT),
    _breakdown_sql("by_counterparty", sections.TOP_COUNTERPARTIES),
    _breakdown_sql("by_incoterm", sections.INCOTERM_MIX),
    _breakdown_sql("by_port", sections.TOP_DISCHARGE_PORTS),
    _breakdown_sql("payment_term_mix", sections.PAYMENT_TERM_MIX),
    _breakdown_sql("monthly_value", sections.MONTHLY_VALUE),
)

TRADE_OVERVIEW_REPORT = f"""
SELECT *, CASE WHEN section <> 'kpi' THEN CAST(row_number() OVER (
    PARTITION BY section
    ORDER BY if(section IN ('by_product', 'by_counterparty', 'by_port'), value, 0) DESC, label
) AS INTEGER) END AS ordinal
FROM ({_OVERVIEW_ENTRIES})
"""

DOCUMENT_COMPLIANCE_REPORT = union_all(
    _unpivot_metrics_sql(sections.MISSING_DOCUMENT_COUNT),
    _unpivot_metrics_sql(sections.STATUS_MISMATCH),
    _breakdown_sql("doc_completion_pct", sections.DOCUMENT_COMPLETION),
    _breakdown_sql("orders_by_stage_gate", sections.ORDERS_BY_STAGE_GATE),
)

SHIPMENT_MONITORING_REPORT = union_all(
    _unpivot_metrics_sql(sections.MISSING_BL_KPIS),
    _unpivot_metrics_sql(sections.QUANTITY_VARIANCE_KPIS),
    _unpivot_metrics_sql(sections.PENDING_SAILING),
    _unpivot_metrics_sql(sections.LC_BACKDATING_KPIS),
    _breakdown_sql("by_load_port", sections.SHIPMENTS_BY_LOAD_PORT),
)

HS_GOVERNANCE_REPORT = union_all(
    _unpivot_metrics_sql(sections.HS_KPIS),
    _breakdown_sql("high_volume_products_missing_hs", sections.VOLUME_MISSING_HS),
)

DUTY_EXPOSURE_REPORT = union_all(
    _unpivot_metrics_sql(sections.DUTY_EXPOSURE_KPIS),
    _breakdown_sql("top_products_by_burden", sections.TOP_PRODUCTS_BY_BURDEN),
    _breakdown_sql("top_lanes_by_burden", sections.TOP_LANES_BY_BURDEN),
)

FTA_OPPORTUNITY_REPORT = union_all(
    _unpivot_metrics_sql(sections.FTA_KPIS),
    _country_breakdown_sql("shipments"),
    _country_breakdown_sql("missing_coo"),
    _country_breakdown_sql("potential_saving_usd"),
)

TRADE_RISK_REPORT = f"""
SELECT section, label, CAST(value AS BIGINT) AS value FROM ({
    union_all(
        _unpivot_metrics_sql(f"SELECT * EXCLUDE (red_pct) FROM ({sections.RISK_KPIS})"),
        _breakdown_sql("rag_distribution", sections.RAG_DISTRIBUTION),
        _breakdown_sql("high_risk_counterparties", sections.HIGH_RISK_COUNTERPARTIES),
        _breakdown_sql("high_risk_products", sections.HIGH_RISK_PRODUCTS),
        _breakdown_sql("high_risk_ports", sections.HIGH_RISK_PORTS),
    )
})
"""

_BUNDLED = {
    "trade_overview": _OVERVIEW_ENTRIES,
    "customs_document_compliance": DOCUMENT_COMPLIANCE_REPORT,
    "shipment_bl_monitoring": SHIPMENT_MONITORING_REPORT,
    "hs_code_governance": HS_GOVERNANCE_REPORT,
    "duty_exposure": DUTY_EXPOSURE_REPORT,
    "fta_opportunity": union_all(
        FTA_OPPORTUNITY_REPORT,
        _unpivot_metrics_sql(sections.FTA_OPTIMIZATION_KPIS, "hs_fta_optimization"),
    ),
    "trade_risk_score": TRADE_RISK_REPORT,
}

DASHBOARD_BUNDLE = union_all(
    *[
        f"SELECT '2026-08-06' AS generated_at, '{report}' AS report, * FROM ({query})"
        for report, query in _BUNDLED.items()
    ]
)

HEADLINE_FIGURES = f"""
SELECT report, section, label, value FROM ({DASHBOARD_BUNDLE})
WHERE section IN ('kpi', 'doc_completion_pct', 'hs_fta_optimization', 'rag_distribution')
"""

PAGE_TILE_VALUES = f"""
SELECT * FROM ({HEADLINE_FIGURES}) WHERE report <> 'trade_overview' AND section <> 'rag_distribution'
"""
