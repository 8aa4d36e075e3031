"""DuckDB reference queries for individual report KPIs, breakdowns and intermediate results."""

from quayside.plans import sql_fragments as sql
from quayside.plans.details_sql import FTA_POTENTIAL, PRICED_SHIPMENTS
from quayside.plans.silver_sql import SILVER_PRODUCT_HS, SILVER_SHIPMENT

_VALUE = sql.rounded(sql.exact_sum("invoice_amount_usd"))
_TONS = sql.rounded(sql.exact_sum("quantity_mt"), 1)
_RED = f"(SELECT * FROM {sql.with_risk_scores()} WHERE rag = 'Red')"
_BURDEN = f"{sql.rounded(sql.exact_mean('burden'))} AS freight_duty_pct_of_invoice"


def _group_by_sql(source: str, label: str, agg_expr: str) -> str:
    return (
        f"SELECT {label}, {agg_expr} FROM {source} WHERE {label} IS NOT NULL GROUP BY 1"
    )


def _top_k_sql(k: int, source: str, label: str, agg_expr: str) -> str:
    return f"{_group_by_sql(source, label, agg_expr)} ORDER BY 2 DESC NULLS LAST, 1 LIMIT {k}"


def _percentage_sql(part: str, total: str) -> str:
    return sql.rounded(
        f"{sql.count_if(part)} / nullif({sql.count_if(total)}, 0) * 100", 1
    )


TRADE_KPIS = f"""
SELECT {_VALUE} AS total_contract_value_usd,
       {_TONS} AS total_quantity_mt,
       count(DISTINCT contract_ref) AS total_contracts,
       count(*) FILTER (status = 'Open') AS open_contracts,
       count(*) FILTER ({sql.HAS_LC}) AS lc_transaction_count
FROM trading
"""
VALUE_BY_PRODUCT = _group_by_sql(
    "trading", "product", f"{_VALUE} AS invoice_amount_usd"
)
TOP_COUNTERPARTIES = _top_k_sql(
    10, "trading", "counterparty_name", f"{_VALUE} AS invoice_amount_usd"
)
INCOTERM_MIX = _group_by_sql("trading", "incoterms", "count(*) AS contract_count")
TOP_DISCHARGE_PORTS = _top_k_sql(
    10, "trading", "discharge_port", f"{_TONS} AS quantity_mt"
)
PAYMENT_TERM_MIX = _group_by_sql(
    "(SELECT payment_terms_id AS payment_term FROM trading)",
    "payment_term",
    "count(*) AS contract_count",
)
MONTHLY_VALUE = _group_by_sql(
    "trading", "shipment_month", f"{_VALUE} AS invoice_amount_usd"
)


def _completion_sql(document: str) -> str:
    pct_expr = _percentage_sql(
        f"{document}_flag = 'Y'", f"{document}_flag IS DISTINCT FROM 'N/A'"
    )
    return (
        f"SELECT '{document}' AS document, {pct_expr} AS completion_pct FROM logistics"
    )


_MISSING_CELLS = " + ".join(sql.count_if(f"{d}_flag = 'N'") for d in sql.DOCUMENTS)

DOCUMENT_COMPLETION = sql.union_all(*map(_completion_sql, sql.DOCUMENTS))
MISSING_DOCUMENT_COUNT = (
    f"SELECT {_MISSING_CELLS} AS missing_document_count FROM logistics"
)
ORDERS_BY_STAGE_GATE = _group_by_sql(
    "logistics", "stage_gate", "count(shipment_id) AS count"
)
STATUS_MISMATCH = f"""
SELECT count(*) AS sap_complete_lct_open_count FROM logistics WHERE {sql.DELIVERED_NOT_CLOSED}
"""

DOCUMENT_AVAILABILITY = (
    f"SELECT shipment_id, bl_available, lc_available FROM ({SILVER_SHIPMENT})"
)
QUANTITY_VARIANCE = (
    f"SELECT shipment_id, qty_variance_mt, qty_variance_pct FROM ({SILVER_SHIPMENT})"
)
LC_BL_TIMING = (
    f"SELECT shipment_id, lc_bl_lag_days, lc_backdated_vs_bl FROM ({SILVER_SHIPMENT})"
)
MISSING_BL_KPIS = f"""
SELECT count(*) FILTER (bl_date IS NULL) AS missing_bl_date_count,
       {_percentage_sql("bl_date IS NULL", "true")} AS missing_bl_pct
FROM ({SILVER_SHIPMENT})
"""
QUANTITY_VARIANCE_KPIS = f"""
SELECT count(*) FILTER (abs(qty_variance_pct) > 1.5) AS qty_variance_exception_count,
       {sql.rounded(sql.exact_mean("abs(qty_variance_pct)"))} AS avg_qty_variance_pct
FROM ({SILVER_SHIPMENT})
"""
PENDING_SAILING = """
SELECT count(*) AS pending_vessel_sailed FROM logistics WHERE stage_gate IS DISTINCT FROM 'SG10'
"""
SHIPMENTS_BY_LOAD_PORT = _group_by_sql("trading", "load_port", "count(*) AS count")
LC_BACKDATING_KPIS = f"""
SELECT count(*) AS lc_bl_applicable_count,
       count(*) FILTER (lc_issue_date >= bl_date) AS lc_backdated_count,
       coalesce({_percentage_sql("lc_issue_date >= bl_date", "true")}, 0) AS lc_backdated_pct
FROM ({SILVER_SHIPMENT})
WHERE lc_available AND bl_available
"""

HS_KPIS = f"""
SELECT {_percentage_sql("has_hs_code", "true")} AS hs_coverage_pct,
       count(*) FILTER (NOT has_hs_code) AS products_missing_hs,
       count(*) FILTER (hs_expired) AS products_hs_expired
FROM ({SILVER_PRODUCT_HS})
"""
VOLUME_MISSING_HS = f"""
SELECT product, {_TONS} AS quantity_mt
FROM trading
WHERE product IN (SELECT product FROM product_master WHERE coalesce(commodity_code_hs, '') = '')
GROUP BY product
"""

DUTY_EXPOSURE_KPIS = f"""
SELECT {sql.rounded(sql.exact_mean("freight_cost_usd_per_mt"))} AS avg_freight_cost_per_mt,
       {sql.rounded(sql.exact_mean("duty / nullif(quantity_mt, 0)"))} AS avg_export_duty_per_mt,
       {sql.rounded(sql.exact_mean("port_cost_usd_per_mt"))} AS avg_port_cost_per_mt,
       {sql.rounded(sql.exact_mean("burden"))} AS avg_freight_duty_pct_of_invoice,
       {sql.rounded(sql.exact_sum("landed"))} AS total_estimated_landed_cost_usd
FROM {sql.LANDED_COSTS}
"""
TOP_PRODUCTS_BY_BURDEN = _top_k_sql(8, sql.LANDED_COSTS, "product", _BURDEN)
TOP_LANES_BY_BURDEN = _top_k_sql(8, sql.LANDED_COSTS, "discharge_country", _BURDEN)

_COO_COMPLETION = "(1 - count(*) FILTER (coo_missing) / nullif(count(*), 0)) * 100"

FTA_KPIS = f"""
SELECT {sql.rounded(_COO_COMPLETION, 1)} AS coo_completion_pct,
       count(*) FILTER (coo_missing) AS shipments_missing_coo,
       count(*) FILTER (fta_eligible) AS fta_eligible_shipments,
       count(*) FILTER (fta_eligible AND coo_missing) AS fta_eligible_missing_coo,
       {sql.rounded(sql.exact_sum("potential_saving_usd"))} AS total_potential_saving_usd
FROM ({FTA_POTENTIAL})
"""
FTA_BY_COUNTRY = f"""
SELECT discharge_country, count(*) AS shipments, count(*) FILTER (coo_missing) AS missing_coo,
       {sql.rounded(sql.exact_sum("potential_saving_usd"))} AS potential_saving_usd
FROM ({FTA_POTENTIAL})
WHERE fta_eligible AND discharge_country IS NOT NULL
GROUP BY discharge_country
"""

TARIFF_LOOKUP = f"""
SELECT shipment_id, country_of_origin, destination_country, hs_code, hs_code <> '' AS hs_code_known,
       coo_present, standard_duty_rate_pct, preferential_duty_rate_pct,
       preferential_duty_rate_pct IS NOT NULL AS fta_rate_found, is_fta_available
FROM ({PRICED_SHIPMENTS})
"""
DUTY_PAID = f"""
SELECT shipment_id, is_fta_available, coo_present, duty_paid_usd FROM ({PRICED_SHIPMENTS})
"""
MISSED_SAVING = f"""
SELECT shipment_id, is_fta_available, coo_present, saving_opportunity_usd FROM ({PRICED_SHIPMENTS})
"""
FTA_OPTIMIZATION_KPIS = f"""
SELECT {sql.rounded(sql.exact_sum("saving_opportunity_usd"))} AS total_saving_opportunity_usd,
       count(*) FILTER (saving_opportunity_usd > 0) AS shipments_with_missed_saving,
       count(*) FILTER (is_fta_available = 'Yes') AS shipments_fta_available,
       count(*) FILTER (hs_code = '') AS shipments_unknown_hs
FROM ({PRICED_SHIPMENTS})
"""

RAG_DISTRIBUTION = f"""
SELECT bands.rag, count(s.rag) AS count
FROM (VALUES ('Green'), ('Amber'), ('Red')) bands(rag)
LEFT JOIN {sql.with_risk_scores()} s ON s.rag = bands.rag
GROUP BY bands.rag
"""
RISK_KPIS = f"""
SELECT count(*) FILTER (rag = 'Red') AS high_risk_shipment_count,
       high_risk_shipment_count / nullif(count(*), 0) * 100 AS red_pct,
       (SELECT count(*) FROM risk_position r WHERE r.limit_utilisation_pct >= 80)
           AS near_limit_contracts
FROM {sql.with_risk_scores()}
"""
HIGH_RISK_COUNTERPARTIES = _top_k_sql(8, _RED, "counterparty_name", "count(*) AS count")
HIGH_RISK_PRODUCTS = _group_by_sql(_RED, "product", "count(*) AS count")
HIGH_RISK_PORTS = _top_k_sql(8, _RED, "discharge_port", "count(*) AS count")
RISK_DETAIL = f"""
SELECT shipment_id, contract_ref, counterparty_name, product, discharge_port, risk_score, rag
FROM {sql.with_risk_scores()}
"""
