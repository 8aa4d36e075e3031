"""DuckDB reference queries for the silver tables."""

from quayside.plans import sql_fragments as sql

SILVER_CONTRACT = """
SELECT contract_ref, contract_date, profit_center, counterparty_id, counterparty_name, broker,
       incoterms AS incoterm, payment_terms_id AS payment_term, status
FROM trading
"""

SILVER_SHIPMENT = f"""
SELECT shipment_id, contract_ref, sales_order, material_code, product, quantity_mt, load_port,
       discharge_port, discharge_port_country, mode_of_transport, vessel, shipment_month,
       {sql.BL_DATE} AS bl_date, bl_quantity_mt, lc_number, {sql.LC_DATE} AS lc_issue_date,
       {sql.BL_DATE} IS NOT NULL AS bl_available,
       {sql.HAS_LC} AS lc_available,
       {sql.VARIANCE_MT} AS qty_variance_mt,
       {sql.VARIANCE_PCT} AS qty_variance_pct,
       CAST({sql.LC_DATE} - {sql.BL_DATE} AS INTEGER) AS lc_bl_lag_days,
       {sql.LATE_LC} AS lc_backdated_vs_bl
FROM trading
"""

SILVER_INVOICE = f"""
SELECT shipment_id, contract_ref, invoice_amount_usd, price_usd_per_mt, lc_number,
       {sql.HAS_LC} AS lc_available
FROM trading
"""

_ON_FILE = ", ".join(
    f"coalesce({d}_flag = 'Y', false) AS {d}_flag_bool" for d in sql.DOCUMENTS
)

SILVER_DOCUMENT = f"SELECT *, {_ON_FILE} FROM logistics"

SILVER_PRODUCT_HS = f"""
SELECT * REPLACE ({sql.parse_date("hs_valid_to")} AS hs_valid_to),
       coalesce(commodity_code_hs, '') <> '' AS has_hs_code,
       coalesce({sql.parse_date("hs_valid_to")} < {sql.AS_OF_DATE}, false) AS hs_expired
FROM product_master
"""

SILVER_COUNTERPARTY = (
    "SELECT DISTINCT counterparty_id, counterparty_name, broker FROM trading"
)

_SOURCES = {
    "contract": "trading",
    "shipment": "trading",
    "invoice": "trading",
    "document": "logistics",
    "product_hs": "product_master",
    "counterparty": f"({SILVER_COUNTERPARTY})",
    "risk_position": "risk_position",
    "freight_cost": "freight_cost",
    "mfn_rates": "mfn_rates",
    "fta_rates": "fta_rates",
}

SILVER_LAYER = sql.union_all(
    *[
        f"SELECT 'silver' AS layer, '{name}' AS output_name, count(*) AS row_count FROM {source}"
        for name, source in _SOURCES.items()
    ]
)
