"""DuckDB SQL equivalents of the star schema and the exact rollups."""

from quayside.plans import sql_fragments as sql
from quayside.plans.details_sql import LC_BL_LAG_DISTRIBUTION


def _key(*columns: str) -> str:
    return (
        "md5("
        + " || ".join(
            f"coalesce(strlen({col}) || ':' || {col}, '-')" for col in columns
        )
        + ")"
    )


def _billed_total_sql(amount_expr: str) -> str:
    return f"""(
        SELECT CAST(sum(CAST({sql.rounded(amount_expr)} AS DECIMAL(38, 6))) AS DOUBLE)
        FROM (SELECT DISTINCT * FROM freight_cost) c WHERE c.shipment_id = t.shipment_id
    )"""


_LOGISTICS_KEY = _key(
    "load_port",
    "discharge_port",
    "vessel",
    "incoterms",
    "payment_terms_id",
    "mode_of_transport",
)

STAR_SCHEMA_BUILD = f"""
SELECT shipment_id, contract_ref, sales_order,
       {_key("t.material_code")} AS product_key,
       {_key("counterparty_id", "counterparty_name", "broker")} AS counterparty_key,
       {_LOGISTICS_KEY} AS logistics_key,
       t.material_code, commodity_code_hs AS hs_code, counterparty_id, counterparty_name, broker,
       load_port, discharge_port, vessel, incoterms AS incoterm, payment_terms_id AS payment_term,
       mode_of_transport, {sql.BL_DATE} AS bl_date, quantity_mt, invoice_amount_usd,
       {_billed_total_sql("freight_cost_usd_per_mt * quantity_mt")} AS freight_cost_usd,
       {_billed_total_sql("invoice_amount_usd * standard_duty_rate_pct / 100")} AS duty_cost_usd
FROM {sql.DISTINCT_SHIPMENTS} t LEFT JOIN product_master p ON p.material_code = t.material_code
"""

TRADE_CUBE = f"""
SELECT CAST(grouping(shipment_month, product, discharge_port_country, incoterms) AS INTEGER)
           AS rolled_up,
       shipment_month, product, discharge_port_country, incoterms,
       count(*) AS shipments, count(DISTINCT contract_ref) AS contracts,
       {sql.rounded(sql.exact_sum("quantity_mt"))} AS quantity_mt,
       {sql.rounded(sql.exact_sum("invoice_amount_usd"))} AS invoice_amount_usd
FROM trading
GROUP BY CUBE (shipment_month, product, discharge_port_country, incoterms)
HAVING count(*) > 0
"""

MONTHLY_PRODUCT_TREND = f"""
WITH traded AS (
    SELECT product,
           TRY_CAST(shipment_month[1:4] AS INTEGER) * 12
               + TRY_CAST(shipment_month[6:7] AS INTEGER) - 1 AS m,
           count(*) AS shipments, {sql.rounded(sql.exact_sum("invoice_amount_usd"))} AS value
    FROM trading WHERE product IS NOT NULL AND {sql.is_month("shipment_month")}
    GROUP BY product, m
),
filled AS (
    SELECT product, m, coalesce(shipments, 0) AS shipments, coalesce(value, 0) AS value_usd
    FROM (SELECT product, unnest(range(min(m), max(m) + 1)) AS m FROM traded GROUP BY product)
    LEFT JOIN traded USING (product, m)
)
SELECT product, printf('%04d-%02d', m // 12, m % 12 + 1) AS shipment_month, shipments, value_usd,
       (SELECT value_usd FROM filled e WHERE e.product = f.product AND e.m = f.m - 1)
           AS previous_month_usd,
       (SELECT value_usd FROM filled e WHERE e.product = f.product AND e.m = f.m - 12)
           AS previous_year_usd,
       {sql.rounded("sum(value_usd) OVER (PARTITION BY product, m // 12 ORDER BY m)")}
           AS year_to_date_usd
FROM filled f
"""

HEAVY_FLOWS = """
SELECT material_code, country_of_origin, discharge_port, count(*) AS shipments
FROM trading
WHERE material_code IS NOT NULL AND country_of_origin IS NOT NULL AND discharge_port IS NOT NULL
GROUP BY material_code, country_of_origin, discharge_port
QUALIFY count(*) >= 1e-3 * sum(count(*)) OVER ()
"""

LC_BL_LAG_HISTOGRAM = f"""
SELECT from_days, from_days + 4 AS to_days, count(*) AS shipments
FROM (
    SELECT lc_bl_lag_days - (lc_bl_lag_days % 5 + 5) % 5 AS from_days FROM ({LC_BL_LAG_DISTRIBUTION})
)
GROUP BY from_days
"""
