"""DuckDB SQL equivalents of the data quality and reconciliation checks."""

from quayside.plans import sql_fragments as sql
from quayside.sources import schemas

_BAD_DATES = [
    f"{column} <> '' AND {sql.parse_date(column)} IS NULL"
    for column in ("contract_date", "bl_date", "lc_issue_date")
]
_RULES = {
    "missing_reference": """coalesce(counterparty_id, '') = '' OR coalesce(material_code, '') = ''
        OR coalesce(discharge_port_country, '') = ''""",
    "bad_amount": "(quantity_mt > 0 AND price_usd_per_mt > 0 AND invoice_amount_usd > 0) IS NOT TRUE",
    "bad_date": " OR ".join(_BAD_DATES),
    "bad_month": f"NOT {sql.is_month('shipment_month')}",
    "bad_status": "coalesce(status, '') NOT IN ('Open', 'Fulfilled', 'Cancelled')",
    "bad_incoterm": "coalesce(incoterms, '') NOT IN ('CIF', 'FOB', 'CFR', 'DAP')",
    "bad_mode": "coalesce(mode_of_transport, '') NOT IN ('Sea', 'Land')",
}

VALIDATE_TRADING = sql.union_all(
    *[
        f"""SELECT shipment_id, '{rule}' AS rule, count(*) AS copies
            FROM trading WHERE {violation_condition} GROUP BY shipment_id"""
        for rule, violation_condition in _RULES.items()
    ]
)


def _column_profile_sql(table: str, column: str, is_text: bool) -> str:
    count_blanks_sql = sql.count_if(rf"regexp_full_match({column}, '[ \t]*')")
    blank_count, max_length = (
        (count_blanks_sql, f"max(length({column}))") if is_text else ("NULL", "NULL")
    )
    min_value, max_value = (
        ("NULL", "NULL") if is_text else (f"min({column})", f"max({column})")
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           CAST({blank_count} AS BIGINT) AS blank_count, CAST({max_length} AS INTEGER) AS max_length,
           CAST({min_value} AS DOUBLE) AS min_value, CAST({max_value} AS DOUBLE) AS max_value
    FROM {table}
    """


EXTRACT_COLUMN_PROFILE = sql.union_all(
    *[
        _column_profile_sql(table, field.name, field.dataType == schemas.TEXT)
        for table, schema in schemas.EXTRACTS.items()
        for field in schema
    ]
)


def _key_coverage_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM trading) AS trading_rows,
           (SELECT count(*) FROM trading ANTI JOIN {table} USING ({key})) AS unmatched_rows,
           (SELECT count(*) FROM {table} ANTI JOIN trading USING ({key})) AS orphan_rows,
           (SELECT count(*) FROM {table} WHERE {key} IS NULL) AS null_key_rows,
           (SELECT count({key}) FROM (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1))
               AS repeated_keys,
           (SELECT count(*) FROM trading LEFT JOIN {table} USING ({key})) AS joined_rows
    """


KEY_COVERAGE_AUDIT = sql.union_all(
    _key_coverage_sql("logistics", "shipment_id"),
    _key_coverage_sql("freight_cost", "shipment_id"),
    _key_coverage_sql("risk_position", "contract_ref"),
    _key_coverage_sql("product_master", "material_code"),
)

_ID_NUMBER = "nullif(ltrim(regexp_replace(shipment_id, '[^0-9]', '', 'g'), '0'), '')"

SHIPMENT_KEY_REPAIR = f"""
WITH known AS (SELECT DISTINCT shipment_id, sales_order, {_ID_NUMBER} AS number FROM trading),
orphans AS (
    SELECT shipment_id, sales_order, {_ID_NUMBER} AS number
    FROM logistics ANTI JOIN trading USING (shipment_id)
)
SELECT o.shipment_id, o.sales_order, coalesce(n.shipment_id, s.shipment_id) AS matched_shipment_id,
       CASE WHEN n.shipment_id IS NOT NULL THEN 'number'
            WHEN s.shipment_id IS NOT NULL THEN 'sales_order'
            ELSE 'unmatched' END AS matched_by
FROM orphans o
LEFT JOIN (SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY number) = 1) n
    ON n.number = o.number
LEFT JOIN (SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY sales_order) = 1) s
    ON s.sales_order = nullif(o.sales_order, '')
"""

LIMIT_UTILISATION_CHECK = f"""
SELECT contract_ref, limit_utilisation_pct AS stated_pct,
       {sql.rounded("if(used > 140, 140, used)", 1)} AS recomputed_pct,
       recomputed_pct IS DISTINCT FROM stated_pct AS differs,
       coalesce(recomputed_pct >= 80, false) AS near_limit
FROM (SELECT *, open_position_usd / nullif(limit_usd, 0) * 100 AS used FROM risk_position)
WHERE contract_ref IN (SELECT contract_ref FROM trading WHERE status = 'Open')
"""

DOCUMENT_READINESS = f"""
SELECT shipment_id, stage_gate, {sql.MISSING_DOCUMENT_COUNT} AS missing_count,
       CASE WHEN missing_count >= 3 THEN 3 WHEN missing_count >= 1 THEN 6 ELSE 10 END AS min_stage,
       CASE WHEN missing_count >= 3 THEN 6 WHEN missing_count >= 1 THEN 9 ELSE 10 END AS max_stage,
       {sql.STAGE_NO} AS stage_no,
       (stage_no BETWEEN min_stage AND max_stage) IS NOT TRUE AS out_of_band
FROM logistics
"""

RECONCILE_SYSTEMS = """
SELECT t.shipment_id, l.shipment_id IS NOT NULL AS has_logistics,
       CASE WHEN has_logistics THEN
           sap_status IS NOT DISTINCT FROM if(status = 'Fulfilled', 'Delivered', status)
       END AS status_ok,
       CASE WHEN has_logistics THEN
           (coalesce(bill_of_lading_flag, '') = 'Y') = (coalesce(bl_date, '') <> '')
       END AS bl_ok,
       CASE WHEN has_logistics THEN
           (coalesce(certificate_of_origin_flag, '') = 'N/A')
           = (coalesce(mode_of_transport, '') <> 'Sea')
       END AS coo_ok,
       CASE WHEN has_logistics THEN
           (coalesce(lct_status, '') = 'Complete') = (coalesce(stage_gate, '') = 'SG10')
       END AS completion_ok
FROM trading t LEFT JOIN logistics l ON l.shipment_id = t.shipment_id
"""

INVOICE_CHECK = f"""
SELECT shipment_id, invoice_amount_usd,
       {sql.rounded("quantity_mt * price_usd_per_mt")} AS expected_usd,
       {sql.rounded("invoice_amount_usd - expected_usd")} AS difference_usd,
       CASE sign(difference_usd) WHEN 0 THEN 'match' WHEN 1 THEN 'over' WHEN -1 THEN 'under'
            ELSE 'unknown' END AS verdict
FROM trading
"""

TARIFF_COVERAGE = f"""
WITH grid AS (
    SELECT destination_country, unnest((
        SELECT list(DISTINCT commodity_code_hs) FROM product_master WHERE commodity_code_hs <> ''
    )) AS hs_code
    FROM (SELECT DISTINCT discharge_port_country AS destination_country FROM trading)
    WHERE destination_country <> ''
),
home AS (SELECT * FROM fta_rates WHERE country_of_origin = 'Veldorra')
SELECT destination_country, hs_code,
       coalesce((
           SELECT min(h.fta_scheme) FROM home h
           WHERE h.destination_country = grid.destination_country AND h.fta_scheme <> ''
       ), 'None') AS fta_scheme,
       standard_duty_rate_pct IS NOT NULL AS has_mfn_rate,
       preferential_duty_rate_pct IS NOT NULL AS has_fta_rate,
       coalesce(traffic, 0) AS shipments
FROM grid
LEFT JOIN mfn_rates USING (destination_country, hs_code)
LEFT JOIN home USING (destination_country, hs_code)
LEFT JOIN (
    SELECT destination_country, hs_code, count(DISTINCT shipment_id) AS traffic
    FROM {sql.with_scheduled_rates("trading")} GROUP BY ALL
) USING (destination_country, hs_code)
"""

DUTY_RATE_RECONCILIATION = f"""
SELECT forwarding_agent, discharge_port_country, count(*) AS bills,
       count(*) FILTER (quoted IS NOT NULL AND scheduled IS NOT NULL) AS comparable,
       count(*) FILTER (quoted <> scheduled) AS differing,
       coalesce(sum(gap) FILTER (quoted > scheduled), 0) AS overstated_usd,
       coalesce(sum(gap) FILTER (quoted < scheduled), 0) AS understated_usd
FROM (
    SELECT forwarding_agent, discharge_port_country, c.standard_duty_rate_pct AS quoted,
           t.standard_duty_rate_pct AS scheduled,
           invoice_amount_usd * abs(quoted - scheduled) / 100 AS gap
    FROM (SELECT DISTINCT * FROM freight_cost) c
    JOIN {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)} t ON t.shipment_id = c.shipment_id
)
GROUP BY forwarding_agent, discharge_port_country
"""

HS_VALIDITY_GAPS = f"""
WITH windows AS (
    SELECT DISTINCT material_code, commodity_code_hs, {sql.parse_date("hs_valid_from")} AS opens,
           {sql.parse_date("hs_valid_to")} AS closes
    FROM (SELECT * FROM product_master UNION ALL SELECT * FROM product_history)
    WHERE commodity_code_hs <> '' AND opens IS NOT NULL AND (closes IS NULL OR closes >= opens)
),
calendar AS (
    SELECT material_code, opens + CAST(unnest(range({sql.AS_OF_DATE} - opens + 1)) AS INTEGER) AS d
    FROM (SELECT material_code, min(opens) AS opens FROM windows GROUP BY material_code)
),
judged AS (
    SELECT c.material_code, d,
           CASE count(w.opens) WHEN 0 THEN 'gap' WHEN 1 THEN 'sound' ELSE 'overlap' END AS issue
    FROM calendar c
    LEFT JOIN windows w ON w.material_code = c.material_code
        AND d >= opens AND d <= coalesce(closes, {sql.AS_OF_DATE})
    GROUP BY c.material_code, d
)
SELECT material_code, min(d) AS first_day, max(d) AS last_day, issue,
       CAST(count(*) AS INTEGER) AS days
FROM (
    SELECT *, d - CAST(row_number() OVER (PARTITION BY material_code, issue ORDER BY d) AS INTEGER)
        AS run
    FROM judged WHERE issue <> 'sound'
)
GROUP BY material_code, issue, run
"""

LC_REUSE_CHECK = f"""
SELECT lc_number, count(*) AS shipments, count(DISTINCT contract_ref) AS contracts,
       count(DISTINCT counterparty_id) AS counterparties,
       coalesce(sum(invoice_amount_usd), 0) AS invoice_amount_usd,
       min({sql.LC_DATE}) AS first_issue_date, max({sql.LC_DATE}) AS last_issue_date
FROM {sql.DISTINCT_SHIPMENTS}
WHERE {sql.NOT_CANCELLED} AND NOT {sql.BLANK_LC}
GROUP BY lc_number
HAVING contracts >= 2
"""

PRICE_OUTLIERS = f"""
SELECT *, price_usd_per_mt / median_price AS price_ratio
FROM (
    SELECT shipment_id, material_code, price_usd_per_mt, count(*) OVER material AS peers,
           median(price_usd_per_mt) OVER material AS median_price
    FROM {sql.DISTINCT_SHIPMENTS}
    WHERE material_code IS NOT NULL AND price_usd_per_mt > 0
    WINDOW material AS (PARTITION BY material_code)
)
WHERE peers >= 5 AND (price_ratio < 0.6 OR price_ratio > 1.4)
"""

_BILL = sql.rounded(
    """(coalesce(freight_cost_usd_per_mt, 0) + coalesce(port_cost_usd_per_mt, 0))
    * coalesce(quantity_mt, 0) + coalesce(documentation_cost_usd, 0)"""
)

DOUBLE_BILLING_CHECK = f"""
SELECT shipment_id, t.contract_ref, count(*) AS bills,
       {sql.rounded(sql.exact_sum(_BILL))} AS billed_usd,
       {sql.rounded(f"billed_usd - max({_BILL})")} AS at_stake_usd
FROM (SELECT DISTINCT * FROM freight_cost) JOIN {sql.DISTINCT_SHIPMENTS} t USING (shipment_id)
GROUP BY shipment_id, t.contract_ref
HAVING bills > 1
"""

POSITION_COVERAGE_CHECK = f"""
WITH open_shipments AS (SELECT * FROM {sql.DISTINCT_SHIPMENTS} WHERE status = 'Open')
SELECT contract_ref, 'no_position' AS issue, count(*) AS open_shipments,
       {sql.rounded(sql.exact_sum("invoice_amount_usd"))} AS open_value_usd,
       CAST(NULL AS DOUBLE) AS open_position_usd
FROM open_shipments ANTI JOIN risk_position USING (contract_ref)
GROUP BY contract_ref
UNION
SELECT contract_ref, 'closed_contract', 0, 0, open_position_usd
FROM risk_position SEMI JOIN trading USING (contract_ref) ANTI JOIN open_shipments USING (contract_ref)
UNION
SELECT contract_ref, 'unknown_contract', NULL, NULL, open_position_usd
FROM risk_position ANTI JOIN trading USING (contract_ref)
"""

LOGISTICS_CONFLICTS = f"""
SELECT shipment_id, logistics_rows, field, min(value) AS lowest, max(value) AS highest
FROM (SELECT *, count(*) OVER (PARTITION BY shipment_id) AS logistics_rows FROM logistics)
UNPIVOT (value FOR field IN (stage_gate, lct_status, sap_status, {sql.FLAG_COLUMNS}))
WHERE shipment_id <> ''
GROUP BY shipment_id, logistics_rows, field
HAVING count(DISTINCT value) > 1
"""

_CLAIMS = sql.any_logistics_row("certificate_of_origin_flag = 'Y'")

DOUBTFUL_PREFERENCES = f"""
SELECT country_of_origin, destination_country, hs_code, fta_scheme,
       if(standard_duty_rate_pct IS NULL, 'no_standard_rate', 'above_standard') AS issue,
       standard_duty_rate_pct, preferential_duty_rate_pct, count(*) AS shipments,
       count(*) FILTER (claims) AS claimed,
       {sql.rounded(sql.exact_sum(f"if(claims, -{sql.rounded(sql.FTA_SAVING)}, 0)"))} AS overpaid_usd
FROM (SELECT *, {_CLAIMS} AS claims FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)} t WHERE {sql.NOT_CANCELLED})
WHERE preferential_duty_rate_pct > coalesce(standard_duty_rate_pct, '-Infinity'::DOUBLE)
GROUP BY ALL
"""

_QUOTED_SHIPMENTS = f"""
SELECT shipment_id, country_of_origin, destination_country, hs_code,
       CASE WHEN NOT EXISTS (
                SELECT 1 FROM fta_rates f
                WHERE f.country_of_origin = t.country_of_origin AND f.destination_country = t.destination_country
            ) THEN 'origin'
            WHEN hs_code IS NULL THEN 'no_hs_code'
            WHEN preferential_duty_rate_pct IS NULL THEN 'not_covered'
            WHEN NOT {_CLAIMS} THEN 'no_certificate' END AS reason,
       quoted_rate_pct, standard_duty_rate_pct AS standard_rate_pct,
       {sql.rounded("(standard_duty_rate_pct - quoted_rate_pct) / 100 * invoice_amount_usd")} AS duty_at_risk_usd
FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)} t
JOIN (
    SELECT shipment_id, min(preferential_duty_rate_pct) AS quoted_rate_pct FROM freight_cost
    WHERE fta_scheme NOT IN ('', 'None') AND preferential_duty_rate_pct < standard_duty_rate_pct
    GROUP BY shipment_id
) USING (shipment_id)
WHERE {sql.NOT_CANCELLED}
"""

PREFERENCE_CLAIM_AUDIT = f"SELECT * FROM ({_QUOTED_SHIPMENTS}) WHERE reason IS NOT NULL"
