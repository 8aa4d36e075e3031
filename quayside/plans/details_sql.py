"""DuckDB SQL equivalents of the reports' row-level detail tables."""

from quayside.plans import sql_fragments as sql
from quayside.plans.silver_sql import SILVER_PRODUCT_HS, SILVER_SHIPMENT

DOCUMENT_DETAIL = f"""
SELECT shipment_id, contract_ref, delivery_mode, stage_gate, lct_status, sap_status, {sql.FLAG_COLUMNS},
       ocr_confidence_pct
FROM logistics
"""

SHIPMENT_DETAIL = f"""
SELECT shipment_id, contract_ref, vessel, load_port, discharge_port, shipment_month,
       CAST(bl_date AS VARCHAR) AS bl_date, bl_quantity_mt, quantity_mt, qty_variance_pct,
       bl_available, lc_number, CAST(lc_issue_date AS VARCHAR) AS lc_issue_date,
       CASE WHEN NOT (bl_available AND lc_available) THEN 'N/A'
            WHEN lc_bl_lag_days >= 0 THEN 'Backdated'
            ELSE 'OK' END AS lc_backdated_vs_bl
FROM ({SILVER_SHIPMENT})
"""

LC_BL_LAG_DISTRIBUTION = f"""
SELECT shipment_id, lc_bl_lag_days
FROM ({SILVER_SHIPMENT})
WHERE lc_available AND bl_date IS NOT NULL AND lc_issue_date IS NOT NULL
"""

HS_DETAIL = f"""
SELECT coalesce(CAST(COLUMNS(* EXCLUDE (has_hs_code, hs_expired)) AS VARCHAR), ''),
       if(has_hs_code, 'True', 'False') AS has_hs_code,
       if(hs_expired, 'True', 'False') AS hs_expired
FROM ({SILVER_PRODUCT_HS})
"""

LANDED_COST = f"""
SELECT shipment_id, product, discharge_country, quantity_mt, invoice_amount_usd,
       freight AS freight_total_usd, port AS port_total_usd, duty AS est_export_duty_usd,
       landed AS landed_cost_usd, burden AS freight_duty_pct_of_invoice
FROM {sql.LANDED_COSTS}
"""

FTA_POTENTIAL = f"""
SELECT c.shipment_id, discharge_country, fta_scheme,
       coalesce(fta_scheme, '') NOT IN ('', 'None') AS fta_eligible,
       coalesce(certificate_of_origin_flag = 'N', false) AS coo_missing,
       if(fta_eligible, {sql.rounded(sql.FTA_SAVING)}, 0) AS potential_saving_usd
FROM freight_cost c
JOIN trading t ON t.shipment_id = c.shipment_id
LEFT JOIN logistics l ON l.shipment_id = c.shipment_id
"""

PRICED_SHIPMENTS = f"""
SELECT t.* REPLACE (coalesce(t.hs_code, '') AS hs_code),
       coalesce(certificate_of_origin_flag = 'Y', false) AS coo_present,
       CASE WHEN t.hs_code IS NULL THEN 'Unknown (No HS Code)'
            WHEN preferential_duty_rate_pct IS NULL THEN 'No'
            ELSE 'Yes' END AS is_fta_available,
       if(is_fta_available = 'Yes' AND coo_present, preferential_duty_rate_pct,
          standard_duty_rate_pct) AS rate,
       {sql.rounded("invoice_amount_usd * rate / 100")} AS duty_paid_usd,
       if(is_fta_available = 'Yes' AND NOT coo_present, {sql.rounded(sql.FTA_SAVING)}, 0)
           AS saving_opportunity_usd
FROM {sql.with_scheduled_rates("trading")} t
LEFT JOIN logistics l ON l.shipment_id = t.shipment_id
"""

FTA_OPTIMIZATION_DETAIL = f"""
SELECT shipment_id, contract_ref, product, country_of_origin, destination_country, hs_code,
       standard_duty_rate_pct, preferential_duty_rate_pct, duty_paid_usd, is_fta_available,
       saving_opportunity_usd
FROM ({PRICED_SHIPMENTS})
"""

RISK_SCORE_DETAIL = f"""
SELECT shipment_id, contract_ref, counterparty_name, product, discharge_port, lc_number,
       payment_terms_id, {sql.FLAG_COLUMNS}, has_hs_code, limit_utilisation_pct, risk_score, rag
FROM {sql.with_risk_scores()}
"""
