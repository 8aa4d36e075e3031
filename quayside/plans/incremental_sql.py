"""DuckDB SQL that recomputes the final state of the incremental tables from scratch."""

from quayside.plans import sql_fragments as sql
from quayside.plans.ingest_sql import parsed_lines_sql
from quayside.plans.reports_sql import HEADLINE_FIGURES

_NEWEST_FIRST = "ORDER BY changed_at DESC NULLS LAST, update_id DESC"

_TRADING_STATES = f"""(
    SELECT *, false AS is_deleted FROM {sql.DISTINCT_SHIPMENTS}
    UNION ALL BY NAME
    SELECT DISTINCT * FROM trading_updates
)"""

TRADING_UPSERT = f"""
SELECT * EXCLUDE (is_deleted, changed_at, received_at)
FROM {_TRADING_STATES}
QUALIFY row_number() OVER (PARTITION BY shipment_id {_NEWEST_FIRST}) = 1 AND NOT is_deleted
"""

_WEEK = f"CAST(date_trunc('week', {sql.utc_date('received_at')}) AS DATE)"

INCREMENTAL_MONTHLY_VALUE = f"""
SELECT batch_week, shipment_month, count(*) AS shipments,
       {sql.rounded(sql.exact_sum("invoice_amount_usd"))} AS invoice_amount_usd
FROM (
    SELECT batch_week, shipment_month, invoice_amount_usd, is_deleted
    FROM (SELECT DISTINCT {_WEEK} AS batch_week FROM trading_updates)
    JOIN {_TRADING_STATES} ON coalesce({_WEEK}, DATE '0001-01-01') <= batch_week
    QUALIFY row_number() OVER (PARTITION BY batch_week, shipment_id {_NEWEST_FIRST}) = 1
)
WHERE NOT is_deleted AND shipment_month IS NOT NULL
GROUP BY batch_week, shipment_month
"""


def _weekly_snapshot_sql(
    table: str, feed: str, key: str, active_condition: str = "true"
) -> str:
    updates_sql = f"(SELECT * FROM {feed} WHERE {_WEEK} <= DATE '$week')"
    return f"""{table} AS (
        SELECT * FROM main.{table} ANTI JOIN {updates_sql} USING ({key})
        UNION ALL BY NAME
        SELECT * FROM {updates_sql} QUALIFY row_number() OVER (PARTITION BY {key} {_NEWEST_FIRST}) = 1 AND {active_condition}
    )"""


# Query template: replace $week with the week's start date (Monday).
FIGURES_AFTER_WEEK = f"""
WITH {_weekly_snapshot_sql("trading", "trading_updates", "shipment_id", "NOT is_deleted")},
     {_weekly_snapshot_sql("logistics", "logistics_updates", "shipment_id")},
     {_weekly_snapshot_sql("risk_position", "position_updates", "contract_ref")}
SELECT DATE '$week' AS batch_week, * FROM ({HEADLINE_FIGURES.replace(sql.AS_OF_DATE, "(DATE '$week' + 6)")})
"""

SHIPMENT_STATUS_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {_TRADING_STATES}
    WINDOW w AS (PARTITION BY shipment_id ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER w
        OR status IS DISTINCT FROM lag(status) OVER w
        OR quantity_mt IS DISTINCT FROM lag(quantity_mt) OVER w
        OR invoice_amount_usd IS DISTINCT FROM lag(invoice_amount_usd) OVER w
)
SELECT shipment_id, CAST(count(*) FILTER (NOT is_deleted) OVER w AS INTEGER) AS version_no,
       status, quantity_mt, invoice_amount_usd, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY shipment_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY NOT is_deleted
"""

TARIFF_MASTER_MERGE = f"""
SELECT destination_country, hs_code,
       coalesce(revised, m.standard_duty_rate_pct) AS standard_duty_rate_pct,
       m.standard_duty_rate_pct AS previous_rate_pct,
       CASE WHEN m.hs_code IS NULL THEN 'inserted'
            WHEN revised IS NULL OR revised = m.standard_duty_rate_pct THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM mfn_rates m
FULL JOIN (
    SELECT destination_country, hs_code, standard_duty_rate_pct AS revised
    FROM {parsed_lines_sql("mfn_rates")}
    WHERE loaded AND destination_country IS NOT NULL AND hs_code IS NOT NULL AND revised IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY destination_country, hs_code
        ORDER BY landed_at DESC, file_name DESC, line_no DESC, line_id DESC
    ) = 1
) USING (destination_country, hs_code)
"""

_UPDATED_LOGISTICS = f"""(
    SELECT * FROM logistics ANTI JOIN logistics_updates USING (shipment_id)
    UNION ALL BY NAME
    SELECT * FROM logistics_updates
    QUALIFY row_number() OVER (PARTITION BY shipment_id {_NEWEST_FIRST}) = 1
)"""


def _bands(logistics: str, name: str) -> str:
    return f"""(
        SELECT shipment_id, {sql.band("max(risk_score)")} AS {name}
        FROM {sql.with_risk_scores(logistics=logistics)} GROUP BY shipment_id
    )"""


RISK_BAND_MIGRATION = f"""
SELECT rag_before, rag_after, count(shipment_id) AS shipments,
       count(*) FILTER (shipment_id IN (SELECT shipment_id FROM logistics_updates))
           AS updated_shipments
FROM (
    SELECT rag_before, unnest(['Green', 'Amber', 'Red']) AS rag_after
    FROM (SELECT unnest(['Green', 'Amber', 'Red']) AS rag_before)
)
LEFT JOIN (
    SELECT * FROM {_bands("logistics", "rag_before")}
    JOIN {_bands(_UPDATED_LOGISTICS, "rag_after")} USING (shipment_id)
) USING (rag_before, rag_after)
GROUP BY rag_before, rag_after
"""
