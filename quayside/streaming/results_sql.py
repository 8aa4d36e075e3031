"""DuckDB reference queries for the streaming jobs' results once the feeds are fully processed."""

from quayside.plans import sql_fragments as sql
from quayside.plans.ingest_sql import parsed_lines_sql

_LOGISTICS_UPDATES = "(SELECT DISTINCT * FROM logistics_updates)"

DOCUMENT_STATE = f"""
SELECT shipment_id, update_id, changed_at, stage_gate, lct_status,
       {sql.MISSING_DOCUMENT_COUNT} AS missing_count, {sql.DELIVERED_NOT_CLOSED} AS delivered_not_closed
FROM logistics_updates
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY changed_at DESC, update_id DESC) = 1
"""

STAGE_THROUGHPUT = f"""
SELECT {sql.utc_date("changed_at")} AS change_date, stage_gate,
       count(*) FILTER (delay <= 72) AS updates,
       count(*) FILTER (delay <= 72 AND {sql.MISSING_DOCUMENT_COUNT} > 0) AS with_missing_documents,
       count(*) FILTER (delay > 72) AS too_late
FROM (SELECT *, {sql.hours("changed_at", "received_at")} AS delay FROM {_LOGISTICS_UPDATES})
GROUP BY change_date, stage_gate
"""

RISK_ALERTS = f"""
SELECT DISTINCT update_id, shipment_id, changed_at, contract_ref, counterparty_name, risk_score
FROM {sql.with_risk_scores(logistics="logistics_updates", extra=", update_id, changed_at")}
WHERE update_id IS NOT NULL AND risk_score >= 4
"""

STALLED_SHIPMENTS = f"""
SELECT update_id, shipment_id, stage_gate, changed_at AS silent_since, resumed_at
FROM (
    SELECT *, max(changed_at) OVER () AS newest,
           lead(changed_at) OVER (PARTITION BY shipment_id ORDER BY changed_at, update_id)
               AS resumed_at
    FROM {_LOGISTICS_UPDATES}
)
WHERE stage_gate IS DISTINCT FROM 'SG10'
    AND {sql.hours("changed_at", "coalesce(resumed_at, newest)")} > 168
"""

AMENDED_AFTER_RELEASE = f"""
SELECT DISTINCT t.update_id AS trading_update_id, l.update_id AS logistics_update_id, shipment_id,
       t.changed_at AS amended_at, l.changed_at AS released_at, is_deleted, invoice_amount_usd
FROM trading_updates t JOIN logistics_updates l USING (shipment_id)
WHERE customs_release_flag = 'Y' AND {sql.hours("l.changed_at", "t.changed_at")} BETWEEN 0 AND 72
"""

LIMIT_BREACHES = """
WITH ordered AS (
    SELECT *, row_number() OVER w AS place, lead(changed_at) OVER w AS next_at
    FROM (SELECT DISTINCT * FROM position_updates WHERE limit_utilisation_pct IS NOT NULL)
    WINDOW w AS (PARTITION BY contract_ref ORDER BY changed_at, update_id)
)
SELECT contract_ref, first(update_id ORDER BY place) AS first_update_id, min(changed_at) AS started_at,
       last(next_at ORDER BY place) AS ended_at, count(*) AS valuations,
       max(limit_utilisation_pct) AS peak_pct
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY contract_ref ORDER BY place) AS run
    FROM ordered WHERE limit_utilisation_pct >= 80
)
GROUP BY contract_ref, run
"""

DAILY_CONTROL_TOTALS = f"""
SELECT {sql.utc_date("landed_at")} AS landed_date, count(DISTINCT file_name) AS files,
       count(*) FILTER (l.loaded) AS loaded, count(*) FILTER (NOT l.loaded) AS rejected,
       coalesce(sum(l.invoice_amount_usd) FILTER (l.loaded), 0) AS invoice_amount_usd
FROM {parsed_lines_sql("trading")} l
GROUP BY landed_date
"""
