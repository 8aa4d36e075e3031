"""DuckDB SQL equivalents of the worklists, scorecards and analyses."""

from quayside.plans import sections_sql as sections
from quayside.plans import sql_fragments as sql
from quayside.plans.incremental_sql import TARIFF_MASTER_MERGE

_HAS_COO = sql.any_logistics_row("certificate_of_origin_flag = 'Y'")
_DEFICIENT = sql.any_logistics_row(f"{sql.MISSING_DOCUMENT_COUNT} > 0")

_K2 = f"""
SELECT completion_pct AS k2_completion_pct FROM ({sections.DOCUMENT_COMPLETION}) WHERE document = 'k2'
"""


def _kpi_status_sql(
    report: str, kpi: str, kpi_query: str, target: int, watch_limit: int
) -> str:
    comparator = ">=" if target > watch_limit else "<="
    return f"""
    SELECT '{report}' AS report, '{kpi}' AS kpi, {kpi} AS value, CAST({target} AS DOUBLE) AS target,
           CAST({watch_limit} AS DOUBLE) AS watch_limit,
           CASE WHEN value IS NULL THEN NULL WHEN value {comparator} target THEN 'On Target'
                WHEN value {comparator} watch_limit THEN 'Watch' ELSE 'At Risk' END AS status
    FROM ({kpi_query})
    """


KPI_SCORECARD = sql.union_all(
    _kpi_status_sql("customs_document_compliance", "k2_completion_pct", _K2, 95, 75),
    _kpi_status_sql(
        "shipment_bl_monitoring", "missing_bl_pct", sections.MISSING_BL_KPIS, 5, 10
    ),
    _kpi_status_sql("hs_code_governance", "hs_coverage_pct", sections.HS_KPIS, 95, 80),
    _kpi_status_sql(
        "duty_exposure",
        "avg_freight_duty_pct_of_invoice",
        sections.DUTY_EXPOSURE_KPIS,
        18,
        22,
    ),
    _kpi_status_sql("fta_opportunity", "coo_completion_pct", sections.FTA_KPIS, 90, 80),
    _kpi_status_sql("trade_risk_score", "red_pct", sections.RISK_KPIS, 2, 5),
)

MONTHLY_COMPLIANCE_SCORECARD = f"""
SELECT shipment_month, profit_center, count(*) AS shipments,
       count(*) FILTER (is_tracked) AS tracked,
       count(*) FILTER (is_tracked AND NOT deficient) AS documented,
       documented / nullif(tracked, 0) * 100 AS documented_pct,
       count(*) FILTER ({sql.BL_DATE} IS NULL) AS missing_bl,
       count(*) FILTER ({sql.LATE_LC}) AS late_lc
FROM (
    SELECT *, {sql.any_logistics_row()} AS is_tracked, {_DEFICIENT} AS deficient
    FROM {sql.DISTINCT_SHIPMENTS} t
)
GROUP BY shipment_month, profit_center
"""

_EXCEPTIONS = {
    "missing_bl": f"{sql.BL_DATE} IS NULL",
    "quantity_variance": f"abs({sql.VARIANCE_PCT}) > 1.5",
    "late_lc": sql.LATE_LC,
    "missing_lc": sql.RISK_FACTORS["lc"],
    "no_hs_code": """NOT EXISTS (
        SELECT 1 FROM product_master p
        WHERE p.material_code = t.material_code AND commodity_code_hs <> '')""",
    "no_logistics": f"NOT {sql.any_logistics_row()}",
    "delivered_not_closed": sql.any_logistics_row(sql.DELIVERED_NOT_CLOSED),
    "near_limit": """contract_ref IN (
        SELECT contract_ref FROM risk_position WHERE limit_utilisation_pct >= 80)""",
}

EXCEPTION_WORKLIST = sql.union_all(
    *[
        f"""SELECT shipment_id, '{name}' AS exception, contract_ref, profit_center, invoice_amount_usd
            FROM {sql.DISTINCT_SHIPMENTS} t WHERE {sql.NOT_CANCELLED} AND {condition}"""
        for name, condition in _EXCEPTIONS.items()
    ]
)

COO_RECOVERY_WORKLIST = f"""
SELECT destination_country,
       CAST(row_number() OVER (
           PARTITION BY destination_country ORDER BY saving_usd DESC, shipment_id
       ) AS INTEGER) AS saving_rank,
       shipment_id, counterparty_name, hs_code, fta_scheme, saving_usd
FROM (SELECT *, {sql.rounded(sql.FTA_SAVING)} AS saving_usd FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)}) t
WHERE {sql.NOT_CANCELLED} AND saving_usd > 0 AND NOT {_HAS_COO}
QUALIFY saving_rank <= 20
"""

HS_RECLASSIFICATION_WORKLIST = f"""
SELECT material_code, issue, product, valid_to AS hs_valid_to, count(*) AS shipments,
       count(*) FILTER (status = 'Open') AS open_shipments,
       coalesce(sum(quantity_mt), 0) AS quantity_mt,
       coalesce(sum(invoice_amount_usd), 0) AS invoice_amount_usd
FROM (
    SELECT t.* EXCLUDE (product), p.product, {sql.parse_date("hs_valid_to")} AS valid_to,
           CASE WHEN p.material_code IS NULL THEN 'unlisted'
                WHEN coalesce(commodity_code_hs, '') = '' THEN 'uncoded'
                WHEN valid_to < {sql.AS_OF_DATE} THEN 'expired'
                WHEN valid_to <= {sql.AS_OF_DATE} + 90 THEN 'expiring' END AS issue
    FROM {sql.DISTINCT_SHIPMENTS} t LEFT JOIN product_master p ON p.material_code = t.material_code
)
WHERE {sql.NOT_CANCELLED} AND material_code IS NOT NULL AND issue IS NOT NULL
GROUP BY material_code, issue, product, valid_to
"""

COUNTERPARTY_SCORECARD = f"""
WITH shipments AS (
    SELECT shipment_id, counterparty_id, counterparty_name, invoice_amount_usd,
           max(risk_score) AS score
    FROM {sql.with_risk_scores()} WHERE counterparty_id IS NOT NULL GROUP BY ALL
),
usual_names AS (
    SELECT counterparty_id, counterparty_name AS usual_name
    FROM shipments WHERE counterparty_name IS NOT NULL GROUP BY counterparty_id, counterparty_name
    QUALIFY row_number() OVER (PARTITION BY counterparty_id ORDER BY count(*) DESC, usual_name) = 1
)
SELECT counterparty_id, usual_name AS counterparty_name, count(*) AS shipments,
       coalesce(sum(invoice_amount_usd), 0) AS invoice_amount_usd,
       count(*) FILTER (score IN (2, 3)) AS amber_shipments,
       count(*) FILTER (score >= 4) AS red_shipments, avg(score) AS mean_score
FROM shipments LEFT JOIN usual_names USING (counterparty_id)
GROUP BY counterparty_id, usual_name
"""

EXPOSURE_CONCENTRATION = f"""
SELECT *, row_number() OVER ranks AS exposure_rank,
       CAST(sum(CAST(open_position_usd AS DECIMAL(38, 2))) OVER ranks AS DOUBLE)
           / nullif(CAST(sum(CAST(open_position_usd AS DECIMAL(38, 2))) OVER () AS DOUBLE), 0)
           * 100 AS cumulative_share_pct
FROM (
    SELECT counterparty_id, count(*) AS contracts,
           count(*) FILTER (limit_utilisation_pct >= 80) AS near_limit_contracts,
           {sql.rounded(sql.exact_sum("open_position_usd"))} AS open_position_usd,
           {sql.rounded(sql.exact_sum("mark_to_market_usd"))} AS mark_to_market_usd,
           {sql.rounded(sql.exact_sum("var_usd"))} AS var_usd
    FROM (SELECT DISTINCT * FROM risk_position)
    WHERE counterparty_id IS NOT NULL GROUP BY counterparty_id
)
WINDOW ranks AS (ORDER BY open_position_usd DESC, counterparty_id)
"""

COUNTERPARTY_IDENTITY_GROUPS = """
WITH RECURSIVE aliases AS (
    SELECT DISTINCT counterparty_id, nullif(lower(trim(counterparty_name, ' ')), '') AS name
    FROM trading WHERE counterparty_id IS NOT NULL
),
reach(counterparty_id, other) AS (
    SELECT counterparty_id, counterparty_id FROM aliases
    UNION
    SELECT r.counterparty_id, b.counterparty_id
    FROM reach r JOIN aliases a ON a.counterparty_id = r.other JOIN aliases b ON b.name = a.name
),
volumes AS (
    SELECT counterparty_id AS other, count(DISTINCT shipment_id) AS shipments FROM trading GROUP BY 1
)
SELECT counterparty_id, min(other) AS group_id, count(*) AS group_size,
       CAST(sum(shipments) AS BIGINT) AS group_shipments
FROM reach JOIN volumes USING (other)
GROUP BY counterparty_id
"""

RISK_FACTOR_BREAKDOWN = sql.union_all(
    *[
        f"""SELECT '{factor}' AS factor, count(*) AS shipments,
                   count(*) FILTER (risk_score >= 4) AS red_shipments,
                   count(*) FILTER (risk_score = 4) AS cleared_if_fixed,
                   coalesce(sum(invoice_amount_usd) FILTER (risk_score >= 4), 0) AS red_value_usd
            FROM {sql.with_risk_scores()} WHERE {condition}"""
        for factor, condition in sql.RISK_FACTORS.items()
    ]
)

_GAPS = ", ".join(
    f"if({document}_flag = 'N', '{document}', NULL)"
    for document in sql.MANDATORY_DOCUMENTS
)

MISSING_DOCUMENT_PATTERNS = f"""
WITH orders AS (
    SELECT list_filter([{_GAPS}], lambda d: d IS NOT NULL) AS gaps, ocr_confidence_pct FROM logistics
)
SELECT if(len(gaps) = 0, 'none', array_to_string(gaps, '+')) AS pattern,
       CAST(len(gaps) AS INTEGER) AS missing_count, shipments,
       shipments / (SELECT count(*) FROM orders) * 100 AS share_pct,
       (SELECT count(*) FROM orders o WHERE list_has_all(o.gaps, p.gaps)) AS containing_shipments,
       mean_ocr_pct
FROM (
    SELECT gaps, count(*) AS shipments, avg(ocr_confidence_pct) AS mean_ocr_pct
    FROM orders GROUP BY gaps
) p
"""

FTA_SCHEME_UTILISATION = f"""
SELECT fta_scheme, shipment_month, count(*) AS eligible, count(*) FILTER (claims) AS claimed,
       claimed / eligible * 100 AS utilisation_pct,
       coalesce(sum({sql.FTA_SAVING}) FILTER (claims), 0) AS saved_usd,
       coalesce(sum({sql.FTA_SAVING}) FILTER (NOT claims), 0) AS missed_usd
FROM (SELECT *, {_HAS_COO} AS claims FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)} t)
WHERE standard_duty_rate_pct IS NOT NULL AND preferential_duty_rate_pct IS NOT NULL
GROUP BY fta_scheme, shipment_month
"""

TARIFF_CHANGE_IMPACT = f"""
SELECT destination_country, count(*) AS shipments,
       count(*) FILTER (m.standard_duty_rate_pct <> t.standard_duty_rate_pct) AS changed_shipments,
       coalesce(sum(invoice_amount_usd * t.standard_duty_rate_pct / 100), 0) AS duty_before_usd,
       coalesce(sum(invoice_amount_usd * m.standard_duty_rate_pct / 100), 0) AS duty_after_usd
FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)} t
JOIN ({TARIFF_MASTER_MERGE}) m USING (destination_country, hs_code)
WHERE status = 'Open' AND t.standard_duty_rate_pct IS NOT NULL
    AND NOT (preferential_duty_rate_pct IS NOT NULL AND {_HAS_COO})
GROUP BY destination_country
"""

HS_CODE_AT_SHIPMENT = f"""
WITH candidates AS (
    SELECT material_code, commodity_code_hs AS code, source, {sql.parse_date("hs_valid_from")} AS opens,
           {sql.parse_date("hs_valid_to")} AS closes
    FROM (SELECT *, 1 AS source FROM product_master UNION ALL SELECT *, 2 FROM product_history)
    WHERE commodity_code_hs <> ''
),
dated AS (
    SELECT *, coalesce({sql.BL_DATE}, {sql.parse_date("contract_date")}) AS lookup_date
    FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)}
),
coded AS (
    SELECT *, (
        SELECT code FROM candidates c
        WHERE c.material_code = t.material_code AND opens <= lookup_date
            AND (closes IS NULL OR closes >= lookup_date)
        ORDER BY opens DESC, source, code LIMIT 1
    ) AS hs_code_then
    FROM dated t
)
SELECT shipment_id, lookup_date, hs_code_then, t.hs_code AS hs_code_now,
       coalesce(hs_code_then <> t.hs_code, false) AS reclassified,
       m.standard_duty_rate_pct AS rate_then_pct, t.standard_duty_rate_pct AS rate_now_pct
FROM coded t
LEFT JOIN mfn_rates m ON m.destination_country = t.destination_country AND m.hs_code = hs_code_then
"""

STAGE_BACKLOG_AGEING = f"""
SELECT load_port, stage_no,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age > 180 THEN '181+' WHEN age > 90 THEN '91-180'
            WHEN age > 30 THEN '31-90' ELSE '0-30' END AS age_band,
       count(*) AS shipments, coalesce(sum(invoice_amount_usd), 0) AS invoice_amount_usd,
       CAST(max(age) AS INTEGER) AS oldest_days
FROM (
    SELECT *, {sql.AS_OF_DATE} - {sql.parse_date("contract_date")} AS age,
           (SELECT max({sql.STAGE_NO}) FROM logistics l WHERE l.shipment_id = t.shipment_id)
               AS stage_no
    FROM {sql.DISTINCT_SHIPMENTS} t WHERE {sql.NOT_CANCELLED}
)
WHERE stage_no BETWEEN 1 AND 9
GROUP BY load_port, stage_no, age_band
"""

STAGE_DWELL_TIMES = f"""
WITH arrivals AS (
    SELECT * FROM (SELECT DISTINCT *, {sql.STAGE_NO} AS stage_no FROM logistics_updates)
    WHERE stage_no IS NOT NULL
    QUALIFY stage_no IS DISTINCT FROM
        lag(stage_no) OVER (PARTITION BY shipment_id ORDER BY changed_at, update_id)
),
spells AS (
    SELECT stage_no, lead(stage_no) OVER w AS next_stage,
           {sql.hours("changed_at", "lead(changed_at) OVER w")} AS duration
    FROM arrivals WINDOW w AS (PARTITION BY shipment_id ORDER BY changed_at, update_id)
)
SELECT stage_no, count(*) AS stays, count(duration) AS finished_stays,
       count(*) FILTER (next_stage < stage_no) AS fallbacks, avg(duration) AS mean_hours,
       median(duration) AS median_hours, max(duration) AS max_hours
FROM spells GROUP BY stage_no
"""

FORWARDER_BENCHMARK = f"""
SELECT load_port, discharge_port, forwarding_agent, count(*) AS bills, sum(tons) AS quantity_mt,
       sum(rate * tons) / sum(tons) AS weighted_rate, usual AS route_median_rate,
       coalesce(sum((rate - usual) * tons) FILTER (rate > usual), 0) AS excess_usd
FROM (
    SELECT load_port, discharge_port, forwarding_agent, quantity_mt AS tons,
           freight_cost_usd_per_mt AS rate,
           median(freight_cost_usd_per_mt) OVER (PARTITION BY load_port, discharge_port) AS usual
    FROM (SELECT DISTINCT * FROM freight_cost) JOIN {sql.DISTINCT_SHIPMENTS} USING (shipment_id)
    WHERE freight_cost_usd_per_mt > 0 AND quantity_mt > 0 AND forwarding_agent IS NOT NULL
        AND load_port IS NOT NULL AND discharge_port IS NOT NULL
)
GROUP BY load_port, discharge_port, forwarding_agent, usual
"""


def _documents_on_file_sql(*documents: str) -> str:
    return " AND ".join(
        sql.any_logistics_row(f"{document}_flag = 'Y'") for document in documents
    )


_CHECKPOINTS = {
    "loaded": f"{sql.BL_DATE} IS NOT NULL",
    "declared": _documents_on_file_sql("k2", "k2_chit"),
    "certified": _HAS_COO,
    "released": _documents_on_file_sql("customs_release"),
    "sailed": sql.any_logistics_row("stage_gate = 'SG10'"),
    "settled": _documents_on_file_sql("customs_official_receipt")
    + " AND "
    + sql.any_logistics_row("lct_status = 'Complete'"),
}

_STEPS = sql.union_all(
    *[
        f"SELECT shipment_id, tracked, fta_available, {index} AS place, '{name}' AS step, {condition} AS passed FROM t"
        for index, (name, condition) in enumerate(_CHECKPOINTS.items())
    ]
)

CUSTOMS_PROCESS_TRACE = f"""
WITH t AS (
    SELECT *, {sql.any_logistics_row()} AS tracked, preferential_duty_rate_pct IS NOT NULL AS fta_available
    FROM {sql.with_scheduled_rates(sql.DISTINCT_SHIPMENTS)} t WHERE {sql.NOT_CANCELLED}
)
SELECT shipment_id, tracked, fta_available,
       arg_min(step, place) FILTER (NOT passed) AS next_checkpoint,
       coalesce(arg_max(step, place) FILTER (passed), 'contracted') AS furthest_checkpoint,
       coalesce(string_agg(step, '+' ORDER BY place) FILTER (NOT passed AND place < furthest), '') AS skipped
FROM (
    SELECT *, max(place) FILTER (passed) OVER (PARTITION BY shipment_id) AS furthest
    FROM ({_STEPS}) WHERE fta_available OR step <> 'certified'
)
GROUP BY shipment_id, tracked, fta_available
"""

DOCUMENT_TURNAROUND = f"""
WITH flags AS (
    SELECT shipment_id, changed_at, update_id, flag, replace(name, '_flag', '') AS document
    FROM (SELECT DISTINCT * FROM logistics_updates) UNPIVOT (flag FOR name IN ({sql.FLAG_COLUMNS}))
    WHERE flag IN ('N', 'Y', 'N/A')
),
spells AS (
    SELECT document, coalesce(bool_or(flag = 'Y'), false) AS came,
           epoch_us(coalesce(max(changed_at) FILTER (flag <> 'N'), (SELECT max(changed_at) FROM logistics_updates)))
               - epoch_us(min(changed_at)) AS lasted
    FROM (
        SELECT *, count(*) FILTER (flag <> 'N') OVER (
            PARTITION BY shipment_id, document ORDER BY changed_at, update_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS spell
        FROM flags
    )
    GROUP BY shipment_id, document, spell HAVING bool_or(flag = 'N')
),
steps AS (
    SELECT document, lasted, count(*) AS n, count(*) FILTER (came) AS arrivals,
           sum(count(*)) OVER (PARTITION BY document ORDER BY lasted DESC) AS at_risk
    FROM spells GROUP BY document, lasted
)
SELECT document, within_days, CAST(coalesce(sum(n), 0) AS BIGINT) AS waits,
       CAST(coalesce(sum(arrivals) FILTER (lasted <= within_days * 86400e6), 0) AS BIGINT) AS arrived,
       product(1 - if(lasted <= within_days * 86400e6, arrivals, 0) / at_risk) AS still_missing_share
FROM (SELECT document, unnest([1, 3, 7, 14, 28]) AS within_days FROM (SELECT unnest({list(sql.DOCUMENTS)}) AS document))
LEFT JOIN steps USING (document)
GROUP BY document, within_days
"""
