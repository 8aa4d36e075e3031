"""DuckDB SQL expressions and subqueries shared by the ``*_sql`` modules.

They favour readability, using windows over entire groups and nested subqueries, and deliberately
share no constants with the Spark code they validate.
"""

AS_OF_DATE = "DATE '2026-08-06'"

MANDATORY_DOCUMENTS = (
    "k2",
    "k2_chit",
    "customs_release",
    "customs_official_receipt",
    "certificate_of_origin",
    "bill_of_lading",
)
DOCUMENTS = (*MANDATORY_DOCUMENTS, "shipment_tender", "loi")
FLAG_COLUMNS = ", ".join(f"{document}_flag" for document in DOCUMENTS)


def rounded(expr: str, digits: int = 2) -> str:
    """Return SQL that rounds half to even at ``digits`` decimal places by scaling and unscaling."""
    scaled = f"(CAST({expr} AS DOUBLE) * {10**digits})"
    nearest = f"if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled}))"
    return f"({nearest} / {10**digits} + 0.0)"


def exact_sum(expr: str) -> str:
    """Return SQL for a sum using decimal arithmetic, or 0 for empty input."""
    return f"CAST(coalesce(sum(CAST({expr} AS DECIMAL(38, 6))), 0) AS DOUBLE)"


def exact_mean(expr: str) -> str:
    """Return SQL for a mean based on a decimal sum, or null for empty input."""
    return f"{exact_sum(expr)} / nullif(count({expr}), 0)"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-M-d string as a date, or yields null if it is invalid."""
    pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST({expr} AS DATE) END)"


def is_month(expr: str) -> str:
    """Return a predicate that checks whether a string is a valid yyyy-MM month."""
    return f"coalesce(regexp_full_match({expr}, '[0-9]{{4}}-(0[1-9]|1[0-2])'), false)"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def hours(start: str, end: str) -> str:
    """Return SQL for the elapsed hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def points(*conditions: str) -> str:
    """Return SQL that counts how many of the conditions are true for a row."""
    return (
        "("
        + " + ".join(
            f"CASE WHEN {condition} THEN 1 ELSE 0 END" for condition in conditions
        )
        + ")"
    )


def union_all(*queries: str) -> str:
    """Combine the queries with UNION ALL."""
    return (
        "SELECT * FROM ("
        + "\nUNION ALL\n".join(f"({query})" for query in queries)
        + ")"
    )


BL_DATE = parse_date("bl_date")
LC_DATE = parse_date("lc_issue_date")
HAS_LC = "coalesce(lc_number, '') <> ''"
BLANK_LC = r"regexp_full_match(coalesce(lc_number, ''), '[\s\pZ\x0b\x1c-\x1f\x85]*')"
LATE_LC = f"coalesce({HAS_LC} AND {LC_DATE} >= {BL_DATE}, false)"
NOT_CANCELLED = "status IS DISTINCT FROM 'Cancelled'"
DELIVERED_NOT_CLOSED = "coalesce(sap_status = 'Delivered' AND lct_status IS DISTINCT FROM 'Complete', false)"
VARIANCE_MT = rounded("bl_quantity_mt - quantity_mt")
VARIANCE_PCT = rounded(f"{VARIANCE_MT} / nullif(quantity_mt, 0) * 100")
MISSING_DOCUMENT_COUNT = points(
    *[f"{document}_flag = 'N'" for document in MANDATORY_DOCUMENTS]
)
STAGE_NO = "TRY_CAST(regexp_extract(stage_gate, '^SG([1-9]|10)$', 1) AS INTEGER)"
FTA_SAVING = (
    "(standard_duty_rate_pct - preferential_duty_rate_pct) / 100 * invoice_amount_usd"
)

RISK_FACTORS = {
    "k2": "k2_flag = 'N'",
    "k2_chit": "k2_chit_flag = 'N'",
    "certificate_of_origin": "certificate_of_origin_flag = 'N'",
    "bill_of_lading": "bill_of_lading_flag = 'N'",
    "hs_code": "NOT has_hs_code",
    "lc": f"contains(payment_terms_id, 'LC') AND {BLANK_LC}",
    "limit": "limit_utilisation_pct >= 80",
}

DISTINCT_SHIPMENTS = "(SELECT DISTINCT * FROM trading)"


def any_logistics_row(condition: str = "true") -> str:
    """Return a predicate that checks if the shipment aliased ``t`` has a logistics row matching a condition."""
    return f"EXISTS (SELECT 1 FROM logistics l WHERE l.shipment_id = t.shipment_id AND {condition})"


def band(score: str) -> str:
    """Return SQL that maps a risk score to its risk band."""
    return f"CASE WHEN {score} <= 1 THEN 'Green' WHEN {score} <= 3 THEN 'Amber' ELSE 'Red' END"


def with_risk_scores(
    trading: str = "trading", logistics: str = "logistics", extra: str = ""
) -> str:
    """Return a subquery that joins trading rows to their risk inputs and adds ``risk_score`` and ``rag``."""
    return f"""(
        SELECT *, {points(*RISK_FACTORS.values())} AS risk_score, {band("risk_score")} AS rag
        FROM (
            SELECT t.*, {FLAG_COLUMNS}, has_hs_code, limit_utilisation_pct {extra}
            FROM {trading} t
            LEFT JOIN {logistics} l ON l.shipment_id = t.shipment_id
            LEFT JOIN risk_position r ON r.contract_ref = t.contract_ref
            LEFT JOIN (
                SELECT product, coalesce(commodity_code_hs, '') <> '' AS has_hs_code
                FROM product_master
                QUALIFY row_number() OVER (PARTITION BY product ORDER BY material_code) = 1
            ) p ON p.product = t.product
        )
    )"""


def with_scheduled_rates(trading: str) -> str:
    """Return a subquery that enriches trading rows with their HS code, tariff rates and FTA scheme."""
    return f"""(
        SELECT t.*, t.discharge_port_country AS destination_country, p.hs_code,
               m.standard_duty_rate_pct, f.preferential_duty_rate_pct, f.fta_scheme
        FROM {trading} t
        LEFT JOIN (
            SELECT material_code, nullif(commodity_code_hs, '') AS hs_code FROM product_master
        ) p ON p.material_code = t.material_code
        LEFT JOIN mfn_rates m
            ON m.destination_country = t.discharge_port_country AND m.hs_code = p.hs_code
        LEFT JOIN fta_rates f
            ON f.destination_country = t.discharge_port_country AND f.hs_code = p.hs_code
            AND f.country_of_origin = t.country_of_origin
    )"""


LANDED_COSTS = f"""(
    SELECT c.*, t.product, t.quantity_mt, t.invoice_amount_usd,
           {rounded("freight_cost_usd_per_mt * quantity_mt")} AS freight,
           {rounded("port_cost_usd_per_mt * quantity_mt")} AS port,
           {rounded("invoice_amount_usd * standard_duty_rate_pct / 100")} AS duty,
           {rounded("invoice_amount_usd + freight + port + duty + documentation_cost_usd")} AS landed,
           {rounded("(freight + duty) / nullif(invoice_amount_usd, 0) * 100")} AS burden
    FROM freight_cost c JOIN trading t ON t.shipment_id = c.shipment_id
)"""
