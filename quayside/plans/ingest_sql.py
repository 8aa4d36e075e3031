"""DuckDB SQL equivalents of the CSV ingestion jobs."""

from quayside.plans.sql_fragments import union_all
from quayside.sources import schemas

_QUOTED = '"(?:[^"]|"")*"'
_FIELD = f'(?:{_QUOTED}|[^",][^,]*|)'
_MARKERS = ", ".join(f"'{marker}'" for marker in schemas.MISSING_MARKERS)

_SPLIT_LINES = f"""(
    SELECT *, regexp_full_match(line_text, '{_FIELD}(?:,{_FIELD})*') AS closed,
           list_transform(
               regexp_extract_all(',' || line_text, ',({_QUOTED}|[^,]*)', 1),
               lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
           ) AS fields
    FROM extract_lines
)"""


def parsed_lines_sql(extract: str) -> str:
    """Build a subquery that parses an extract's data lines into typed columns plus ``well_shaped`` and ``loaded``."""
    columns, numeric_checks = [], ["true"]
    for field in schemas.EXTRACTS[extract]:
        expr = f"d.fields[list_position(h.fields, '{field.name}')]"
        if extract != "logistics":
            expr = f"(CASE WHEN {expr} NOT IN ({_MARKERS}) THEN {expr} END)"
        if field.dataType == schemas.NUMBER:
            number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
            numeric_checks.append(
                f"coalesce(regexp_full_match(nullif({expr}, ''), '{number_pattern}'), true)"
            )
            expr = f"TRY_CAST({expr} AS DOUBLE)"
        columns.append(f"{expr} AS {field.name}")
    return f"""(
        SELECT d.line_id, d.file_name, d.extract_name, d.landed_at, d.line_no, {", ".join(columns)},
               coalesce(d.closed AND len(d.fields) = len(h.fields), false) AS well_shaped,
               well_shaped AND {" AND ".join(numeric_checks)} AS loaded
        FROM {_SPLIT_LINES} d
        LEFT JOIN (
            SELECT * FROM {_SPLIT_LINES} WHERE line_no = 1 AND closed AND line_text <> ''
            QUALIFY row_number() OVER (PARTITION BY file_name, extract_name ORDER BY line_id) = 1
        ) h ON h.file_name = d.file_name AND h.extract_name = d.extract_name
        WHERE d.extract_name = '{extract}' AND d.line_no <> 1 AND d.line_text <> ''
    )"""


def _typed_rows_sql(extract: str) -> str:
    columns = ", ".join(schemas.EXTRACTS[extract].names)
    return f"SELECT line_id, {columns} FROM {parsed_lines_sql(extract)} WHERE loaded"


INGEST_TRADING_EXTRACT = _typed_rows_sql("trading")

INGEST_LOGISTICS_EXTRACT = _typed_rows_sql("logistics")

INGEST_TARIFF_EXTRACTS = f"""
SELECT line_id, extract_name, country_of_origin, destination_country, hs_code, fta_scheme,
       preferential_duty_rate_pct AS rate_pct
FROM {parsed_lines_sql("fta_rates")} WHERE loaded
UNION ALL
SELECT line_id, extract_name, NULL, destination_country, hs_code, NULL, standard_duty_rate_pct
FROM {parsed_lines_sql("mfn_rates")} WHERE loaded
"""

_VERDICTS = union_all(
    *[
        f"SELECT line_id, well_shaped, loaded FROM {parsed_lines_sql(name)}"
        for name in schemas.EXTRACTS
    ]
)

BRONZE_LOAD = f"""
SELECT file_name, extract_name, count(v.line_id) AS data_lines,
       count(*) FILTER (v.loaded) AS loaded,
       count(*) FILTER (NOT well_shaped) AS bad_shape,
       count(*) FILTER (well_shaped AND NOT v.loaded) AS bad_number
FROM extract_lines e LEFT JOIN ({_VERDICTS}) v ON v.line_id = e.line_id
WHERE extract_name IN {tuple(schemas.EXTRACTS)}
GROUP BY file_name, extract_name
"""

_EXPECTED = ", ".join(
    f"('{name}', {schema.names})" for name, schema in schemas.EXTRACTS.items()
)

EXTRACT_HEADER_DRIFT = f"""
SELECT file_name, extract_name,
       coalesce(array_to_string(absent, ','), '') AS missing_columns,
       coalesce(array_to_string(extra, ','), '') AS extra_columns,
       reordered, reordered OR len(absent) + len(extra) > 0 AS drifted
FROM (
    SELECT file_name, extract_name,
           list_filter(expected, lambda n: NOT list_contains(seen, n)) AS absent,
           list_filter(seen, lambda n: NOT list_contains(expected, n)) AS extra,
           list_filter(seen, lambda n: list_contains(expected, n))
               <> list_filter(expected, lambda n: list_contains(seen, n)) AS reordered
    FROM (
        SELECT *, list_filter(fields, lambda n, i: list_position(fields, n) = i) AS seen
        FROM {_SPLIT_LINES} WHERE line_no = 1
    )
    JOIN (VALUES {_EXPECTED}) declared(extract_name, expected) USING (extract_name)
)
"""
