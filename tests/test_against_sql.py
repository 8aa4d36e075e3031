"""Compare every job that has an exact result with its reference SQL in DuckDB.

Jobs run on sample, edge-case and empty tables, and with the query plans used for very large tables.
"""

import pytest

from quayside.cli import JOBS
from quayside.plans import (
    analyses_sql,
    checks_sql,
    details_sql,
    incremental_sql,
    ingest_sql,
    marts_sql,
    reports_sql,
    sections,
    sections_sql,
    silver_sql,
)
from quayside.streaming import results_sql
from tests.support import assert_same_rows, run_sql, sample_dir

SQL_MODULES = (
    analyses_sql,
    checks_sql,
    details_sql,
    incremental_sql,
    ingest_sql,
    marts_sql,
    reports_sql,
    sections_sql,
    silver_sql,
)

SQL = {
    name: getattr(module, name.upper())
    for name in JOBS
    for module in SQL_MODULES
    if hasattr(module, name.upper())
} | {
    "fta_optimization_report": sections_sql.FTA_OPTIMIZATION_KPIS,
    "approx_heavy_flows": marts_sql.HEAVY_FLOWS,
    "stream_extract_ingest": results_sql.DAILY_CONTROL_TOTALS,
    "stream_document_state": results_sql.DOCUMENT_STATE,
    "stream_stage_throughput": results_sql.STAGE_THROUGHPUT,
    "stream_risk_alerts": results_sql.RISK_ALERTS,
    "stream_stalled_shipments": results_sql.STALLED_SHIPMENTS,
    "stream_amended_after_release": results_sql.AMENDED_AFTER_RELEASE,
    "stream_limit_breaches": results_sql.LIMIT_BREACHES,
}

# Individual sections run only on edge-case data, since the reports that include them run in every scenario.
CASES = [
    (setting, name)
    for setting in ("awkward", "sample", "crowded", "empty")
    for name in SQL
    if setting == "awkward" or JOBS[name].__module__ != sections.__name__
]


@pytest.mark.parametrize(("setting", "name"), CASES)
def test_job_matches_reference_sql(
    spark, crowded, awkward_dir, empty_dir, setting, name
):
    session, data_dir = {
        "awkward": (spark, awkward_dir),
        "sample": (spark, sample_dir("sf0.001")),
        "crowded": (crowded, awkward_dir),
        "empty": (spark, empty_dir),
    }[setting]
    expected = run_sql(data_dir, SQL[name])
    assert expected.num_rows > 0 or setting != "awkward"
    assert_same_rows(JOBS[name](session, data_dir).toArrow(), expected)


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert set(JOBS) - set(SQL) == {
        "full_refresh",
        "feed_refresh",
        "page_scorecards",
        "sailing_forecast",
        "bucket_tables",
        "approx_distinct_traders",
        "approx_freight_quantiles",
        "audit_sample",
        "counterparty_risk_propagation",
        "counterparty_segments",
        "destination_volume_forecast",
        "freight_rate_model",
        "hs_code_suggestion",
        "missing_coo_model",
        "shipment_anomaly_ranking",
    }
