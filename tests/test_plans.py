"""Tests for scans, broadcasts and shuffles in the physical plans."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from quayside.cli import JOBS
from quayside.operators import deliveries, rollups
from quayside.plans import (
    analyses,
    analyses_sql,
    checks,
    checks_sql,
    layout,
    predictions,
    sections,
)
from quayside.scaling.sizing import SMALL_TABLE_BYTES
from quayside.sources import schemas
from quayside.sources.csv_extracts import read_extract
from quayside.sources.tables import read_table
from quayside.sources.workspace import cached
from tests.support import assert_matches_sql, sample_dir

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out_dir" not in inspect.signature(job).parameters
    and job.__module__ != predictions.__name__
]


def explain_string(df, mode="simple"):
    """Return the output of ``df.explain`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_job_plan(job, session, data_dir=None):
    return explain_string(job(session, data_dir or sample_dir("sf0.01")))


def shuffle_keys(plan):
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cartesian_products_and_python_execution(large, name):
    plan = get_job_plan(JOBS[name], large)
    assert not re.search(
        "CartesianProduct|EvalPython|InPandas|InArrow|ExistingRDD", plan
    )
    assert "NestedLoopJoin" not in plan or name == "tariff_coverage"


def test_tariff_coverage_cross_joins_once_without_rescanning_trading(large):
    plan = get_job_plan(checks.tariff_coverage, large)
    assert plan.count("BroadcastNestedLoopJoin") == 1
    assert "trading.parquet" not in plan


def test_scorecard_shuffles_each_table_by_shipment_once(large):
    assert (
        shuffle_keys(get_job_plan(analyses.kpi_scorecard, large)).count("shipment_id")
        == 3
    )


def test_cube_partitions_hot_contracts_by_cell_without_sorting(crowded):
    plan = get_job_plan(
        lambda session, data_dir: rollups.trade_cube(
            read_table(session, data_dir, "trading")
        ),
        crowded,
    )
    window_branch, hot_key_branch = plan.split("FileScan")[:2]
    assert "Window" in window_branch and re.search(
        r"Filter .*NOT \(?contract_ref", window_branch
    )
    assert "Window" not in hot_key_branch and not re.search(
        r"hashpartitioning\(contract_ref#\d+, \d+\)", hot_key_branch
    )


@pytest.mark.parametrize("tasks", [300, 900])
def test_cube_shuffle_partitions_scale_with_row_count(spark, tasks):
    session = spark.newSession()
    session.conf.set(SMALL_TABLE_BYTES, "0")
    column_names = [
        "contract_ref",
        *rollups.CUBE_BITS,
        "quantity_mt",
        "invoice_amount_usd",
    ]
    trading = session.range(tasks * 100_000).select(
        [F.col("id").alias(name) for name in column_names]
    )
    partition_counts = re.findall(
        r"hashpartitioning\(contract_ref[^)]*, (\d+)\)",
        explain_string(rollups.trade_cube(trading)),
    )
    assert partition_counts == [str(tasks)]


def test_top_counterparties_prunes_columns_and_avoids_global_sort(large):
    plan = get_job_plan(sections.top_counterparties, large)
    assert (
        "ReadSchema: struct<counterparty_name:string,invoice_amount_usd:double>" in plan
    )
    assert "TakeOrderedAndProject" in plan


def test_tariff_lookup_broadcasts_master_tables_and_shuffles_only_shipments(large):
    plan = get_job_plan(sections.tariff_lookup, large)
    assert plan.count("BroadcastHashJoin") == 3
    assert shuffle_keys(plan) == ["shipment_id"] * 2


def test_deduplication_and_join_share_shuffles(large):
    scorecard_plan = get_job_plan(analyses.monthly_compliance_scorecard, large)
    assert shuffle_keys(scorecard_plan) == [
        "shipment_id",
        "shipment_id",
        "shipment_month",
    ]
    reconciliation_plan = get_job_plan(checks.duty_rate_reconciliation, large)
    assert shuffle_keys(reconciliation_plan) == [
        "forwarding_agent",
        "shipment_id",
        "shipment_id",
    ]


def test_filters_are_pushed_down_to_scan(large):
    assert "EqualNullSafe(status,Open)" in get_job_plan(
        analyses.tariff_change_impact, large
    )
    assert "GreaterThan(price_usd_per_mt,0.0)" in get_job_plan(
        checks.price_outliers, large
    )


def test_top_n_per_destination_applies_partial_limit_before_shuffle(large):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_job_plan(analyses.coo_recovery_worklist, large),
    )


def test_salting_preserves_column_pruning(crowded):
    plan = get_job_plan(sections.rag_distribution, crowded)
    assert "_salt" in plan
    assert "vessel" not in plan and "loi_flag" not in plan


def test_bucketed_tables_are_joined_without_a_shuffle(large, tmp_path):
    layout.bucket_tables(
        large, sample_dir("sf0.01"), str(tmp_path), "bucketed", buckets=4
    )
    for job, query in [
        (
            analyses.monthly_compliance_scorecard,
            analyses_sql.MONTHLY_COMPLIANCE_SCORECARD,
        ),
        (checks.reconcile_systems, checks_sql.RECONCILE_SYSTEMS),
    ]:
        assert "shipment_id" not in shuffle_keys(
            get_job_plan(job, large, "catalog:bucketed")
        )
        assert_matches_sql(job(large, "catalog:bucketed"), sample_dir("sf0.01"), query)


def test_wide_projection_codegen_stays_below_jit_method_size_limit(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    (tmp_path / "trading.csv").write_text(",".join(schemas.TRADING.names))
    validated_df = deliveries.validate_lines(
        read_table(session, sample_dir("sf0.001"), "extract_lines")
    )
    with cached(validated_df):
        generated_code = explain_string(
            deliveries.get_accepted_rows(validated_df, "trading"), "codegen"
        )
        generated_code += explain_string(
            read_extract(session, str(tmp_path / "trading.csv"), schemas.TRADING),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
