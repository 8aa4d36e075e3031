"""Tests for the command-line interface."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from quayside.cli import JOBS, build_parser, main
from tests.support import collect_by_key, sample_dir


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_job_docs_match_registered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)


def test_job_parameters_are_parsed_as_typed_options():
    options = build_parser().parse_args(
        "full_refresh in --out-dir out --as-of 2026-01-31".split()
    )
    assert (options.as_of, options.silver_format) == (date(2026, 1, 31), "csv")
    assert (
        build_parser().parse_args("fta_kpis in --all-eligible".split()).all_eligible
        is True
    )


@pytest.mark.parametrize("job", ["full_refresh", "trade_risk_report"])
def test_jobs_that_write_output_require_out_dir(job):
    with pytest.raises(SystemExit):
        build_parser().parse_args([job, "in"])


def test_report_uses_as_of_date(spark, tmp_path):
    options = ["--out-dir", str(tmp_path), "--as-of", "1990-01-01"]
    main(["hs_governance_report", sample_dir("sf0.001"), *options])
    assert (
        json.loads((tmp_path / "gold/hs_code_governance.json").read_bytes())[
            "products_hs_expired"
        ]
        == 0
    )


def test_read_only_job_result_is_written_to_out_dir(spark, tmp_path):
    options = ["--out-dir", str(tmp_path), "--k", "3", "--result-format", "json"]
    main(["top_counterparties", sample_dir("sf0.001"), *options])
    assert spark.read.json(f"{tmp_path}/results/top_counterparties").count() == 3


def test_scorecard_accepts_custom_kpi_targets(spark, tmp_path):
    kpi_targets = [
        "trade_overview:total_contracts:2:1",
        "hs_fta_optimization:shipments_unknown_hs:0:1",
    ]
    main(
        [
            "kpi_scorecard",
            sample_dir("sf0.001"),
            "--out-dir",
            str(tmp_path),
            "--headlines",
            *kpi_targets,
        ]
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/results/kpi_scorecard"), "kpi", "status"
    ) == {
        "total_contracts": "On Target",
        "shipments_unknown_hs": "At Risk",
    }


def test_stream_respects_files_per_batch_option(spark, awkward_dir, tmp_path):
    main(
        [
            "stream_document_state",
            awkward_dir,
            "--out-dir",
            str(tmp_path),
            "--files-per-batch",
            "2",
        ]
    )
    assert len(list(tmp_path.glob("live/document_state/table/changes/batch=*"))) == 2
