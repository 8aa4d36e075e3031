"""End-to-end tests for the full refresh, from CSV extracts to output files."""

import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from quayside.plans import details_sql, gold, reports, reports_sql, silver_sql
from quayside.plans.refresh import full_refresh
from quayside.scaling.sizing import SMALL_TABLE_BYTES
from quayside.sources import schemas
from quayside.sources.sinks import TEXT_COMPRESSION
from quayside.sources.tables import read_table
from tests.awkward import generate_edge_case_tables
from tests.support import run_sql, collect_tuples, write_tables


def expected_parsed_row(table_name, row):
    """Return the expected values of a row after a CSV round trip."""

    def get_expected_value(field):
        original = row.get(field.name)
        if field.dataType == schemas.NUMBER:
            return original
        if table_name == "logistics":
            return original or ""
        return None if original in schemas.MISSING_MARKERS else original

    return {
        field.name: get_expected_value(field) for field in schemas.EXTRACTS[table_name]
    }


def read_csv_rows(folder):
    rows = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_rows(folder):
    part_files = Path(folder).glob("part-*")
    return [
        json.loads(line)
        for part in part_files
        for line in part.read_bytes().splitlines()
    ]


@pytest.fixture(scope="module")
def extracts(tmp_path_factory):
    """Return directories of edge-case CSV extracts (including quoted newlines) and their expected parsed tables."""
    folder = tmp_path_factory.mktemp("extracts")
    tables = generate_edge_case_tables()
    for name, schema in schemas.EXTRACTS.items():
        with (folder / f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(
                file, schema.names, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writeheader()
            writer.writerows(tables[name])
    parsed_tables = {
        name: [expected_parsed_row(name, row) for row in tables[name]]
        for name in schemas.EXTRACTS
    }
    return str(folder), write_tables(tmp_path_factory.mktemp("parsed"), **parsed_tables)


@pytest.fixture(scope="module")
def refreshed(spark, extracts, tmp_path_factory):
    """Interrupt a refresh near completion, rerun it, and return the output directory and row counts."""
    out_dir = tmp_path_factory.mktemp("published")
    original_publish = gold.publish_trade_risk

    def interrupt_publish(tables, gold_dir):
        if gold_dir.startswith(str(out_dir)):
            raise InterruptedError
        return original_publish(tables, gold_dir)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "publish_trade_risk", interrupt_publish)
        full_refresh(spark, extracts[0], str(out_dir), date(2020, 1, 1))
    assert not (out_dir / "gold" / "dashboard.json").exists()
    counts = collect_tuples(full_refresh(spark, extracts[0], str(out_dir)))
    return out_dir, {(layer, name): count for layer, name, count in counts}


def test_rerun_outputs_have_no_missing_or_duplicate_rows(extracts, refreshed):
    def count_rows(query):
        return run_sql(extracts[1], query).num_rows

    silver_counts = run_sql(extracts[1], silver_sql.SILVER_LAYER).to_pylist()
    assert refreshed[1] == {
        **{
            ("silver", table["output_name"]): table["row_count"]
            for table in silver_counts
        },
        ("gold", "trade_overview"): 0,
        ("gold", "customs_document_compliance"): count_rows(
            details_sql.DOCUMENT_DETAIL
        ),
        ("gold", "shipment_bl_monitoring"): count_rows(details_sql.SHIPMENT_DETAIL),
        ("gold", "hs_code_governance"): count_rows(details_sql.HS_DETAIL),
        ("gold", "duty_exposure"): 0,
        ("gold", "fta_opportunity"): count_rows(details_sql.FTA_OPTIMIZATION_DETAIL),
        ("gold", "trade_risk_score"): count_rows(details_sql.RISK_SCORE_DETAIL),
        ("gold", "trade_risk_score_detail"): count_rows(details_sql.RISK_SCORE_DETAIL),
        ("bundle", "dashboard"): 7,
    }


def test_dashboard_bundle_matches_all_seven_report_files(refreshed):
    gold_dir = refreshed[0] / "gold"
    bundle = json.loads((gold_dir / "dashboard.json").read_bytes())
    assert bundle.pop("generated_at") == "2026-08-06"
    assert len(bundle) == 7
    for name, report in bundle.items():
        assert report == json.loads((gold_dir / f"{name}.json").read_bytes())


def test_reports_have_sorted_lists_and_include_disclaimers(extracts, refreshed):
    bundle = json.loads((refreshed[0] / "gold" / "dashboard.json").read_bytes())
    ports_query = f"SELECT label, value FROM ({reports_sql.TRADE_OVERVIEW_REPORT}) WHERE section = 'by_port'"
    assert [list(port.values()) for port in bundle["trade_overview"]["by_port"]] == [
        list(port.values())
        for port in run_sql(extracts[1], f"{ports_query} ORDER BY ordinal").to_pylist()
    ]
    bands = [band["rag"] for band in bundle["trade_risk_score"]["rag_distribution"]]
    assert bands == ["Green", "Amber", "Red"]
    backlog = bundle["customs_document_compliance"]["orders_by_stage_gate"]
    stages = [stage["stage_gate"] for stage in backlog]
    assert stages == sorted(stages)
    fta = bundle["fta_opportunity"]
    savings = [
        country["potential_saving_usd"] for country in fta["by_country_opportunity"]
    ]
    assert savings == sorted(savings, reverse=True)
    assert bundle["duty_exposure"]["label"] == gold.DUTY_LABEL
    assert (fta["caveat"], fta["hs_fta_optimization"]["note"]) == (
        gold.FTA_CAVEAT,
        gold.FTA_NOTE,
    )


def test_csv_outputs_are_readable_by_standard_csv_parser(extracts, refreshed):
    queries_by_output = {
        "silver/contract": silver_sql.SILVER_CONTRACT,
        "gold/trade_risk_score_detail": details_sql.RISK_SCORE_DETAIL,
        **{
            f"silver/{name}": f"FROM {name}"
            for name in ("risk_position", "freight_cost", "mfn_rates", "fta_rates")
        },
    }
    for folder, query in queries_by_output.items():
        string_cast_query = (
            f"SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '') FROM ({query})"
        )
        expected = run_sql(extracts[1], string_cast_query).to_pylist()
        assert sorted(read_csv_rows(refreshed[0] / folder), key=str) == sorted(
            expected, key=str
        )


def test_large_outputs_are_gzipped_and_match_uncompressed_outputs(
    crowded, extracts, refreshed, tmp_path
):
    for extract in Path(extracts[0]).iterdir():
        (tmp_path / f"{extract.name}.gz").write_bytes(
            gzip.compress(extract.read_bytes())
        )
    out_dir = tmp_path / "out"
    file_names = {name: f"{name}.csv.gz" for name in schemas.EXTRACTS}
    counts = collect_tuples(
        full_refresh(crowded, str(tmp_path), str(out_dir), file_names=file_names)
    )
    assert {(layer, name): count for layer, name, count in counts} == refreshed[1]
    for folder in {
        part.parent.relative_to(refreshed[0]) for part in refreshed[0].rglob("part-*")
    }:
        expected = b"".join(
            part.read_bytes() for part in (refreshed[0] / folder).glob("part-*")
        )
        decompressed = b"".join(
            gzip.decompress(part.read_bytes())
            for part in (out_dir / folder).glob("part-*")
        )
        assert set(decompressed.splitlines()) == set(expected.splitlines())


@pytest.mark.parametrize(
    ("codec", "small_bytes", "suffix"), [("none", 0, ".json"), ("gzip", 1 << 30, ".gz")]
)
def test_compression_config_overrides_size_based_codec(
    spark, awkward_dir, tmp_path, codec, small_bytes, suffix
):
    session = spark.newSession()
    session.conf.set(TEXT_COMPRESSION, codec)
    session.conf.set(SMALL_TABLE_BYTES, small_bytes)
    gold.write_records(
        read_table(session, awkward_dir, "logistics"), str(tmp_path), "orders"
    )
    assert {part.suffix for part in tmp_path.rglob("part-*")} == {suffix}


@pytest.mark.parametrize(
    "step", [1, -1], ids=["quoted rates first", "scheduled rates first"]
)
def test_fta_report_merges_both_sections_regardless_of_job_order(
    spark, extracts, refreshed, tmp_path, step
):
    for job in (reports.fta_opportunity_report, reports.fta_optimization_report)[
        ::step
    ]:
        job(spark, extracts[1], str(tmp_path))
    merged_report, full_refresh_report = (
        json.loads((folder / "gold" / "fta_opportunity.json").read_bytes())
        for folder in (tmp_path, refreshed[0])
    )
    assert merged_report == full_refresh_report
    assert {"hs_fta_optimization", "coo_completion_pct"} <= set(merged_report)
