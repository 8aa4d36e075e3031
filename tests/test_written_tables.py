"""Tests for the tables that jobs write in addition to their result, and for job behaviour on rerun."""

from collections import Counter

import pytest

from quayside.plans import checks, incremental, incremental_sql, ingest, marts
from quayside.sources import schemas
from quayside.sources.stores import BatchTable
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_by_key,
    append_data_file,
    run_sql,
    collect_tuples,
    write_tables,
)


def test_bronze_load_stores_each_data_line_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        ingest.bronze_load(spark, awkward_dir, str(tmp_path))
    paths = [
        f"{tmp_path}/bronze/{name}" for name in [*schemas.EXTRACTS, "quarantine/all"]
    ]
    stored_lines = spark.read.schema(
        "line_id long, file_name string, line_no int"
    ).parquet(*paths)
    data_lines = run_sql(
        awkward_dir,
        """SELECT line_id, file_name, line_no FROM extract_lines
           WHERE line_no > 1 AND line_text <> '' AND extract_name <> 'memo'""",
    )
    assert sorted(collect_tuples(stored_lines)) == sorted(
        tuple(line.values()) for line in data_lines.to_pylist()
    )


def test_each_shipment_is_either_accepted_or_quarantined(spark, tmp_path):
    key_columns = (
        "contract_ref",
        "counterparty_id",
        "material_code",
        "discharge_port_country",
    )
    amount_columns = ("quantity_mt", "price_usd_per_mt", "invoice_amount_usd")
    valid_row = dict.fromkeys(key_columns, "x") | dict.fromkeys(amount_columns, 1.0)
    valid_row.update(
        shipment_month="2025-01",
        status="Open",
        incoterms="FOB",
        mode_of_transport="Sea",
    )
    rows = [
        valid_row | {"shipment_id": "good"},
        valid_row | {"shipment_id": "bad", "bl_date": "?", "status": None},
    ]
    checks.validate_trading(
        spark, write_tables(tmp_path, trading=rows * 2), str(tmp_path)
    )
    accepted = spark.read.parquet(f"{tmp_path}/validated/accepted")
    quarantined = spark.read.parquet(f"{tmp_path}/validated/quarantined")
    assert collect_tuples(accepted, "shipment_id", "copies") == [("good", 2)]
    assert collect_tuples(quarantined, "shipment_id", "broken_rules") == [
        ("bad", ["bad_date", "bad_status"])
    ]


def test_star_schema_has_unique_dimension_keys_and_all_three_fact_tables(
    spark, awkward_dir, tmp_path
):
    marts.star_schema_build(spark, awkward_dir, str(tmp_path))

    def read_table(name):
        return spark.read.parquet(f"{tmp_path}/star/{name}")

    for dimension in ("product", "counterparty", "logistics"):
        key_counts = Counter(
            collect_tuples(read_table(f"dim_{dimension}"), f"{dimension}_key")
        )
        assert {
            key_counts[key]
            for key in collect_tuples(read_table("fact_shipment"), f"{dimension}_key")
        } == {1}
    assert (20250307,) in collect_tuples(read_table("fact_shipment"), "date_key")
    assert (
        len(collect_by_key(read_table("fact_exposure"), "contract_ref", "var_usd"))
        == 20
    )
    tracked_shipments = run_sql(
        awkward_dir, "SELECT DISTINCT shipment_id FROM logistics"
    )
    assert (
        read_table("fact_document").select("shipment_id").distinct().count()
        == tracked_shipments.num_rows
    )


weekly_jobs = pytest.mark.parametrize(
    ("job", "query"),
    [
        (incremental.trading_upsert, incremental_sql.TRADING_UPSERT),
        (
            incremental.incremental_monthly_value,
            incremental_sql.INCREMENTAL_MONTHLY_VALUE,
        ),
    ],
    ids=["trading", "monthly totals"],
)


@weekly_jobs
def test_applies_late_updates_with_equal_or_earlier_received_at(
    spark, tmp_path, job, query
):
    def make_update(update_id, hour):
        metadata = {
            "update_id": update_id,
            "changed_at": at(hour),
            "received_at": at(hour),
            "is_deleted": False,
        }
        return {
            "shipment_id": str(update_id),
            "shipment_month": "2026-09",
            "invoice_amount_usd": 1.0,
            **metadata,
        }

    data_dir = write_tables(tmp_path / "data", trading_updates=[make_update(1, 200)])
    job(spark, data_dir, str(tmp_path))
    append_data_file(
        data_dir,
        "trading_updates",
        [make_update(2, 200), make_update(3, 199), make_update(4, 10)],
    )
    assert_matches_sql(job(spark, data_dir, str(tmp_path)), data_dir, query)


@weekly_jobs
def test_weekly_jobs_resume_after_interruption_and_partial_week(
    spark, tmp_path, monkeypatch, job, query
):
    tables = generate_edge_case_tables()
    midweek_cutoff = at(24 * 9)
    early_updates = [
        update
        for update in tables["trading_updates"]
        if update["received_at"] < midweek_cutoff
    ]
    data_dir = write_tables(
        tmp_path / "data", trading=tables["trading"], trading_updates=early_updates
    )
    out_dir = str(tmp_path / "out")
    original_write = BatchTable.write
    attempted_batches = []

    def fail_on_fifth_write(table, batch, rows):
        if table.path.startswith(out_dir):
            attempted_batches.append(batch)
            if len(attempted_batches) == 5:
                raise InterruptedError
        original_write(table, batch, rows)

    monkeypatch.setattr(BatchTable, "write", fail_on_fifth_write)
    assert_matches_sql(job(spark, data_dir, out_dir), data_dir, query)
    append_data_file(data_dir, "trading_updates", tables["trading_updates"])
    with pytest.raises(InterruptedError):
        job(spark, data_dir, out_dir)
    job(spark, data_dir, out_dir)
    assert_matches_sql(job(spark, data_dir, out_dir), data_dir, query)
    assert [
        batch for batch, attempts in Counter(attempted_batches).items() if attempts > 1
    ] == [attempted_batches[4]]


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (incremental.tariff_master_merge, incremental_sql.TARIFF_MASTER_MERGE),
        (incremental.risk_band_migration, incremental_sql.RISK_BAND_MIGRATION),
        (incremental.shipment_status_history, incremental_sql.SHIPMENT_STATUS_HISTORY),
    ],
    ids=["tariff master", "risk scores", "history"],
)
def test_jobs_are_idempotent(spark, awkward_dir, tmp_path, job, query):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), awkward_dir, query)


def test_rate_revisions_without_a_rate_are_quarantined(spark, tmp_path):
    csv_lines = [
        "destination_country,hs_code,standard_duty_rate_pct",
        "A,7710.10,5",
        "A,7710.1,6",
        "A,7710.1,",
    ]
    file_metadata = {
        "file_name": "rates.csv",
        "extract_name": "mfn_rates",
        "landed_at": at(0),
    }
    data_dir = write_tables(
        tmp_path,
        mfn_rates=[
            {
                "destination_country": "A",
                "hs_code": "7710.10",
                "standard_duty_rate_pct": 4.0,
            }
        ],
        extract_lines=[
            file_metadata | {"line_id": n, "line_no": n, "line_text": t}
            for n, t in enumerate(csv_lines, 1)
        ],
    )
    merged = incremental.tariff_master_merge(spark, data_dir, str(tmp_path))
    assert sorted(collect_tuples(merged)) == [
        ("A", "7710.1", 6.0, None, "inserted"),
        ("A", "7710.10", 5.0, 4.0, "updated"),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/stored/mfn_rates_quarantine")
    assert collect_tuples(quarantine, "line_no", "line_text", "reason") == [
        (4, "A,7710.1,", "missing_value")
    ]
