"""Tests that streaming results are independent of batching, arrival order, duplicates and restarts."""

import os
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from quayside import policy
from quayside.plans.ingest_sql import parsed_lines_sql
from quayside.streaming import deliveries, logistics, positions, results_sql
from quayside.streaming.runner import Pace
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    collect_by_key,
    append_data_file,
    collect_tuples,
    write_tables,
)

FEEDS = ("trading_updates", "logistics_updates", "position_updates", "extract_lines")

STREAMS = {
    "document state": (logistics.stream_document_state, results_sql.DOCUMENT_STATE),
    "throughput": (logistics.stream_stage_throughput, results_sql.STAGE_THROUGHPUT),
    "risk alerts": (logistics.stream_risk_alerts, results_sql.RISK_ALERTS),
    "stalled": (logistics.stream_stalled_shipments, results_sql.STALLED_SHIPMENTS),
    "limit breaches": (positions.stream_limit_breaches, results_sql.LIMIT_BREACHES),
    "ingest": (deliveries.stream_extract_ingest, results_sql.DAILY_CONTROL_TOTALS),
    "amended": (
        logistics.stream_amended_after_release,
        results_sql.AMENDED_AFTER_RELEASE,
    ),
}


class FeedSimulator:
    """Write feeds to a data folder in three out-of-order batches, never splitting an extract file."""

    def __init__(self, folder):
        tables = generate_edge_case_tables()
        self.data_dir = write_tables(
            folder, **{n: rows for n, rows in tables.items() if n not in FEEDS}
        )
        self._parts = [defaultdict(list) for _ in range(3)]
        for name in FEEDS:
            for row_index, row in enumerate(tables[name]):
                batch_key = (
                    sum(row["file_name"].encode())
                    if name == "extract_lines"
                    else row_index
                )
                self._parts[batch_key % 3][name].append(row)

    def next(self):
        for name, rows in self._parts.pop().items():
            append_data_file(self.data_dir, name, rows)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_failure_between_write_and_commit(spark, tmp_path, name):
    job, expected_sql = STREAMS[name]
    simulator = FeedSimulator(tmp_path / "data")
    out_dir = tmp_path / "out"
    for _ in range(2):
        simulator.next()
        job(spark, simulator.data_dir, str(out_dir))
    (commits_dir,) = out_dir.glob("live/*/checkpoint/commits")
    for file_name in ("1", ".1.crc"):
        (commits_dir / file_name).unlink()
    simulator.next()
    assert_matches_sql(
        job(spark, simulator.data_dir, str(out_dir)), simulator.data_dir, expected_sql
    )


def test_each_streamed_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    simulator = FeedSimulator(tmp_path / "data")
    for _ in range(2):
        simulator.next()
        deliveries.stream_extract_ingest(spark, simulator.data_dir, str(tmp_path))
    for table, predicate in {
        "trading": "loaded",
        "quarantine/changes": "NOT loaded",
    }.items():
        stored_df = spark.read.parquet(
            f"{tmp_path}/live/extract_ingest/{table}"
        ).select("line_id")
        expected_sql = (
            f"SELECT line_id FROM {parsed_lines_sql('trading')} WHERE {predicate}"
        )
        assert_matches_sql(stored_df, simulator.data_dir, expected_sql)


@pytest.mark.parametrize("name", STREAMS)
def test_single_file_batches_match_sql_with_hot_keys_and_split_deliveries(
    crowded, awkward_dir, name
):
    job, expected_sql = STREAMS[name]
    assert_matches_sql(
        job(crowded, awkward_dir, pace=Pace(files_per_batch=1)),
        awkward_dir,
        expected_sql,
    )


def test_ingest_loads_lines_arriving_before_or_after_header(spark, tmp_path):
    def ingest_line(line_no, text):
        metadata = {"file_name": "a.csv", "extract_name": "trading", "landed_at": at(0)}
        append_data_file(
            tmp_path,
            "extract_lines",
            [metadata | {"line_id": line_no, "line_no": line_no, "line_text": text}],
        )
        totals = deliveries.stream_extract_ingest(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_tuples(totals, "loaded", "rejected", "invoice_amount_usd")

    assert ingest_line(2, "S1,10") == [(0, 1, 0.0)]
    assert ingest_line(1, "shipment_id,invoice_amount_usd") == [(1, 0, 10.0)]
    assert ingest_line(3, "S2,5") == [(2, 0, 15.0)]


@contextmanager
def unreadable(paths):
    """Temporarily zero out Parquet data pages, keeping the footers so scans that skip the pages succeed."""
    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        path.with_name(f".{path.name}.crc").unlink()
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


@pytest.mark.parametrize(
    "name", ["throughput", "risk alerts", "stalled", "limit breaches", "amended"]
)
def test_batch_skips_unaffected_history_and_applies_update_one_year_late(
    spark, tmp_path, name
):
    (job, expected_sql), year_hours = STREAMS[name], 24 * 365
    data_dir = write_tables(
        tmp_path / "data", trading=[{"shipment_id": key} for key in ("old", "recent")]
    )

    def process_update(update_id, key, hour):
        metadata = {
            "update_id": update_id,
            "changed_at": at(hour),
            "received_at": at(year_hours),
            "contract_ref": key,
        }
        flags = dict.fromkeys(policy.DOCUMENT_FLAGS, "N") | {
            "customs_release_flag": "Y"
        }
        append_data_file(
            data_dir, "logistics_updates", [metadata | {"shipment_id": key} | flags]
        )
        append_data_file(data_dir, "trading_updates", [metadata | {"shipment_id": key}])
        append_data_file(
            data_dir, "position_updates", [metadata | {"limit_utilisation_pct": 90.0}]
        )
        return job(spark, data_dir, str(tmp_path / "out"))

    process_update(1, "old", 0)
    history_files = list((tmp_path / "out").rglob("part-*.parquet"))
    process_update(2, "recent", year_hours - 1)
    with unreadable(history_files):
        process_update(3, "recent", year_hours)
    assert_matches_sql(process_update(4, "old", 1), data_dir, expected_sql)


def test_stall_alert_fires_as_event_time_advances_and_is_retracted_by_late_update(
    spark, tmp_path
):
    def process_update(update_id, shipment_id, hour):
        update = {
            "update_id": update_id,
            "shipment_id": shipment_id,
            "changed_at": at(hour),
        }
        append_data_file(tmp_path, "logistics_updates", [update])
        alerts = logistics.stream_stalled_shipments(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_tuples(alerts, "update_id")

    assert process_update(1, "quiet", 0) == []
    assert process_update(2, "busy", 168) == []
    assert process_update(3, "busy", 169) == [(1,)]
    assert process_update(4, "quiet", 100) == []


def test_late_valuation_splits_or_extends_breach_period(spark, tmp_path):
    def process_valuations(utilisation_by_hour):
        updates = [
            {
                "update_id": hour,
                "contract_ref": "C",
                "changed_at": at(hour),
                "limit_utilisation_pct": pct,
            }
            for hour, pct in utilisation_by_hour.items()
        ]
        append_data_file(tmp_path, "position_updates", updates)
        breach_periods = positions.stream_limit_breaches(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return collect_by_key(breach_periods, "first_update_id", "valuations")

    assert process_valuations({1: 90.0, 2: 10.0, 10: 90.0, 20: 90.0, 30: 90.0}) == {
        1: 1,
        10: 3,
    }
    assert process_valuations({25: 10.0, 20: 90.0}) == {1: 1, 10: 2, 30: 1}
    assert process_valuations({5: 90.0}) == {1: 1, 5: 3, 30: 1}


def test_stream_reads_new_file_with_old_modification_time(spark, tmp_path):
    for update_id in (1, 2):
        update = {
            "update_id": update_id,
            "shipment_id": str(update_id),
            "changed_at": at(0),
        }
        path = append_data_file(tmp_path, "logistics_updates", [update])
        if update_id == 2:
            os.utime(path, (1e9, 1e9))
        states = logistics.stream_document_state(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert states.count() == 2


def test_processing_time_trigger_reads_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()

    def append_update(update_id):
        update = {
            "update_id": update_id,
            "shipment_id": "S",
            "changed_at": at(update_id),
        }
        append_data_file(tmp_path, "logistics_updates", [update])

    append_update(1)
    with ThreadPoolExecutor(max_workers=1) as pool:
        trigger = Pace(interval="200 milliseconds")
        future = pool.submit(
            logistics.stream_document_state,
            session,
            str(tmp_path),
            f"{tmp_path}/out",
            trigger,
        )
        while not session.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = session.streams.active
        try:
            query.processAllAvailable()
            append_update(2)
            # Wait twice: the first call may return after a poll that started just before the file was written.
            for _ in range(2):
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(future.result(), "update_id") == [(2,)]
