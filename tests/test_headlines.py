"""Tests comparing the page scorecards and weekly refresh with all reports recomputed in SQL."""

import json
import re
from datetime import date, timedelta

import pyarrow as pa
import pytest

from quayside.operators import headlines, versions
from quayside.operators.scorecards import Headline
from quayside.plans import analyses, incremental, incremental_sql, reports_sql
from quayside.sources.tables import open_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_by_key,
    append_data_file,
    run_sql,
    collect_tuples,
    write_tables,
)
from tests.test_plans import explain_string

FEEDS = ("trading_updates", "logistics_updates", "position_updates")


@pytest.mark.parametrize("empty", [False, True])
def test_tiles_match_report_values_and_accept_threshold_overrides(
    crowded, awkward_dir, empty_dir, tmp_path, empty
):
    data_dir = empty_dir if empty else awkward_dir
    lenient_target = Headline(
        "shipment_bl_monitoring", "pending_vessel_sailed", 1000, 2000
    )
    tiles = analyses.page_scorecards(crowded, data_dir, str(tmp_path), [lenient_target])
    assert_matches_sql(
        tiles.select(tiles.columns[:4]), data_dir, reports_sql.PAGE_TILE_VALUES
    )
    ratings = collect_by_key(tiles, "label", "value", "target", "status")
    assert ratings["pending_vessel_sailed"][1:] == (1000, "On Target")
    assert all(
        (value is None) == (status is None) for value, _, status in ratings.values()
    )
    assert len(list((tmp_path / "gold" / "scorecards").glob("report=*"))) == 6


def test_default_thresholds_match_kpi_direction():
    for tile in analyses.PAGE_TILES:
        assert tile.target != tile.watch_limit
        if "completion" in tile.kpi or "coverage" in tile.kpi:
            assert tile.target > tile.watch_limit
        if any(
            word in tile.kpi
            for word in (
                "missing",
                "missed",
                "expired",
                "variance",
                "backdated",
                "high_risk",
            )
        ):
            assert tile.target < tile.watch_limit


def test_resumed_refresh_restates_from_earliest_week_with_new_updates(
    spark, crowded, tmp_path
):
    tables = generate_edge_case_tables()
    out_dir = tmp_path / "out"

    def is_deferred(update):
        return (
            update["received_at"] >= at(24 * 21)
            or update["received_at"] >= at(24 * 7)
            and update["update_id"] % 2
        )

    initial_updates = {
        name: [update for update in tables[name] if not is_deferred(update)]
        for name in FEEDS
    }
    data_dir = write_tables(tmp_path / "data", **tables | initial_updates)
    incremental.feed_refresh(spark, data_dir, str(out_dir))
    for name in FEEDS:
        append_data_file(data_dir, name, tables[name])
    weekly_metrics = incremental.feed_refresh(crowded, data_dir, str(out_dir)).toArrow()

    received_dates = {
        update["received_at"].date() for name in FEEDS for update in tables[name]
    }
    weeks = sorted({day - timedelta(day.weekday()) for day in received_dates})
    recomputed = [
        run_sql(
            data_dir, incremental_sql.FIGURES_AFTER_WEEK.replace("$week", str(week))
        )
        for week in weeks
    ]
    assert_same_rows(weekly_metrics, pa.concat_tables(recomputed))
    restated = spark.read.parquet(f"{out_dir}/stored/fed/weekly_figures/batch=1")
    assert {row.batch_week for row in restated.collect()} == set(weeks[1:])

    bundle = json.loads((out_dir / "gold" / "dashboard.json").read_bytes())
    assert bundle["generated_at"] == str(weeks[-1] + timedelta(6))
    latest_kpis = [row for row in recomputed[-1].to_pylist() if row["section"] == "kpi"]
    assert [bundle[row["report"]][row["label"]] for row in latest_kpis] == [
        row["value"] for row in latest_kpis
    ]


def test_feed_refresh_is_empty_without_updates(spark, empty_dir):
    assert incremental.feed_refresh(spark, empty_dir).isEmpty()


def test_contracts_are_not_shuffled_per_week(spark, awkward_dir):
    plan = explain_string(
        headlines.weekly_figures(
            open_tables(spark, awkward_dir), [date(2026, 1, 5), date(2026, 1, 12)]
        )
    )
    contract_shuffles = [
        keys
        for keys in re.findall(r"Exchange hashpartitioning\((.*)\)", plan)
        if "contract_ref" in keys
    ]
    assert contract_shuffles and not any(
        "batch_week" in keys for keys in contract_shuffles
    )


def test_distinct_by_week_handles_more_than_64_weeks(spark):
    weeks = [date(1969, 1, 6) + timedelta(weeks=n) for n in range(140)]
    rows = [
        (weeks[0], "A"),
        (weeks[0], "A"),
        (weeks[64], "B"),
        (weeks[128], "A"),
        *[(week, "C") for week in weeks],
    ]
    weekly_contracts = spark.createDataFrame(
        rows, "batch_week date, contract_ref string"
    )
    assert sorted(
        collect_tuples(
            versions.distinct_by_week(weekly_contracts, "contract_ref", weeks)
        )
    ) == sorted(set(rows))
