"""Test the business rules for checks, worklists and histories against hand-computed results."""

from datetime import date

import numpy as np
import pytest

from quayside.operators import (
    amendments,
    classification,
    counterparties,
    deliveries,
    documents,
    freight,
    network,
    positions,
    quality,
    reconciliation,
    rollups,
    scorecards,
    star,
    versions,
    workflow,
    worklists,
)
from quayside.operators.scorecards import Headline
from quayside.plans import analyses
from tests.support import (
    at,
    collect_by_key,
    make_input_df,
    run_sql,
    sample_dir,
    table,
    make_tables,
    collect_tuples,
)


def arrow_tuples(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def test_malformed_lines_are_rejected_with_reason(spark):
    # Synthetic extract files with deliberately malformed lines.
    texts = [
        "hs_code,remarks,standard_duty_rate_pct,hs_code",
        '0771.10,"a ""b"", c",0,ignored',
        'N/A,,"NULL",',
        '"0771.10,x,1,y',
        '"0771"10,x,1,y',
        "0771.10,x,1",
        "0771.10,x,7.5%,y",
        "",
    ]
    lines = [
        {"line_id": n, "line_no": n, "line_text": text}
        for n, text in enumerate(texts, 1)
    ]
    headerless_line = {
        "line_id": 9,
        "line_no": 2,
        "line_text": "a,b,1",
        "file_name": "other.csv",
    }
    extract_lines = make_input_df(
        spark,
        "extract_lines",
        *lines,
        headerless_line,
        file_name="a.csv",
        extract_name="mfn_rates",
    )
    validated = deliveries.validate_lines(extract_lines)
    accepted = deliveries.get_accepted_rows(validated, "mfn_rates")
    assert collect_by_key(accepted, "line_id", *accepted.columns[-3:]) == {
        2: (None, "0771.10", 0.0),
        3: (None, None, None),
    }
    assert collect_by_key(
        deliveries.get_rejected_lines(validated), "line_id", "reason"
    ) == {
        4: "open_quote",
        5: "open_quote",
        6: "field_count",
        7: "bad_number",
        9: "no_header",
    }
    assert collect_tuples(deliveries.detect_header_drift(extract_lines)) == [
        ("a.csv", "mfn_rates", "destination_country", "remarks", False, True)
    ]


def test_key_repair_leaves_ambiguous_keys_unmatched(spark):
    def make_rows(*pairs):
        return [
            {"shipment_id": shipment, "sales_order": order} for shipment, order in pairs
        ]

    trading = make_input_df(
        spark,
        "trading",
        *make_rows(("SH01", "A"), ("SH01", "A"), ("SH02", "B"), ("XX02", "B")),
    )
    logistics = make_input_df(
        spark,
        "logistics",
        *make_rows(("SH01", "A"), (" sh1", "B"), (None, "A"), ("2", "B")),
    )
    repairs = quality.repair_shipment_keys(logistics, trading)
    assert collect_by_key(
        repairs, "shipment_id", "matched_shipment_id", "matched_by"
    ) == {
        " sh1": ("SH01", "number"),
        None: ("SH01", "sales_order"),
        "2": (None, "unmatched"),
    }


def test_utilisation_is_capped_and_null_for_zero_or_missing_limit(spark):
    limits = {"over": 50.0, "zero": 0.0, "absent": None, "fine": 125.0}
    risk_position = make_input_df(
        spark,
        "risk_position",
        *[{"contract_ref": name, "limit_usd": limit} for name, limit in limits.items()],
        {"contract_ref": "closed"},
        open_position_usd=100.0,
        limit_utilisation_pct=80.0,
    )
    trading = make_input_df(
        spark,
        "trading",
        *[{"contract_ref": name} for name in limits] * 2,
        status="Open",
    )
    utilisation = reconciliation.compute_limit_utilisation(risk_position, trading)
    assert collect_by_key(
        utilisation, "contract_ref", "recomputed_pct", "differs", "near_limit"
    ) == {
        "over": (140.0, True, True),
        "zero": (None, True, False),
        "absent": (None, True, False),
        "fine": (80.0, False, True),
    }


def test_missing_document_patterns_count_exact_matches_and_supersets(spark):
    logistics = make_input_df(
        spark,
        "logistics",
        {},
        {"k2_flag": "N"},
        {"k2_flag": "N", "k2_chit_flag": "N"},
        {},
    )
    patterns = documents.count_missing_document_patterns(logistics)
    assert collect_by_key(
        patterns, "pattern", "shipments", "share_pct", "containing_shipments"
    ) == {
        "none": (2, 50.0, 4),
        "k2": (1, 25.0, 2),
        "k2+k2_chit": (1, 25.0, 1),
    }


def test_validity_gaps_and_overlaps_are_merged_into_maximal_intervals(spark):
    def make_validity_row(code, start_day, end_day):
        validity = {
            "hs_valid_from": f"2026-01-{start_day}",
            "hs_valid_to": f"2026-01-{end_day}",
        }
        return {"material_code": "M", "commodity_code_hs": code, **validity}

    history = [
        make_validity_row("a", 1, 5),
        make_validity_row("a", 1, 5),
        make_validity_row("b", 6, 12),
        make_validity_row("c", 10, 14),
    ]
    windows = classification.validity_windows(
        make_input_df(spark, "product_master", make_validity_row("e", 20, 25)),
        make_input_df(
            spark,
            "product_history",
            *history,
            make_validity_row("d", 11, 13),
            make_validity_row("backwards", 19, 15),
        ),
    )
    intervals = classification.hs_validity_gaps(
        windows, as_of=date(2026, 1, 31)
    ).orderBy("first_day")
    assert [
        (row.first_day.day, row.last_day.day, row.issue, row.days)
        for row in intervals.collect()
    ] == [
        (10, 13, "overlap", 4),
        (15, 19, "gap", 5),
        (26, 31, "gap", 6),
    ]


def test_product_trend_fills_missing_months_and_resets_year_to_date(spark):
    months = [
        {"shipment_month": month}
        for month in ("2024-11", "2024-12", "2025-02", "2025-11")
    ]
    trend = rollups.compute_monthly_product_trend(
        make_input_df(spark, "trading", *months, product="Wax", invoice_amount_usd=1.5)
    )
    rows = collect_by_key(trend, "shipment_month", *trend.columns[2:])
    assert len(rows) == 13
    assert rows["2024-12"] == (1, 1.5, 1.5, None, 3.0)
    assert rows["2025-01"] == (0, 0.0, 1.5, None, 0.0)
    assert rows["2025-11"] == (1, 1.5, 0.0, 1.5, 3.0)


def test_point_in_time_hs_code_uses_latest_starting_window(spark):
    def make_validity_row(code, valid_from, valid_to=None):
        validity = {"hs_valid_from": valid_from, "hs_valid_to": valid_to}
        return {"material_code": "M", "commodity_code_hs": code, **validity}

    master = make_input_df(
        spark, "product_master", make_validity_row("now", "2026-1-1")
    )
    history = [
        make_validity_row("old", "2024-1-1"),
        make_validity_row("brief", "2025-1-1", "2025-1-31"),
        make_validity_row("a", "2026-1-1"),
    ]
    dates = ("2023-12-31", "2025-01-31", "2025-02-01", "2026-01-01")
    classified = classification.hs_code_at_shipment(
        make_input_df(
            spark,
            "trading",
            *[{"shipment_id": d, "contract_date": d} for d in dates],
            material_code="M",
        ),
        master,
        classification.validity_windows(
            master, make_input_df(spark, "product_history", *history)
        ),
        make_input_df(spark, "mfn_rates"),
    )
    assert collect_by_key(
        classified, "shipment_id", "hs_code_then", "reclassified"
    ) == dict(
        zip(dates, [(None, False), ("brief", True), ("old", True), ("now", False)])
    )


def test_cube_counts_distinct_contracts_per_group(spark):
    rows = [
        ("A", "Wax", "FOB"),
        ("A", "Wax", "CIF"),
        ("A", None, "FOB"),
        ("B", "Wax", "FOB"),
    ]
    columns = ("contract_ref", "product", "incoterms")
    trading = make_input_df(
        spark, "trading", *[dict(zip(columns, row)) for row in rows]
    )
    cells = collect_tuples(
        rollups.trade_cube(trading), "rolled_up", *columns[1:], "shipments", "contracts"
    )
    cube = {cell[:3]: cell[3:] for cell in cells}
    assert cube[15, None, None] == (4, 2)
    assert cube[11, "Wax", None] == cube[14, None, "FOB"] == (3, 2)
    assert cube[11, None, None] == (1, 1)


def test_double_billing_flags_distinct_bills_and_ignores_duplicate_rows(spark):
    bills = [("twice", 50.0), ("twice", 60.0), ("repeated", 50.0), ("repeated", 50.0)]
    cost_rows = [
        {"shipment_id": name, "freight_cost_usd_per_mt": rate} for name, rate in bills
    ]
    double_billed = freight.find_double_billed_shipments(
        make_input_df(spark, "freight_cost", *cost_rows, documentation_cost_usd=100.0),
        make_input_df(
            spark,
            "trading",
            *[{"shipment_id": name} for name, _ in bills],
            quantity_mt=10.0,
        ),
    )
    assert collect_tuples(double_billed) == [("twice", None, 2, 1300.0, 600.0)]


def test_reports_mismatches_between_positions_and_open_contracts(spark):
    statuses = {"held": "Open", "bare": "Open", "done": "Fulfilled"}
    rows = [
        {"shipment_id": name, "contract_ref": name, "status": s}
        for name, s in statuses.items()
    ]
    gaps = reconciliation.find_position_gaps(
        make_input_df(
            spark,
            "risk_position",
            *[{"contract_ref": name} for name in ("held", "done", "stray")],
        ),
        make_input_df(spark, "trading", *rows, *rows, invoice_amount_usd=5.0),
    )
    assert collect_by_key(gaps, "contract_ref", "issue", "open_value_usd") == {
        "bare": ("no_position", 5.0),
        "done": ("closed_contract", 0.0),
        "stray": ("unknown_contract", None),
    }


def test_worklist_reports_missing_data_not_covered_by_risk_score(spark):
    rows = [{"shipment_id": "live"}, {"shipment_id": "gone", "status": "Cancelled"}]
    empty_inputs = [
        make_input_df(spark, name)
        for name in ("logistics", "product_master", "risk_position")
    ]
    exceptions = worklists.build_exception_worklist(
        make_input_df(spark, "trading", *rows, *rows), *empty_inputs
    )
    assert sorted(collect_tuples(exceptions, "shipment_id", "exception")) == [
        ("live", "missing_bl"),
        ("live", "no_hs_code"),
        ("live", "no_logistics"),
    ]


def test_buyer_name_matching_is_case_insensitive_and_accent_sensitive(spark):
    aliases = zip("3221445", ["Åsh", " åSH ", "Elm", "ELM", "Ash", "", " "])
    rows = [
        {"shipment_id": str(n), "counterparty_id": buyer, "counterparty_name": name}
        for n, (buyer, name) in enumerate(aliases)
    ]
    groups = counterparties.identity_groups(
        make_input_df(spark, "trading", *rows, *rows)
    )
    assert sorted(collect_tuples(groups)) == [
        *[(n, "1", 3, 4) for n in "123"],
        ("4", "4", 1, 2),
        ("5", "5", 1, 1),
    ]


def test_surrogate_keys_avoid_concatenation_collisions(spark):
    natural_keys = [
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("-", None),
        (None, None),
        ("1:a", None),
    ]
    trading = make_input_df(
        spark,
        "trading",
        *[{"counterparty_id": a, "counterparty_name": b} for a, b in natural_keys],
    )
    assert len(
        collect_by_key(
            star.build_counterparty_dimension(trading), "counterparty_key", "broker"
        )
    ) == len(natural_keys)


def test_kpi_status_respects_threshold_direction(spark):
    master = table(spark, "product_master", "commodity_code_hs", ("1",), *[(None,)] * 9)

    def get_statuses(kpi, *thresholds):
        targets = [Headline("hs_code_governance", kpi, *pair) for pair in thresholds]
        scorecard = scorecards.evaluate_kpis(
            make_tables(spark, product_master=master), targets, date(2026, 8, 6)
        )
        return [status for (status,) in collect_tuples(scorecard, "status")]

    thresholds = [(10, 5), (20, 10), (20, 11), (10, 20), (5, 10), (5, 9)]
    assert (
        get_statuses("hs_coverage_pct", *thresholds)
        == ["On Target", "Watch", "At Risk"] * 2
    )
    with pytest.raises(ValueError, match="has no figure other"):
        get_statuses("other", (1, 2))


def test_status_history_closes_on_delete_and_reopens_on_reinsert(either_session):
    changes = [(1, "Open"), (2, "Fulfilled"), (2, None), (3, None), (4, "Fulfilled")]
    updates = [
        {
            "update_id": n,
            "changed_at": at(hour),
            "status": status,
            "is_deleted": status is None,
        }
        for n, (hour, status) in enumerate(changes)
    ]
    history = amendments.status_history(
        make_input_df(
            either_session, "trading", {}, {}, shipment_id="S", status="Open"
        ),
        make_input_df(
            either_session, "trading_updates", *updates[::-1], *updates, shipment_id="S"
        ),
    )
    columns = ("version_no", "status", "valid_from", "valid_to", "is_current")
    assert arrow_tuples(history.select(*columns).orderBy("version_no")) == [
        (1, "Open", None, at(2), False),
        (2, "Fulfilled", at(2), at(2), False),
        (3, "Fulfilled", at(4), None, True),
    ]


def test_dwell_times_merge_consecutive_duplicates_and_skip_unknown_stages(
    either_session,
):
    stages = [(0, "SG2"), (1, "HOLD"), (2, "SG2"), (4, "SG3"), (5, "SG2"), (15, "SG10")]
    updates = [
        {"update_id": hour, "changed_at": at(hour), "stage_gate": stage}
        for hour, stage in stages
    ]
    intervals = workflow.build_stage_intervals(
        make_input_df(either_session, "logistics_updates", *updates, shipment_id="S")
    )
    assert sorted(collect_tuples(workflow.compute_stage_dwell_times(intervals))) == [
        (2, 2, 2, 0, 7.0, 7.0, 10.0),
        (3, 1, 1, 1, 1.0, 1.0, 1.0),
        (10, 1, 0, 0, None, None, None),
    ]


def test_update_is_late_only_after_72_hours(spark):
    arrivals = [(at(72), "N"), (at(1), "Y"), (at(72.001), "N")]
    updates = table(
        spark,
        "logistics_updates",
        "received_at k2_flag",
        *arrivals,
        changed_at=at(0),
        stage_gate="SG2",
    )
    assert collect_tuples(workflow.stage_throughput(updates)) == [
        (date(2026, 8, 10), "SG2", 2, 1, 1)
    ]


def test_matches_amendments_from_0_to_72_hours_after_release_inclusive(either_session):
    changes = list(enumerate(map(at, (9.999, 10, 82, 82.001))))
    pairs = amendments.amended_after_release(
        table(
            either_session,
            "trading_updates",
            "update_id changed_at",
            *changes,
            shipment_id="S",
        ),
        table(
            either_session,
            "logistics_updates",
            "update_id shipment_id",
            (7, "S"),
            (8, "s"),
            changed_at=at(10),
        ),
    )
    assert sorted(
        collect_tuples(pairs, "trading_update_id", "logistics_update_id")
    ) == [(1, 7), (2, 7)]


def test_weekly_snapshot_uses_latest_state_received_by_end_of_week(either_session):
    updates = table(
        either_session,
        "trading_updates",
        "update_id shipment_id status changed_at received_at is_deleted",
        (1, "changed", "newer", at(5), at(5), False),
        (2, "changed", "older", at(4), at(168), False),
        (3, "new", "born", at(6), at(168), False),
        (4, "changed", None, at(7), at(336), True),
    )
    trading = table(
        either_session,
        "trading",
        "shipment_id",
        *zip(["changed", "quiet"] * 2),
        status="as it was",
    )
    weeks = [date(2026, 8, day) for day in (10, 17, 24)]
    history = versions.build_weekly_versions(
        "trading", trading, updates, "shipment_id", weeks[0]
    )
    snapshots = versions.in_each_week(history, weeks)
    updated_rows = [
        (weeks[0], "newer"),
        (weeks[1], "newer"),
        (weeks[1], "born"),
        (weeks[2], "born"),
    ]
    assert sorted(collect_tuples(snapshots, "batch_week", "status")) == sorted(
        updated_rows + [(w, "as it was") for w in weeks] * 2
    )


def test_breach_period_ends_at_next_valuation_below_threshold(either_session):
    rows = [
        {"update_id": hour, "changed_at": at(hour), "limit_utilisation_pct": pct}
        for hour, pct in enumerate([10.0, 80.0, 95.0, 79.9, 10.0, 140.0])
    ]
    valuations = make_input_df(
        either_session, "position_updates", *rows, contract_ref="C"
    )
    breaches = positions.find_breach_periods(valuations, keys_from=valuations).orderBy(
        "started_at"
    )
    assert arrow_tuples(breaches) == [
        ("C", 1, at(1), at(3), 2, 95.0),
        ("C", 5, at(5), None, 1, 140.0),
    ]


def solve_network_risk(edges, own_weight):
    """Solve the risk linear system directly from (buyer, broker, shipments, deficient shipments) edges."""
    buyers, brokers = (sorted({edge[index] for edge in edges}) for index in (0, 1))
    weights = np.zeros((len(buyers), len(brokers)))
    deficient_totals = np.zeros(len(buyers))
    for buyer, broker, shipment_count, deficient_count in edges:
        weights[buyers.index(buyer), brokers.index(broker)] += shipment_count
        deficient_totals[buyers.index(buyer)] += deficient_count
    transition_matrix = (weights / weights.sum(1, keepdims=True)) @ (
        weights / weights.sum(0)
    ).T
    coefficients = np.eye(len(buyers)) - (1 - own_weight) * transition_matrix
    return dict(
        zip(
            buyers,
            np.linalg.solve(
                coefficients, own_weight * deficient_totals / weights.sum(1)
            ),
        )
    )


@pytest.mark.parametrize(("own_weight", "length"), [(0.5, 60), (0.8, 5)])
def test_network_risk_propagates_through_chain_but_not_to_disconnected_nodes(
    spark, own_weight, length
):
    edges = [
        (f"buyer {n}", f"broker {n + step}", 1, n + step == 0)
        for n in range(length)
        for step in (0, 1)
    ]
    edges.append(("island", "own broker", 1, False))
    rows = [
        {"shipment_id": str(n), "counterparty_id": buyer, "broker": broker}
        for n, (buyer, broker, _, _) in enumerate(edges)
    ]
    risks = network.propagate_document_risk(
        make_input_df(spark, "trading", *rows, *rows),
        make_input_df(spark, "logistics", {"shipment_id": "0", "k2_flag": "N"}),
        own_weight,
    )
    expected = solve_network_risk(edges, own_weight)
    assert collect_by_key(risks, "counterparty_id", "network_risk") == pytest.approx(
        expected, rel=1e-4, abs=0
    )


@pytest.mark.parametrize("setting", ["sample", "awkward", "empty"])
def test_network_risk_matches_direct_solution(
    spark, crowded, awkward_dir, empty_dir, setting
):
    session, data_dir = {
        "sample": (spark, sample_dir("sf0.01")),
        "awkward": (crowded, awkward_dir),
        "empty": (spark, empty_dir),
    }[setting]
    edges = run_sql(
        data_dir,
        """
        SELECT counterparty_id, broker, count(*) AS shipments, count(*) FILTER (shipment_id IN (
            SELECT shipment_id FROM logistics
            WHERE 'N' IN (k2_flag, k2_chit_flag, customs_release_flag, bill_of_lading_flag,
                          customs_official_receipt_flag, certificate_of_origin_flag)
        )) AS deficient
        FROM (SELECT DISTINCT * FROM trading)
        WHERE counterparty_id IS NOT NULL AND broker IS NOT NULL GROUP BY ALL
        """,
    )
    expected = solve_network_risk(
        [tuple(edge.values()) for edge in edges.to_pylist()], 0.5
    )
    risks = analyses.counterparty_risk_propagation(session, data_dir)
    assert collect_by_key(risks, "counterparty_id", "network_risk") == pytest.approx(
        expected, rel=1e-4
    )
