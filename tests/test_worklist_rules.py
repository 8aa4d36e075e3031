"""Boundary and edge case tests for worklists, audits and scorecards, with hand-calculated expected values."""

from datetime import timedelta

import pytest

from quayside import policy
from quayside.operators import (
    counterparties,
    rescoring,
    risk,
    tariffs,
    turnaround,
    workflow,
    worklists,
)
from tests.support import (
    FTA_COLUMNS,
    MFN_COLUMNS,
    at,
    collect_by_key,
    make_input_df,
    table,
    collect_tuples,
)

# Material code -> (standard rate, preferential rate). The material code is also used as the HS code.
RATES = {
    "cheaper": (10.0, 4.0),
    "dearer": (10.0, 12.0),
    "unrated": (None, 4.0),
    "uncovered": (10.0, None),
}


@pytest.fixture(scope="module")
def masters(spark):
    """Return the product master and the MFN and FTA rate tables for trade from Home to Away."""
    return (
        table(
            spark,
            "product_master",
            "material_code commodity_code_hs",
            *zip(RATES, RATES),
        ),
        table(
            spark,
            "mfn_rates",
            MFN_COLUMNS,
            *[("Away", code, rate) for code, (rate, _) in RATES.items()],
        ),
        table(
            spark,
            "fta_rates",
            FTA_COLUMNS,
            *[("Home", "Away", code, "Pact", r) for code, (_, r) in RATES.items()],
        ),
    )


def make_exports(spark, columns, *rows):
    """Build trading data with each row duplicated, defaulting to USD 100 of material "cheaper" from Home to Away."""
    lane = {"country_of_origin": "Home", "discharge_port_country": "Away"}
    return table(
        spark,
        "trading",
        columns,
        *rows,
        *rows,
        material_code="cheaper",
        invoice_amount_usd=100.0,
        **lane,
    )


def make_certified_logistics(spark, *shipment_ids):
    """Build logistics data with two rows per shipment, only one of which has a certificate of origin."""
    rows = [(shipment_id, flag) for shipment_id in shipment_ids for flag in "NY"]
    return table(spark, "logistics", "shipment_id certificate_of_origin_flag", *rows)


def missing(spark, table_name, **counts):
    """Build one row per shipment, with the given number of scored documents flagged as missing."""
    flags = [f"{document}_flag" for document in policy.SCORED_DOCUMENTS]
    rows = [
        {"shipment_id": shipment_id, **dict.fromkeys(flags[:n], "N")}
        for shipment_id, n in counts.items()
    ]
    update_metadata = (
        {"changed_at": at(0), "update_id": 1}
        if table_name == "logistics_updates"
        else {}
    )
    return make_input_df(spark, table_name, *rows, **update_metadata)


def compute_standing_points(spark, trading):
    return risk.with_base_points(
        trading,
        make_input_df(spark, "product_master"),
        make_input_df(spark, "risk_position"),
    )


def test_recovery_worklist_keeps_top_20_and_breaks_ties_by_lowest_id(spark, masters):
    tied = [(f"{n:02}", None, 100.0) for n in range(20, 0, -1)]
    others = [
        ("best", None, 200.0),
        ("held", None, 900.0),
        ("gone", "Cancelled", 900.0),
        ("nothing", None, 0.0),
    ]
    trading = make_exports(
        spark, "shipment_id status invoice_amount_usd", *tied, *others
    )
    logistics = make_certified_logistics(spark, "held")
    worklist = worklists.build_coo_recovery_worklist(
        tariffs.with_scheduled_rates(trading, *masters), logistics
    )
    assert collect_by_key(worklist, "saving_rank", "shipment_id", "saving_usd") == {
        1: ("best", 12.0),
        **{n + 1: (f"{n:02}", 6.0) for n in range(1, 20)},
    }


def test_fta_utilisation_and_suspect_preferential_rates(spark, masters):
    rows = [
        ("1", "cheaper"),
        ("2", "cheaper"),
        ("3", "dearer"),
        ("4", "dearer"),
        ("5", "unrated"),
        ("6", "uncovered"),
    ]
    rated = tariffs.with_scheduled_rates(
        make_exports(spark, "shipment_id material_code", *rows), *masters
    )
    logistics = make_certified_logistics(spark, "1", "3", "4", "5")
    assert collect_tuples(tariffs.compute_fta_scheme_utilisation(rated, logistics)) == [
        ("Pact", None, 4, 3, 75.0, 2.0, 6.0)
    ]
    suspect_rates = tariffs.find_suspect_preferential_rates(rated, logistics)
    assert collect_by_key(
        suspect_rates, "hs_code", "issue", "claimed", "overpaid_usd"
    ) == {
        "dearer": ("above_standard", 2, 4.0),
        "unrated": ("no_standard_rate", 1, 0.0),
    }


def test_standard_rate_change_reprices_open_shipments_without_preferential_claim(
    spark, masters
):
    product_master, mfn_rates, fta_rates = masters
    rows = [
        ("pays", "cheaper", "Open"),
        ("claims", "cheaper", "Open"),
        ("cannot", "uncovered", "Open"),
    ]
    trading = make_exports(
        spark,
        "shipment_id material_code status",
        *rows,
        ("done", "cheaper", "Fulfilled"),
    )
    changes = tariffs.compute_rate_changes(
        mfn_rates, table(spark, "mfn_rates", MFN_COLUMNS, ("Away", "cheaper", 15.0))
    )
    impact = tariffs.compute_tariff_change_impact(
        trading,
        product_master,
        make_certified_logistics(spark, "claims", "cannot"),
        changes,
        fta_rates,
    )
    assert collect_tuples(impact) == [("Away", 2, 1, 20.0, 25.0)]


def test_unsupported_claims_report_first_failed_check(spark, masters):
    rows = [
        ("origin", "unlisted", "Abroad"),
        ("no_hs_code", "unlisted", "Home"),
        ("not_covered", "uncovered", "Home"),
        ("no_certificate", "cheaper", "Home"),
        ("sound", "cheaper", "Home"),
    ]
    quotes = [
        (row[0], *quote)
        for row in rows
        for quote in (("Pact", 5.0), ("Pact", 3.0), ("None", 0.0))
    ]
    columns = "shipment_id fta_scheme preferential_duty_rate_pct"
    cost = table(
        spark,
        "freight_cost",
        columns,
        *quotes,
        ("unquoted", "Pact", 8.0),
        standard_duty_rate_pct=8.0,
    )
    trading = make_exports(
        spark,
        "shipment_id material_code country_of_origin",
        *rows,
        ("unquoted", "cheaper", "Home"),
    )
    rated = tariffs.with_scheduled_rates(trading, *masters)
    audit = tariffs.find_unsupported_claims(
        rated, cost, make_certified_logistics(spark, "sound"), masters[2]
    )
    assert collect_by_key(
        audit, "shipment_id", "reason", "quoted_rate_pct", "duty_at_risk_usd"
    ) == {
        "origin": ("origin", 3.0, None),
        "no_hs_code": ("no_hs_code", 3.0, None),
        "not_covered": ("not_covered", 3.0, 7.0),
        "no_certificate": ("no_certificate", 3.0, 7.0),
    }


def test_checkpoint_trace_aggregates_flags_and_requires_certificate_only_for_fta(
    spark, masters
):
    rows = [
        ("new", "cheaper", None),
        ("rushed", "cheaper", "2025-3-7"),
        ("done", "uncovered", "2025-3-7"),
    ]
    settled_fields = {
        "customs_release_flag": "Y",
        "customs_official_receipt_flag": "Y",
        "lct_status": "Complete",
    }
    logistics = make_input_df(
        spark,
        "logistics",
        {
            "shipment_id": "rushed",
            "k2_flag": "Y",
            "k2_chit_flag": "y",
            "certificate_of_origin_flag": "N/A",
        },
        {"shipment_id": "done", "k2_flag": "Y"},
        {"shipment_id": "done", "k2_chit_flag": "Y", **settled_fields},
        stage_gate="SG10",
    )
    rated = tariffs.with_scheduled_rates(
        make_exports(spark, "shipment_id material_code bl_date", *rows), *masters
    )
    assert sorted(
        collect_tuples(workflow.trace_process_checkpoints(rated, logistics))
    ) == [
        ("done", True, False, None, "settled", ""),
        ("new", False, True, "loaded", "contracted", ""),
        ("rushed", True, True, "declared", "sailed", "declared+certified+released"),
    ]


def test_hs_code_expiry_window_includes_day_90(spark):
    expiry_rows = [
        (str(days), "1", str(policy.AS_OF_DATE + timedelta(days)))
        for days in (-1, 0, 90, 91)
    ]
    columns = "material_code commodity_code_hs hs_valid_to"
    product_master = table(
        spark,
        "product_master",
        columns,
        *expiry_rows,
        ("blank", "", "2000-01-01"),
        ("open-ended", "1", None),
    )
    materials = ["-1", "0", "90", "91", "blank", "open-ended", "unknown"]
    trading = make_exports(
        spark, "shipment_id material_code", *zip(materials, materials)
    )
    assert collect_by_key(
        worklists.build_hs_reclassification_worklist(trading, product_master),
        "material_code",
        "issue",
        "shipments",
    ) == {
        "-1": ("expired", 1),
        "0": ("expiring", 1),
        "90": ("expiring", 1),
        "blank": ("uncoded", 1),
        "unknown": ("unlisted", 1),
    }


def test_age_band_upper_bounds_are_inclusive(spark):
    bookings = [
        (str(age), str(policy.AS_OF_DATE - timedelta(age)))
        for age in (-5, 30, 31, 90, 91, 180, 181)
    ]
    bookings += [("undated", "soon"), ("sailed", "2020-01-01")]
    stages = [
        (shipment_id, stage)
        for shipment_id, _ in bookings
        for stage in ("SG2", "SG9", "HOLD")
    ]
    logistics = table(
        spark, "logistics", "shipment_id stage_gate", *stages, ("sailed", "SG10")
    )
    backlog = workflow.compute_backlog_ageing(
        make_exports(spark, "shipment_id contract_date", *bookings), logistics
    )
    assert collect_by_key(
        backlog, "age_band", "stage_no", "invoice_amount_usd", "oldest_days"
    ) == {
        "0-30": (9, 200.0, 30),
        "31-90": (9, 200.0, 90),
        "91-180": (9, 200.0, 180),
        "181+": (9, 100.0, 181),
        "unknown": (9, 100.0, None),
    }


def test_counterparty_scorecard_uses_most_frequent_name_and_max_score_per_shipment(
    spark,
):
    rows = [("a", None), ("b", None), ("c", "Oak"), ("d", "Elm")]
    trading = table(
        spark,
        "trading",
        "shipment_id counterparty_name",
        *rows,
        rows[2],
        counterparty_id="B",
    )
    logistics = missing(spark, "logistics", a=4, b=2, c=1).union(
        missing(spark, "logistics", a=0)
    )
    scorecard = counterparties.counterparty_scorecard(
        rescoring.compute_shipment_scores(
            compute_standing_points(spark, trading), logistics
        )
    )
    assert collect_tuples(scorecard) == [("B", "Elm", 4, 0.0, 1, 1, 1.75)]


def test_exposure_concentration_deduplicates_contracts_and_breaks_ties_by_id(spark):
    rows = [
        ("1", "Z", 50.0, 80.0),
        ("1", "Z", 50.0, 80.0),
        ("2", "B", 25.0, 79.9),
        ("3", "A", 25.0, None),
    ]
    columns = "contract_ref counterparty_id open_position_usd limit_utilisation_pct"
    ranked = counterparties.exposure_concentration(
        table(spark, "risk_position", columns, *rows, ("4", None, 9.0, 0.0))
    )
    assert collect_by_key(
        ranked,
        "exposure_rank",
        "counterparty_id",
        "near_limit_contracts",
        "cumulative_share_pct",
    ) == {
        1: ("Z", 1, 50.0),
        2: ("A", 0, 75.0),
        3: ("B", 0, 100.0),
    }


def test_resolving_risk_factor_clears_only_scores_of_exactly_four(spark):
    trading = make_exports(
        spark,
        "shipment_id payment_terms_id",
        ("five", "LC"),
        ("four", "TT"),
        ("one", "LC"),
    )
    lookup_dfs = [
        make_input_df(spark, name) for name in ("product_master", "risk_position")
    ]
    banded = risk.with_risk_band(
        risk.risk_score(
            trading, missing(spark, "logistics", five=4, four=4), *lookup_dfs
        )
    )
    breakdown = risk.compute_risk_factor_breakdown(banded)
    factors = collect_by_key(breakdown, *breakdown.columns)
    assert (factors["k2"], factors["lc"], factors["limit"]) == (
        (4, 4, 2, 400.0),
        (4, 2, 0, 200.0),
        (0, 0, 0, 0.0),
    )


def test_update_replaces_all_logistics_rows_for_shipment(spark):
    trading = compute_standing_points(
        spark,
        table(
            spark, "trading", "shipment_id", *zip(["mended", "worse", "same", "quiet"])
        ),
    )
    initial_scores = rescoring.build_initial_scores(
        trading, missing(spark, "logistics", mended=4, worse=1)
    )
    rescored = rescoring.rescore(
        initial_scores,
        missing(spark, "logistics_updates", mended=0, worse=2, same=1, unknown=4),
    )
    scores = initial_scores.where("shipment_id = 'quiet'").unionByName(
        rescored.select(initial_scores.columns)
    )
    transitions = collect_tuples(rescoring.compute_band_migration(scores))
    assert len(transitions) == 9
    assert [transition for transition in transitions if transition[2]] == [
        ("Green", "Green", 2, 1),
        ("Green", "Amber", 1, 1),
        ("Red", "Green", 1, 1),
    ]


def test_document_turnaround_right_censors_incomplete_waits(either_session):
    # Documents arrive after 1 and 3 days. Two waits are censored: one waived after 2 days, one still open after 10.
    flags = {
        "twice": ["N", "Y", "N", "n", "N", "Y"],
        "waived": ["N", "N", "N/A", "Y"],
        "open": ["N"] * 11,
    }
    rows = [
        (shipment_id, at(24 * day), flag)
        for shipment_id in flags
        for day, flag in enumerate(flags[shipment_id])
    ]
    update_rows = [(update_id, *row) for update_id, row in enumerate(rows)]
    updates = table(
        either_session,
        "logistics_updates",
        "update_id shipment_id changed_at k2_flag",
        *update_rows * 2,
    )
    estimates = collect_tuples(
        turnaround.compute_document_turnaround(updates, horizons=(1, 2, 3))
    )
    assert {row[1]: row[2:] for row in estimates if row[0] == "k2"} == {
        1: (4, 1, pytest.approx(3 / 4)),
        2: (4, 1, pytest.approx(3 / 4)),
        3: (4, 2, pytest.approx(3 / 4 * 1 / 2)),
    }
    assert [row[2:] for row in estimates if row[0] != "k2"] == [(0, 0, None)] * 21
