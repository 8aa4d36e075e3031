"""Test thresholds and edge cases of the cross-system checks against hand-computed results."""

from datetime import date

from quayside import policy
from quayside.operators import documents, freight, quality, reconciliation, tariffs
from tests.support import (
    FTA_COLUMNS,
    MFN_COLUMNS,
    collect_by_key,
    make_input_df,
    table,
    collect_tuples,
)


def test_expected_stage_range_depends_on_missing_document_count(spark):
    def make_logistics_row(missing_count, stage):
        flags = {
            f"{document}_flag": "N"
            for document in policy.MANDATORY_DOCUMENTS[:missing_count]
        }
        return {"stage_gate": stage, "loi_flag": "N", **flags}

    in_band = [(0, "SG10"), (1, "SG6"), (2, "SG9"), (3, "SG3"), (6, "SG6")]
    out_of_band = [
        (0, "SG9"),
        (1, "SG5"),
        (2, "SG10"),
        (3, "SG2"),
        (3, "SG7"),
        (1, "SG06"),
        (0, None),
    ]
    readiness = documents.check_document_readiness(
        make_input_df(
            spark,
            "logistics",
            *[make_logistics_row(*case) for case in in_band + out_of_band],
        )
    )
    assert (
        collect_tuples(readiness.where("out_of_band"), "missing_count", "stage_gate")
        == out_of_band
    )


def test_trading_and_logistics_mismatches_are_flagged_independently(spark):
    matching_values = {
        "sap_status": "Delivered",
        "bill_of_lading_flag": "Y",
        "lct_status": "Complete",
        "stage_gate": "SG10",
    }
    mismatches = {
        "none": {},
        "status": {"sap_status": "Fulfilled"},
        "bl": {"bill_of_lading_flag": "y"},
        "coo": {"certificate_of_origin_flag": "N/A"},
        "completion": {"stage_gate": None},
    }
    trading_rows = [{"shipment_id": name} for name in [*mismatches, "untracked"]]
    reconciled = reconciliation.reconcile_systems(
        make_input_df(
            spark,
            "trading",
            *trading_rows,
            status="Fulfilled",
            bl_date="awaited",
            mode_of_transport="Sea",
        ),
        make_input_df(
            spark,
            "logistics",
            *[
                {"shipment_id": name, **overrides}
                for name, overrides in mismatches.items()
            ],
            **matching_values,
        ),
    )
    assert collect_by_key(reconciled, *reconciled.columns) == {
        "none": (True, True, True, True, True),
        "status": (True, False, True, True, True),
        "bl": (True, True, False, True, True),
        "coo": (True, True, True, False, True),
        "completion": (True, True, True, True, False),
        "untracked": (False, None, None, None, None),
    }


def test_invoices_are_reconciled_to_the_cent(spark):
    invoices = [(100.0,), (100.004,), (100.01,), (99.99,), (None,)]
    trading = table(
        spark,
        "trading",
        "invoice_amount_usd",
        *invoices,
        quantity_mt=3.0,
        price_usd_per_mt=33.333,
    )
    assert collect_tuples(
        reconciliation.reconcile_invoices(trading),
        "expected_usd",
        "difference_usd",
        "verdict",
    ) == [
        (100.0, 0.0, "match"),
        (100.0, 0.0, "match"),
        (100.0, 0.01, "over"),
        (100.0, -0.01, "under"),
        (100.0, None, "unknown"),
    ]


def test_tariff_coverage_includes_untraded_pairs_and_treats_zero_rate_as_covered(spark):
    shipments = [
        ("1", "M", "North"),
        ("1", "M", "North"),
        ("2", "unlisted", "South"),
        ("3", "M", ""),
    ]
    fta_rates = [
        ("Home", "North", "b", "Pact", 0.0),
        ("Home", "North", "z", "Accord", 1.0),
    ]
    coverage = tariffs.tariff_coverage(
        table(
            spark,
            "trading",
            "shipment_id material_code discharge_port_country",
            *shipments,
        ),
        table(
            spark,
            "product_master",
            "material_code commodity_code_hs",
            ("M", "a"),
            ("N", "b"),
            ("O", ""),
        ),
        table(
            spark, "mfn_rates", MFN_COLUMNS, ("North", "a", 0.0), ("South", "a", None)
        ),
        table(
            spark,
            "fta_rates",
            FTA_COLUMNS,
            *fta_rates,
            ("Abroad", "South", "a", "Union", 1.0),
        ),
        origin="Home",
    )
    assert sorted(collect_tuples(coverage)) == [
        ("North", "a", "Accord", True, False, 1),
        ("North", "b", "Accord", False, True, 0),
        ("South", "a", "None", False, False, 0),
        ("South", "b", "None", False, False, 0),
    ]


def test_price_outliers_require_out_of_band_price_and_five_peers(spark):
    prices = {
        "five": [59.0, 60.0, 100.0, 140.0, 141.0],
        "four": [1.0, 100.0, 100.0, 100.0, 0.0],
    }
    rows = [
        (f"{material} {n}", material, price)
        for material in prices
        for n, price in enumerate(prices[material])
    ]
    trading = table(
        spark, "trading", "shipment_id material_code price_usd_per_mt", *rows, *rows
    )
    assert sorted(collect_tuples(reconciliation.find_price_outliers(trading))) == [
        ("five 0", "five", 59.0, 5, 100.0, 0.59),
        ("five 4", "five", 141.0, 5, 100.0, 1.41),
    ]


def test_letter_of_credit_reuse_is_flagged_only_across_non_cancelled_contracts(spark):
    trading = table(
        spark,
        "trading",
        "shipment_id contract_ref lc_number lc_issue_date status",
        *[("1", "A", "reused", "2025-3-7", None)] * 2,
        ("2", "B", "reused", "2025-02-30", "Open"),
        ("3", "A", "one contract", None, "Open"),
        ("4", "A", "one contract", None, "Open"),
        ("5", "B", "one contract", None, "Cancelled"),
        ("6", "A", "\t", None, "Open"),
        ("7", "B", "\t", None, "Open"),
        counterparty_id="Buyer",
        invoice_amount_usd=5.0,
    )
    issue_date = date(2025, 3, 7)
    assert collect_tuples(reconciliation.find_reused_letters_of_credit(trading)) == [
        ("reused", 2, 2, 1, 10.0, issue_date, issue_date)
    ]


def test_key_coverage_predicts_join_cardinality(spark):
    trading = table(spark, "trading", "shipment_id", *zip("aab"))
    logistics = table(spark, "logistics", "shipment_id", *zip([*"aaaxx", None, None]))
    assert collect_tuples(
        quality.compute_key_coverage(trading, logistics, "shipment_id")
    ) == [(3, 1, 4, 2, 2, 7)]


def test_column_profile_is_case_sensitive_and_treats_signed_zeros_as_equal(spark):
    rows = [("a", 0.0), ("A", -0.0), (" \t", -2.0), ("😀😀😀", None), (None, None)]
    profile = quality.profile_columns(
        {"rates": table(spark, "mfn_rates", "hs_code standard_duty_rate_pct", *rows)}
    )
    assert collect_by_key(profile, *profile.columns[1:]) == {
        "destination_country": (5, 5, 0, 0, None, None, None),
        "hs_code": (5, 1, 4, 1, 3, None, None),
        "standard_duty_rate_pct": (5, 2, 2, None, None, -2.0, 0.0),
    }


def test_duty_reconciliation_quantifies_quotes_above_and_below_tariff_schedule(spark):
    quotes = [(12.0,), (12.0,), (7.0,), (10.0,), (None,)]
    shipment = {
        "shipment_id": "S",
        "material_code": "M",
        "discharge_port_country": "North",
    }
    differences = reconciliation.reconcile_duty_rates(
        table(
            spark, "freight_cost", "standard_duty_rate_pct", *quotes, shipment_id="S"
        ),
        make_input_df(spark, "trading", shipment, shipment, invoice_amount_usd=100.0),
        table(spark, "product_master", "material_code commodity_code_hs", ("M", "a")),
        table(spark, "mfn_rates", MFN_COLUMNS, ("North", "a", 10.0)),
    )
    assert collect_tuples(differences) == [(None, "North", 4, 3, 2, 2.0, 3.0)]


def test_forwarders_are_benchmarked_against_unweighted_route_median(spark):
    bills = [
        ("1", "Fir", 10.0),
        ("2", "Fir", 50.0),
        ("2", "Fir", 50.0),
        ("1", "Gum", 20.0),
        ("2", "Gum", 30.0),
    ]
    excluded_bills = [("1", "Gum", 0.0), ("1", None, 99.0)]
    benchmark = freight.benchmark_forwarders(
        table(
            spark,
            "freight_cost",
            "shipment_id forwarding_agent freight_cost_usd_per_mt",
            *bills,
            *excluded_bills,
        ),
        table(
            spark,
            "trading",
            "shipment_id quantity_mt",
            ("1", 1.0),
            ("2", 3.0),
            load_port="A",
            discharge_port="B",
        ),
    )
    assert sorted(collect_tuples(benchmark)) == [
        ("A", "B", "Fir", 2, 4.0, 40.0, 25.0, 75.0),
        ("A", "B", "Gum", 2, 4.0, 27.5, 25.0, 15.0),
    ]


def test_logistics_conflicts_flag_differing_values_and_ignore_nulls(spark):
    rows = [
        ("S", "SG3", "Y"),
        ("S", "SG10", None),
        ("copied", "SG1", "N"),
        ("copied", "SG1", "N"),
        ("", "SG1", "Y"),
    ]
    logistics = table(
        spark, "logistics", "shipment_id stage_gate k2_flag", *rows, ("", "SG2", "N")
    )
    assert collect_tuples(reconciliation.find_logistics_conflicts(logistics)) == [
        ("S", 2, "stage_gate", "SG10", "SG3")
    ]
