"""Business rule tests for the silver tables and the seven reports, with hand-calculated expected values."""

from datetime import date

from quayside.operators import (
    classification,
    documents,
    duty,
    fta,
    overview,
    risk,
    shipments,
    silver,
    tariffs,
)
from tests.support import collect_by_key, make_input_df, table, collect_tuples


def shipment_table(spark, *rows, **common_values):
    return silver.build_silver_shipment(
        make_input_df(spark, "trading", *rows, **common_values)
    )


def flags(spark, column, *values):
    return make_input_df(
        spark,
        "logistics",
        *[{"shipment_id": str(n), column: v} for n, v in enumerate(values)],
    )


def test_whitespace_lc_is_available_and_unparseable_bl_date_is_not(spark):
    lc_rows = [{"lc_number": number} for number in (None, "", " ")]
    shipment = shipment_table(spark, *lc_rows, bl_date="pending")
    assert collect_tuples(shipment, "bl_available", "lc_available") == [
        (False, False)
    ] * 2 + [(False, True)]


def test_quantity_variance_is_flagged_only_above_tolerance(spark):
    bl_rows = [{"bl_quantity_mt": tons} for tons in (1015.0, 984.9, None)]
    zero_quantity_row = {"quantity_mt": 0.0, "bl_quantity_mt": 10.0}
    shipment = shipment_table(spark, *bl_rows, zero_quantity_row, quantity_mt=1000.0)
    variances = collect_tuples(shipment, "qty_variance_mt", "qty_variance_pct")
    assert variances == [(15.0, 1.5), (-15.1, -1.51), (None, None), (10.0, None)]
    assert shipments.compute_quantity_variance_kpis(shipment).first()[0] == 1
    assert (
        shipments.compute_quantity_variance_kpis(shipment, tolerance_pct=1.0).first()[0]
        == 2
    )


def test_lc_issued_on_or_after_bl_date_is_backdated(spark):
    lc_rows = [
        {"lc_issue_date": day} for day in ("2025-3-6", "2025-03-07", "2025-03-08", None)
    ]
    no_lc_row = {"lc_number": None, "lc_issue_date": "2025-03-08"}
    shipment = shipment_table(
        spark, *lc_rows, no_lc_row, bl_date="2025-3-7", lc_number="L"
    )
    assert collect_tuples(
        shipments.select_shipment_detail(shipment),
        "lc_issue_date",
        "lc_backdated_vs_bl",
    ) == [
        ("2025-03-06", "OK"),
        ("2025-03-07", "Backdated"),
        ("2025-03-08", "Backdated"),
        (None, "OK"),
        ("2025-03-08", "N/A"),
    ]
    assert collect_tuples(shipments.compute_lc_backdating_kpis(shipment)) == [
        (4, 2, 50.0)
    ]
    assert collect_tuples(shipments.select_lc_bl_lags(shipment), "lc_bl_lag_days") == [
        (-1,),
        (0,),
        (1,),
    ]


def test_backdating_is_zero_percent_when_no_shipment_has_both_documents(spark):
    assert collect_tuples(
        shipments.compute_lc_backdating_kpis(shipment_table(spark, {}))
    ) == [(0, 0, 0.0)]


def test_hs_code_expires_the_day_after_valid_to_date(spark):
    master = make_input_df(
        spark,
        "product_master",
        *[{"hs_valid_to": d} for d in ("2026-08-05", "2026-8-6", None)],
    )
    assert collect_tuples(silver.build_silver_product_hs(master), "hs_expired") == [
        (True,),
        (False,),
        (False,),
    ]
    next_day_df = silver.build_silver_product_hs(master, as_of=date(2026, 8, 7))
    assert collect_tuples(
        classification.hs_detail(next_day_df), "hs_valid_to", "hs_expired"
    ) == [
        ("2026-08-05", "True"),
        ("2026-08-06", "True"),
        ("", "False"),
    ]


def test_rankings_drop_null_labels_and_break_ties_by_ascending_label(spark):
    rows = [{"counterparty_name": name} for name in ("b", "a", "Z", None, None)]
    trading = make_input_df(spark, "trading", *rows, invoice_amount_usd=5.0)
    assert collect_tuples(overview.top_counterparties(trading, k=2)) == [
        ("Z", 5.0),
        ("a", 5.0),
    ]


def test_overview_counts_rows_except_for_total_contracts(spark):
    rows = [
        {"status": "Open"},
        {"status": "Open", "lc_number": " "},
        {"status": "Cancelled"},
    ]
    trading = make_input_df(
        spark, "trading", *rows, contract_ref="C", invoice_amount_usd=0.1
    )
    assert collect_tuples(overview.compute_trade_kpis(trading)) == [(0.3, 0.0, 1, 2, 1)]


def test_document_completion_excludes_only_not_applicable_flags(spark):
    logistics = flags(spark, "k2_flag", "Y", "Y", "N", "N/A", "").fillna(
        {"loi_flag": "N/A"}
    )
    completion = collect_by_key(
        documents.compute_document_completion(logistics), "document", "completion_pct"
    )
    assert (completion["k2"], completion["k2_chit"], completion["loi"]) == (
        50.0,
        0.0,
        None,
    )
    assert collect_tuples(documents.missing_document_count(logistics)) == [(1,)]


def test_volume_missing_hs_includes_only_traded_products_in_master(spark):
    master = make_input_df(
        spark,
        "product_master",
        {"product": "Wax"},
        {"product": "Wax"},
        {"product": "Idle"},
    )
    trading = make_input_df(
        spark, "trading", {"product": "Wax"}, {"product": "Unlisted"}, quantity_mt=1.0
    )
    volume = classification.volume_missing_hs(
        trading, silver.build_silver_product_hs(master)
    )
    assert collect_tuples(volume) == [("Wax", 1.0)]


def test_landed_cost_and_unweighted_averages(spark):
    trading = make_input_df(
        spark,
        "trading",
        {"shipment_id": "big", "quantity_mt": 100.0, "invoice_amount_usd": 100_000.0},
        {"shipment_id": "small", "quantity_mt": 1.0, "invoice_amount_usd": 100.0},
        product="Wax",
    )
    freight_cost = make_input_df(
        spark,
        "freight_cost",
        *[{"shipment_id": shipment_id} for shipment_id in ("big", "small", "unknown")],
        freight_cost_usd_per_mt=50.0,
        port_cost_usd_per_mt=5.0,
        documentation_cost_usd=200.0,
        standard_duty_rate_pct=10.0,
    )
    landed_cost = duty.compute_landed_cost(freight_cost, trading)
    assert collect_by_key(landed_cost, "shipment_id", *landed_cost.columns[-5:]) == {
        "big": (5000.0, 500.0, 10_000.0, 115_700.0, 15.0),
        "small": (50.0, 5.0, 10.0, 365.0, 60.0),
    }
    assert collect_tuples(duty.compute_duty_exposure_kpis(landed_cost)) == [
        (50.0, 55.0, 5.0, 37.5, 116_065.0)
    ]
    assert collect_tuples(duty.top_products_by_burden(landed_cost)) == [("Wax", 37.5)]


def test_fta_eligibility_requires_scheme_and_not_applicable_certificate_counts_as_complete(
    spark,
):
    schemes = ("Pact", "Pact", "None", None)
    freight_cost = make_input_df(
        spark,
        "freight_cost",
        *[
            {"shipment_id": str(n), "fta_scheme": scheme}
            for n, scheme in enumerate(schemes)
        ],
        standard_duty_rate_pct=10.0,
        preferential_duty_rate_pct=4.0,
    )
    trading = make_input_df(
        spark,
        "trading",
        *[{"shipment_id": n} for n in "0123"],
        invoice_amount_usd=100.0,
    )
    logistics = flags(spark, "certificate_of_origin_flag", "Y", "N", "N/A", "N/A")

    def collect_kpis(**options):
        potential = fta.compute_fta_potential(
            freight_cost, trading, logistics, **options
        )
        return collect_tuples(fta.fta_kpis(potential))

    assert collect_kpis() == [(75.0, 1, 2, 1, 12.0)]
    assert collect_kpis(all_eligible=True) == [(75.0, 1, 4, 1, 24.0)]


def test_duty_paid_and_saving_opportunity_follow_tariff_schedules(spark):
    # Each case is (standard rate, preferential rate, certificate flag, expected result).
    cases = {
        "claimed": (10.0, 4.0, "Y", ("Yes", 4000.0, 0.0)),
        "certificate missing": (10.0, 4.0, "N", ("Yes", 10_000.0, 6000.0)),
        "certificate not needed": (10.0, 4.0, "N/A", ("Yes", 10_000.0, 6000.0)),
        "untracked": (10.0, 4.0, None, ("Yes", 10_000.0, 6000.0)),
        "duty free": (10.0, 0.0, "Y", ("Yes", 0.0, 0.0)),
        "worse than standard": (10.0, 12.0, "N", ("Yes", 10_000.0, -2000.0)),
        "no preference": (10.0, None, "N", ("No", 10_000.0, 0.0)),
        "no standard rate": (None, 4.0, "N", ("Yes", None, None)),
        "": (10.0, 4.0, "N", ("Unknown (No HS Code)", None, 0.0)),
    }
    trade_lane = {"country_of_origin": "Home", "destination_country": "Away"}
    shipments_with_tariffs = tariffs.lookup_tariffs(
        make_input_df(
            spark,
            "trading",
            *[{"shipment_id": case, "material_code": case} for case in cases],
            country_of_origin="Home",
            discharge_port_country="Away",
            invoice_amount_usd=100_000.0,
        ),
        make_input_df(
            spark,
            "product_master",
            *[{"material_code": c, "commodity_code_hs": c} for c in cases],
        ),
        make_input_df(
            spark,
            "logistics",
            *[
                {"shipment_id": c, "certificate_of_origin_flag": v[2]}
                for c, v in cases.items()
                if v[2]
            ],
        ),
        make_input_df(
            spark,
            "mfn_rates",
            *[{"hs_code": c, "standard_duty_rate_pct": v[0]} for c, v in cases.items()],
            destination_country="Away",
        ),
        make_input_df(
            spark,
            "fta_rates",
            *[
                {"hs_code": c, "preferential_duty_rate_pct": v[1]}
                for c, v in cases.items()
            ],
            **trade_lane,
        ),
    )
    detail = tariffs.build_fta_optimization_detail(shipments_with_tariffs)
    results = collect_by_key(
        detail,
        "shipment_id",
        "is_fta_available",
        "duty_paid_usd",
        "saving_opportunity_usd",
    )
    assert results == {case: values[3] for case, values in cases.items()}
    assert collect_tuples(
        tariffs.compute_fta_optimization_kpis(shipments_with_tariffs)
    ) == [(16_000.0, 3, 7, 1)]


def test_risk_score_counts_only_confirmed_risk_factors(spark):
    trading = make_input_df(
        spark,
        "trading",
        {
            "shipment_id": "nothing known",
            "product": "Unlisted",
            "payment_terms_id": "TT",
        },
        {"shipment_id": "just below", "contract_ref": "79.9"},
        {"shipment_id": "at the limit", "contract_ref": "80"},
        {"shipment_id": "blank lc", "payment_terms_id": "LC sight", "lc_number": "\t"},
        {"shipment_id": "lower case", "payment_terms_id": "lc sight"},
        {
            "shipment_id": "all",
            "contract_ref": "80",
            "product": "Wax",
            "payment_terms_id": "LC",
        },
    )
    logistics = make_input_df(spark, "logistics", {"shipment_id": "all"}).fillna("N")
    master = make_input_df(
        spark,
        "product_master",
        {"material_code": "M2", "commodity_code_hs": "0771.10"},
        {"material_code": "M1", "commodity_code_hs": ""},
        product="Wax",
    )
    positions = [
        {"contract_ref": pct, "limit_utilisation_pct": float(pct)}
        for pct in ("79.9", "80")
    ]
    scores = risk.risk_score(
        trading, logistics, master, make_input_df(spark, "risk_position", *positions)
    )
    assert collect_by_key(scores, "shipment_id", "risk_score") == {
        "nothing known": 0,
        "just below": 0,
        "at the limit": 1,
        "blank lc": 1,
        "lower case": 0,
        "all": 7,
    }


def test_risk_band_thresholds_and_zero_filled_distribution(spark):
    banded = risk.with_risk_band(spark.range(8, numPartitions=1).toDF("risk_score"))
    assert [band for (band,) in collect_tuples(banded, "rag")] == ["Green"] * 2 + [
        "Amber"
    ] * 2 + ["Red"] * 4
    distribution = risk.rag_distribution(banded.where("risk_score < 2"))
    assert collect_tuples(distribution) == [("Green", 2), ("Amber", 0), ("Red", 0)]


def test_silver_preserves_trading_rows_and_deduplicates_counterparty_broker_pairs(
    spark,
):
    common = {
        "shipment_id": "S",
        "contract_ref": "C",
        "counterparty_id": "B",
        "counterparty_name": "Ash",
    }
    terms = {
        "incoterms": "FOB",
        "payment_terms_id": "TT",
        "invoice_amount_usd": 6.0,
        "price_usd_per_mt": 2.0,
    }
    trading = table(
        spark,
        "trading",
        "broker lc_number",
        ("Elm", " "),
        ("Elm", " "),
        ("Oak", ""),
        **common,
        **terms,
    )
    contracts = silver.build_silver_contract(trading)
    invoices = silver.build_silver_invoice(trading)
    assert (
        collect_tuples(contracts, "contract_ref", "incoterm", "payment_term")
        == [("C", "FOB", "TT")] * 3
    )
    assert collect_tuples(invoices)[1:] == [
        ("S", "C", 6.0, 2.0, " ", True),
        ("S", "C", 6.0, 2.0, "", False),
    ]
    assert sorted(collect_tuples(silver.build_silver_counterparty(trading))) == [
        ("B", "Ash", "Elm"),
        ("B", "Ash", "Oak"),
    ]


def test_document_flag_is_true_only_for_uppercase_y(spark):
    logistics = flags(spark, "loi_flag", "Y", "y", "N/A", None)
    assert collect_tuples(silver.build_silver_document(logistics), "loi_flag_bool") == [
        (True,),
        (False,),
        (False,),
        (False,),
    ]
    assert collect_tuples(documents.select_document_detail(logistics), "loi_flag") == [
        ("Y",),
        ("y",),
        ("N/A",),
        (None,),
    ]


def test_overview_sorts_products_by_value_ports_by_tonnage_and_other_breakdowns_by_label(
    spark,
):
    trading = table(
        spark,
        "trading",
        "product discharge_port incoterms payment_terms_id shipment_month quantity_mt invoice_amount_usd",
        ("Wax", "North", "FOB", "TT", "2025-03", 1.0, 30.0),
        ("Oil", "South", "CIF", "LC", "2025-01", 2.04, 10.0),
        ("Oil", "South", "FOB", "TT", "2025-01", 2.04, 10.004),
        (None, None, None, None, None, 9.0, 99.0),
        contract_ref="C",
    )
    assert collect_tuples(overview.aggregate_value_by_product(trading)) == [
        ("Wax", 30.0),
        ("Oil", 20.0),
    ]
    assert collect_tuples(overview.get_top_discharge_ports(trading, k=1)) == [
        ("South", 4.1)
    ]
    assert collect_tuples(overview.count_trades_by_incoterm(trading)) == [
        ("CIF", 1),
        ("FOB", 2),
    ]
    assert collect_tuples(overview.payment_term_mix(trading)) == [("LC", 1), ("TT", 2)]
    assert collect_tuples(overview.monthly_value(trading)) == [
        ("2025-01", 20.0),
        ("2025-03", 30.0),
    ]


def test_stage_gates_sort_lexicographically_and_missing_status_is_incomplete(spark):
    rows = [
        ("SG3", "Delivered", None),
        ("SG10", "Delivered", "Complete"),
        ("SG3", "Open", ""),
        (None, "Delivered", ""),
    ]
    logistics = table(
        spark, "logistics", "stage_gate sap_status lct_status", *rows, shipment_id="S"
    )
    assert collect_tuples(documents.orders_by_stage_gate(logistics)) == [
        ("SG10", 1),
        ("SG3", 2),
    ]
    assert collect_tuples(documents.count_status_mismatches(logistics)) == [(2,)]
    assert collect_tuples(shipments.count_pending_sailing(logistics)) == [(3,)]


def test_missing_bl_kpis_load_port_counts_and_lag_histogram(spark):
    lc_rows = [{"lc_issue_date": f"2025-03-{day:02}"} for day in (5, 9, 10, 14, 15)]
    invalid_bl_row = {"bl_date": "2025-02-30", "load_port": "East"}
    shipment = shipment_table(
        spark,
        *lc_rows,
        invalid_bl_row,
        shipment_id="S",
        bl_date="2025-03-10",
        lc_number="L",
        load_port="West",
    )
    assert collect_tuples(shipments.compute_missing_bl_kpis(shipment)) == [(1, 16.7)]
    assert collect_tuples(shipments.count_shipments_by_load_port(shipment)) == [
        ("East", 1),
        ("West", 5),
    ]
    assert sorted(collect_tuples(shipments.compute_lc_bl_lag_histogram(shipment))) == [
        (-5, -1, 2),
        (0, 4, 2),
        (5, 9, 1),
    ]


def test_hs_kpis_count_materials_and_apply_expiry_even_without_hs_code(spark):
    rows = [(" ", "2026-08-05"), ("0771.10", "05/08/2026"), ("", "2020-1-1")]
    master = table(
        spark, "product_master", "commodity_code_hs hs_valid_to", *rows, product="Wax"
    )
    assert collect_tuples(
        classification.hs_kpis(silver.build_silver_product_hs(master))
    ) == [(66.7, 1, 2)]


def test_top_eight_lanes_break_ties_alphabetically(spark):
    rates = [(country, 20.0 if country == "i" else 10.0) for country in "ihgfedcba"]
    columns = "discharge_country freight_cost_usd_per_mt"
    freight_cost = table(
        spark,
        "freight_cost",
        columns,
        *rates,
        shipment_id="S",
        standard_duty_rate_pct=1.0,
    )
    trading = make_input_df(
        spark,
        "trading",
        {"shipment_id": "S", "quantity_mt": 1.0, "invoice_amount_usd": 100.0},
    )
    lanes = duty.top_lanes_by_burden(duty.compute_landed_cost(freight_cost, trading))
    assert collect_tuples(lanes) == [
        ("i", 21.0),
        *[(country, 11.0) for country in "abcdefg"],
    ]


def test_high_risk_rankings_are_limited_to_eight_except_for_products(spark):
    rows = [("red", name, name, name) for name in "iihgfedcba"] + [
        ("amber", "z", "z", "z")
    ] * 10
    trading = table(
        spark,
        "trading",
        "shipment_id counterparty_name product discharge_port",
        *rows,
        contract_ref="C",
    )
    logistics = table(
        spark, "logistics", "shipment_id k2_flag", ("red", "N"), ("amber", "Y")
    ).fillna("N")
    positions = table(
        spark,
        "risk_position",
        "contract_ref limit_utilisation_pct",
        *[("other", 80.0)] * 2,
        ("C", 79.0),
    )
    banded = risk.with_risk_band(
        risk.risk_score(
            trading, logistics, make_input_df(spark, "product_master"), positions
        )
    )
    ranking = [("i", 2), *[(name, 1) for name in "abcdefgh"]]
    assert collect_tuples(risk.high_risk_products(banded)) == ranking
    assert (
        collect_tuples(risk.high_risk_counterparties(banded))
        == collect_tuples(risk.high_risk_ports(banded))
        == ranking[:8]
    )
    assert collect_tuples(risk.compute_risk_kpis(banded, positions)) == [(10, 50.0, 2)]
    assert collect_tuples(risk.select_risk_detail(banded.where("product = 'a'"))) == [
        ("red", "C", "a", "a", "a", 4, "Red")
    ]
