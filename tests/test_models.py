"""Tests for model holdout accuracy, data leakage and edge-case handling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.models.anomalies import rank_anomalies
from quayside.models.forecast import forecast_destination_volumes
from quayside.models.freight_rate import predict_freight_rates
from quayside.models.hs_suggestion import suggest_hs_codes
from quayside.models.missing_coo import predict_missing_coo
from quayside.models.sailing import forecast_sailings
from quayside.models.segments import segment_buyers
from quayside.plans import predictions
from quayside.sources.tables import open_tables
from tests.awkward import SHIPMENT_IDS
from tests.support import (
    at,
    collect_by_key,
    make_input_df,
    sample_dir,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def tables(spark):
    return open_tables(spark, sample_dir("sf0.01"))


def to_indexed_pandas(df, *key) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(key), verify_integrity=True)
        .sort_index()
    )


def with_holdout_value(df, trading, column, value):
    """Set ``column`` to ``value`` for shipments outside the training set."""
    train_df = trading.where(F.col("shipment_month") < "2026-04")
    holdout_df = df.join(train_df, "shipment_id", "left_anti").withColumn(
        column, F.lit(value)
    )
    return df.join(train_df, "shipment_id", "left_semi").unionByName(holdout_df)


def test_freight_rate_model_beats_mean_baseline_without_leakage(tables):
    rates = to_indexed_pandas(
        predict_freight_rates(tables.trading, tables.freight_cost), "shipment_id"
    )
    assert set(rates.split) == {"train", "test", "unbilled"}
    test = rates[rates.split == "test"]
    train_mean = rates[rates.split == "train"].actual_rate.mean()
    mae = (test.predicted_rate - test.actual_rate).abs().mean()
    assert mae <= 0.6 * (train_mean - test.actual_rate).abs().mean()

    perturbed_df = with_holdout_value(
        tables.freight_cost, tables.trading, "freight_cost_usd_per_mt", 9e3
    )
    rescored = to_indexed_pandas(
        predict_freight_rates(tables.trading, perturbed_df), "shipment_id"
    )
    assert rescored.predicted_rate.equals(rates.predicted_rate)


def test_missing_coo_model_meets_auc_threshold_without_leakage(tables):
    scored = to_indexed_pandas(
        predict_missing_coo(tables.trading, tables.logistics), "shipment_id"
    )
    test = scored[scored.split == "test"]
    is_missing = test.coo_missing.astype(bool)
    area_under_roc = (
        test.probability.rank()[is_missing].mean() - (is_missing.sum() + 1) / 2
    ) / (~is_missing).sum()
    assert area_under_roc >= 0.70

    perturbed_df = with_holdout_value(
        tables.logistics, tables.trading, "certificate_of_origin_flag", "N"
    )
    rescored = to_indexed_pandas(
        predict_missing_coo(tables.trading, perturbed_df), "shipment_id"
    )
    assert rescored.probability.equals(scored.probability)


def test_missing_coo_model_learns_rare_buyer_effects_at_high_cardinality(spark):
    outcomes = [
        (f"{buyer}{flag}", str(buyer), flag) for buyer in range(6000) for flag in "YN"
    ]
    outcomes += [("careless", "careless", "N"), ("careful", "careful", "Y")]
    buyers = [row[:2] for row in outcomes]
    trading = table(
        spark,
        "trading",
        "shipment_id counterparty_id",
        *buyers,
        shipment_month="2025-01",
    )
    logistics = table(
        spark,
        "logistics",
        "shipment_id certificate_of_origin_flag",
        *[row[::2] for row in outcomes],
    )
    probabilities = to_indexed_pandas(
        predict_missing_coo(trading, logistics), "shipment_id"
    ).probability
    assert (
        probabilities["careful"] + 0.02
        < probabilities["0Y"]
        < probabilities["careless"] - 0.02
    )


def test_sailing_forecast_beats_base_rate_without_leakage(tables):
    forecast = to_indexed_pandas(
        forecast_sailings(tables.logistics_updates), "update_id"
    )
    test = forecast[forecast.split == "test"]
    base_rate = forecast[forecast.split == "train"].sailed_in_week.mean()
    assert len(test) >= 500 and forecast.probability.between(0, 1).all()
    assert ((test.probability - test.sailed_in_week) ** 2).mean() <= 0.9 * (
        (base_rate - test.sailed_in_week) ** 2
    ).mean()

    backtest = to_indexed_pandas(
        forecast_sailings(
            tables.logistics_updates.where(F.col("changed_at") < at(24 * 31))
        ),
        "update_id",
    )
    assert backtest.probability.equals(forecast.probability[backtest.index])


def test_sailing_label_window_is_0_to_168_hours_inclusive(either_session):
    hours = {1: 31.9, 2: 32, 3: 200, 4: 200.1, 5: 24 * 24, 6: 24 * 31, 7: 24 * 45}
    rows = [
        (0, at(200), "SG10"),
        (8, at(100), "HOLD"),
        *[(update_id, at(hour), "SG3") for update_id, hour in hours.items()],
    ]
    updates = table(
        either_session,
        "logistics_updates",
        "update_id changed_at stage_gate",
        *rows * 2,
        shipment_id="S",
    )
    assert collect_by_key(
        forecast_sailings(updates), "update_id", "split", "sailed_in_week"
    ) == {
        1: ("train", False),
        2: ("train", True),
        3: ("train", True),
        4: ("train", False),
        5: ("gap", False),
        6: ("test", False),
        7: ("open", None),
    }


def test_shipment_models_score_every_edge_case_row(spark, awkward_dir):
    rates = to_indexed_pandas(
        predictions.freight_rate_model(spark, awkward_dir), "shipment_id"
    )
    coo_scores = to_indexed_pandas(
        predictions.missing_coo_model(spark, awkward_dir), "shipment_id"
    )
    assert list(rates.index) == list(coo_scores.index) == sorted(SHIPMENT_IDS)
    assert rates.predicted_rate.between(0, 1e9).all()
    assert coo_scores.probability.between(0, 1).all()


@pytest.mark.parametrize(
    "month", ["2025-01", "2026-05"], ids=["one example", "no example"]
)
def test_shipment_models_handle_single_row_or_empty_training_set(spark, month):
    trading = make_input_df(
        spark,
        "trading",
        {"shipment_id": "a"},
        {"shipment_id": "b"},
        shipment_month=month,
    )
    freight_cost = make_input_df(
        spark, "freight_cost", {"shipment_id": "a", "freight_cost_usd_per_mt": 50.0}
    )
    logistics = make_input_df(
        spark, "logistics", {"shipment_id": "a", "certificate_of_origin_flag": "N"}
    )
    assert (
        to_indexed_pandas(predict_freight_rates(trading, freight_cost), "shipment_id")
        .predicted_rate.between(0, 50)
        .all()
    )
    assert (
        to_indexed_pandas(predict_missing_coo(trading, logistics), "shipment_id")
        .probability.between(0, 1)
        .all()
    )


def test_hs_suggestions_are_accurate_and_case_insensitive_without_leakage(tables):
    suggestions = to_indexed_pandas(
        suggest_hs_codes(tables.product_master), "material_code"
    )
    test = suggestions[suggestions.split == "test"]
    assert (test.suggested_code == test.hs_code).mean() >= 0.6
    assert set(suggestions.suggested_code) <= set(
        suggestions[suggestions.split == "train"].hs_code
    )
    assert suggestions.confidence.between(0, 1).all()

    is_holdout = F.col("material_code").isin(list(test.index))
    perturbed_df = tables.product_master.withColumns(
        {
            "commodity_code_hs": F.when(is_holdout, "0000.00").otherwise(
                F.col("commodity_code_hs")
            ),
            "product": F.when(is_holdout, F.upper("product")).otherwise(
                F.col("product")
            ),
        }
    )
    rescored = to_indexed_pandas(suggest_hs_codes(perturbed_df), "material_code")
    assert rescored.suggested_code.equals(suggestions.suggested_code)


def test_hs_suggestions_fall_back_to_most_frequent_code_or_null(spark):
    labeled_product = {
        "material_code": "M1",
        "product": "Wax",
        "product_group": "G",
        "commodity_code_hs": "1",
    }
    unnamed_product = {"material_code": "M2"}
    suggestions = suggest_hs_codes(
        make_input_df(spark, "product_master", labeled_product, unnamed_product)
    )
    assert collect_by_key(suggestions, "material_code", "suggested_code", "confidence")[
        "M2"
    ] == ("1", 0.0)
    untrained_suggestions = suggest_hs_codes(
        make_input_df(spark, "product_master", unnamed_product)
    )
    assert collect_tuples(untrained_suggestions) == [("M2", "uncoded", None, None, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "awkward"])
def test_segments_are_compact_and_stable(spark, awkward_dir, scale):
    data_dir = awkward_dir if scale == "awkward" else sample_dir(scale)
    buyers = to_indexed_pandas(
        predictions.counterparty_segments(spark, data_dir), "counterparty_id"
    )
    features = np.column_stack(
        [np.log(buyers.shipments), buyers.lc_share, buyers.deficient_share]
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(buyers.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [features[buyers.segment == segment].mean(0) for segment in range(4)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == buyers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), buyers.segment].sum()
        <= 0.6 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "sizes", [(1, 1), (1, 2, 2), (1,) * 60 + (30, 31, 32)], ids=["one", "two", "four"]
)
def test_segment_count_matches_distinct_buyer_profiles_up_to_k(spark, sizes):
    rows = [
        {"shipment_id": f"{buyer}-{i}", "counterparty_id": str(buyer)}
        for buyer, shipment_count in enumerate(sizes)
        for i in range(shipment_count)
    ]
    segments = segment_buyers(
        make_input_df(spark, "trading", *rows), make_input_df(spark, "logistics")
    )
    assert {segment for (segment,) in collect_tuples(segments, "segment")} == set(
        range(len(set(sizes)))
    )


@pytest.mark.parametrize(
    ("scale", "bound"), [("sf0.001", 1.75), ("sf0.01", 1.75), ("sf0.1", 0.85)]
)
def test_volume_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, scale, bound
):
    forecasts = predictions.destination_volume_forecast(spark, sample_dir(scale))
    monthly = to_indexed_pandas(forecasts, "discharge_port_country", "shipment_month")
    total_abs_error = (monthly.forecast_mt - monthly.actual_mt).abs().sum()
    assert (
        total_abs_error <= bound * (monthly.baseline_mt - monthly.actual_mt).abs().sum()
    )


def test_volume_forecast_extrapolates_trend_and_clamps_at_zero_without_leakage(spark):
    volumes = {
        "up": [10, 20, 30, 40, 50, 60, 999],
        "down": [50, 40, 30, 20, 10],
        "new": [None] * 6 + [5],
    }
    rows = [
        {
            "shipment_id": f"{destination}{month}",
            "discharge_port_country": destination,
            "shipment_month": f"2025-{month:02}",
            "quantity_mt": float(tons),
        }
        for destination, series in volumes.items()
        for month, tons in enumerate(series, 1)
        if tons
    ]
    forecasts = forecast_destination_volumes(
        make_input_df(spark, "trading", *rows, *rows), "2025-01", 6, 1
    )
    assert collect_by_key(forecasts, *forecasts.columns) == {
        "up": ("2025-07", 999.0, 35.0, pytest.approx(70.0)),
        "down": ("2025-07", 0.0, 25.0, 0.0),
    }


def test_injected_anomalies_rank_highest_with_expected_reason(spark):
    anomaly_overrides = {
        "price": {"price_usd_per_mt": 1000.0, "invoice_amount_usd": 1e5},
        "invoice": {"invoice_amount_usd": 3e4},
        "loaded_tons": {"bl_quantity_mt": 50.0},
        "route": {"load_port": "Elsewhere"},
        "freight": {},
        "documents": {},
    }
    ids = [*anomaly_overrides, *map(str, range(100))]
    trading = make_input_df(
        spark,
        "trading",
        *[
            {"shipment_id": shipment_id, **anomaly_overrides.get(shipment_id, {})}
            for shipment_id in ids
        ]
        * 2,
        **dict.fromkeys(
            ("material_code", "load_port", "discharge_port", "mode_of_transport"),
            "usual",
        ),
        **dict.fromkeys(("quantity_mt", "bl_quantity_mt", "price_usd_per_mt"), 100.0),
        invoice_amount_usd=1e4,
    )
    freight_rows = [
        {"shipment_id": n, "freight_cost_usd_per_mt": 500.0 if n == "freight" else 50.0}
        for n in ids
    ]
    logistics_rows = [
        {
            "shipment_id": shipment_id,
            "k2_flag": "N" if shipment_id == "documents" else "Y",
        }
        for shipment_id in ids
    ]
    logistics = make_input_df(spark, "logistics", *logistics_rows)
    freight_cost = make_input_df(spark, "freight_cost", *freight_rows)
    ranking = to_indexed_pandas(
        rank_anomalies(trading, logistics, freight_cost), "anomaly_rank"
    )
    assert (
        list(ranking.shipment_id[:6])
        == list(ranking.main_reason[:6])
        == sorted(anomaly_overrides)
    )
    assert (ranking.anomaly_score[6:] == 0).all() and ranking.main_reason[
        6:
    ].isna().all()


def test_every_shipment_has_unique_anomaly_rank(either_session, awkward_dir):
    ranking = to_indexed_pandas(
        predictions.shipment_anomaly_ranking(either_session, awkward_dir),
        "anomaly_rank",
    )
    assert list(ranking.index) == list(range(1, len(SHIPMENT_IDS) + 1))
    assert (
        ranking.shipment_id.is_unique and ranking.anomaly_score.is_monotonic_decreasing
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.freight_rate_model,
        predictions.missing_coo_model,
        predictions.sailing_forecast,
        predictions.hs_code_suggestion,
        predictions.counterparty_segments,
        predictions.destination_volume_forecast,
        predictions.shipment_anomaly_ranking,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
