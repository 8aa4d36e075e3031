"""Tests that sketches and samples stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators import rollups, sampling
from quayside.plans import marts
from quayside.sources.tables import read_table
from tests.support import run_sql, sample_dir, collect_tuples


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    if request.param == "sample":
        return sample_dir("sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    exact = run_sql(
        data_dir,
        """
        SELECT discharge_port_country AS destination, shipment_month AS month, count(*) AS shipments,
               count(DISTINCT contract_ref) AS contracts, count(DISTINCT counterparty_id) AS buyers
        FROM trading WHERE discharge_port_country IS NOT NULL AND shipment_month IS NOT NULL
        GROUP BY ROLLUP (discharge_port_country, shipment_month)
        """,
    ).to_pylist()
    estimates = {
        row[1:3]: row[3:]
        for row in collect_tuples(marts.approx_distinct_traders(spark, data_dir))
    }
    assert estimates == {
        (row["destination"], row["month"]): (
            row["shipments"],
            pytest.approx(row["contracts"], rel=0.05),
            pytest.approx(row["buyers"], rel=0.05),
        )
        for row in exact
    }


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    ids = F.col("id").cast("string")
    constant = F.lit("x")
    trading = spark.range(300_000).select(ids, ids, constant, constant)
    column_names = (
        "contract_ref",
        "counterparty_id",
        "discharge_port_country",
        "shipment_month",
    )
    assert (
        len(rollups.trader_sketches(trading.toDF(*column_names)).first().contracts)
        < 10_000
    )


def test_approx_quantiles_are_observed_rates_within_rank_error(spark, data_dir):
    rates = run_sql(
        data_dir,
        """
        SELECT discharge_country, list_sort(list(freight_cost_usd_per_mt)) AS rates FROM freight_cost
        WHERE discharge_country IS NOT NULL AND freight_cost_usd_per_mt IS NOT NULL GROUP BY 1
        """,
    )
    rates = {row["discharge_country"]: row["rates"] for row in rates.to_pylist()}
    quantiles = collect_tuples(marts.approx_freight_quantiles(spark, data_dir))
    assert len(quantiles) == 6 * len(rates)
    for country, percentile, bill_count, rate in quantiles:
        lower_rank = bisect_left(rates[country], rate)
        upper_rank = bisect_right(rates[country], rate)
        assert bill_count == len(rates[country]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.005) * bill_count + 1
        assert upper_rank >= (percentile / 100 - 0.005) * bill_count - 1


def test_stratified_sample_is_uniform_and_meets_stratum_quotas(spark, data_dir):
    shipments = run_sql(
        data_dir,
        """
        SELECT shipment_id, profit_center, discharge_port_country, count(*) OVER stratum AS size,
               (row_number() OVER (stratum ORDER BY shipment_id) - 0.5) / size AS place
        FROM (SELECT DISTINCT * FROM trading)
        WINDOW stratum AS (PARTITION BY profit_center, discharge_port_country)
        """,
    ).to_pylist()
    strata = {row["shipment_id"]: tuple(row.values())[1:4] for row in shipments}
    relative_ranks = {row["shipment_id"]: row["place"] for row in shipments}
    sample = collect_tuples(marts.audit_sample(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample)
    assert all(
        row[1:4] == strata[row[0]] and row[4] == math.ceil(row[3] / 50)
        for row in sample
    )
    assert Counter(row[1:4] for row in sample) == {
        s: math.ceil(s[2] / 50) for s in strata.values()
    }
    assert abs(sum(relative_ranks[row[0]] - 0.5 for row in sample)) <= 1.5 * math.sqrt(
        len(sample)
    )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, awkward_dir):
    trading = read_table(spark, awkward_dir, "trading")

    def collect_sample(df, seed=0):
        return set(collect_tuples(sampling.audit_sample(df, one_in=3, seed=seed)))

    sample = collect_sample(trading)
    assert (
        collect_sample(trading.union(trading.where("status = 'Open'")).repartition(5))
        == sample
    )
    assert collect_sample(trading, seed=1) != sample
