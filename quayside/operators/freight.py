"""Freight rates: forwarder benchmarks by route and rate distributions by destination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import exact_sum, rounded, total
from quayside.operators.grain import get_distinct_freight_bills
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import median_by
from quayside.scaling.sizing import materialize_summary
from quayside.sources.workspace import materialize

_ROUTE_KEY = ["load_port", "discharge_port"]


def benchmark_forwarders(freight_cost: DataFrame, trading: DataFrame) -> DataFrame:
    """Return the tonnage-weighted rate, route median and amount billed above it, per route and forwarder."""
    valid_bills = freight_cost.where(
        (F.col("freight_cost_usd_per_mt") > 0) & F.col("forwarding_agent").isNotNull()
    )
    valid_trades = trading.where(F.col("quantity_mt") > 0).dropna(subset=_ROUTE_KEY)
    # Materialize this aggregate: it is read twice (medians and comparison) and is much smaller than the bills.
    by_rate = materialize(
        get_distinct_freight_bills(valid_bills, valid_trades)
        .groupBy(
            *_ROUTE_KEY,
            "forwarding_agent",
            F.col("freight_cost_usd_per_mt").alias("rate")
        )
        .agg(F.count("*").alias("count"), F.sum("quantity_mt").alias("tons"))
    )
    rate = F.col("rate")
    tons = F.col("tons")
    median = F.col("median")
    return (
        lookup_join(
            by_rate,
            materialize_summary(median_by(by_rate, _ROUTE_KEY, "rate")),
            _ROUTE_KEY,
            "inner",
        )
        .groupBy(*_ROUTE_KEY, "forwarding_agent")
        .agg(
            F.sum("count").alias("bills"),
            F.sum(tons).alias("quantity_mt"),
            (F.sum(rate * tons) / F.sum(tons)).alias("weighted_rate"),
            F.max(median).alias("route_median_rate"),
            total(F.when(rate > median, (rate - median) * tons)).alias("excess_usd"),
        )
    )


def find_double_billed_shipments(
    freight_cost: DataFrame, trading: DataFrame
) -> DataFrame:
    """Return shipments with multiple distinct bills and the overcharge if only the highest bill is due.

    A bill's amount is the sum of its freight, port and documentation costs; null components count as zero.
    """
    cost_per_ton = F.zeroifnull("freight_cost_usd_per_mt") + F.zeroifnull(
        "port_cost_usd_per_mt"
    )
    amount = rounded(
        cost_per_ton * F.zeroifnull("quantity_mt")
        + F.zeroifnull("documentation_cost_usd")
    )
    return (
        get_distinct_freight_bills(freight_cost, trading)
        .groupBy("shipment_id", "contract_ref")
        .agg(
            F.count("*").alias("bills"),
            rounded(exact_sum(amount)).alias("billed_usd"),
            rounded(exact_sum(amount) - F.max(amount)).alias("at_stake_usd"),
        )
        .where(F.col("bills") > 1)
    )


def estimate_freight_quantiles(
    freight_cost: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate rate percentiles per destination using mergeable, bounded-size sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "freight_cost_usd_per_mt", probabilities, round(1 / relative_error)
    )
    return (
        freight_cost.dropna(subset=["discharge_country", "freight_cost_usd_per_mt"])
        .groupBy("discharge_country")
        .agg(F.count("*").alias("bills"), estimates.alias("rate_usd_per_mt"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "discharge_country",
            "bills",
            F.inline(F.arrays_zip("percentile", "rate_usd_per_mt")),
        )
        .select("discharge_country", "percentile", "bills", "rate_usd_per_mt")
    )
