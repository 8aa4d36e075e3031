"""Propagate document risk through the buyer-broker graph."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numeric import clamp
from quayside.operators.grain import join_logistics_flags
from quayside.scaling.sizing import is_small, input_file_bytes
from quayside.sources.workspace import cached, materialize

# Iterations between convergence checks. Each check also truncates the lineage.
_ITERATIONS_PER_CHECK = 5

# Each iteration runs one task per edge partition, so scale the partition count with the edge table's size.
_STORED_BYTES_PER_TASK = 2 * 1024 * 1024


def propagate_document_risk(
    trading: DataFrame,
    logistics: DataFrame,
    own_weight: float = 0.5,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Blend each buyer's deficient shipment rate with the risk of its brokers.

    A buyer's ``network_risk`` is the weighted average of its ``own_rate`` (with weight ``own_weight``) and
    its brokers' mean risk. A broker's risk is its buyers' mean ``network_risk``. Both means are weighted by
    shipment count. Iteration stops once risk propagates to no new brokers and the relative error is
    guaranteed to be below ``tolerance``, even for the smallest risk.
    """
    if not 0 < own_weight <= 1:
        raise ValueError("own_weight must lie above 0 and at most at 1")
    with cached(_links(trading, logistics)) as links:
        initial_risk = _weighted_mean("own_rate").alias("risk")
        brokers = materialize(
            links.groupBy("broker").agg(initial_risk, F.lit(1.0).alias("change"))
        )
        graph = _BuyerBrokerGraph(links, own_weight, few_brokers=is_small(brokers))
        # At most this fraction of the broker risk error remains after each iteration.
        contraction_factor = 1 - own_weight
        error_bound, min_risk, nonzero_count, is_propagating = (
            1.0,
            0.0,
            _get_convergence_stats(brokers)[2],
            True,
        )
        while is_propagating or error_bound > tolerance * min_risk:
            for _ in range(_ITERATIONS_PER_CHECK):
                brokers = graph.sweep(brokers)
            brokers = materialize(brokers)
            max_change, min_risk, new_nonzero_count = _get_convergence_stats(brokers)
            nonzero_count, is_propagating = (
                new_nonzero_count,
                new_nonzero_count > nonzero_count,
            )
            error_bound = min(
                error_bound * contraction_factor**_ITERATIONS_PER_CHECK,
                max_change * contraction_factor / own_weight,
            )
        return materialize(graph.buyer_risks(brokers))


def _links(trading: DataFrame, logistics: DataFrame) -> DataFrame:
    """Build one edge per buyer-broker pair, weighted by shipment count and partitioned by buyer."""
    links = materialize(
        join_logistics_flags(
            trading.dropna(subset=["counterparty_id", "broker"]), logistics
        )
        .groupBy("counterparty_id", "broker")
        .agg(F.count("*").alias("weight"), F.count_if("deficient").alias("deficient"))
    )
    buyer_window = Window.partitionBy("counterparty_id")
    return (
        links.repartition(
            1 + input_file_bytes(links) // _STORED_BYTES_PER_TASK, "counterparty_id"
        )
        .withColumn("shipments", F.sum("weight").over(buyer_window))
        .withColumn(
            "own_rate", F.sum("deficient").over(buyer_window) / F.col("shipments")
        )
    )


def _weighted_mean(column_name: str) -> Column:
    return F.sum(F.col("weight") * F.col(column_name)) / F.sum("weight")


def _get_convergence_stats(brokers: DataFrame) -> tuple[float, float, int]:
    """Return the last iteration's maximum change, the minimum nonzero risk and the count of nonzero risks."""
    nonzero_risk = F.when(F.col("risk") > 0, F.col("risk"))
    return tuple(
        brokers.agg(F.max("change"), F.min(nonzero_risk), F.count(nonzero_risk))
        .fillna(0.0)
        .first()
    )


@dataclass(frozen=True)
class _BuyerBrokerGraph:
    """Weighted buyer-broker edges. ``few_brokers`` means the broker table is small enough to broadcast."""

    links: DataFrame
    own_weight: float
    few_brokers: bool

    def sweep(self, brokers: DataFrame) -> DataFrame:
        """Propagate risk from brokers to buyers and back once. Only the per-broker sums are shuffled."""
        weighted_risk_sum = F.sum(F.col("weight") * F.col("risk")).over(
            Window.partitionBy("counterparty_id")
        )
        updated_risk = _weighted_mean("buyer_risk")
        return (
            self._with_risk(brokers)
            .withColumn(
                "buyer_risk", self._blend(weighted_risk_sum / F.col("shipments"))
            )
            .groupBy("broker")
            .agg(
                updated_risk.alias("risk"),
                F.abs(updated_risk - F.max("risk")).alias("change"),
            )
        )

    def buyer_risks(self, brokers: DataFrame) -> DataFrame:
        """Compute each buyer's ``network_risk`` from its own rate and its brokers' risks."""
        return (
            self._with_risk(brokers)
            .groupBy("counterparty_id", "shipments", "own_rate")
            .agg(
                clamp(self._blend(_weighted_mean("risk")), 0.0, 1.0).alias(
                    "network_risk"
                )
            )
        )

    def _with_risk(self, brokers: DataFrame) -> DataFrame:
        risks = brokers.select("broker", "risk")
        return self.links.join(
            F.broadcast(risks) if self.few_brokers else risks, "broker"
        )

    def _blend(self, broker_risk: Column) -> Column:
        return self.own_weight * F.col("own_rate") + (1 - self.own_weight) * broker_risk
