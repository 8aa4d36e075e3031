"""Duty and freight exposure, estimated from forwarder-reported costs and rates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.functions.numeric import (
    decimal_sum_to_double,
    percent,
    rounded,
    decimal_sum,
    merge_decimal_sums,
    total,
)
from quayside.functions.trade import duty_at
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    aggregate_metrics,
    summarise,
)
from quayside.scaling.joins import pairing_join, weighted_join, with_weight

TOP_K = 8


class _SumCount(NamedTuple):
    """Aggregate expressions for a cost: its exact ``sum`` and its count of non-null ``values``."""

    sum: Column
    values: Column

    @property
    def mean(self) -> Column:
        return rounded(F.try_divide(decimal_sum_to_double(self.sum), self.values))


def compute_landed_cost(
    freight_cost: DataFrame, trading: DataFrame, *, weighted: bool = False
) -> DataFrame:
    """Inner-join freight costs to trading on ``shipment_id`` and compute the landed cost of each row.

    Freight, port cost and duty are rounded to cents before computing the landed cost and the cost
    burden (freight plus duty as a percentage of the invoice). If only totals are needed, set
    ``weighted`` to collapse identical joined rows into one row with a ``weight``.
    """
    join = weighted_join if weighted else pairing_join
    cargo = trading.select(
        "shipment_id", "product", "quantity_mt", "invoice_amount_usd"
    )
    return with_costs(
        join(
            freight_cost,
            cargo,
            "shipment_id",
            "inner",
            keys_from=(freight_cost, trading),
        )
    )


def with_costs(joined_df: DataFrame) -> DataFrame:
    """Add the cost columns of :func:`compute_landed_cost` to freight bills already joined to trading."""
    tons = F.col("quantity_mt")
    invoice = F.col("invoice_amount_usd")
    freight = rounded(F.col("freight_cost_usd_per_mt") * tons)
    port = rounded(F.col("port_cost_usd_per_mt") * tons)
    duty = rounded(duty_at("standard_duty_rate_pct"))
    documentation = F.col("documentation_cost_usd")
    return joined_df.withColumns(
        {
            "freight_total_usd": freight,
            "port_total_usd": port,
            "est_export_duty_usd": duty,
            "landed_cost_usd": rounded(invoice + freight + port + duty + documentation),
            "freight_duty_pct_of_invoice": rounded(percent(freight + duty, invoice)),
        }
    )


def _cost_aggregates(weight: Column) -> dict[str, _SumCount]:
    cost_columns = {
        "freight_per_mt": F.col("freight_cost_usd_per_mt"),
        "duty_per_mt": F.try_divide("est_export_duty_usd", "quantity_mt"),
        "port_per_mt": F.col("port_cost_usd_per_mt"),
        "burden": F.col("freight_duty_pct_of_invoice"),
        "landed": F.col("landed_cost_usd"),
    }
    return {
        name: _SumCount(
            decimal_sum(value, weight), total(F.when(value.isNotNull(), weight))
        )
        for name, value in cost_columns.items()
    }


def _aggregate_costs(landed_costs: DataFrame) -> DataFrame:
    """Pre-aggregate sums and counts by product and destination. All report metrics roll up from these."""
    measures = [
        named_struct(**measure._asdict()).alias(name)
        for name, measure in _cost_aggregates(F.col("weight")).items()
    ]
    return (
        with_weight(landed_costs).groupBy("product", "discharge_country").agg(*measures)
    )


def _roll_up_measure(name: str) -> _SumCount:
    return _SumCount(merge_decimal_sums(f"{name}.sum"), F.sum(f"{name}.values"))


def _kpis(get_measure: Callable[[str], _SumCount] = _roll_up_measure) -> Metrics:
    return {
        "avg_freight_cost_per_mt": get_measure("freight_per_mt").mean,
        "avg_export_duty_per_mt": get_measure("duty_per_mt").mean,
        "avg_port_cost_per_mt": get_measure("port_per_mt").mean,
        "avg_freight_duty_pct_of_invoice": get_measure("burden").mean,
        "total_estimated_landed_cost_usd": rounded(
            decimal_sum_to_double(get_measure("landed").sum)
        ),
    }


def cost_metrics(weight: Column) -> Metrics:
    """Return mean cost and total landed cost aggregates for :func:`with_costs` output, weighted by ``weight``."""
    return _kpis(_cost_aggregates(weight).__getitem__)


def _cost_burden_breakdown(dimension: str, k: int) -> Breakdown:
    return Breakdown(
        dimension,
        {"freight_duty_pct_of_invoice": _roll_up_measure("burden").mean},
        ranked=True,
        k=k,
    )


def build_exposure_summary(landed_costs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the cost KPIs and both cost burden rankings as a single nested row."""
    return summarise(
        _aggregate_costs(landed_costs),
        _kpis(),
        top_products_by_burden=_cost_burden_breakdown("product", k),
        top_lanes_by_burden=_cost_burden_breakdown("discharge_country", k),
    )


def compute_duty_exposure_kpis(landed_costs: DataFrame) -> DataFrame:
    """Return a single row with the unweighted mean costs across shipments and the total landed cost."""
    return aggregate_metrics(_aggregate_costs(landed_costs), _kpis())


def top_products_by_burden(landed_costs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` products by mean cost burden."""
    return _cost_burden_breakdown("product", k).of(_aggregate_costs(landed_costs))


def top_lanes_by_burden(landed_costs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` destinations by mean cost burden."""
    return _cost_burden_breakdown("discharge_country", k).of(
        _aggregate_costs(landed_costs)
    )
