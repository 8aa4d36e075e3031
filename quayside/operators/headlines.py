"""Current and weekly headline metrics for all seven reports, shuffling each table by shipment only once.

Each report joins its own tables and counts every joined row, including fan-out from duplicates. This module
aggregates and joins each table once, then weights each metric by the row count its report's join would produce.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import named_struct
from quayside.functions.numeric import percent, total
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
from quayside.operators.summaries import Metrics
from quayside.operators.versions import (
    distinct_by_week,
    in_each_week,
    get_validity_columns,
)
from quayside.scaling.joins import pairing_join, repartition_by_key
from quayside.sources import schemas
from quayside.sources.tables import Tables

# Section for metrics that are available to scorecards but not published in any report.
DERIVED = "derived"


class Tile(NamedTuple):
    """The location of a metric in the dashboard bundle."""

    report: str
    section: str
    label: str

    @property
    def kpi(self) -> str:
        """The metric's name on a scorecard."""
        return (
            f"{self.label}_completion_pct"
            if self.section == "doc_completion_pct"
            else self.label
        )


TileMetrics = dict[Tile, Column]

_TOTAL_CONTRACTS_TILE = Tile("trade_overview", "kpi", "total_contracts")


def iter_metric_sources(
    tables: Tables,
    as_of: date | Column,
    tile_filter: Callable[[Tile], bool],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[tuple[DataFrame, TileMetrics]]:
    """Yield each source DataFrame with its aggregate expressions that match ``tile_filter``.

    ``transform`` is applied to each source. Sources with no matching metrics are not read.
    """

    def select_tiles(
        report: str, metrics: Metrics, section: str = "kpi"
    ) -> TileMetrics:
        return {
            tile: metric
            for label, metric in metrics.items()
            if tile_filter(tile := Tile(report, section, label))
        }

    if selected := select_tiles("trade_overview", overview.trade_metrics()):
        yield transform(tables.trading), selected
    if selected := (
        select_tiles(
            "customs_document_compliance",
            documents.completion_metrics(),
            "doc_completion_pct",
        )
        | select_tiles(
            "customs_document_compliance", documents.compliance_gap_metrics()
        )
        | select_tiles("shipment_bl_monitoring", shipments.sailing_metrics())
    ):
        yield transform(tables.logistics), selected
    if selected := select_tiles("shipment_bl_monitoring", shipments.shipment_metrics()):
        yield transform(silver.with_shipment_checks(tables.trading)), selected
    if selected := select_tiles(
        "hs_code_governance", classification.coverage_figures()
    ):
        yield silver.build_silver_product_hs(
            transform(tables.product_master), as_of
        ), selected
    if selected := select_tiles("trade_risk_score", risk.limit_metrics()):
        yield transform(tables.risk_position), selected

    logistics_weight = F.coalesce(F.col("with_points")[0], F.lit(1))
    trade_weight = F.when(F.col("bill").isNull(), F.col("trades"))
    bill_weight = F.when(F.col("bill").isNotNull(), F.col("trades") * F.col("bills"))
    tariff_metrics = tariffs.optimization_metrics(
        trade_weight * logistics_weight,
        unclaimed=trade_weight * (logistics_weight - F.zeroifnull("with_coo")),
    )
    tariff_tiles = select_tiles(
        "fta_opportunity", tariff_metrics, "hs_fta_optimization"
    )
    band_counts = _band_counts(logistics_weight)
    if selected := (
        select_tiles("duty_exposure", duty.cost_metrics(bill_weight))
        | select_tiles(
            "fta_opportunity",
            fta.opportunity_metrics(
                bill_weight * logistics_weight, bill_weight * F.col("without_coo")
            ),
        )
        | tariff_tiles
        | select_tiles("trade_risk_score", band_counts, "rag_distribution")
        | select_tiles(
            "trade_risk_score", {"high_risk_shipment_count": band_counts["Red"]}
        )
        | select_tiles(
            "trade_risk_score",
            {"red_pct": percent(band_counts["Red"], sum(band_counts.values()))},
            DERIVED,
        )
    ):
        yield transform(
            _combine_shipments_and_bills(tables, with_rates=bool(tariff_tiles))
        ), selected


def weekly_figures(tables: Tables, weeks: Sequence[date]) -> DataFrame:
    """Compute every published metric as of the end of each ``batch_week`` from tables versioned by week.

    The tables are read and joined once, regardless of the number of weeks.
    """
    calendar = in_each_week(
        tables.trading.sparkSession.range(1, numPartitions=1), weeks
    )

    def aggregate_by_week(df: DataFrame, metrics: TileMetrics) -> DataFrame:
        entries = F.array(
            *[tile_struct(tile, metric) for tile, metric in metrics.items()]
        )
        weekly_df = calendar.join(
            df.groupBy("batch_week").agg(entries.alias("entries")), "batch_week", "left"
        )
        return weekly_df.select(
            "batch_week",
            F.coalesce("entries", df.limit(0).agg(entries).scalar()).alias("entries"),
        )

    week_end = F.date_add("batch_week", 6)
    explode_weeks = partial(in_each_week, weeks=weeks)
    weekly_dfs = []
    for df, metrics in iter_metric_sources(
        tables, week_end, lambda tile: tile.section != DERIVED, explode_weeks
    ):
        if metrics.pop(_TOTAL_CONTRACTS_TILE, None) is not None:
            # Compute the distinct count separately to avoid shuffling all other metrics per contract and week.
            weekly_dfs.append(
                aggregate_by_week(
                    distinct_by_week(df, "contract_ref", weeks),
                    {_TOTAL_CONTRACTS_TILE: F.count("contract_ref")},
                )
            )
        weekly_dfs.append(aggregate_by_week(df, metrics))
    return reduce(DataFrame.union, weekly_dfs).select("batch_week", F.inline("entries"))


def tile_struct(tile: Tile, metric: Column, **extra_fields: object) -> Column:
    """Build a struct of the tile's location, any constant ``extra_fields`` and the aggregated ``value``."""
    constants = {
        name: F.lit(value) for name, value in {**tile._asdict(), **extra_fields}.items()
    }
    return named_struct(**constants, value=metric.cast("double"))


def _band_counts(logistics_weight: Column) -> Metrics:
    position_weight = F.when(F.col("bill").isNull(), F.col("positions"))

    def count_above(threshold: int) -> Column:
        points_needed = threshold + 1 - F.col("standing_points")
        return total(
            position_weight
            * F.when(points_needed <= 0, logistics_weight).otherwise(
                F.col("with_points")[points_needed]
            )
        )

    total_count = total(position_weight * logistics_weight)
    non_green_count = count_above(policy.GREEN_MAX_SCORE)
    red_count = count_above(policy.AMBER_MAX_SCORE)
    return dict(
        zip(
            policy.RISK_BANDS,
            (total_count - non_green_count, non_green_count - red_count, red_count),
        )
    )


def _combine_shipments_and_bills(tables: Tables, with_rates: bool) -> DataFrame:
    """Return one row per shipment, plus one row for each distinct ``bill`` of that shipment.

    ``trades`` counts the shipment's trading rows, ``positions`` counts those rows after joining to positions, and
    ``with_points[n]`` counts its logistics rows with at least n document points. Duty rates come from the bill
    if the row has one, otherwise from the tariff schedules.
    """
    trading = tables.trading
    rate_columns = ["standard_duty_rate_pct", "preferential_duty_rate_pct"]
    attributes = {
        name: F.col(name)
        for name in ("standing_points", "quantity_mt", "invoice_amount_usd")
    }
    if with_rates:
        trading = tariffs.with_scheduled_rates(
            trading, tables.product_master, tables.mfn_rates, tables.fta_rates
        )
        attributes["hs_code_known"] = F.col("hs_code").isNotNull()
    attributes |= {
        f"scheduled_{name}": F.col(name) if with_rates else F.lit(0.0)
        for name in rate_columns
    }
    validity_columns = get_validity_columns(tables.risk_position)
    base_points = risk.compute_weighted_base_points(
        trading, tables.product_master, tables.risk_position, versions=validity_columns
    )
    trades = _aggregate_shipment_versions(
        base_points.withColumns(attributes), list(attributes), tables.trading
    )
    document_points = trade.missing_count(policy.SCORED_DOCUMENTS)
    logistics_summary = tables.logistics.groupBy(
        "shipment_id", *get_validity_columns(tables.logistics)
    ).agg(
        F.array(
            *[
                F.count_if(document_points >= n)
                for n in range(policy.AMBER_MAX_SCORE + 2)
            ]
        ).alias("with_points"),
        F.count_if(trade.is_on_file("certificate_of_origin")).alias("with_coo"),
        F.count_if(trade.is_missing("certificate_of_origin")).alias("without_coo"),
    )
    trades_with_logistics = trades.join(logistics_summary, "shipment_id", "left")
    joined_df = pairing_join(
        trades_with_logistics,
        _aggregate_bills(tables.freight_cost),
        "shipment_id",
        keys_from=(None, tables.freight_cost),
    )
    resolved_rates = {
        name: F.nvl2("bill", name, f"scheduled_{name}") for name in rate_columns
    }
    return fta.with_potential_saving(
        duty.with_costs(joined_df.select("*", "bill.*").withColumns(resolved_rates))
    )


def _aggregate_shipment_versions(
    base_points: DataFrame, attributes: Sequence[str], trading: DataFrame
) -> DataFrame:
    """Aggregate to one row per shipment version, with ``trades``, ``positions`` and the given attributes."""
    validity_columns, attribute_aggs = get_validity_columns(base_points), {
        name: F.max(name) for name in attributes
    }
    if validity_columns:
        # The aggregation and join share a shuffle, and also a sort, because max over a struct uses sort aggregation.
        base_points = repartition_by_key(base_points, "shipment_id", trading)
        attribute_aggs = {name: F.max(F.struct(name))[name] for name in attributes}
    return base_points.groupBy("shipment_id", *validity_columns).agg(
        F.count("*").alias("trades"),
        F.sum("weight").alias("positions"),
        *[value.alias(name) for name, value in attribute_aggs.items()],
    )


def _aggregate_bills(freight_cost: DataFrame) -> DataFrame:
    """Count the rows of each distinct ``bill`` as ``bills``, adding one null-bill row per billed shipment."""
    numeric_columns = [
        field.name for field in freight_cost.schema if field.dataType == schemas.NUMBER
    ]
    return (
        repartition_by_key(freight_cost, "shipment_id", freight_cost)
        .select(
            "shipment_id",
            F.explode(
                F.array(F.struct(*numeric_columns, "fta_scheme"), F.lit(None))
            ).alias("bill"),
        )
        .groupBy("shipment_id", "bill")
        .agg(F.count("*").alias("bills"))
    )
