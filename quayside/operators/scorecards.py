"""Scorecards: KPIs evaluated against their targets, and monthly compliance metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import percent
from quayside.operators.grain import join_logistics_flags
from quayside.operators.headlines import (
    Tile,
    TileMetrics,
    iter_metric_sources,
    tile_struct,
)
from quayside.operators.silver import with_shipment_checks
from quayside.sources.tables import Tables


@dataclass(frozen=True)
class Headline:
    """A report KPI and its thresholds. Higher is better if ``target`` exceeds ``watch_limit``."""

    report: str
    kpi: str
    target: float
    watch_limit: float

    def rates(self, tile: Tile) -> bool:
        """Return whether this target applies to the tile. ``report`` may name a report or one of its sections."""
        return self.kpi == tile.kpi and self.report in (tile.report, tile.section)


def evaluate_kpis(
    tables: Tables, kpi_targets: Sequence[Headline], as_of: date
) -> DataFrame:
    """Return each target's tile, ``kpi``, thresholds, ``value`` and ``status`` (null if the value is null)."""
    sources = list(
        iter_metric_sources(
            tables,
            as_of,
            lambda tile: any(kpi_target.rates(tile) for kpi_target in kpi_targets),
        )
    )
    for kpi_target in kpi_targets:
        if not any(
            kpi_target.rates(tile)
            for _, tile_metrics in sources
            for tile in tile_metrics
        ):
            raise ValueError(f"{kpi_target.report} has no figure {kpi_target.kpi}")

    def aggregate_kpis(df: DataFrame, tile_metrics: TileMetrics) -> DataFrame:
        entries = [
            tile_struct(
                tile,
                metric,
                kpi=tile.kpi,
                target=float(kpi_target.target),
                watch_limit=float(kpi_target.watch_limit),
            )
            for kpi_target in kpi_targets
            for tile, metric in tile_metrics.items()
            if kpi_target.rates(tile)
        ]
        return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))

    return reduce(
        DataFrame.union, (aggregate_kpis(*source) for source in sources)
    ).withColumn("status", _kpi_status())


def _kpi_status() -> Column:
    value = F.col("value")
    higher_is_better = F.col("target") > F.col("watch_limit")

    def meets(threshold_col: str) -> Column:
        return F.when(higher_is_better, value >= F.col(threshold_col)).otherwise(
            value <= F.col(threshold_col)
        )

    return (
        F.when(meets("target"), "On Target")
        .when(meets("watch_limit"), "Watch")
        .when(value.isNotNull(), "At Risk")
    )


def compute_monthly_compliance(trading: DataFrame, logistics: DataFrame) -> DataFrame:
    """Compute document, BL and LC compliance by shipment month and business unit, counting each shipment once."""
    tracked_count = F.count_if("tracked")
    documented_count = F.count_if(F.col("tracked") & ~F.col("deficient"))
    return (
        join_logistics_flags(with_shipment_checks(trading), logistics)
        .groupBy("shipment_month", "profit_center")
        .agg(
            F.count("*").alias("shipments"),
            tracked_count.alias("tracked"),
            documented_count.alias("documented"),
            percent(documented_count, tracked_count).alias("documented_pct"),
            F.count_if(~F.col("bl_available")).alias("missing_bl"),
            F.count_if("lc_backdated_vs_bl").alias("late_lc"),
        )
    )
