"""Report summaries: a single nested row of metrics and short lists.

Lists are either top-k rankings or grouped by low-cardinality columns (product, port, country, month),
so a summary does not grow with the number of shipments.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.scaling.ranking import top_groups, top_per_key

Metrics = Mapping[str, Column]


def aggregate_metrics(df: DataFrame, metrics: Metrics) -> DataFrame:
    """Aggregate all rows into a single row of named metrics."""
    return df.agg(*[metric.alias(name) for name, metric in metrics.items()])


@dataclass(frozen=True)
class Breakdown:
    """Metrics for each non-null value of the ``label`` column, sorted by label.

    A ranked breakdown is instead sorted by its last metric descending, with nulls last and ties broken
    by ascending label, and is limited to ``k`` groups if ``k`` is set.
    """

    label: str
    figures: Metrics
    ranked: bool = False
    k: int | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the breakdown as a standalone DataFrame."""
        agg_exprs = [metric.alias(name) for name, metric in self.figures.items()]
        groups = (
            df.where(F.col(self.label).isNotNull()).groupBy(self.label).agg(*agg_exprs)
        )
        return top_groups(groups, self.k) if self.ranked else groups.orderBy(self.label)

    def sortable_item(self) -> Column:
        """Return an aggregate struct of a group's sort keys followed by its ``item``; null if the label is null."""
        *_, rank_metric = self.figures.values()
        sort_keys = [rank_metric.isNull(), -rank_metric] if self.ranked else []
        item = named_struct(**{self.label: self.label}, **self.figures).alias("item")
        return F.when(F.col(self.label).isNotNull(), F.struct(*sort_keys, item))


def summarise(
    df: DataFrame, kpis: Metrics | None = None, **breakdowns: Breakdown
) -> DataFrame:
    """Return one row with the overall KPIs and each breakdown as a sorted list, computed in a single pass."""
    labels = [breakdown.label for breakdown in breakdowns.values()]
    grouping_sets = [[label] for label in labels]
    is_overall = F.grouping_id() == 2 ** len(labels) - 1
    items = [
        breakdown.sortable_item().alias(name) for name, breakdown in breakdowns.items()
    ]
    fields = [
        _collect_sorted_list(name, breakdown.k)
        for name, breakdown in breakdowns.items()
    ]
    if kpis:
        grouping_sets.append([])
        items.append(F.when(is_overall, named_struct(**kpis)).alias("_kpis"))
        # Grouping sets produce no grand total row for empty input.
        empty_input_kpis = df.limit(0).agg(named_struct(**kpis)).scalar()
        overall = F.coalesce(F.first("_kpis", ignorenulls=True), empty_input_kpis)
        fields = [overall[name].alias(name) for name in kpis] + fields
    groups = df.groupingSets(grouping_sets, *labels).agg(
        F.grouping_id().alias("_set"), *items
    )
    return _prune_to_top_k(groups, breakdowns).agg(*fields)


def _prune_to_top_k(
    groups: DataFrame, breakdowns: Mapping[str, Breakdown]
) -> DataFrame:
    """Prune top-k breakdowns before collecting them into lists, as their labels may have high cardinality."""
    limits = {
        name: breakdown.k
        for name, breakdown in breakdowns.items()
        if breakdown.k is not None
    }
    if not limits:
        return groups
    unlimited_labels = [
        breakdown.label for breakdown in breakdowns.values() if breakdown.k is None
    ]
    order = [F.asc_nulls_last(name) for name in limits]
    return top_per_key(
        groups, ["_set", *unlimited_labels], order, max(1, *limits.values()), "_place"
    )


def _collect_sorted_list(name: str, k: int | None) -> Column:
    items = F.sort_array(F.collect_list(name)).getField("item")
    return (items if k is None else F.slice(items, 1, k)).alias(name)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row with all of their columns."""
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return aggregate_metrics(
        unioned, {name: F.first(name, ignorenulls=True) for name in unioned.columns}
    )


def nest_summary(summary: DataFrame, name: str) -> DataFrame:
    """Wrap a summary in a single struct column so it can be nested in a larger summary."""
    return summary.select(F.struct("*").alias(name))


def with_text_fields(summary: DataFrame, **texts: str) -> DataFrame:
    """Prepend literal text columns, such as disclaimers and folder names, to a summary."""
    return summary.select(
        *[F.lit(text).alias(name) for name, text in texts.items()], "*"
    )
