"""Exact ranks, medians and running totals without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.columns import ColumnOrName
from quayside.functions.numeric import log_bucket
from quayside.sources.workspace import materialize

# Medians are located using logarithmic bands, each about 0.1% of its value wide.
_MEDIAN_BANDS_PER_E_FOLD = 1024


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row of an ordered window through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def top_groups(groups: DataFrame, k: int | None = None) -> DataFrame:
    """Sort groups by the last column descending, breaking ties by label; keep the top ``k`` if set."""
    ordered = groups.orderBy(F.desc_nulls_last(groups.columns[-1]), groups.columns[0])
    return ordered if k is None else ordered.limit(k)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, with their row number in ``rank_col``.

    Spark pushes limits of up to 1,000 into each map task, so hot keys are reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def filter_by_rank_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def rows_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    band: Column,
    ranks: tuple[Column, Column],
    weight: Column,
) -> DataFrame:
    """Return the rows of each group that fall within a range of ranks.

    ``ranks`` gives the inclusive bounds, in terms of the ``group_size`` column. Each row spans
    ``weight`` ranks, from ``first_rank`` to ``last_rank``. ``band`` must be non-decreasing in
    ``order``: per-band counts locate the target ranks, and only those bands are sorted, each
    independently. Null keys form groups too.
    """
    min_rank, max_rank = ranks
    banded = df.withColumns(
        {"_group": F.struct(*keys), "_band": band, "_weight": weight}
    )
    group_window = Window.partitionBy("_group")
    band_size = F.col("_size")
    target_bands = (
        banded.groupBy("_group", "_band")
        .agg(F.sum("_weight").alias("_size"))
        .withColumn("group_size", F.sum(band_size).over(group_window))
        .withColumn(
            "_before",
            F.sum(band_size).over(cumulative_window(group_window.orderBy("_band")))
            - band_size,
        )
        .where(
            (F.col("_before") < max_rank) & (F.col("_before") + band_size >= min_rank)
        )
    )
    band_window = cumulative_window(
        Window.partitionBy("_group", "_band").orderBy(*order)
    )
    return (
        banded.join(target_bands, ["_group", "_band"])
        .withColumn("last_rank", F.col("_before") + F.sum("_weight").over(band_window))
        .withColumn("first_rank", F.col("last_rank") - F.col("_weight") + 1)
        .where((F.col("first_rank") <= max_rank) & (F.col("last_rank") >= min_rank))
        .select(*df.columns, "group_size", "first_rank", "last_rank")
    )


def median_by(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` and ``group_size`` from values and their ``count``.

    Null values are ignored. The median of an even number of values is the mean of the middle two.
    """
    lower_rank = F.floor((F.col("group_size") + 1) / 2)
    upper_rank = F.floor(F.col("group_size") / 2) + 1
    middle_rows = rows_at_ranks(
        counts.where(F.col(value_col).isNotNull()).select(*keys, value_col, "count"),
        keys,
        order=[value_col],
        band=log_bucket(value_col, _MEDIAN_BANDS_PER_E_FOLD),
        ranks=(lower_rank, upper_rank),
        weight=F.col("count"),
    )
    median = (F.min(value_col) + F.max(value_col)) / 2
    return middle_rows.groupBy(*keys).agg(
        median.alias("median"), F.max("group_size").alias("group_size")
    )


def with_global_rank(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    rank_col: str,
    **running_totals: Column,
) -> DataFrame:
    """Add a 1-based global row number and optional running totals over a total ordering.

    Each running total also gets a grand total in ``<name>_of_all``; values must not be null. Rows are
    range-partitioned, sorted and materialized to keep the partition boundaries stable. Each partition is
    numbered and summed independently, then offset by the totals of the preceding partitions.
    """
    # The lower 33 bits of this ID hold the row index within the partition.
    local_row_number = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_range": F.spark_partition_id(), "_place": local_row_number})
    )
    sum_inputs = {rank_col: F.lit(1), **running_totals}
    # One row per shuffle partition, regardless of input size.
    subtotals = partitioned.groupBy("_range").agg(
        *[F.sum(value).alias(name) for name, value in sum_inputs.items()]
    )
    offset_window = Window.orderBy("_range")
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        "_range",
        *[
            (F.sum(name).over(cumulative_window(offset_window)) - F.col(name)).alias(
                name
            )
            for name in sum_inputs
        ],
        *[
            F.sum(name).over(total_window).alias(f"{name}_of_all")
            for name in running_totals
        ],
    )
    local_window = cumulative_window(Window.partitionBy("_range").orderBy("_place"))
    cumulative_sums = {
        name: F.col(name) + F.sum(value).over(local_window)
        for name, value in running_totals.items()
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns({rank_col: F.col(rank_col) + F.col("_place"), **cumulative_sums})
        .drop("_range", "_place")
    )
