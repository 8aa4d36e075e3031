"""Window operations over each key's updates, ordered by ``changed_at``, then ``update_id``.

A regular key is one window partition. A hot key's updates are split into consecutive, evenly sized
slices that are processed independently; only their boundary rows are combined to link the slices.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quayside.functions.columns import ColumnOrName
from quayside.scaling.joins import isin_null_safe
from quayside.scaling.ranking import filter_by_rank_range, cumulative_window
from quayside.scaling.sizing import salt_bucket_count, find_hot_keys
from quayside.sources.workspace import materialize


def update_sort_key() -> Column:
    """Return the sort key for updates. Nulls, which represent the snapshot, sort first."""
    return F.struct("changed_at", "update_id")


def latest_updates(updates: DataFrame, *keys: str) -> DataFrame:
    """Return the latest update for each key."""
    return filter_by_rank_range(
        updates, keys, [F.desc("changed_at"), F.desc("update_id")]
    )


class Timeline:
    """Window operations over each key's ordered updates."""

    def __init__(self, *keys: str) -> None:
        self._keys = keys

    def apart_by(self, column: str) -> Self:
        """Return a timeline that is additionally partitioned by ``column``."""
        return type(self)(*self._keys, column)

    def with_previous(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the value from the key's previous row (lag), or null for its first row."""
        return self._with_neighbour(df, output_col, value, -1)

    def with_next(
        self, df: DataFrame, output_col: str, value: ColumnOrName
    ) -> DataFrame:
        """Add the value from the key's next row (lead), or null for its last row."""
        return self._with_neighbour(df, output_col, value, 1)

    def with_count(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add a per-key running count of rows matching ``condition``, including the current row."""
        return df.withColumn(
            output_col, F.count_if(condition).over(cumulative_window(self._window()))
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, value: ColumnOrName, offset: int
    ) -> DataFrame:
        return df.withColumn(output_col, F.lead(value, offset).over(self._window()))

    def _window(self, *extra_keys: ColumnOrName) -> WindowSpec:
        return Window.partitionBy(*self._keys, *extra_keys).orderBy(
            "changed_at", "update_id"
        )


class SlicedTimeline(Timeline):
    """A :class:`Timeline` for rows that have a ``_slice`` column from :func:`with_slice_ids`."""

    def with_count(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        slice_window = self._window("_slice")
        count, is_last = F.col(output_col), F.col("_last")
        slice_end_window = self._window(F.when(~is_last, F.col("_slice")))
        return (
            self._with_edges(df)
            .withColumn(
                output_col, F.count_if(condition).over(cumulative_window(slice_window))
            )
            .withColumn(
                "_before",
                F.when(
                    is_last,
                    F.sum(count).over(cumulative_window(slice_end_window)) - count,
                ),
            )
            .withColumn(
                output_col,
                count
                + F.max("_before").over(Window.partitionBy(*self._keys, "_slice")),
            )
            .select(*df.columns, output_col)
        )

    def _with_neighbour(
        self, df: DataFrame, output_col: str, value: ColumnOrName, offset: int
    ) -> DataFrame:
        boundary_window = self._window(
            F.when(~F.col("_first") & ~F.col("_last"), F.col("_slice"))
        )
        crosses_boundary = F.col("_last" if offset > 0 else "_first")
        adjacent_slice_value = F.lead(value, offset).over(boundary_window)
        return (
            self._with_edges(df)
            .withColumn(output_col, F.lead(value, offset).over(self._window("_slice")))
            .withColumn(
                output_col,
                F.when(crosses_boundary, adjacent_slice_value).otherwise(
                    F.col(output_col)
                ),
            )
            .select(*df.columns, output_col)
        )

    def _with_edges(self, df: DataFrame) -> DataFrame:
        slice_window = self._window("_slice")
        return df.withColumns(
            {
                "_first": F.lag(F.lit(False), 1, True).over(slice_window),
                "_last": F.lead(F.lit(False), 1, True).over(slice_window),
            }
        )


def with_slice_ids(df: DataFrame, key: str) -> DataFrame:
    """Range-partition updates and add the partition ID as ``_slice``, materialized to keep it stable."""
    partitioned = df.repartitionByRange(
        salt_bucket_count(df), key, "changed_at", "update_id"
    )
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def transform_timelines(
    df: DataFrame,
    key: str,
    transform_fn: Callable[[DataFrame, Timeline], DataFrame],
    *,
    keys_from: DataFrame,
) -> DataFrame:
    """Apply ``transform_fn`` to every key's rows, slicing the keys that are hot in ``keys_from``.

    Slicing cannot separate exact duplicates, so rows of hot keys are deduplicated first.
    ``transform_fn`` must return the same result with or without duplicates.
    """
    hot_keys = find_hot_keys(keys_from, key)
    if not hot_keys:
        return transform_fn(df, Timeline(key))
    is_hot = isin_null_safe(key, hot_keys)
    regular_df = transform_fn(df.where(~is_hot), Timeline(key))
    hot_df = transform_fn(
        with_slice_ids(df.where(is_hot).distinct(), key), SlicedTimeline(key)
    )
    return regular_df.unionByName(hot_df.drop("_slice"))
