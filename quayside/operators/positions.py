"""Detect breach periods, during which a contract is near or above its risk limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import policy
from quayside.functions.columns import named_struct
from quayside.functions.trade import near_limit
from quayside.scaling.joins import lookup_join
from quayside.scaling.timeline import Timeline, transform_timelines, update_sort_key

BREACH_PERIOD_SCHEMA = (
    StructType()
    .add("contract_ref", "string")
    .add("first_update_id", "long")
    .add("started_at", "timestamp")
    .add("ended_at", "timestamp")
    .add("valuations", "long")
    .add("peak_pct", "double")
)


def find_breach_periods(
    valuations: DataFrame,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
    *,
    keys_from: DataFrame
) -> DataFrame:
    """Return one row per consecutive run of a contract's distinct valuations at or above ``limit_pct``.

    Uses a gaps-and-islands approach: grouping valuations by the number of preceding non-breaching ones
    puts each run in the same group as the valuation that ends it. Hot contract keys are detected from
    ``keys_from``.
    """
    is_breach = near_limit(limit_pct)

    def aggregate_runs(df: DataFrame, timeline: Timeline) -> DataFrame:
        run_id = F.col("calm_so_far") - (~is_breach).cast("int")
        return (
            timeline.with_count(df, "calm_so_far", ~is_breach)
            .groupBy("contract_ref", run_id.alias("run"))
            .agg(
                F.min(update_sort_key()).alias("first"),
                F.max(F.when(~is_breach, F.col("changed_at"))).alias("ended_at"),
                F.count_if(is_breach).alias("valuations"),
                F.max("limit_utilisation_pct").alias("peak_pct"),
            )
        )

    runs = transform_timelines(
        valuations, "contract_ref", aggregate_runs, keys_from=keys_from
    )
    return runs.where(F.col("valuations") > 0).select(
        "contract_ref",
        F.col("first.update_id").alias("first_update_id"),
        F.col("first.changed_at").alias("started_at"),
        "ended_at",
        "valuations",
        "peak_pct",
    )


def breach_period_start() -> Column:
    """Return the timeline sort key of a breach period's first valuation."""
    return named_struct(changed_at="started_at", update_id="first_update_id")


def find_recompute_points(
    new_valuations: DataFrame, breach_periods: DataFrame
) -> DataFrame:
    """Return ``revise_from``, the sort key to recompute breach periods from, for each updated contract.

    This is the contract's earliest new valuation, or the start of an earlier period that had not ended
    before that valuation.
    """
    earliest_updates = new_valuations.groupBy("contract_ref").agg(
        F.min(update_sort_key()).alias("revise_from")
    )
    ended_at = F.col("ended_at")
    affected_periods = lookup_join(
        breach_periods, earliest_updates, ["contract_ref"], "inner"
    ).where(ended_at.isNull() | (ended_at >= F.col("revise_from.changed_at")))
    return (
        earliest_updates.union(
            affected_periods.select("contract_ref", breach_period_start())
        )
        .groupBy("contract_ref")
        .agg(F.min("revise_from").alias("revise_from"))
    )
