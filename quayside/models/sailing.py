"""Predict at each workflow update whether the shipment will sail within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import is_true, named_struct
from quayside.functions.dates import hours_between, period_number, utc_date
from quayside.scaling.joins import lookup_join
from quayside.sources.workspace import materialize

FIRST_TEST_DAY = date(2026, 9, 10)

_HORIZON_DAYS = 7
_HORIZON_HOURS = 24 * _HORIZON_DAYS

# Ordered from coarsest to finest. There are at most 9 * 7 combinations.
_FEATURE_COLUMNS = ["stage_no", "missing_count"]

# Pseudocount, in updates, used to shrink a group's rate towards that of its parent group.
_PRIOR_WEIGHT = 30


def forecast_sailings(
    logistics_updates: DataFrame,
    first_test_day: date = FIRST_TEST_DAY,
    test_days: int = 14,
) -> DataFrame:
    """Return the label, if known, and predicted ``probability`` for each update at a non-final stage.

    The prediction is the smoothed sailing rate of ``train`` updates with the same stage and missing document
    count. A one-week ``gap`` keeps the ``test`` period from leaking into the training labels. Updates after
    the test period are ``open`` and have a null label.
    """
    update_date = utc_date("changed_at")
    split = (
        F.when(update_date < first_test_day - timedelta(_HORIZON_DAYS), "train")
        .when(update_date < first_test_day, "gap")
        .when(update_date < first_test_day + timedelta(test_days), "test")
        .otherwise("open")
    )
    examples = materialize(
        _with_outcomes(logistics_updates).select(
            "update_id",
            "shipment_id",
            split.alias("split"),
            F.when(split != "open", F.col("sailed")).alias("sailed_in_week"),
            *_FEATURE_COLUMNS,
        )
    )
    return examples.join(
        F.broadcast(_estimate_probabilities(examples)), _FEATURE_COLUMNS
    ).drop(*_FEATURE_COLUMNS)


def _with_outcomes(logistics_updates: DataFrame) -> DataFrame:
    """Return distinct non-final updates with their features and whether the shipment ``sailed`` within the horizon.

    Timestamps are bucketed into periods as long as the horizon. The label depends only on the last sailing in
    the update's period and the first in the next, which avoids a many-to-many self-join of a shipment's updates.
    """
    period = period_number("changed_at", _HORIZON_HOURS)
    changed_at = F.col("changed_at")
    null_value = F.lit(None)
    period_entries = F.array(
        named_struct(period=period, own=changed_at, next=null_value),
        named_struct(period=period - 1, own=null_value, next=changed_at),
    )
    sailings = (
        logistics_updates.where(F.col("stage_gate") == policy.FINAL_STAGE)
        .select("shipment_id", F.inline(period_entries))
        .groupBy("shipment_id", "period")
        .agg(F.max("own").alias("own"), F.min("next").alias("next"))
    )
    non_final_updates = (
        logistics_updates.where(F.col("stage_gate").isin(*policy.STAGE_GATES[:-1]))
        .withColumns(
            {
                "period": period,
                "stage_no": trade.stage_number(),
                "missing_count": trade.missing_count(),
            }
        )
        .select("update_id", "shipment_id", "changed_at", "period", *_FEATURE_COLUMNS)
        .distinct()
    )
    sailed = is_true(
        (F.col("own") >= changed_at)
        | (hours_between(changed_at, "next") <= _HORIZON_HOURS)
    )
    joined = lookup_join(
        non_final_updates,
        sailings,
        ["shipment_id", "period"],
        keys_from=logistics_updates,
    )
    return joined.withColumn("sailed", sailed)


def _estimate_probabilities(examples: DataFrame) -> DataFrame:
    """Estimate a smoothed ``probability`` per observed feature combination, including those unseen in training."""
    is_train = F.col("split") == "train"
    group_counts = examples.groupBy(_FEATURE_COLUMNS).agg(
        F.count_if(is_train).alias("updates"),
        F.count_if(is_train & F.col("sailed_in_week")).alias("sailed"),
    )
    probability = group_counts.agg(
        (F.sum("sailed") + 1) / (F.sum("updates") + 2)
    ).scalar()
    for depth in range(1, len(_FEATURE_COLUMNS) + 1):
        window = Window.partitionBy(_FEATURE_COLUMNS[:depth])
        probability = (F.sum("sailed").over(window) + _PRIOR_WEIGHT * probability) / (
            F.sum("updates").over(window) + _PRIOR_WEIGHT
        )
    return group_counts.select(*_FEATURE_COLUMNS, probability.alias("probability"))
