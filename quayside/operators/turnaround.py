"""Kaplan-Meier estimates of how long missing documents take to arrive.

A mean over only the documents that arrived would be biased low, because the slowest are still outstanding. These
waits are treated as right-censored at their observed duration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions.columns import is_true, named_struct
from quayside.functions.dates import MICROS_PER_HOUR
from quayside.functions.numeric import total
from quayside.scaling.ranking import cumulative_window
from quayside.scaling.timeline import Timeline, transform_timelines
from quayside.sources.workspace import materialize

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Durations are sorted within buckets of this width, and the buckets separately, so no single task sorts them all.
_BUCKET_MICROS = MICROS_PER_HOUR // 60


def compute_document_waits(logistics_updates: DataFrame) -> DataFrame:
    """Return one row per wait: the ``document`` index, the duration in ``micros``, and whether it ``arrived``.

    A wait starts at an ``N`` flag and ends at the next ``Y`` or ``N/A``, or otherwise at the feed's last change.
    """

    def find_waits(updates: DataFrame, timeline: Timeline) -> DataFrame:
        by_document = timeline.apart_by("document")
        missing = F.col("flag") == "N"
        flags = updates.select(
            "*", F.posexplode("flags").alias("document", "flag")
        ).drop("flags")
        lagged = by_document.with_previous(
            flags.where(F.col("flag").isin("N", "Y", "N/A")), "was_missing", missing
        )
        transitions = lagged.where(missing != is_true("was_missing"))
        return by_document.with_next(
            transitions, "end", F.struct("changed_at", "flag")
        ).where(missing)

    flags = F.array(*policy.DOCUMENT_FLAGS).alias("flags")
    updates = logistics_updates.select("shipment_id", "changed_at", "update_id", flags)
    end = F.coalesce(
        "end.changed_at", logistics_updates.agg(F.max("changed_at")).scalar()
    )
    return transform_timelines(
        updates, "shipment_id", find_waits, keys_from=logistics_updates
    ).select(
        "document",
        (F.unix_micros(end) - F.unix_micros("changed_at")).alias("micros"),
        F.col("end.flag").eqNullSafe("Y").alias("arrived"),
    )


def compute_document_turnaround(
    logistics_updates: DataFrame, horizons: Sequence[int] = (1, 3, 7, 14, 28)
) -> DataFrame:
    """Return total waits, cumulative arrivals and the estimated share still missing per document and horizon (days)."""
    micros, waits, arrivals, at_risk = map(
        F.col, ("micros", "waits", "arrivals", "at_risk")
    )
    durations = materialize(
        compute_document_waits(logistics_updates)
        .groupBy(
            "document",
            F.least(micros, F.lit(max(horizons) * _MICROS_PER_DAY + 1)).alias("micros"),
        )
        .agg(F.count("*").alias("waits"), F.count_if("arrived").alias("arrivals"))
        .withColumn("band", F.floor(micros / _BUCKET_MICROS))
    )
    across_buckets = cumulative_window(
        Window.partitionBy("document").orderBy(F.desc("band"))
    )
    within_bucket = cumulative_window(
        Window.partitionBy("document", "band").orderBy(F.desc("micros"))
    )
    buckets = durations.groupBy("document", "band").agg(F.sum(waits).alias("waits"))
    bucket_offsets = buckets.select(
        "document", "band", (F.sum(waits).over(across_buckets) - waits).alias("longer")
    )
    risk_set_size = F.col("longer") + F.sum(waits).over(within_bucket)
    risk_table = durations.join(bucket_offsets, ["document", "band"]).withColumn(
        "at_risk", risk_set_size
    )

    def estimate_at_horizon(days: int) -> Column:
        in_horizon = micros <= days * _MICROS_PER_DAY
        survival = F.exp(total(F.when(in_horizon, F.log1p(-arrivals / at_risk))))
        share = F.when(F.bool_or(in_horizon & (arrivals == at_risk)), 0.0).when(
            F.count(waits) > 0, survival
        )
        arrived = total(F.when(in_horizon, arrivals))
        return named_struct(
            within_days=F.lit(days),
            waits=total(waits),
            arrived=arrived,
            still_missing_share=share,
        )

    all_documents = logistics_updates.sparkSession.range(
        len(policy.DOCUMENTS), numPartitions=1
    ).toDF("document")
    return (
        risk_table.unionByName(all_documents, allowMissingColumns=True)
        .groupBy(F.lit(list(policy.DOCUMENTS))[F.col("document")].alias("document"))
        .agg(F.array(*map(estimate_at_horizon, horizons)).alias("horizons"))
        .select("document", F.inline("horizons"))
    )
