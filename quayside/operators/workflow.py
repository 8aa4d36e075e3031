"""Customs workflow metrics: backlog, dwell time per stage gate, and stalled shipments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import any_of, equals
from quayside.functions.dates import hours_between, parse_date, period_number, utc_date
from quayside.functions.numeric import total
from quayside.operators.grain import join_logistics_flags
from quayside.scaling.ranking import median_by
from quayside.scaling.timeline import Timeline, transform_timelines, update_sort_key
from quayside.sources.workspace import materialize


def compute_backlog_ageing(
    trading: DataFrame, logistics: DataFrame, as_of: date = policy.AS_OF_DATE
) -> DataFrame:
    """Aggregate uncancelled shipments not yet at the final stage by load port, stage and age since booking."""
    age = F.col("age")
    uncancelled = trading.where(~trade.is_cancelled()).withColumn(
        "age", F.datediff(F.lit(as_of), parse_date("contract_date"))
    )
    age_band = (
        F.when(age <= 30, "0-30")
        .when(age <= 90, "31-90")
        .when(age <= 180, "91-180")
        .when(age > 180, "181+")
        .otherwise("unknown")
    )
    return (
        join_logistics_flags(uncancelled, logistics)
        .where(F.col("stage_no") < len(policy.STAGE_GATES))
        .groupBy("load_port", "stage_no", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("shipments"),
            total("invoice_amount_usd").alias("invoice_amount_usd"),
            F.max(age).alias("oldest_days"),
        )
    )


def trace_process_checkpoints(
    shipment_rates: DataFrame, logistics: DataFrame
) -> DataFrame:
    """Return the next, furthest and skipped checkpoints for each uncancelled shipment.

    ``shipment_rates`` comes from :func:`quayside.operators.tariffs.with_scheduled_rates`. The certificate checkpoint
    applies only where a preference is available. Evidence may come from any of the shipment's logistics rows.
    """
    evidence = {
        **{
            document: trade.is_on_file(document)
            for document in policy.MANDATORY_DOCUMENTS
        },
        "sailed": equals("stage_gate", policy.FINAL_STAGE),
        "closed": equals("lct_status", "Complete"),
    }
    # Null where a checkpoint does not apply.
    checkpoints = [
        ("loaded", F.col("loaded")),
        ("declared", F.col("k2") & F.col("k2_chit")),
        ("certified", F.when(F.col("fta_available"), F.col("certificate_of_origin"))),
        ("released", F.col("customs_release")),
        ("sailed", F.col("sailed")),
        ("settled", F.col("customs_official_receipt") & F.col("closed")),
    ]
    skipped = [
        F.when(~passed & any_of(later for _, later in checkpoints[next_index:]), name)
        for next_index, (name, passed) in enumerate(checkpoints[:-1], 1)
    ]
    furthest = F.coalesce(
        *[F.when(passed, name) for name, passed in reversed(checkpoints)],
        F.lit("contracted")
    )
    uncancelled = shipment_rates.where(~trade.is_cancelled()).select(
        "shipment_id",
        parse_date("bl_date").isNotNull().alias("loaded"),
        F.col("preferential_duty_rate_pct").isNotNull().alias("fta_available"),
    )
    return join_logistics_flags(uncancelled, logistics, **evidence).select(
        "shipment_id",
        "tracked",
        "fta_available",
        F.coalesce(*[F.when(~passed, name) for name, passed in checkpoints]).alias(
            "next_checkpoint"
        ),
        furthest.alias("furthest_checkpoint"),
        F.concat_ws("+", *skipped).alias("skipped"),
    )


def build_stage_intervals(logistics_updates: DataFrame) -> DataFrame:
    """Collapse a shipment's consecutive updates at the same stage gate into one interval row.

    ``hours`` and ``next_stage_no`` are null for a shipment's current, open interval. A redelivered update
    has the same stage as the previous one, so it does not start a new interval.
    """

    def build_intervals(updates: DataFrame, timeline: Timeline) -> DataFrame:
        lagged = timeline.with_previous(updates, "stage_before", "stage_no")
        transitions = lagged.where(~F.equal_null("stage_no", "stage_before"))
        return timeline.with_next(
            transitions, "next", F.struct("changed_at", "stage_no")
        ).select(
            "shipment_id",
            "stage_no",
            hours_between("changed_at", "next.changed_at").alias("hours"),
            F.col("next.stage_no").alias("next_stage_no"),
        )

    stage_updates = logistics_updates.where(
        F.col("stage_gate").isin(*policy.STAGE_GATES)
    ).select(
        "shipment_id", "changed_at", "update_id", trade.stage_number().alias("stage_no")
    )
    return transform_timelines(
        stage_updates, "shipment_id", build_intervals, keys_from=logistics_updates
    )


def compute_stage_dwell_times(intervals: DataFrame) -> DataFrame:
    """Return interval counts, backward transitions, and the mean, exact median and maximum dwell time per stage.

    Dwell time statistics cover completed intervals only.
    """
    hours, count = F.col("hours"), F.col("count")
    by_duration = materialize(
        intervals.groupBy("stage_no", hours).agg(
            F.count("*").alias("count"),
            F.count_if(F.col("next_stage_no") < F.col("stage_no")).alias("fallbacks"),
        )
    )
    completed_count = total(F.when(hours.isNotNull(), count))
    stages = by_duration.groupBy("stage_no").agg(
        F.sum(count).alias("stays"),
        completed_count.alias("finished_stays"),
        F.sum("fallbacks").alias("fallbacks"),
        F.try_divide(F.sum(hours * count), completed_count).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )
    return stages.join(
        median_by(by_duration, ["stage_no"], "hours"), "stage_no", "left"
    ).select(*stages.columns[:-1], F.col("median").alias("median_hours"), "max_hours")


def document_state(logistics_updates: DataFrame) -> DataFrame:
    """Return each shipment's stage and document status as of its latest update. Supports batch and streaming."""
    state = F.struct(
        "update_id",
        "changed_at",
        "stage_gate",
        "lct_status",
        trade.missing_count().alias("missing_count"),
        trade.delivered_not_closed().alias("delivered_not_closed"),
    )
    latest = logistics_updates.groupBy("shipment_id").agg(
        F.max_by(state, update_sort_key()).alias("state")
    )
    return latest.select("shipment_id", "state.*")


def stage_throughput(
    logistics_updates: DataFrame, late_after_hours: float = 72
) -> DataFrame:
    """Count already deduplicated updates per UTC day and stage, late ones separately. Supports batch and streaming."""
    is_late = hours_between("changed_at", "received_at") > late_after_hours
    return logistics_updates.groupBy(
        utc_date("changed_at").alias("change_date"), "stage_gate"
    ).agg(
        F.count_if(~is_late).alias("updates"),
        F.count_if(~is_late & (trade.missing_count() > 0)).alias(
            "with_missing_documents"
        ),
        F.count_if(is_late).alias("too_late"),
    )


def compute_activity_periods(
    logistics_updates: DataFrame, inactivity_hours: float
) -> DataFrame:
    """Reduce updates to the first and last per shipment in each period of ``inactivity_hours``.

    A longer gap cannot fit within one period, so these are enough to detect such gaps. Periods from
    different batches are merged in :func:`stalled_shipments`, and redeliveries do not change them.
    """
    period = period_number("changed_at", inactivity_hours).alias("period")
    return logistics_updates.groupBy("shipment_id", period).agg(
        F.min("changed_at").alias("first_at"),
        F.max(F.struct("changed_at", "update_id", "stage_gate")).alias("last"),
    )


def stalled_shipments(
    periods: DataFrame, max_event_micros: int, inactivity_hours: float
) -> DataFrame:
    """Return the updates before sailing that were followed by a gap longer than ``inactivity_hours``.

    An ongoing gap is measured up to ``max_event_micros``, the latest change time in the whole feed.
    """
    by_period = Window.partitionBy("shipment_id").orderBy("period")
    gaps = (
        periods.groupBy("shipment_id", "period")
        .agg(F.min("first_at").alias("first_at"), F.max("last").alias("last"))
        .select(
            "last.update_id",
            "shipment_id",
            "last.stage_gate",
            F.col("last.changed_at").alias("silent_since"),
            F.lead("first_at").over(by_period).alias("resumed_at"),
        )
    )
    gap_end = F.coalesce("resumed_at", F.timestamp_micros(F.lit(max_event_micros)))
    has_sailed = F.col("stage_gate").eqNullSafe(policy.FINAL_STAGE)
    return gaps.where(
        ~has_sailed & (hours_between("silent_since", gap_end) > inactivity_hours)
    )
