"""Streaming tables and alerts built from the logistics feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions import trade
from quayside.functions.dates import MICROS_PER_HOUR, period_number
from quayside.operators import amendments, rescoring, workflow
from quayside.operators.grain import deduplicate_shipments
from quayside.plans.joined import get_base_risk_scores
from quayside.scaling.joins import lookup_join
from quayside.sources.stores import (
    BatchTable,
    KeyedTable,
    SortedLog,
    empty_dataframe,
    data_skipping_filter,
)
from quayside.sources.tables import open_tables
from quayside.sources.workspace import output_folder, materialize
from quayside.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_batches


class _UpdateLog:
    """A deduplicated log of updates, sorted by event-time ``period``.

    A redelivered update has the same period as the original, so each batch reads only its own periods.
    """

    def __init__(
        self, template_df: DataFrame, path: str, period_hours: int = 24
    ) -> None:
        self._period: Column = period_number("changed_at", period_hours)
        schema = template_df.withColumn("period", self._period).schema
        self.rows = SortedLog(
            template_df.sparkSession, path, schema, ["period", "update_id"]
        )

    def admit(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Deduplicate updates within the batch and against the log, then append and return the new ones."""
        updates = updates.withColumn("period", self._period)
        new_updates = updates.dropDuplicates(["update_id"])
        if batch_id:
            seen_updates = self.rows.read(before=batch_id).where(
                data_skipping_filter(updates, "period")
            )
            new_updates = new_updates.join(
                seen_updates, "update_id", "left_anti"
            ).select(updates.columns)
        new_updates = materialize(new_updates)
        self.rows.append(batch_id, new_updates)
        return new_updates


def stream_document_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one row per shipment with its current stage and missing documents."""
    folder = output_folder(spark, out_dir, "live/document_state")
    states = workflow.document_state(
        read_feed(spark, data_dir, "logistics_updates", pace)
    )
    table = KeyedTable(spark, f"{folder}/table", states.schema, ["shipment_id"])
    run_batches(states, table.upsert, folder, pace)
    return table.read()


def stream_stage_throughput(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain workflow update counts per day and stage, counting late arrivals separately."""
    folder = output_folder(spark, out_dir, "live/stage_throughput")
    feed = read_feed(spark, data_dir, "logistics_updates", pace)
    key = ["change_date", "stage_gate"]
    update_log = _UpdateLog(feed.select("update_id", "changed_at"), f"{folder}/seen")
    table = KeyedTable(
        spark, f"{folder}/table", workflow.stage_throughput(feed).schema, key
    )

    def process_batch(batch_id: int, updates: DataFrame) -> None:
        new_counts = workflow.stage_throughput(update_log.admit(batch_id, updates))
        prior_counts = table.read(before=batch_id).where(
            data_skipping_filter(new_counts, "change_date")
        )
        table.upsert(
            batch_id,
            new_counts.unionByName(prior_counts)
            .groupBy(key)
            .sum()
            .toDF(*new_counts.columns),
        )

    run_batches(feed, process_batch, folder, pace)
    return table.read()


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Emit an alert for every logistics update after which its shipment is rated Red.

    Each shipment's base risk score is computed once at startup from trading, product and position data.
    """
    folder = output_folder(spark, out_dir, "live/risk_alerts")
    base_scores = get_base_risk_scores(open_tables(spark, data_dir))
    shipment_scores = base_scores.select(
        "shipment_id", "contract_ref", "counterparty_name", "standing_points"
    )
    shipments = materialize(
        deduplicate_shipments(shipment_scores).orderBy("shipment_id")
    )
    alerts = _UpdateLog(
        empty_dataframe(spark, rescoring.ALERT_SCHEMA), f"{folder}/table"
    )

    def process_batch(batch_id: int, updates: DataFrame) -> None:
        candidate_shipments = shipments.where(
            data_skipping_filter(updates, "shipment_id")
        )
        alerts.admit(batch_id, rescoring.build_red_alerts(updates, candidate_shipments))

    missing_doc_updates = rescoring.filter_updates_with_missing_documents(
        read_feed(spark, data_dir, "logistics_updates", pace)
    )
    run_batches(missing_doc_updates, process_batch, folder, pace)
    return alerts.rows.read().drop("period")


def stream_stalled_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    silence_hours: int = 168,
) -> DataFrame:
    """Maintain an alert for each inactivity gap over ``silence_hours`` on a shipment that has not sailed.

    Inactivity is measured against the feed's maximum event time, not processing time. Each batch
    recomputes the shipments it updates and those that time out as event time advances. A late update
    can retract an alert.
    """
    folder = output_folder(spark, out_dir, "live/stalled_shipments")
    feed = read_feed(spark, data_dir, "logistics_updates", pace).select(
        "shipment_id", "changed_at", "update_id", "stage_gate"
    )
    schema = workflow.compute_activity_periods(feed, silence_hours).schema
    activity = SortedLog(spark, f"{folder}/activity", schema, ["shipment_id", "period"])
    deadline = (
        F.unix_micros("last.changed_at") + silence_hours * MICROS_PER_HOUR
    ).alias("due")
    deadlines = SortedLog(
        spark,
        f"{folder}/deadlines",
        activity.read(0).select("shipment_id", deadline).schema,
        ["due"],
    )
    watermarks = BatchTable(
        spark, f"{folder}/clock", StructType().add("micros", "long")
    )
    schema = workflow.stalled_shipments(activity.read(0), 0, silence_hours).schema
    alerts = KeyedTable(spark, f"{folder}/table", schema, ["update_id"])

    def process_batch(batch_id: int, updates: DataFrame) -> None:
        periods = materialize(workflow.compute_activity_periods(updates, silence_hours))
        stale_alerts = None
        prior_watermark = (
            watermarks.read([batch_id - 1]).first().micros if batch_id else None
        )
        max_event_time = F.greatest(
            F.unix_micros(F.max("last.changed_at")), F.lit(prior_watermark)
        )
        watermarks.write(batch_id, periods.agg(max_event_time.alias("micros")))
        watermark = watermarks.read([batch_id]).first().micros
        activity.append(batch_id, periods)
        deadlines.append(batch_id, periods.select("shipment_id", deadline))
        if prior_watermark is not None:
            expired = deadlines.read(before=batch_id).where(
                F.col("due").between(prior_watermark, watermark)
            )
            affected_ids = materialize(
                periods.select("shipment_id")
                .union(expired.select("shipment_id"))
                .distinct()
            )
            candidate_periods = activity.read(before=batch_id).where(
                data_skipping_filter(affected_ids, "shipment_id")
            )
            history = materialize(
                lookup_join(
                    candidate_periods, affected_ids, ["shipment_id"], "left_semi"
                )
            )
            periods = periods.union(history)
            stale_alerts = workflow.stalled_shipments(
                history, prior_watermark, silence_hours
            )
        if watermark is not None:
            alerts.upsert(
                batch_id,
                workflow.stalled_shipments(periods, watermark, silence_hours),
                stale_alerts,
            )

    run_batches(feed, process_batch, folder, pace)
    return alerts.read()


def stream_amended_after_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    within_hours: int = 72,
) -> DataFrame:
    """Record every trading change made up to ``within_hours`` after a reported customs release.

    Both feeds are stored by period, so each batch joins only against its own and adjacent periods.
    """
    folder = output_folder(spark, out_dir, "live/amended_after_release")
    common_columns = ["update_id", "shipment_id", "changed_at"]
    changes = read_feed(spark, data_dir, "trading_updates", pace).select(
        *common_columns, "is_deleted", "invoice_amount_usd"
    )
    logistics = read_feed(spark, data_dir, "logistics_updates", pace)
    releases = logistics.where(trade.is_on_file("customs_release")).select(
        common_columns
    )
    change_log = _UpdateLog(changes, f"{folder}/changes", within_hours)
    release_log = _UpdateLog(releases, f"{folder}/releases", within_hours)
    schema = amendments.amended_after_release(
        change_log.rows.read(0), release_log.rows.read(0)
    ).schema
    table = SortedLog(
        spark, f"{folder}/table", schema, ["trading_update_id", "logistics_update_id"]
    )

    def process_batch(batch_id: int, updates: DataFrame) -> None:
        new_changes = change_log.admit(
            batch_id,
            updates.where(F.col("is_release").isNull()).select(changes.columns),
        )
        new_releases = release_log.admit(
            batch_id, updates.where("is_release").select(common_columns)
        )

        def read_join_candidates(
            log: _UpdateLog, new_updates: DataFrame, offset: int
        ) -> DataFrame:
            periods = new_updates.select(
                F.explode(F.array("period", F.col("period") + offset)).alias("period")
            )
            return log.rows.read(before=batch_id).where(
                data_skipping_filter(periods, "period")
            )

        all_releases = new_releases.union(
            read_join_candidates(release_log, new_changes, -1)
        )
        new_change_matches = amendments.amended_after_release(
            new_changes, all_releases, within_hours
        )
        prior_changes = read_join_candidates(change_log, new_releases, 1)
        prior_change_matches = amendments.amended_after_release(
            prior_changes, new_releases, within_hours
        )
        table.append(batch_id, new_change_matches.union(prior_change_matches))

    combined_feed = changes.unionByName(
        releases.withColumn("is_release", F.lit(True)), allowMissingColumns=True
    )
    run_batches(combined_feed, process_batch, folder, pace)
    return table.read()
