"""Change data capture for trading: latest updates, restated totals and version history.

Each update carries the full record after a change. Updates are ordered by ``changed_at`` and
``update_id``, never by arrival time, and every update is newer than the snapshot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import named_struct
from quayside.functions.dates import period_number, utc_week
from quayside.functions.numeric import LEDGER_TYPE, to_ledger_decimal, total
from quayside.scaling.joins import lookup_join, pairing_join
from quayside.scaling.sizing import materialize_summary
from quayside.scaling.timeline import (
    Timeline,
    transform_timelines,
    latest_updates,
    update_sort_key,
)

_TRACKED_COLUMNS = ("status", "quantity_mt", "invoice_amount_usd")

MONTHLY_TOTALS_SCHEMA = (
    StructType()
    .add("shipment_month", "string")
    .add("shipments", "long")
    .add("invoice_amount_usd", LEDGER_TYPE)
    .add("shipments_change", "long")
    .add("amount_change_usd", LEDGER_TYPE)
)


def snapshot_to_updates(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot rows to synthetic updates that sort before all real ones."""
    return snapshot.withColumns(
        {
            "update_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp"),
            "is_deleted": F.lit(False),
        }
    )


def latest_updates_per_week(updates: DataFrame) -> DataFrame:
    """Return the latest update for each shipment and UTC arrival ``week``."""
    return latest_updates(
        updates.withColumn("week", utc_week("received_at")), "week", "shipment_id"
    )


def drop_stale_updates(
    updates: DataFrame, stored: DataFrame, key: str = "shipment_id"
) -> DataFrame:
    """Drop updates whose key already has the same or a newer version stored.

    Deletes are retained. They must be stored as tombstones, or a late update would recreate the key.
    """
    stored_versions = stored.where(F.col("update_id").isNotNull()).select(
        F.col(key).alias("stored_key"), update_sort_key().alias("stored_position")
    )
    is_stale = (F.col(key) == F.col("stored_key")) & (
        update_sort_key() <= F.col("stored_position")
    )
    return updates.join(stored_versions, is_stale, "left_anti")


def status_history(trading: DataFrame, trading_updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each shipment's status, quantity and invoice amount.

    An unchanged state, such as a no-op update or a redelivery, creates no new version. A delete
    closes the current version without creating another.
    """

    def build_versions(states: DataFrame, timeline: Timeline) -> DataFrame:
        with_previous_state = timeline.with_previous(states, "state_before", "state")
        changes = with_previous_state.where(
            ~F.equal_null("state", "state_before")
        ).drop("state_before")
        with_valid_to = timeline.with_next(changes, "valid_to", "changed_at")
        is_version = F.col("state").isNotNull()
        return timeline.with_count(with_valid_to, "version_no", is_version).where(
            is_version
        )

    state = F.when(~F.col("is_deleted"), F.struct(*_TRACKED_COLUMNS)).alias("state")
    columns = ["shipment_id", "changed_at", "update_id", state]
    states = (
        snapshot_to_updates(trading)
        .select(columns)
        .union(trading_updates.select(columns))
    )
    return transform_timelines(
        states, "shipment_id", build_versions, keys_from=states
    ).select(
        "shipment_id",
        F.col("version_no").cast("int"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def opening_totals(trading: DataFrame) -> DataFrame:
    """Return the snapshot's monthly shipment counts and invoice totals, matching ``MONTHLY_TOTALS_SCHEMA``."""
    return (
        trading.where(F.col("shipment_month").isNotNull())
        .select("shipment_id", "shipment_month", "invoice_amount_usd")
        .distinct()
        .groupBy("shipment_month")
        .agg(
            F.count("*").alias("shipments"),
            total(to_ledger_decimal("invoice_amount_usd")).alias("invoice_amount_usd"),
            F.lit(0).cast("long").alias("shipments_change"),
            F.lit(0).cast(LEDGER_TYPE).alias("amount_change_usd"),
        )
    )


def weekly_restatements(
    trading: DataFrame, updates: DataFrame, is_new: Column
) -> DataFrame:
    """Compute the deltas to each month's totals from new updates, per UTC arrival ``week``.

    Only shipments affected by new updates are processed. When a week contains a newer state, the
    previous state is retracted from its month and the new state is added to its own month. The snapshot
    is scanned once, regardless of how many weeks are pending.
    """
    state_columns = [
        "changed_at",
        "update_id",
        "is_deleted",
        "shipment_month",
        "invoice_amount_usd",
    ]
    affected_ids = materialize_summary(
        updates.where(is_new).select("shipment_id").distinct()
    )
    # Rows that have already been applied have a null week, so they sort first.
    states = (
        updates.withColumn("week", F.when(is_new, utc_week("received_at")))
        .unionByName(snapshot_to_updates(trading), allowMissingColumns=True)
        .select("shipment_id", "week", F.struct(*state_columns).alias("state"))
    )
    prior_weeks_window = (
        Window.partitionBy("shipment_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    state = F.col("state")
    previous_state = F.col("replaced")
    sign = F.col("sign")
    signed_states = F.array(
        named_struct(state=state, sign=F.lit(1)),
        named_struct(state=previous_state, sign=F.lit(-1)),
    )
    return (
        lookup_join(states, affected_ids, ["shipment_id"], "left_semi")
        .groupBy("shipment_id", "week")
        .agg(F.max(state).alias("state"))
        .withColumn("replaced", F.max(state).over(prior_weeks_window))
        .where(
            F.col("week").isNotNull()
            & (previous_state.isNull() | (state > previous_state))
        )
        .select("week", F.inline(signed_states))
        .select("week", sign, "state.*")
        .where(~F.col("is_deleted") & F.col("shipment_month").isNotNull())
        .groupBy("week", "shipment_month")
        .agg(
            F.sum(sign).alias("shipments_change"),
            total(to_ledger_decimal(sign * F.col("invoice_amount_usd"))).alias(
                "amount_change_usd"
            ),
        )
    )


def restate_totals(totals: DataFrame, restatements: DataFrame) -> DataFrame:
    """Apply one batch of restatements and return the updated monthly totals with the batch's deltas."""
    combined = totals.select(
        "shipment_month", "shipments", "invoice_amount_usd"
    ).unionByName(restatements, allowMissingColumns=True)
    shipments_change = total("shipments_change")
    amount_change = total("amount_change_usd")
    return combined.groupBy("shipment_month").agg(
        (total("shipments") + shipments_change).alias("shipments"),
        (total("invoice_amount_usd") + amount_change)
        .cast(LEDGER_TYPE)
        .alias("invoice_amount_usd"),
        shipments_change.alias("shipments_change"),
        amount_change.cast(LEDGER_TYPE).alias("amount_change_usd"),
    )


def amended_after_release(
    trading_updates: DataFrame, releases: DataFrame, within_hours: int = 72
) -> DataFrame:
    """Join each customs release to the shipment's trading updates up to ``within_hours`` after it.

    The updates must already be deduplicated. The join key combines the shipment and the release's time
    bucket, so only rows close in time are compared. Skewed keys are salted.
    """
    period = period_number("changed_at", within_hours)

    def build_join_key(release_period: Column) -> Column:
        return F.concat(release_period.cast("string"), F.lit(":"), "shipment_id")

    amended = trading_updates.select(
        F.col("update_id").alias("trading_update_id"),
        "shipment_id",
        F.col("changed_at").alias("amended_at"),
        "is_deleted",
        "invoice_amount_usd",
        F.explode(F.array(build_join_key(period), build_join_key(period - 1))).alias(
            "meeting"
        ),
    )
    released = releases.select(
        F.col("update_id").alias("logistics_update_id"),
        F.col("changed_at").alias("released_at"),
        build_join_key(period).alias("meeting"),
    )
    cutoff = F.col("released_at") + F.expr(f"INTERVAL {int(within_hours)} HOURS")
    candidate_pairs = pairing_join(amended, released, "meeting", "inner")
    return candidate_pairs.where(
        F.col("amended_at").between(F.col("released_at"), cutoff)
    ).select(
        "trading_update_id",
        "logistics_update_id",
        "shipment_id",
        "amended_at",
        "released_at",
        "is_deleted",
        "invoice_amount_usd",
    )
