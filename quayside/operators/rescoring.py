"""Compute one risk score per shipment and update it incrementally as its documents change.

A score is the shipment's base points, from :func:`quayside.operators.risk.with_base_points`,
plus its document points. Scoring an update therefore needs only the update and the base points.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import named_struct
from quayside.functions.numeric import total
from quayside.operators.grain import join_logistics_flags
from quayside.operators.risk import score_to_band
from quayside.scaling.joins import lookup_join
from quayside.scaling.timeline import latest_updates, update_sort_key

ALERT_SCHEMA = (
    StructType()
    .add("update_id", "long")
    .add("shipment_id", "string")
    .add("changed_at", "timestamp")
    .add("contract_ref", "string")
    .add("counterparty_name", "string")
    .add("risk_score", "integer")
)


def _total_score() -> Column:
    return F.col("standing_points") + F.col("document_points")


def compute_shipment_scores(base_scores: DataFrame, logistics: DataFrame) -> DataFrame:
    """Return one row per shipment, with the highest ``risk_score`` across its logistics rows."""
    return join_logistics_flags(base_scores, logistics).withColumn(
        "risk_score", _total_score()
    )


def build_initial_scores(base_scores: DataFrame, logistics: DataFrame) -> DataFrame:
    """Build the initial state to store for rescoring, from :func:`compute_shipment_scores`."""
    return compute_shipment_scores(base_scores, logistics).select(
        "shipment_id",
        "standing_points",
        F.col("risk_score").alias("opening_score"),
        "risk_score",
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("update_id"),
    )


def _score_updates(logistics_updates: DataFrame) -> DataFrame:
    document_points = trade.missing_count(policy.SCORED_DOCUMENTS).alias(
        "document_points"
    )
    return logistics_updates.select(
        "update_id", "shipment_id", "changed_at", document_points
    )


def filter_updates_with_missing_documents(logistics_updates: DataFrame) -> DataFrame:
    """Return updates with positive ``document_points``; a shipment cannot be Red without them."""
    return _score_updates(logistics_updates).where(F.col("document_points") > 0)


def build_red_alerts(scored_updates: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return an ``ALERT_SCHEMA`` row for each update after which its shipment is Red.

    ``scored_updates`` is the output of :func:`filter_updates_with_missing_documents`.
    ``shipments`` has one row per shipment with its ``standing_points``.
    """
    return (
        lookup_join(scored_updates, shipments, ["shipment_id"], "inner")
        .withColumn("risk_score", _total_score())
        .where(F.col("risk_score") > policy.AMBER_MAX_SCORE)
        .select(ALERT_SCHEMA.names)
    )


def rescore(scores: DataFrame, logistics_updates: DataFrame) -> DataFrame:
    """Return new scores for shipments whose latest update is newer than the last one applied."""
    latest_scored_updates = latest_updates(
        _score_updates(logistics_updates), "shipment_id"
    )
    return (
        scores.select(
            "shipment_id",
            "standing_points",
            "opening_score",
            update_sort_key().alias("scored_on"),
        )
        .join(latest_scored_updates, "shipment_id")
        .where(update_sort_key() > F.col("scored_on"))
        .withColumn("risk_score", _total_score())
    )


def compute_band_migration(scores: DataFrame) -> DataFrame:
    """Count shipments by initial and current risk band, always returning all nine combinations."""
    transition_counts = scores.groupBy(
        score_to_band("opening_score").alias("before"),
        score_to_band("risk_score").alias("after"),
    ).agg(F.count("*").alias("shipments"), F.count("update_id").alias("updated"))

    def build_transition(before: str, after: str) -> Column:
        matches_transition = (F.col("before") == before) & (F.col("after") == after)
        return named_struct(
            rag_before=F.lit(before),
            rag_after=F.lit(after),
            shipments=total(F.when(matches_transition, F.col("shipments"))),
            updated_shipments=total(F.when(matches_transition, F.col("updated"))),
        )

    transitions = [
        build_transition(before, after)
        for before in policy.RISK_BANDS
        for after in policy.RISK_BANDS
    ]
    return transition_counts.agg(F.array(*transitions).alias("pairs")).select(
        F.inline("pairs")
    )
