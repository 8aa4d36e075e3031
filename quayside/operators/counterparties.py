"""Buyer-level views: risk, exposure and entity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions.numeric import (
    exact_sum,
    to_ledger_decimal,
    percent,
    rounded,
    total,
)
from quayside.functions.text import empty_to_null
from quayside.functions.trade import near_limit
from quayside.operators.grain import deduplicate_shipments
from quayside.operators.risk import score_to_band
from quayside.scaling.components import connected_components
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import with_global_rank
from quayside.sources.workspace import materialize


def counterparty_scorecard(scores: DataFrame) -> DataFrame:
    """Aggregate volume and risk per buyer ID, labelled with the most frequent name on its shipments.

    ``scores`` comes from :func:`quayside.operators.rescoring.compute_shipment_scores`.
    """
    name = F.col("counterparty_name")
    band = score_to_band("risk_score")
    totals_by_name = (
        scores.where(F.col("counterparty_id").isNotNull())
        .groupBy("counterparty_id", name)
        .agg(
            F.count("*").alias("shipments"),
            F.sum("invoice_amount_usd").alias("invoice_amount_usd"),
            F.count_if(band == "Amber").alias("amber_shipments"),
            F.count_if(band == "Red").alias("red_shipments"),
            F.sum("risk_score").alias("points"),
        )
    )
    most_frequent_name = F.min_by(
        name, F.when(name.isNotNull(), F.struct(-F.col("shipments"), name))
    )
    sum_columns = (
        "shipments",
        "invoice_amount_usd",
        "amber_shipments",
        "red_shipments",
    )
    return totals_by_name.groupBy("counterparty_id").agg(
        most_frequent_name.alias("counterparty_name"),
        *[total(column).alias(column) for column in sum_columns],
        (F.sum("points") / F.sum("shipments")).alias("mean_score"),
    )


def exposure_concentration(
    risk_position: DataFrame, limit_pct: float = policy.NEAR_LIMIT_PCT
) -> DataFrame:
    """Rank all buyers by open position and compute their cumulative share of total exposure."""
    amount_columns = ("open_position_usd", "mark_to_market_usd", "var_usd")
    buyers = (
        risk_position.where(F.col("counterparty_id").isNotNull())
        .select(
            "contract_ref", "counterparty_id", "limit_utilisation_pct", *amount_columns
        )
        .distinct()
        .groupBy("counterparty_id")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if(near_limit(limit_pct)).alias("near_limit_contracts"),
            *[rounded(exact_sum(column)).alias(column) for column in amount_columns],
        )
    )
    sort_order = [F.desc("open_position_usd"), "counterparty_id"]
    ranked = with_global_rank(
        buyers, sort_order, "exposure_rank", held=to_ledger_decimal("open_position_usd")
    )
    cumulative_share = percent(
        F.col("held").cast("double"), F.col("held_of_all").cast("double")
    )
    return ranked.select(
        *buyers.columns, "exposure_rank", cumulative_share.alias("cumulative_share_pct")
    )


def identity_groups(trading: DataFrame) -> DataFrame:
    """Group buyer IDs that are connected through shared names, ignoring case and surrounding spaces.

    Each ID is linked only to the smallest ID with the same name, so the edge count is linear rather
    than quadratic in the number of IDs sharing a name.
    """
    trades_with_buyer = trading.where(F.col("counterparty_id").isNotNull())
    normalised_name = empty_to_null(F.lower(F.trim("counterparty_name")))
    aliases = materialize(
        deduplicate_shipments(trades_with_buyer)
        .groupBy("counterparty_id", "counterparty_name")
        .count()
        .select("counterparty_id", normalised_name.alias("name"), "count")
    )
    non_null_aliases = aliases.where(F.col("name").isNotNull())
    min_id_by_name = non_null_aliases.groupBy("name").agg(
        F.min("counterparty_id").alias("holder")
    )
    edges = lookup_join(non_null_aliases, min_id_by_name, ["name"], "inner").select(
        "counterparty_id", "holder"
    )
    components = connected_components(edges).toDF("counterparty_id", "group_id")
    members = (
        aliases.groupBy("counterparty_id")
        .agg(F.sum("count").alias("shipments"))
        .join(components, "counterparty_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "counterparty_id"))
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("shipments").alias("group_shipments")
    )
    return lookup_join(
        members, group_totals, ["group_id"], "inner", keys_from=components
    ).select("counterparty_id", "group_id", "group_size", "group_shipments")
