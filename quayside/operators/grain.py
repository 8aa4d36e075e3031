"""Deduplicate the source extracts to shipment or bill grain.

The published reports count raw rows, including duplicates. Worklists, scorecards and models
count each shipment once and build on this module.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.scaling.joins import distinct_by_key, lookup_join


def deduplicate_shipments(trading: DataFrame) -> DataFrame:
    """Keep one arbitrary row per shipment. Trading rows with the same ``shipment_id`` are exact duplicates.

    Apply filters before this step, because deduplication blocks predicate pushdown.
    """
    return trading.dropDuplicates(["shipment_id"])


def join_logistics_flags(
    trading: DataFrame, logistics: DataFrame, **extra_flags: Column
) -> DataFrame:
    """Return one row per shipment, with flags that are true if any of its logistics rows matches.

    Adds the booleans ``tracked``, ``deficient`` (a mandatory document is missing), ``coo_on_file``,
    ``coo_missing`` and ``delivered_not_closed``, the maximum ``document_points`` for the risk score,
    and the maximum ``stage_no``. Only ``stage_no`` is null for shipments with no logistics rows. Each
    logistics row condition in ``extra_flags`` adds another boolean column.

    Both sides are reduced to one row per join key first, so duplicates cannot skew the join and
    it needs no shuffle beyond the two aggregations.
    """
    flag_conditions = {
        "tracked": F.lit(True),
        "deficient": trade.missing_count() > 0,
        "coo_on_file": trade.is_on_file("certificate_of_origin"),
        "coo_missing": trade.is_missing("certificate_of_origin"),
        "delivered_not_closed": trade.delivered_not_closed(),
        **extra_flags,
    }
    logistics_summary = logistics.groupBy("shipment_id").agg(
        *[
            F.bool_or(condition).alias(name)
            for name, condition in flag_conditions.items()
        ],
        F.max(trade.missing_count(policy.SCORED_DOCUMENTS)).alias("document_points"),
        F.max(trade.stage_number()).alias("stage_no"),
    )
    return (
        deduplicate_shipments(trading)
        .join(logistics_summary, "shipment_id", "left")
        .fillna({**dict.fromkeys(flag_conditions, False), "document_points": 0})
    )


def get_distinct_freight_bills(
    freight_cost: DataFrame, trading: DataFrame
) -> DataFrame:
    """Deduplicate freight bills and join each to its shipment, dropping unmatched bills."""
    bills = distinct_by_key(freight_cost, "shipment_id", keys_from=freight_cost).drop(
        "contract_ref"
    )
    return lookup_join(
        bills,
        trading,
        ["shipment_id"],
        "inner",
        keys_from=freight_cost,
        has_copies=True,
    )
