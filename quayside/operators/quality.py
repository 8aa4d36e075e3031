"""Data quality: domain validation, column profiling and join key integrity across source systems."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quayside import policy
from quayside.functions.columns import any_of, is_true, matching_condition_names
from quayside.functions.dates import is_month, parse_date
from quayside.functions.numeric import total
from quayside.functions.text import empty_to_null, id_number, non_empty
from quayside.scaling.joins import lookup_join
from quayside.scaling.sizing import materialize_summary
from quayside.sources import schemas


def _trading_rules() -> dict[str, Column]:
    """Map each validation rule's name to a condition that is true when a row violates it."""
    reference_columns = ("counterparty_id", "material_code", "discharge_port_country")
    amount_columns = ("quantity_mt", "price_usd_per_mt", "invoice_amount_usd")
    date_columns = ("contract_date", "bl_date", "lc_issue_date")
    return {
        "missing_reference": any_of(~non_empty(name) for name in reference_columns),
        "bad_amount": any_of(~is_true(F.col(name) > 0) for name in amount_columns),
        "bad_date": any_of(
            non_empty(name) & parse_date(name).isNull() for name in date_columns
        ),
        "bad_month": ~is_month("shipment_month"),
        "bad_status": ~is_true(F.col("status").isin(*policy.CONTRACT_STATUSES)),
        "bad_incoterm": ~is_true(F.col("incoterms").isin(*policy.INCOTERMS)),
        "bad_mode": ~is_true(F.col("mode_of_transport").isin(*policy.TRANSPORT_MODES)),
    }


def validate_trading(trading: DataFrame) -> DataFrame:
    """Return one row per shipment with its row count (``copies``) and an array of its ``broken_rules``."""
    shipments = trading.groupBy(trading.columns).agg(F.count("*").alias("copies"))
    return shipments.withColumn(
        "broken_rules", matching_condition_names(_trading_rules())
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, exact distinct counts and min/max statistics for every string and numeric column.

    Each column is scanned once. Value counts are partially aggregated before the shuffle, and all
    statistics are derived from those counts.
    """
    value = F.col("value")
    is_blank = F.btrim(value, F.lit(" \t")) == ""
    stats_by_type = {
        schemas.TEXT: [
            total(F.when(is_blank, F.col("rows"))).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
        ],
        schemas.NUMBER: [
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        ],
    }
    text_profile, numeric_profile = (
        _profile_columns_of_type(tables, data_type, extra_stats)
        for data_type, extra_stats in stats_by_type.items()
    )
    return text_profile.unionByName(numeric_profile, allowMissingColumns=True)


def _profile_columns_of_type(
    tables: Mapping[str, DataFrame], data_type: DataType, extra_stats: list[Column]
) -> DataFrame:
    """Profile all columns of one type. Columns are keyed by index for the shuffle, then mapped back to names."""
    table_names = []
    column_names = []
    unpivoted_dfs = []
    column_index = F.col("place")
    value = F.col("value")
    row_count = F.col("rows")
    for name, table in tables.items():
        columns = [field.name for field in table.schema if field.dataType == data_type]
        if columns:
            exploded_df = table.select(
                F.posexplode(F.array(*columns)).alias("place", "value")
            )
            unpivoted_dfs.append(
                exploded_df.select(column_index + len(column_names), value, F.lit(1))
            )
            table_names += [name] * len(columns)
            column_names += columns
    # Add a zero-count placeholder row per column so that columns of empty tables still appear in the profile.
    spark = next(iter(tables.values())).sparkSession
    placeholders = spark.range(len(column_names), numPartitions=1).select(
        F.col("id").cast("int").alias("place"),
        F.lit(None).cast(data_type).alias("value"),
        F.lit(0).alias("rows"),
    )
    return (
        reduce(DataFrame.union, unpivoted_dfs, placeholders)
        .groupBy(column_index, value)
        .agg(F.sum(row_count).alias("rows"))
        .groupBy(
            F.lit(table_names)[column_index].alias("table_name"),
            F.lit(column_names)[column_index].alias("column_name"),
        )
        .agg(
            total(row_count).alias("row_count"),
            total(F.when(value.isNull(), row_count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            *extra_stats,
        )
    )


def compute_key_coverage(
    trading: DataFrame, other_df: DataFrame, key: str
) -> DataFrame:
    """Return a single row of join key coverage and fan-out metrics for ``trading`` and ``other_df``.

    The metrics are derived from row counts per key, so the row-level join is never executed.
    """
    trading_counts = trading.groupBy(key).agg(F.count("*").alias("own"))
    other_counts = other_df.groupBy(key).agg(F.count("*").alias("theirs"))
    key_counts = trading_counts.join(other_counts, key, "full")
    trading_counts = F.col("own")
    other_counts = F.col("theirs")
    return key_counts.agg(
        total(trading_counts).alias("trading_rows"),
        total(F.when(other_counts.isNull(), trading_counts)).alias("unmatched_rows"),
        total(F.when(trading_counts.isNull(), other_counts)).alias("orphan_rows"),
        total(F.when(F.col(key).isNull(), other_counts)).alias("null_key_rows"),
        F.count_if(F.col(key).isNotNull() & (other_counts > 1)).alias("repeated_keys"),
        total(trading_counts * F.coalesce(other_counts, F.lit(1))).alias("joined_rows"),
    )


def repair_shipment_keys(logistics: DataFrame, trading: DataFrame) -> DataFrame:
    """Suggest a trading shipment for each logistics row with an unmatched ``shipment_id``.

    Matches on the numeric part of the ID first, then falls back to the sales order. Keys that match
    multiple shipments are ignored.
    """

    def build_unique_lookup(match_key: Column, name: str) -> DataFrame:
        return (
            trading.groupBy(match_key.alias(name))
            .agg(
                F.min("shipment_id").alias(f"by_{name}"),
                F.max("shipment_id").alias("last"),
            )
            .where(F.col(f"by_{name}") == F.col("last"))
            .drop("last")
        )

    unmatched_df = lookup_join(
        logistics, trading, ["shipment_id"], "left_anti", has_copies=True
    )
    numeric_id = id_number("shipment_id")
    repaired_df = orphans = materialize_summary(
        unmatched_df.select("shipment_id", "sales_order", numeric_id.alias("number"))
    )
    for name, match_key in {
        "number": numeric_id,
        "sales_order": empty_to_null("sales_order"),
    }.items():
        repaired_df = lookup_join(
            repaired_df, build_unique_lookup(match_key, name), [name], keys_from=orphans
        )
    matched_by = (
        F.when(F.col("by_number").isNotNull(), "number")
        .when(F.col("by_sales_order").isNotNull(), "sales_order")
        .otherwise("unmatched")
    )
    return repaired_df.select(
        "shipment_id",
        "sales_order",
        F.coalesce("by_number", "by_sales_order").alias("matched_shipment_id"),
        matched_by.alias("matched_by"),
    )
