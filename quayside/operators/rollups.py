"""Serving-layer aggregates over all trading rows, including duplicates and cancelled shipments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import is_month, month_label, month_number
from quayside.functions.numeric import (
    decimal_sum_to_double,
    exact_sum,
    to_ledger_decimal,
    rounded,
    decimal_sum,
    merge_decimal_sums,
    total,
)
from quayside.scaling.joins import isin_null_safe
from quayside.scaling.ranking import cumulative_window
from quayside.scaling.sizing import find_hot_keys, repartition_by_row_count

# Maps each cube dimension to the bit it sets in the grouping ID (``rolled_up``) when it is rolled up.
CUBE_BITS = {
    "shipment_month": 8,
    "product": 4,
    "discharge_port_country": 2,
    "incoterms": 1,
}
_ALL_ROLLED_UP = sum(CUBE_BITS.values())

# Every grouping set is a prefix of one of these six sort orders.
_CUBE_ORDERS = (
    ("shipment_month", "product", "discharge_port_country", "incoterms"),
    ("product", "discharge_port_country", "incoterms"),
    ("discharge_port_country", "incoterms", "shipment_month"),
    ("incoterms", "shipment_month", "product"),
    ("shipment_month", "discharge_port_country"),
    ("product", "incoterms"),
)

FLOW_KEY = ["material_code", "country_of_origin", "discharge_port"]

# HyperLogLog sketches with 2**13 registers: at most 8 kB each, with a standard error of about 1%.
_SKETCH_SIZE_LOG2 = 13
_SKETCH_COLUMNS = {"contracts": "contract_ref", "counterparties": "counterparty_id"}


def trade_cube(trading: DataFrame) -> DataFrame:
    """Build a cube of row count, exact distinct contract count, quantity and value over four dimensions.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension. ``cube`` with a distinct
    count would shuffle every contract sixteen times. Instead, each contract is counted in only one cell per
    group, making the counts additive. Only the cells are exploded, and they do not grow with trade volume.
    This sorts a contract's cells in one task, so hot keys use a regular aggregation to avoid skew.
    A task buffers its cells once for each of six sorts, so the partition count scales with the row count.
    """
    measure_cols = ("quantity_mt", "invoice_amount_usd")
    sum_exprs = [
        F.sum("shipments").alias("shipments"),
        *[merge_decimal_sums(name).alias(name) for name in measure_cols],
    ]
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_BITS.items()
    }

    def aggregate_contract_cells(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("contract_ref", *CUBE_BITS)
        return grouped.agg(
            F.count("*").alias("shipments"),
            *[decimal_sum(name).alias(name) for name in measure_cols],
        )

    hot_keys = find_hot_keys(trading, "contract_ref")
    non_skewed_rows = repartition_by_row_count(
        trading.where(~isin_null_safe("contract_ref", hot_keys)), "contract_ref"
    )
    contract_counts = F.array(
        *[
            F.count_if(f"first_{grouping_id}")
            for grouping_id in range(_ALL_ROLLED_UP + 1)
        ]
    )
    partial_aggs = (
        _mark_first_cells(aggregate_contract_cells(non_skewed_rows))
        .groupBy(*CUBE_BITS)
        .agg(contract_counts.alias("credits"), *sum_exprs)
        .select(
            *CUBE_BITS,
            "shipments",
            *measure_cols,
            F.posexplode("credits").alias("rolled_up", "contracts"),
        )
        .withColumns(masked_dims)
    )
    if hot_keys:
        hot_key_aggs = (
            aggregate_contract_cells(
                trading.where(isin_null_safe("contract_ref", hot_keys))
            )
            .withColumn(
                "rolled_up", F.explode(F.sequence(F.lit(0), F.lit(_ALL_ROLLED_UP)))
            )
            .withColumns(masked_dims)
            .groupBy("contract_ref", "rolled_up", *CUBE_BITS)
            .agg(F.lit(1).alias("contracts"), *sum_exprs)
        )
        partial_aggs = partial_aggs.unionByName(hot_key_aggs.drop("contract_ref"))
    return (
        partial_aggs.groupBy("rolled_up", *CUBE_BITS)
        .agg(sum_exprs[0], F.sum("contracts").alias("contracts"), *sum_exprs[1:])
        .withColumns(
            {name: rounded(decimal_sum_to_double(F.col(name))) for name in measure_cols}
        )
    )


def _mark_first_cells(contract_cells: DataFrame) -> DataFrame:
    """Add a ``first_<grouping_id>`` flag per grouping set, marking a contract's first cell in each group."""
    for sort_cols in _CUBE_ORDERS:
        contract_window = Window.partitionBy("contract_ref").orderBy(*sort_cols)
        grouping_id = _ALL_ROLLED_UP
        is_first = F.row_number().over(contract_window) == 1
        flags = {f"first_{grouping_id}": is_first}
        for name in sort_cols:
            grouping_id -= CUBE_BITS[name]
            is_first = is_first | ~F.equal_null(
                F.col(name), F.lag(name).over(contract_window)
            )
            flags[f"first_{grouping_id}"] = is_first
        contract_cells = contract_cells.withColumns(flags)
    return contract_cells


def compute_monthly_product_trend(trading: DataFrame) -> DataFrame:
    """Compute each product's monthly value from its first month to its last, filling gaps with zero."""
    monthly_totals = (
        trading.where(F.col("product").isNotNull() & is_month("shipment_month"))
        .groupBy("product", "shipment_month")
        .agg(
            F.count("*").alias("rows"),
            rounded(exact_sum("invoice_amount_usd")).alias("value"),
        )
        .withColumn("traded_month", month_number("shipment_month"))
    )
    month = F.col("month")
    traded_month = F.col("traded_month")
    value = F.col("value_usd")
    product_window = Window.partitionBy("product")
    gap_end_month = F.lead(traded_month).over(product_window.orderBy(traded_month)) - 1
    gap_filled_totals = (
        monthly_totals.withColumn("until", F.coalesce(gap_end_month, traded_month))
        .withColumn("month", F.explode(F.sequence(traded_month, "until")))
        .withColumn(
            "shipments", F.when(month == traded_month, F.col("rows")).otherwise(0)
        )
        .withColumn(
            "value_usd", F.when(month == traded_month, F.col("value")).otherwise(0.0)
        )
    )
    ytd_window = cumulative_window(
        Window.partitionBy("product", F.floor(month / 12)).orderBy(month)
    )
    return gap_filled_totals.select(
        "product",
        month_label(month).alias("shipment_month"),
        "shipments",
        value,
        F.lag(value, 1).over(product_window.orderBy(month)).alias("previous_month_usd"),
        F.lag(value, 12).over(product_window.orderBy(month)).alias("previous_year_usd"),
        rounded(F.sum(to_ledger_decimal(value)).over(ytd_window)).alias(
            "year_to_date_usd"
        ),
    )


def find_frequent_flows(trading: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (material, origin, port) flows with at least ``min_share`` of the rows across all flows.

    Flow cardinality is bounded by three reference lists, so exact counts take no more space than a sketch.
    """
    flows = (
        trading.dropna(subset=FLOW_KEY)
        .groupBy(FLOW_KEY)
        .agg(F.count("*").alias("shipments"))
    )
    return flows.where(
        F.col("shipments") >= flows.agg(F.sum("shipments")).scalar() * min_share
    )


def trader_sketches(trading: DataFrame) -> DataFrame:
    """Build row counts and mergeable HLL sketches of contracts and counterparties by destination and month."""
    group_cols = ["discharge_port_country", "shipment_month"]
    # Prefix every ID because HLL sketches ignore empty strings.
    sketches = [
        F.hll_sketch_agg(F.concat(F.lit("#"), column), _SKETCH_SIZE_LOG2).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return (
        trading.dropna(subset=group_cols)
        .groupBy(group_cols)
        .agg(F.count("*").alias("shipments"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct contracts and counterparties by destination and month, by destination, and overall."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    ]

    def aggregate_at_grain(grain: str, *group_cols: str) -> DataFrame:
        counts = sketches.groupBy(*group_cols).agg(
            total("shipments").alias("shipments"), *estimates
        )
        return counts.select(F.lit(grain).alias("grain"), "*")

    return (
        aggregate_at_grain("month", "discharge_port_country", "shipment_month")
        .unionByName(
            aggregate_at_grain("destination", "discharge_port_country"),
            allowMissingColumns=True,
        )
        .unionByName(aggregate_at_grain("all"), allowMissingColumns=True)
    )
