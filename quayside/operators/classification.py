"""HS code governance. ``product_hs`` is the silver product table."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions.columns import is_true, named_struct
from quayside.functions.dates import parse_date
from quayside.functions.numeric import exact_sum, percent, rounded
from quayside.functions.text import non_empty, null_to_empty
from quayside.operators.grain import deduplicate_shipments
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    combine_summaries,
    aggregate_metrics,
    summarise,
)
from quayside.operators.tariffs import with_hs_code, with_standard_rate
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import cumulative_window


def _trades_missing_hs_code(trading: DataFrame, product_hs: DataFrame) -> DataFrame:
    unclassified_products = product_hs.where(~F.col("has_hs_code"))
    return lookup_join(trading, unclassified_products, ["product"], "left_semi")


def _tons_by_product() -> Breakdown:
    return Breakdown("product", {"quantity_mt": rounded(exact_sum("quantity_mt"), 1)})


def governance_summary(trading: DataFrame, product_hs: DataFrame) -> DataFrame:
    """Return the coverage metrics and the traded volumes missing an HS code as one nested row."""
    unclassified_trades = _trades_missing_hs_code(trading, product_hs)
    volumes = summarise(
        unclassified_trades, high_volume_products_missing_hs=_tons_by_product()
    )
    return combine_summaries(hs_kpis(product_hs), volumes)


def coverage_figures() -> Metrics:
    """Return metrics for coverage, missing codes and expired codes, counted by material rather than volume."""
    return {
        "hs_coverage_pct": rounded(percent(F.count_if("has_hs_code"), F.count("*")), 1),
        "products_missing_hs": F.count_if(~F.col("has_hs_code")),
        "products_hs_expired": F.count_if("hs_expired"),
    }


def hs_kpis(product_hs: DataFrame) -> DataFrame:
    """Aggregate :func:`coverage_figures` into a single row."""
    return aggregate_metrics(product_hs, coverage_figures())


def volume_missing_hs(trading: DataFrame, product_hs: DataFrame) -> DataFrame:
    """Sum traded tons for each product name listed without a code in the master, with no minimum volume."""
    return _tons_by_product().of(_trades_missing_hs_code(trading, product_hs))


def hs_detail(product_hs: DataFrame) -> DataFrame:
    """Format every column as a display string, with nulls empty and booleans as True or False."""

    def format_value(column: Column, dtype: str) -> Column:
        return (
            F.when(column, "True").when(~column, "False")
            if dtype == "boolean"
            else column.cast("string")
        )

    return product_hs.withColumns(
        {
            name: null_to_empty(format_value(F.col(name), dtype))
            for name, dtype in product_hs.dtypes
        }
    )


def validity_windows(
    product_master: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Return the distinct validity windows of each material's codes, with both bounds inclusive.

    A null ``valid_to`` is open-ended. ``is_current`` marks the windows present in the product master.
    """
    classifications = product_master.withColumn("is_current", F.lit(True)).unionByName(
        product_history.withColumn("is_current", F.lit(False))
    )
    return (
        classifications.where(non_empty("commodity_code_hs"))
        .groupBy(
            "material_code",
            F.col("commodity_code_hs").alias("hs_code"),
            parse_date("hs_valid_from").alias("valid_from"),
            parse_date("hs_valid_to").alias("valid_to"),
        )
        .agg(F.bool_or("is_current").alias("is_current"))
        .where(F.col("valid_from") <= F.coalesce("valid_to", "valid_from"))
    )


def hs_validity_gaps(windows: DataFrame, as_of: date = policy.AS_OF_DATE) -> DataFrame:
    """Find the gaps and overlaps in each material's validity windows, up to ``as_of``.

    Uses a sweep line over the window boundaries instead of expanding to one row per day.
    """
    boundary_events = F.array(
        named_struct(first_day="valid_from", change=F.lit(1)),
        named_struct(first_day=F.date_add("valid_to", 1), change=F.lit(-1)),
    )
    by_day = Window.partitionBy("material_code").orderBy("first_day")
    valid_code_count = F.sum("change").over(cumulative_window(by_day))
    interval_end = F.date_sub(F.lead("first_day").over(by_day), 1)
    return (
        windows.select("material_code", F.inline(boundary_events))
        .where(F.col("first_day") <= F.lit(as_of))
        .groupBy("material_code", "first_day")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "issue",
            F.when(valid_code_count == 0, "gap").when(valid_code_count > 1, "overlap"),
        )
        .withColumn("issue_before", F.lag("issue").over(by_day))
        .where(~F.equal_null("issue", "issue_before"))
        .withColumn("last_day", F.coalesce(interval_end, F.lit(as_of)))
        .where(F.col("issue").isNotNull())
        .select("material_code", "first_day", "last_day", "issue")
        .withColumn("days", F.datediff("last_day", "first_day") + 1)
    )


def hs_code_at_shipment(
    trading: DataFrame,
    product_master: DataFrame,
    windows: DataFrame,
    mfn_rates: DataFrame,
) -> DataFrame:
    """Return each shipment's point-in-time and current HS codes, with the standard rate for each.

    The lookup date is the BL date, falling back to the contract date. Overlapping windows are resolved
    by latest start date, then presence in the product master, then lowest code.
    """
    shipments = deduplicate_shipments(
        trading.select(
            "shipment_id",
            "material_code",
            F.col("discharge_port_country").alias("destination_country"),
            F.coalesce(parse_date("bl_date"), parse_date("contract_date")).alias(
                "lookup_date"
            ),
        )
    )
    precedence = F.struct(
        -F.unix_date("valid_from"),
        ~F.col("is_current"),
        "hs_code",
        "valid_from",
        "valid_to",
    )
    windows_by_material = windows.groupBy("material_code").agg(
        F.sort_array(F.collect_list(precedence)).alias("windows")
    )
    lookup_date = F.col("lookup_date")
    matching_windows = F.filter(
        "windows",
        lambda window: lookup_date.between(
            window["valid_from"], F.coalesce(window["valid_to"], lookup_date)
        ),
    )
    with_windows = lookup_join(
        shipments, windows_by_material, ["material_code"], keys_from=trading
    )
    with_historical_code = with_windows.withColumn(
        "hs_code", F.get(matching_windows, 0)["hs_code"]
    ).drop("windows")
    with_historical_rate = with_standard_rate(
        with_historical_code, mfn_rates
    ).withColumnsRenamed(
        {"hs_code": "hs_code_then", "standard_duty_rate_pct": "rate_then_pct"}
    )
    return with_standard_rate(
        with_hs_code(with_historical_rate, product_master), mfn_rates
    ).select(
        "shipment_id",
        "lookup_date",
        "hs_code_then",
        F.col("hs_code").alias("hs_code_now"),
        is_true(F.col("hs_code_then") != F.col("hs_code")).alias("reclassified"),
        "rate_then_pct",
        F.col("standard_duty_rate_pct").alias("rate_now_pct"),
    )
