"""Validate source values against recomputed ones, and reconcile the source systems with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import equals, is_true, named_struct
from quayside.functions.dates import parse_date
from quayside.functions.numeric import exact_sum, percent, rounded, total
from quayside.functions.text import is_blank, non_empty
from quayside.operators.grain import deduplicate_shipments, get_distinct_freight_bills
from quayside.operators.tariffs import with_hs_code, with_standard_rate
from quayside.scaling.joins import lookup_join, pairing_join
from quayside.scaling.ranking import median_by
from quayside.scaling.sizing import materialize_summary


def compute_limit_utilisation(
    risk_position: DataFrame,
    trading: DataFrame,
    cap_pct: float = 140.0,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
) -> DataFrame:
    """Return the reported and recomputed limit utilisation of each position on an open contract."""
    open_contracts = trading.where(trade.is_open()).select("contract_ref").distinct()
    uncapped_pct = percent("open_position_usd", "limit_usd")
    # Avoid ``least``: it skips nulls, so a null utilisation would become the cap.
    recomputed_pct = rounded(
        F.when(uncapped_pct > cap_pct, cap_pct).otherwise(uncapped_pct), 1
    )
    return lookup_join(
        risk_position, open_contracts, ["contract_ref"], "left_semi"
    ).select(
        "contract_ref",
        F.col("limit_utilisation_pct").alias("stated_pct"),
        recomputed_pct.alias("recomputed_pct"),
        (~F.equal_null(recomputed_pct, "limit_utilisation_pct")).alias("differs"),
        trade.near_limit(limit_pct, recomputed_pct).alias("near_limit"),
    )


def find_position_gaps(risk_position: DataFrame, trading: DataFrame) -> DataFrame:
    """Return contracts whose open status differs between trading and the risk platform.

    An open contract with ``no_position`` can never trigger the limit factor of the risk score. A position
    on a ``closed_contract`` or an ``unknown_contract`` overstates the exposure.
    """
    contracts = (
        trading.where(trade.is_open())
        .select("shipment_id", "contract_ref", "invoice_amount_usd")
        .distinct()
        .unionByName(trading.select("contract_ref"), allowMissingColumns=True)
        .groupBy("contract_ref")
        .agg(
            F.count("shipment_id").alias("open_shipments"),
            rounded(exact_sum("invoice_amount_usd")).alias("open_value_usd"),
        )
    )
    positions = risk_position.groupBy("contract_ref").agg(
        F.max("open_position_usd").alias("open_position_usd"), F.lit(True).alias("held")
    )
    issue = (
        F.when(F.col("open_shipments").isNull(), "unknown_contract")
        .when(F.col("held") & (F.col("open_shipments") == 0), "closed_contract")
        .when(F.col("held").isNull() & (F.col("open_shipments") > 0), "no_position")
    )
    return (
        contracts.join(positions, "contract_ref", "full")
        .select(
            "contract_ref",
            issue.alias("issue"),
            *contracts.columns[1:],
            "open_position_usd",
        )
        .where(F.col("issue").isNotNull())
    )


def find_logistics_conflicts(logistics: DataFrame) -> DataFrame:
    """Return one row per shipment and conflicting logistics field, with its min and max values.

    Conflicting rows cause join fan-out in the reports and give a shipment multiple risk scores. Nulls
    are ignored.
    """
    fields = ("stage_gate", "lct_status", "sap_status", *policy.DOCUMENT_FLAGS)
    ranges = [
        named_struct(field=F.lit(name), lowest=F.min(name), highest=F.max(name))
        for name in fields
    ]
    conflicts = F.filter(
        F.array(*ranges), lambda bounds: bounds["lowest"] != bounds["highest"]
    )
    return (
        logistics.where(non_empty("shipment_id"))
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("logistics_rows"),
            F.when(F.count("*") > 1, conflicts).alias("conflicts"),
        )
        .select("shipment_id", "logistics_rows", F.inline("conflicts"))
    )


def reconcile_systems(trading: DataFrame, logistics: DataFrame) -> DataFrame:
    """Check each trading row against its logistics rows; the checks are null for unmatched rows.

    Both sides are projected before the join, so it carries booleans instead of the source strings.
    """
    status = F.col("status")
    trading_flags = trading.select(
        "shipment_id",
        F.when(status == "Fulfilled", "Delivered").otherwise(status).alias("status"),
        non_empty("bl_date").alias("bl_issued"),
        equals("mode_of_transport", "Sea").alias("by_sea"),
    )
    completion_matches_stage = equals("lct_status", "Complete") == equals(
        "stage_gate", policy.FINAL_STAGE
    )
    logistics_flags = logistics.select(
        "shipment_id",
        "sap_status",
        trade.is_on_file("bill_of_lading").alias("bl_on_file"),
        trade.is_required("certificate_of_origin").alias("coo_needed"),
        completion_matches_stage.alias("completion_ok"),
    )
    has_logistics = F.col("completion_ok").isNotNull()
    return pairing_join(trading_flags, logistics_flags, "shipment_id").select(
        "shipment_id",
        has_logistics.alias("has_logistics"),
        F.when(has_logistics, F.equal_null("status", "sap_status")).alias("status_ok"),
        (F.col("bl_issued") == F.col("bl_on_file")).alias("bl_ok"),
        (F.col("by_sea") == F.col("coo_needed")).alias("coo_ok"),
        "completion_ok",
    )


def reconcile_invoices(trading: DataFrame) -> DataFrame:
    """Compare each invoice amount with quantity times unit price."""
    expected_usd = rounded(F.col("quantity_mt") * F.col("price_usd_per_mt"))
    difference_usd = rounded(F.col("invoice_amount_usd") - expected_usd)
    match_status = (
        F.when(difference_usd == 0, "match")
        .when(difference_usd > 0, "over")
        .when(difference_usd < 0, "under")
        .otherwise("unknown")
    )
    return trading.select(
        "shipment_id",
        "invoice_amount_usd",
        expected_usd.alias("expected_usd"),
        difference_usd.alias("difference_usd"),
        match_status.alias("verdict"),
    )


def reconcile_duty_rates(
    freight_cost: DataFrame,
    trading: DataFrame,
    product_master: DataFrame,
    mfn_rates: DataFrame,
) -> DataFrame:
    """Aggregate mismatches between quoted and MFN duty rates, and their cost, by forwarder and destination."""
    bills = get_distinct_freight_bills(freight_cost, trading).withColumnsRenamed(
        {
            "standard_duty_rate_pct": "quoted_pct",
            "discharge_port_country": "destination_country",
        }
    )
    rate_diff_pct = F.col("quoted_pct") - F.col("standard_duty_rate_pct")
    error_usd = trade.duty_at(F.abs(rate_diff_pct))
    return (
        with_standard_rate(with_hs_code(bills, product_master), mfn_rates)
        .groupBy(
            "forwarding_agent",
            F.col("destination_country").alias("discharge_port_country"),
        )
        .agg(
            F.count("*").alias("bills"),
            F.count(rate_diff_pct).alias("comparable"),
            F.count_if(rate_diff_pct != 0).alias("differing"),
            total(F.when(rate_diff_pct > 0, error_usd)).alias("overstated_usd"),
            total(F.when(rate_diff_pct < 0, error_usd)).alias("understated_usd"),
        )
    )


def find_reused_letters_of_credit(trading: DataFrame) -> DataFrame:
    """Return LC numbers used by two or more contracts, excluding cancelled shipments."""
    lc_shipments = trading.where(~trade.is_cancelled() & ~is_blank("lc_number"))
    return (
        deduplicate_shipments(
            lc_shipments.withColumn("issued", parse_date("lc_issue_date"))
        )
        .groupBy("lc_number")
        .agg(
            F.count("*").alias("shipments"),
            F.count_distinct("contract_ref").alias("contracts"),
            F.count_distinct("counterparty_id").alias("counterparties"),
            total("invoice_amount_usd").alias("invoice_amount_usd"),
            F.min("issued").alias("first_issue_date"),
            F.max("issued").alias("last_issue_date"),
        )
        .where(F.col("contracts") > 1)
    )


def find_price_outliers(
    trading: DataFrame,
    min_ratio: float = 0.6,
    max_ratio: float = 1.4,
    min_group_size: int = 5,
) -> DataFrame:
    """Return shipments priced outside the allowed range around their material's exact median price."""
    price = F.col("price_usd_per_mt")
    shipment_prices = trading.where(
        F.col("material_code").isNotNull() & (price > 0)
    ).select("shipment_id", "material_code", price)
    price_counts = shipment_prices.distinct().groupBy("material_code", price).count()
    medians = median_by(price_counts, ["material_code"], "price_usd_per_mt")
    reference_prices = materialize_summary(
        medians.where(F.col("group_size") >= min_group_size)
    )
    ratio = price / F.col("median")
    return (
        lookup_join(shipment_prices, reference_prices, ["material_code"], "inner")
        .where(~is_true(ratio.between(min_ratio, max_ratio)))
        .select(
            *shipment_prices.columns,
            F.col("group_size").alias("peers"),
            F.col("median").alias("median_price"),
            ratio.alias("price_ratio"),
        )
        .distinct()
    )
