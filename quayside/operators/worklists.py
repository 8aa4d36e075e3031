"""Remediation worklists. Each shipment is counted once, and cancelled shipments are excluded."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import matching_condition_names
from quayside.functions.dates import parse_date
from quayside.functions.numeric import rounded, total
from quayside.functions.text import non_empty
from quayside.operators.grain import deduplicate_shipments, join_logistics_flags
from quayside.operators.risk import with_high_utilisation
from quayside.operators.shipments import exceeds_tolerance
from quayside.operators.silver import with_shipment_checks
from quayside.operators.tariffs import with_hs_code
from quayside.scaling.joins import lookup_join
from quayside.scaling.ranking import top_per_key


def build_exception_worklist(
    trading: DataFrame,
    logistics: DataFrame,
    product_master: DataFrame,
    risk_position: DataFrame,
    tolerance_pct: float = policy.QUANTITY_TOLERANCE_PCT,
    limit_pct: float = policy.NEAR_LIMIT_PCT,
) -> DataFrame:
    """Return one row per shipment and open exception, across all four source systems."""
    uncancelled = with_shipment_checks(trading.where(~trade.is_cancelled()))
    with_utilisation = with_high_utilisation(uncancelled, risk_position, limit_pct)
    commercial_checks = {
        "missing_bl": ~F.col("bl_available"),
        "quantity_variance": exceeds_tolerance(tolerance_pct),
        "late_lc": F.col("lc_backdated_vs_bl"),
        "missing_lc": trade.lacks_required_lc(),
        "no_hs_code": F.col("hs_code").isNull(),
        "near_limit": trade.near_limit(limit_pct),
    }
    checked = with_hs_code(with_utilisation, product_master).withColumns(
        commercial_checks
    )
    exceptions = {
        **{name: F.col(name) for name in commercial_checks},
        "no_logistics": ~F.col("tracked"),
        "delivered_not_closed": F.col("delivered_not_closed"),
    }
    return join_logistics_flags(checked, logistics).select(
        "shipment_id",
        F.explode(matching_condition_names(exceptions)).alias("exception"),
        "contract_ref",
        "profit_center",
        "invoice_amount_usd",
    )


def build_coo_recovery_worklist(
    shipment_rates: DataFrame, logistics: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` shipments per destination by duty recoverable with a certificate of origin.

    ``shipment_rates`` comes from :func:`quayside.operators.tariffs.with_scheduled_rates`.
    """
    candidates = shipment_rates.withColumn(
        "saving_usd", rounded(trade.preference_saving())
    ).where(~trade.is_cancelled() & (F.col("saving_usd") > 0))
    unclaimed = join_logistics_flags(candidates, logistics).where(~F.col("coo_on_file"))
    order = [F.desc("saving_usd"), "shipment_id"]
    return top_per_key(
        unclaimed, ["destination_country"], order, k, "saving_rank"
    ).select(
        "destination_country",
        "saving_rank",
        "shipment_id",
        "counterparty_name",
        "hs_code",
        "fta_scheme",
        "saving_usd",
    )


def build_hs_reclassification_worklist(
    trading: DataFrame,
    product_master: DataFrame,
    as_of: date = policy.AS_OF_DATE,
    notice_days: int = 90,
) -> DataFrame:
    """Aggregate trade exposure for each material that is unlisted or has a missing, expired or expiring HS code."""
    master = product_master.select(
        "material_code",
        "product",
        parse_date("hs_valid_to").alias("hs_valid_to"),
        non_empty("commodity_code_hs").alias("coded"),
    )
    issue = (
        F.when(F.col("coded").isNull(), "unlisted")
        .when(~F.col("coded"), "uncoded")
        .when(F.col("hs_valid_to") < F.lit(as_of), "expired")
        .when(
            F.col("hs_valid_to") <= F.lit(as_of + timedelta(days=notice_days)),
            "expiring",
        )
    )

    def find_hs_issues(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, master, ["material_code"])
        return joined.withColumn("issue", issue).where(F.col("issue").isNotNull())

    # The first lookup filters out valid materials before the shuffle; the second restores the product attributes.
    uncancelled = trading.where(
        ~trade.is_cancelled() & F.col("material_code").isNotNull()
    )
    exposure = (
        deduplicate_shipments(find_hs_issues(uncancelled.drop("product")))
        .groupBy("material_code")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(trade.is_open()).alias("open_shipments"),
            total("quantity_mt").alias("quantity_mt"),
            total("invoice_amount_usd").alias("invoice_amount_usd"),
        )
    )
    return find_hs_issues(exposure).select(
        "material_code", "issue", "product", "hs_valid_to", *exposure.columns[1:]
    )
