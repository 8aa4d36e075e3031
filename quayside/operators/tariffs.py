"""Duty calculations using the official standard (MFN) and preferential (FTA) rate schedules.

Shipments use the current HS code from the product master; validity dates are ignored. A preferential
rate counts as claimed only if a certificate of origin is on file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.numeric import exact_sum, percent, rounded, total
from quayside.functions.text import empty_to_null, non_empty, null_to_empty
from quayside.operators.grain import deduplicate_shipments, join_logistics_flags
from quayside.operators.summaries import Metrics, aggregate_metrics
from quayside.scaling.joins import lookup_join, pairing_join, weighted_join, with_weight
from quayside.scaling.ranking import filter_by_rank_range
from quayside.scaling.sizing import broadcast_if_small
from quayside.sources.workspace import materialize

MFN_KEY = ["destination_country", "hs_code"]
FTA_KEY = ["country_of_origin", *MFN_KEY]

UNKNOWN_CODE = "Unknown (No HS Code)"


def with_hs_code(shipments: DataFrame, product_master: DataFrame) -> DataFrame:
    """Add ``hs_code`` from the product master; null if the material is missing or its code is empty."""
    hs_codes = product_master.select(
        "material_code", empty_to_null("commodity_code_hs").alias("hs_code")
    )
    return lookup_join(shipments, hs_codes, ["material_code"])


def with_standard_rate(shipments: DataFrame, mfn_rates: DataFrame) -> DataFrame:
    """Add the standard rate for ``destination_country`` and ``hs_code``, null if there is none."""
    return lookup_join(shipments, mfn_rates, MFN_KEY)


def with_scheduled_rates(
    trading: DataFrame,
    product_master: DataFrame,
    mfn_rates: DataFrame,
    fta_rates: DataFrame,
) -> DataFrame:
    """Add the destination country, HS code, MFN and FTA rates, and FTA scheme to each trading row."""
    with_destination = trading.withColumn(
        "destination_country", F.col("discharge_port_country")
    )
    with_mfn_rate = with_standard_rate(
        with_hs_code(with_destination, product_master), mfn_rates
    )
    return lookup_join(with_mfn_rate, fta_rates, FTA_KEY, keys_from=trading)


def lookup_tariffs(
    trading: DataFrame,
    product_master: DataFrame,
    logistics: DataFrame,
    mfn_rates: DataFrame,
    fta_rates: DataFrame,
    *,
    weighted: bool = False,
) -> DataFrame:
    """Add rates, the certificate flag and ``is_fta_available`` to trading rows. Duplicate join keys fan out.

    If only totals are needed, set ``weighted`` to collapse identical rows into one with a ``weight``.
    """
    join_fn = weighted_join if weighted else pairing_join
    certificates = logistics.select("shipment_id", "certificate_of_origin_flag")
    with_certificates = join_fn(
        trading, certificates, "shipment_id", keys_from=(trading, logistics)
    )
    return with_tariffs(with_certificates, product_master, mfn_rates, fta_rates)


def with_tariffs(
    shipments: DataFrame,
    product_master: DataFrame,
    mfn_rates: DataFrame,
    fta_rates: DataFrame,
) -> DataFrame:
    """Add the :func:`lookup_tariffs` columns to trading rows already joined to their certificate flags."""
    has_hs_code = F.col("hs_code").isNotNull()
    has_fta_rate = F.col("preferential_duty_rate_pct").isNotNull()
    availability = (
        F.when(~has_hs_code, UNKNOWN_CODE).when(has_fta_rate, "Yes").otherwise("No")
    )
    return with_scheduled_rates(
        shipments, product_master, mfn_rates, fta_rates
    ).withColumns(
        {
            "hs_code": null_to_empty("hs_code"),
            "hs_code_known": has_hs_code,
            "coo_present": trade.is_on_file("certificate_of_origin"),
            "fta_rate_found": has_fta_rate,
            "is_fta_available": availability,
        }
    )


def with_duty_paid(shipment_tariffs: DataFrame) -> DataFrame:
    """Add ``duty_paid_usd`` at the applicable rate; null if that rate is unknown."""
    is_claimed = F.col("fta_rate_found") & F.col("coo_present")
    rate = F.when(is_claimed, F.col("preferential_duty_rate_pct")).otherwise(
        F.col("standard_duty_rate_pct")
    )
    return shipment_tariffs.withColumn("duty_paid_usd", rounded(trade.duty_at(rate)))


def with_missed_saving(shipment_tariffs: DataFrame) -> DataFrame:
    """Add the missed saving (possibly negative) where an FTA rate is available but unclaimed, otherwise 0."""
    is_unclaimed = F.col("fta_rate_found") & ~F.col("coo_present")
    saving = F.when(is_unclaimed, rounded(trade.preference_saving())).otherwise(0.0)
    return shipment_tariffs.withColumn("saving_opportunity_usd", saving)


def build_fta_optimization_detail(shipment_tariffs: DataFrame) -> DataFrame:
    """Return the rates, duty paid and missed saving for each row from :func:`lookup_tariffs`."""
    return with_missed_saving(with_duty_paid(shipment_tariffs)).select(
        "shipment_id",
        "contract_ref",
        "product",
        "country_of_origin",
        "destination_country",
        "hs_code",
        "standard_duty_rate_pct",
        "preferential_duty_rate_pct",
        "duty_paid_usd",
        "is_fta_available",
        "saving_opportunity_usd",
    )


def optimization_metrics(weight: Column, unclaimed: Column) -> Metrics:
    """Return the FTA optimization aggregate expressions for rows with both rates and ``hs_code_known``.

    ``weight`` is the number of shipments a row represents; ``unclaimed`` is how many made no FTA claim.
    """
    saving = rounded(trade.preference_saving())
    return {
        "total_saving_opportunity_usd": rounded(exact_sum(saving, unclaimed)),
        "shipments_with_missed_saving": total(F.when(saving > 0, unclaimed)),
        "shipments_fta_available": total(
            F.when(F.col("preferential_duty_rate_pct").isNotNull(), weight)
        ),
        "shipments_unknown_hs": total(F.when(~F.col("hs_code_known"), weight)),
    }


def compute_fta_optimization_kpis(shipment_tariffs: DataFrame) -> DataFrame:
    """Aggregate weighted or unweighted :func:`lookup_tariffs` output into a single row of KPIs."""
    weight = F.col("weight")
    return aggregate_metrics(
        with_weight(shipment_tariffs),
        optimization_metrics(weight, F.when(~F.col("coo_present"), weight)),
    )


def compute_fta_scheme_utilisation(
    shipments: DataFrame, logistics: DataFrame
) -> DataFrame:
    """Aggregate eligible shipments, claims, and realised and missed savings by FTA scheme and month.

    ``shipments`` is the output of :func:`with_scheduled_rates`. A shipment is eligible if it has both rates.
    """
    eligible = shipments.dropna(
        subset=["standard_duty_rate_pct", "preferential_duty_rate_pct"]
    )
    savings = eligible.withColumn("saving", trade.preference_saving())
    is_claimed = F.col("coo_on_file")
    return (
        join_logistics_flags(savings, logistics)
        .groupBy("fta_scheme", "shipment_month")
        .agg(
            F.count("*").alias("eligible"),
            F.count_if(is_claimed).alias("claimed"),
            percent(F.count_if(is_claimed), F.count("*")).alias("utilisation_pct"),
            total(F.when(is_claimed, F.col("saving"))).alias("saved_usd"),
            total(F.when(~is_claimed, F.col("saving"))).alias("missed_usd"),
        )
    )


def find_suspect_preferential_rates(
    shipments: DataFrame, logistics: DataFrame
) -> DataFrame:
    """Find preferential rates in use that exceed the standard rate or have no matching standard rate.

    ``shipments`` is the output of :func:`with_scheduled_rates`. ``overpaid_usd`` is the duty paid on claims
    in excess of the standard duty. Cancelled shipments are excluded.
    """
    mfn_rate = F.col("standard_duty_rate_pct")
    fta_rate = F.col("preferential_duty_rate_pct")
    issue = F.when(mfn_rate.isNull(), "no_standard_rate").when(
        fta_rate > mfn_rate, "above_standard"
    )
    suspect_shipments = shipments.where(
        ~trade.is_cancelled() & fta_rate.isNotNull() & issue.isNotNull()
    )
    overpaid_duty = F.when(F.col("coo_on_file"), -rounded(trade.preference_saving()))
    return (
        join_logistics_flags(suspect_shipments, logistics)
        .groupBy(*FTA_KEY, "fta_scheme", issue.alias("issue"), mfn_rate, fta_rate)
        .agg(
            F.count("*").alias("shipments"),
            F.count_if("coo_on_file").alias("claimed"),
            rounded(exact_sum(overpaid_duty)).alias("overpaid_usd"),
        )
    )


def find_unsupported_claims(
    shipments: DataFrame,
    freight_cost: DataFrame,
    logistics: DataFrame,
    fta_rates: DataFrame,
) -> DataFrame:
    """Find shipments quoted a preferential rate they do not qualify for, with the duty customs could demand.

    ``shipments`` is the output of :func:`with_scheduled_rates`. ``reason`` is the first matching condition: no
    agreement between origin and destination, no HS code, an HS code the agreement does not cover, or no certificate
    on file. If a shipment has multiple quotes, the lowest rate is used. Cancelled shipments are excluded.
    """
    mfn_rate = F.col("standard_duty_rate_pct")
    fta_rate = F.col("preferential_duty_rate_pct")
    quotes = (
        freight_cost.where(trade.has_scheme() & (fta_rate < mfn_rate))
        .groupBy("shipment_id")
        .agg(F.min(fta_rate).alias("quoted_rate_pct"))
    )
    lane_key = ["country_of_origin", "destination_country"]
    agreements = fta_rates.select(
        *lane_key, F.lit(True).alias("has_agreement")
    ).distinct()
    reason = (
        F.when(F.col("has_agreement").isNull(), "origin")
        .when(F.col("hs_code").isNull(), "no_hs_code")
        .when(fta_rate.isNull(), "not_covered")
        .when(~F.col("coo_on_file"), "no_certificate")
    )
    duty_at_risk = rounded(
        (mfn_rate - F.col("quoted_rate_pct")) / 100 * F.col("invoice_amount_usd")
    )
    return (
        join_logistics_flags(
            lookup_join(shipments.where(~trade.is_cancelled()), agreements, lane_key),
            logistics,
        )
        .join(quotes, "shipment_id")
        .where(reason.isNotNull())
        .select(
            "shipment_id",
            *FTA_KEY,
            reason.alias("reason"),
            "quoted_rate_pct",
            mfn_rate.alias("standard_rate_pct"),
            duty_at_risk.alias("duty_at_risk_usd"),
        )
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest standard rate per destination and HS code by ``landed_at``, then file, then line."""
    newest_first = [
        F.desc("landed_at"),
        F.desc("file_name"),
        F.desc("line_no"),
        F.desc("line_id"),
    ]
    return filter_by_rank_range(revisions, MFN_KEY, newest_first).select(
        *MFN_KEY, "standard_duty_rate_pct"
    )


def compute_rate_changes(mfn_rates: DataFrame, revised_rates: DataFrame) -> DataFrame:
    """Return the final rate, previous rate and upsert ``outcome`` for each key in either schedule."""
    previous_rates = mfn_rates.select(
        *MFN_KEY,
        F.col("standard_duty_rate_pct").alias("previous_rate_pct"),
        F.lit(True).alias("listed"),
    )
    final_rate = F.coalesce("standard_duty_rate_pct", "previous_rate_pct")
    outcome = (
        F.when(F.col("listed").isNull(), "inserted")
        .when(F.equal_null(final_rate, "previous_rate_pct"), "unchanged")
        .otherwise("updated")
    )
    return previous_rates.join(revised_rates, MFN_KEY, "full").select(
        *MFN_KEY,
        final_rate.alias("standard_duty_rate_pct"),
        "previous_rate_pct",
        outcome.alias("outcome"),
    )


def compute_tariff_change_impact(
    trading: DataFrame,
    product_master: DataFrame,
    logistics: DataFrame,
    changed_rates: DataFrame,
    fta_rates: DataFrame,
) -> DataFrame:
    """Sum duty on open shipments by destination, before and after the changes from :func:`compute_rate_changes`.

    Shipments that claim a preferential rate are excluded because they do not pay the standard rate.
    """
    old_rate = F.col("previous_rate_pct")
    new_rate = F.col("standard_duty_rate_pct")
    open_shipments = with_scheduled_rates(
        trading.where(trade.is_open()), product_master, changed_rates, fta_rates
    )
    is_claimed = F.col("preferential_duty_rate_pct").isNotNull() & F.col("coo_on_file")
    return (
        join_logistics_flags(
            open_shipments.where(old_rate.isNotNull() & new_rate.isNotNull()), logistics
        )
        .where(~is_claimed)
        .groupBy("destination_country")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(old_rate != new_rate).alias("changed_shipments"),
            total(trade.duty_at(old_rate)).alias("duty_before_usd"),
            total(trade.duty_at(new_rate)).alias("duty_after_usd"),
        )
    )


def tariff_coverage(
    trading: DataFrame,
    product_master: DataFrame,
    mfn_rates: DataFrame,
    fta_rates: DataFrame,
    origin: str = policy.HOME_ORIGIN,
) -> DataFrame:
    """Return the FTA scheme, rate availability and shipment count for each destination and HS code.

    Destinations and HS codes are bounded dimensions, so their cross join does not grow with shipment volume.
    """
    shipments = trading.select(
        "shipment_id",
        "material_code",
        F.col("discharge_port_country").alias("destination_country"),
    ).where(non_empty("destination_country"))
    shipment_counts = materialize(
        with_hs_code(deduplicate_shipments(shipments), product_master)
        .groupBy(MFN_KEY)
        .agg(F.count("*").alias("shipments"))
    )
    origin_fta_rates = fta_rates.where(F.col("country_of_origin") == origin)
    schemes = origin_fta_rates.groupBy("destination_country").agg(
        F.min(empty_to_null("fta_scheme")).alias("fta_scheme")
    )
    hs_codes = product_master.select(F.col("commodity_code_hs").alias("hs_code")).where(
        non_empty("hs_code")
    )
    grid = (
        shipment_counts.select("destination_country")
        .distinct()
        .crossJoin(broadcast_if_small(hs_codes.distinct()))
    )
    return (
        with_standard_rate(grid, mfn_rates)
        .join(broadcast_if_small(origin_fta_rates.drop("fta_scheme")), MFN_KEY, "left")
        .join(broadcast_if_small(schemes), "destination_country", "left")
        .join(shipment_counts, MFN_KEY, "left")
        .select(
            *MFN_KEY,
            F.coalesce("fta_scheme", F.lit(policy.NO_SCHEME)).alias("fta_scheme"),
            F.col("standard_duty_rate_pct").isNotNull().alias("has_mfn_rate"),
            F.col("preferential_duty_rate_pct").isNotNull().alias("has_fta_rate"),
            F.coalesce("shipments", F.lit(0)).alias("shipments"),
        )
    )
