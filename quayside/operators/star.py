"""Star schema with shipment, document and exposure fact tables and three dimensions.

Surrogate keys are hashes of the natural keys. Facts and dimensions can therefore compute them
independently, without a join or sequence, and keys are stable across builds.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions.dates import parse_date
from quayside.functions.numeric import exact_sum, rounded
from quayside.functions.trade import duty_at
from quayside.operators.grain import deduplicate_shipments
from quayside.scaling.joins import distinct_by_key, lookup_join, pairing_join
from quayside.sources.tables import Tables

NATURAL_KEYS = {
    "product_key": ("material_code",),
    "counterparty_key": ("counterparty_id", "counterparty_name", "broker"),
    "logistics_key": (
        "load_port",
        "discharge_port",
        "vessel",
        "incoterm",
        "payment_term",
        "mode_of_transport",
    ),
}


def _key(name: str) -> Column:
    """Hash the natural key columns, length-prefixing each so that nulls and separators are unambiguous."""
    parts = [
        F.coalesce(
            F.concat(F.octet_length(part).cast("string"), F.lit(":"), part), F.lit("-")
        )
        for part in NATURAL_KEYS[name]
    ]
    return F.md5(F.concat(*parts)).alias(name)


def _standardise_column_names(trading: DataFrame) -> DataFrame:
    return trading.withColumnsRenamed(
        {"incoterms": "incoterm", "payment_terms_id": "payment_term"}
    )


def _build_dimension(df: DataFrame, key: str) -> DataFrame:
    return df.select(*NATURAL_KEYS[key]).distinct().select(_key(key), "*")


def build_product_dimension(trading: DataFrame, product_master: DataFrame) -> DataFrame:
    """Build the product dimension from both the master and trading, so unlisted materials also resolve."""
    master = product_master.select(
        "material_code",
        "product",
        "product_group",
        F.col("commodity_code_hs").alias("hs_code"),
        parse_date("hs_valid_from").alias("hs_valid_from"),
        parse_date("hs_valid_to").alias("hs_valid_to"),
    )
    materials = trading.select("material_code").union(master.select("material_code"))
    dimension = _build_dimension(materials, "product_key").join(
        master, "material_code", "left"
    )
    return dimension.select("product_key", *master.columns)


def build_counterparty_dimension(trading: DataFrame) -> DataFrame:
    """Return one row per distinct combination of buyer ID, buyer name and broker."""
    return _build_dimension(trading, "counterparty_key")


def build_logistics_dimension(trading: DataFrame) -> DataFrame:
    """Return one row per distinct combination of ports, vessel, terms and mode of transport."""
    return _build_dimension(_standardise_column_names(trading), "logistics_key")


def build_shipment_fact(trading: DataFrame, freight_cost: DataFrame) -> DataFrame:
    """Return one row per shipment, with freight and duty summed over its distinct bills.

    ``date_key`` is the contract date as a yyyyMMdd integer. Costs are null if nothing was billed.
    """

    def sum_or_null(amount: Column) -> Column:
        return F.when(F.count(amount) > 0, exact_sum(rounded(amount)))

    contract_date = parse_date("contract_date")
    shipments = _standardise_column_names(trading).select(
        "shipment_id",
        "contract_ref",
        "sales_order",
        *map(_key, NATURAL_KEYS),
        (
            F.year(contract_date) * 10_000
            + F.month(contract_date) * 100
            + F.day(contract_date)
        ).alias("date_key"),
        parse_date("bl_date").alias("bl_date"),
        "quantity_mt",
        "invoice_amount_usd",
    )
    freight = sum_or_null(F.col("freight_cost_usd_per_mt") * F.col("quantity_mt"))
    duty = sum_or_null(duty_at("standard_duty_rate_pct"))
    bills = distinct_by_key(freight_cost, "shipment_id", keys_from=freight_cost).drop(
        "contract_ref"
    )
    return (
        pairing_join(
            deduplicate_shipments(shipments),
            bills,
            "shipment_id",
            keys_from=(None, freight_cost),
        )
        .groupBy(shipments.columns)
        .agg(freight.alias("freight_cost_usd"), duty.alias("duty_cost_usd"))
    )


def build_document_fact(logistics: DataFrame) -> DataFrame:
    """The distinct document states that logistics reports per shipment."""
    return logistics.select(
        "shipment_id", *policy.DOCUMENT_FLAGS, "ocr_confidence_pct"
    ).distinct()


def build_exposure_fact(risk_position: DataFrame) -> DataFrame:
    """Return one risk position per contract."""
    return risk_position.select(
        "contract_ref",
        "product",
        "open_position_usd",
        "mark_to_market_usd",
        "var_usd",
        "limit_utilisation_pct",
    ).distinct()


def build_star_schema(tables: Tables) -> dict[str, DataFrame]:
    """Build all six dimension and fact tables, keyed by table name."""
    return {
        "dim_product": build_product_dimension(tables.trading, tables.product_master),
        "dim_counterparty": build_counterparty_dimension(tables.trading),
        "dim_logistics": build_logistics_dimension(tables.trading),
        "fact_shipment": build_shipment_fact(tables.trading, tables.freight_cost),
        "fact_document": build_document_fact(tables.logistics),
        "fact_exposure": build_exposure_fact(tables.risk_position),
    }


def denormalise_shipments(star: Mapping[str, DataFrame]) -> DataFrame:
    """Join the shipment fact from :func:`build_star_schema` to its three dimensions."""
    joined = fact = star["fact_shipment"]
    for name in ("product", "counterparty", "logistics"):
        joined = lookup_join(
            joined, star[f"dim_{name}"], [f"{name}_key"], "inner", keys_from=fact
        )
    return joined.select(
        "shipment_id",
        "contract_ref",
        "sales_order",
        *NATURAL_KEYS,
        "material_code",
        "hs_code",
        *NATURAL_KEYS["counterparty_key"],
        *NATURAL_KEYS["logistics_key"],
        "bl_date",
        "quantity_mt",
        "invoice_amount_usd",
        "freight_cost_usd",
        "duty_cost_usd",
    )
