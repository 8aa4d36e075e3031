"""The silver layer: extracts with standardised column names, parsed dates and derived flags.

Rows are neither filtered nor deduplicated, except in the counterparty table. Flags are never null.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import policy
from quayside.functions.columns import is_true
from quayside.functions.dates import parse_date
from quayside.functions.numeric import percent, rounded
from quayside.functions.text import non_empty
from quayside.functions.trade import is_on_file


def build_silver_contract(trading: DataFrame) -> DataFrame:
    """Select the contract terms of each trading row."""
    return trading.select(
        "contract_ref",
        "contract_date",
        "profit_center",
        "counterparty_id",
        "counterparty_name",
        "broker",
        F.col("incoterms").alias("incoterm"),
        F.col("payment_terms_id").alias("payment_term"),
        "status",
    )


def build_silver_shipment(trading: DataFrame) -> DataFrame:
    """Select the shipment columns of each trading row and apply :func:`with_shipment_checks`."""
    shipment = trading.select(
        "shipment_id",
        "contract_ref",
        "sales_order",
        "material_code",
        "product",
        "quantity_mt",
        "load_port",
        "discharge_port",
        "discharge_port_country",
        "mode_of_transport",
        "vessel",
        "shipment_month",
        "bl_date",
        "bl_quantity_mt",
        "lc_number",
        "lc_issue_date",
    )
    return with_shipment_checks(shipment)


def with_shipment_checks(trading: DataFrame) -> DataFrame:
    """Parse the BL and LC dates and add document availability, quantity variance and LC timing."""
    parsed_trading = trading.withColumns(
        {name: parse_date(name) for name in ("bl_date", "lc_issue_date")}
    )
    return with_lc_bl_timing(
        quantity_variance(with_document_availability(parsed_trading))
    )


def with_document_availability(shipment: DataFrame) -> DataFrame:
    """Flag whether the BL date and LC number are present. A whitespace-only LC number counts as present."""
    return shipment.withColumns(
        {
            "bl_available": F.col("bl_date").isNotNull(),
            "lc_available": non_empty("lc_number"),
        }
    )


def quantity_variance(shipment: DataFrame) -> DataFrame:
    """Add loaded minus contracted quantity, and that rounded variance as a percentage of contracted quantity."""
    variance_mt = rounded(F.col("bl_quantity_mt") - F.col("quantity_mt"))
    return shipment.withColumns(
        {
            "qty_variance_mt": variance_mt,
            "qty_variance_pct": rounded(percent(variance_mt, "quantity_mt")),
        }
    )


def with_lc_bl_timing(shipment: DataFrame) -> DataFrame:
    """Add the BL-to-LC lag in days, and flag LCs issued on or after the BL (loading) date as backdated."""
    lag_days = F.datediff("lc_issue_date", "bl_date")
    is_backdated = F.col("lc_available") & is_true(lag_days >= 0)
    return shipment.withColumns(
        {"lc_bl_lag_days": lag_days, "lc_backdated_vs_bl": is_backdated}
    )


def build_silver_invoice(trading: DataFrame) -> DataFrame:
    """Select the invoice columns of each trading row and flag whether it has an LC."""
    return trading.select(
        "shipment_id",
        "contract_ref",
        "invoice_amount_usd",
        "price_usd_per_mt",
        "lc_number",
        non_empty("lc_number").alias("lc_available"),
    )


def build_silver_document(logistics: DataFrame) -> DataFrame:
    """Add a boolean "on file" column for each logistics document flag."""
    return logistics.withColumns(
        {f"{name}_flag_bool": is_on_file(name) for name in policy.DOCUMENTS}
    )


def build_silver_product_hs(
    product_master: DataFrame, as_of: date = policy.AS_OF_DATE
) -> DataFrame:
    """Flag missing and expired HS classifications in the product master."""
    valid_to = parse_date("hs_valid_to")
    return product_master.withColumns(
        {
            "hs_valid_to": valid_to,
            "has_hs_code": non_empty("commodity_code_hs"),
            "hs_expired": is_true(valid_to < F.lit(as_of)),
        }
    )


def build_silver_counterparty(trading: DataFrame) -> DataFrame:
    """Return the distinct combinations of counterparty ID, counterparty name and broker in trading."""
    return trading.select("counterparty_id", "counterparty_name", "broker").distinct()


def build_silver_passthrough(extract: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from an extract that needs no standardisation."""
    return extract.select(schema.names)
