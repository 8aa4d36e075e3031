"""Explicit schemas for every input. Schema inference would turn HS code 0771.10 into 771.1."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
TIMESTAMP = TimestampType()


def _table_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _feed_schema(extract_schema: StructType, **extra_columns: DataType) -> StructType:
    envelope = _table_schema(
        update_id=LongType(),
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **extra_columns
    )
    return StructType(envelope.fields + extract_schema.fields)


TRADING = _table_schema(
    contract_ref=TEXT,
    sales_order=TEXT,
    shipment_id=TEXT,
    contract_date=TEXT,
    profit_center=TEXT,
    counterparty_id=TEXT,
    counterparty_name=TEXT,
    broker=TEXT,
    material_code=TEXT,
    product=TEXT,
    quantity_mt=NUMBER,
    price_usd_per_mt=NUMBER,
    invoice_amount_usd=NUMBER,
    payment_terms_id=TEXT,
    incoterms=TEXT,
    load_port=TEXT,
    country_of_origin=TEXT,
    discharge_port=TEXT,
    discharge_port_country=TEXT,
    mode_of_transport=TEXT,
    vessel=TEXT,
    shipment_month=TEXT,
    bl_date=TEXT,
    bl_quantity_mt=NUMBER,
    lc_number=TEXT,
    lc_issue_date=TEXT,
    status=TEXT,
)

LOGISTICS = _table_schema(
    shipment_id=TEXT,
    contract_ref=TEXT,
    sales_order=TEXT,
    delivery_mode=TEXT,
    stage_gate=TEXT,
    lct_status=TEXT,
    sap_status=TEXT,
    k2_flag=TEXT,
    k2_chit_flag=TEXT,
    customs_release_flag=TEXT,
    customs_official_receipt_flag=TEXT,
    certificate_of_origin_flag=TEXT,
    bill_of_lading_flag=TEXT,
    shipment_tender_flag=TEXT,
    loi_flag=TEXT,
    commercial_invoice_flag=TEXT,
    ocr_confidence_pct=NUMBER,
)

PRODUCT_MASTER = _table_schema(
    material_code=TEXT,
    product=TEXT,
    product_group=TEXT,
    commodity_code_hs=TEXT,
    hs_valid_from=TEXT,
    hs_valid_to=TEXT,
    reclassification_date=TEXT,
    created_by=TEXT,
    changed_by=TEXT,
    last_changed_date=TEXT,
)

RISK_POSITION = _table_schema(
    contract_ref=TEXT,
    product=TEXT,
    counterparty_id=TEXT,
    open_position_usd=NUMBER,
    mark_to_market_usd=NUMBER,
    var_usd=NUMBER,
    limit_usd=NUMBER,
    limit_utilisation_pct=NUMBER,
    as_of_date=TEXT,
)

FREIGHT_COST = _table_schema(
    shipment_id=TEXT,
    contract_ref=TEXT,
    freight_cost_usd_per_mt=NUMBER,
    port_cost_usd_per_mt=NUMBER,
    documentation_cost_usd=NUMBER,
    forwarding_agent=TEXT,
    discharge_country=TEXT,
    fta_scheme=TEXT,
    standard_duty_rate_pct=NUMBER,
    preferential_duty_rate_pct=NUMBER,
)

MFN_RATES = _table_schema(
    destination_country=TEXT, hs_code=TEXT, standard_duty_rate_pct=NUMBER
)

FTA_RATES = _table_schema(
    country_of_origin=TEXT,
    destination_country=TEXT,
    hs_code=TEXT,
    fta_scheme=TEXT,
    preferential_duty_rate_pct=NUMBER,
)

EXTRACT_LINES = _table_schema(
    line_id=LongType(),
    file_name=TEXT,
    extract_name=TEXT,
    landed_at=TIMESTAMP,
    line_no=IntegerType(),
    line_text=TEXT,
)

EXTRACTS = {
    "trading": TRADING,
    "logistics": LOGISTICS,
    "product_master": PRODUCT_MASTER,
    "risk_position": RISK_POSITION,
    "freight_cost": FREIGHT_COST,
    "mfn_rates": MFN_RATES,
    "fta_rates": FTA_RATES,
}

TABLES = {
    **EXTRACTS,
    "product_history": PRODUCT_MASTER,
    "trading_updates": _feed_schema(TRADING, is_deleted=BooleanType()),
    "logistics_updates": _feed_schema(LOGISTICS),
    "position_updates": _feed_schema(RISK_POSITION),
    "extract_lines": EXTRACT_LINES,
}

# Strings that source systems and spreadsheets use for missing values in CSV fields.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Extracts in which these markers are valid values: a document flag of "N/A" means "not required".
VERBATIM_EXTRACTS = ("logistics",)
