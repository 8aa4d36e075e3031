"""Business constants and default thresholds for the compliance rules."""

from datetime import date

# Snapshot date of the extracts. Jobs take it as a parameter and never read the system clock.
AS_OF_DATE = date(2026, 8, 6)

# The exporter's home country, whose trade agreements determine the preferential rates.
HOME_ORIGIN = "Veldorra"

# Documents tracked per shipment. Each has a logistics column "<document>_flag".
MANDATORY_DOCUMENTS = (
    "k2",
    "k2_chit",
    "customs_release",
    "customs_official_receipt",
    "certificate_of_origin",
    "bill_of_lading",
)
DOCUMENTS = (*MANDATORY_DOCUMENTS, "shipment_tender", "loi")
DOCUMENT_FLAGS = tuple(f"{document}_flag" for document in DOCUMENTS)

# Workflow stages, from order received to vessel sailed.
STAGE_GATES = tuple(f"SG{number}" for number in range(1, 11))
FINAL_STAGE = STAGE_GATES[-1]

# Allowed values, as documented for the trading extract.
CONTRACT_STATUSES = ("Open", "Fulfilled", "Cancelled")
INCOTERMS = ("CIF", "FOB", "CFR", "DAP")
TRANSPORT_MODES = ("Sea", "Land")

# Sentinel scheme name meaning "no trade agreement".
NO_SCHEME = "None"

# Maximum variance between loaded and contracted quantity before it is flagged as an exception.
QUANTITY_TOLERANCE_PCT = 1.5

# A contract is near its risk limit at or above this utilisation.
NEAR_LIMIT_PCT = 80.0

# Risk scoring: documents that add one point each when missing, and each band's maximum score.
SCORED_DOCUMENTS = ("k2", "k2_chit", "certificate_of_origin", "bill_of_lading")
RISK_BANDS = ("Green", "Amber", "Red")
GREEN_MAX_SCORE = 1
AMBER_MAX_SCORE = 3
