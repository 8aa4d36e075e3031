"""Trade business rules shared across reports, as expressions over the source extract columns.

String comparisons are exact and case-sensitive. The predicates never return null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions.columns import (
    ColumnOrName,
    as_column,
    equals,
    is_true,
    count_true,
)
from quayside.functions.text import is_blank, non_empty


def is_on_file(document: str) -> Column:
    """Check whether logistics has the document on file."""
    return equals(f"{document}_flag", "Y")


def is_missing(document: str) -> Column:
    """Check whether logistics explicitly flags the document as missing, which is stricter than "not on file"."""
    return equals(f"{document}_flag", "N")


def is_required(document: str) -> Column:
    """Check whether the shipment requires the document, which it does unless flagged ``N/A``."""
    return ~equals(f"{document}_flag", "N/A")


def missing_count(documents: Sequence[str] = policy.MANDATORY_DOCUMENTS) -> Column:
    """Count the documents flagged as missing."""
    return count_true(is_missing(document) for document in documents)


def stage_number() -> Column:
    """Return the stage gate number (1 to 10), or null for an unrecognised stage."""
    stage = F.col("stage_gate")
    return F.when(
        stage.isin(*policy.STAGE_GATES), F.substring(stage, 3, 2).try_cast("int")
    )


def delivered_not_closed() -> Column:
    """Check whether the order is delivered in the ERP but still open in the tracker."""
    return equals("sap_status", "Delivered") & ~equals("lct_status", "Complete")


def is_open() -> Column:
    """Check whether the shipment's status is Open."""
    return equals("status", "Open")


def is_cancelled() -> Column:
    """Check whether the shipment's status is Cancelled."""
    return equals("status", "Cancelled")


def requires_lc() -> Column:
    """Check whether the payment terms require a letter of credit."""
    return is_true(F.col("payment_terms_id").contains("LC"))


def lacks_required_lc() -> Column:
    """Check whether a letter of credit is required but its number is blank."""
    return requires_lc() & is_blank("lc_number")


def near_limit(
    limit_pct: float = policy.NEAR_LIMIT_PCT,
    utilisation: ColumnOrName = "limit_utilisation_pct",
) -> Column:
    """Check whether the position's limit utilisation is at least ``limit_pct``."""
    return is_true(as_column(utilisation) >= limit_pct)


def has_scheme() -> Column:
    """Check whether a free trade agreement scheme is specified."""
    return non_empty("fta_scheme") & (F.col("fta_scheme") != policy.NO_SCHEME)


def duty_at(rate_pct: ColumnOrName) -> Column:
    """Calculate the unrounded duty on the invoice amount at the given rate."""
    return F.col("invoice_amount_usd") * as_column(rate_pct) / 100


def preference_saving() -> Column:
    """Calculate the unrounded duty saved on the invoice at the preferential rate. May be negative."""
    margin_pct = F.col("standard_duty_rate_pct") - F.col("preferential_duty_rate_pct")
    return margin_pct / 100 * F.col("invoice_amount_usd")
