"""Executive overview: value and volume metrics over all trading rows, including cancelled trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numeric import exact_sum, rounded
from quayside.functions.text import non_empty
from quayside.functions.trade import is_open
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    combine_summaries,
    aggregate_metrics,
    summarise,
)

TOP_K = 10


def _total_value() -> Column:
    return rounded(exact_sum("invoice_amount_usd"))


def _total_tons() -> Column:
    return rounded(exact_sum("quantity_mt"), 1)


def _overview_breakdowns(k: int = TOP_K) -> dict[str, Breakdown]:
    value_metrics = {"invoice_amount_usd": _total_value()}
    count_metrics = {"contract_count": F.count("contract_ref")}
    return {
        "by_product": Breakdown("product", value_metrics, ranked=True),
        "by_counterparty": Breakdown(
            "counterparty_name", value_metrics, ranked=True, k=k
        ),
        "by_incoterm": Breakdown("incoterms", count_metrics),
        "by_port": Breakdown(
            "discharge_port", {"quantity_mt": _total_tons()}, ranked=True, k=k
        ),
        "payment_term_mix": Breakdown("payment_term", count_metrics),
        "monthly_value": Breakdown("shipment_month", value_metrics),
    }


def _with_payment_term(trading: DataFrame) -> DataFrame:
    return trading.withColumnRenamed("payment_terms_id", "payment_term")


def build_overview_summary(trading: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the trade KPIs and all six breakdowns as a single nested row."""
    return combine_summaries(
        compute_trade_kpis(trading),
        summarise(_with_payment_term(trading), **_overview_breakdowns(k)),
    )


def trade_metrics() -> Metrics:
    """Return the trade KPI aggregates. ``open_contracts`` and ``lc_transaction_count`` are row counts."""
    return {
        "total_contract_value_usd": _total_value(),
        "total_quantity_mt": _total_tons(),
        "total_contracts": F.count_distinct("contract_ref"),
        "open_contracts": F.count_if(is_open()),
        "lc_transaction_count": F.count_if(non_empty("lc_number")),
    }


def compute_trade_kpis(trading: DataFrame) -> DataFrame:
    """Compute :func:`trade_metrics` as a single row."""
    return aggregate_metrics(trading, trade_metrics())


def aggregate_value_by_product(trading: DataFrame) -> DataFrame:
    """Sum invoiced value by product, sorted in descending order."""
    return _overview_breakdowns()["by_product"].of(trading)


def top_counterparties(trading: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` buyers by invoiced value, grouped by name."""
    return _overview_breakdowns(k)["by_counterparty"].of(trading)


def count_trades_by_incoterm(trading: DataFrame) -> DataFrame:
    """Count trading rows by incoterm."""
    return _overview_breakdowns()["by_incoterm"].of(trading)


def get_top_discharge_ports(trading: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` discharge ports by tonnage."""
    return _overview_breakdowns(k)["by_port"].of(trading)


def payment_term_mix(trading: DataFrame) -> DataFrame:
    """Count trading rows by payment term."""
    return _overview_breakdowns()["payment_term_mix"].of(_with_payment_term(trading))


def monthly_value(trading: DataFrame) -> DataFrame:
    """Sum invoiced value by the raw ``shipment_month`` value. Months with no trades are omitted."""
    return _overview_breakdowns()["monthly_value"].of(trading)
