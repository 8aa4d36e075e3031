"""Publish the seven gold reports and the dashboard bundle.

Each report is a single JSON file, ``<name>.json``. It references shipment-level records stored in separate
JSON Lines directories, so they can be written in parallel at any scale. Large record sets are compressed.
"""

from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayside import policy
from quayside.operators import (
    classification,
    documents,
    duty,
    fta,
    overview,
    risk,
    shipments,
    silver,
    tariffs,
)
from quayside.operators.summaries import (
    combine_summaries,
    nest_summary,
    with_text_fields,
)
from quayside.plans import joined
from quayside.scaling.concurrency import run_concurrently
from quayside.sources.sinks import merge_documents, write_compactly, write_document
from quayside.sources.tables import Tables

DUTY_LABEL = "Duty figures are estimates from forwarders' quoted rates, not amounts paid to customs."
FTA_CAVEAT = (
    "The tariff and preferential rates need validation by a customs expert before use."
)
FTA_NOTE = (
    "Duty is taken at the preferential rate where one exists and a certificate of origin is on file, "
    "and at the standard rate otherwise. A saving opportunity is a preference left unclaimed."
)


@dataclass(frozen=True)
class Published:
    """A report read back from storage: its single-row document and its record sets keyed by field name."""

    document: DataFrame
    records: Mapping[str, DataFrame] = field(default_factory=dict)


def _records_folder(report: str, name: str) -> str:
    return f"records/{report}/{name}"


def write_records(
    rows: DataFrame, gold_dir: str, report: str, name: str = "detail"
) -> DataFrame:
    """Write one of a report's record sets as JSON Lines."""
    return write_compactly(rows, f"{gold_dir}/{_records_folder(report, name)}", "json")


def write_risk_detail(banded: DataFrame, gold_dir: str) -> DataFrame:
    """Write every risk score and its inputs as CSV with a header row."""
    return write_compactly(
        risk.select_risk_score_detail(banded),
        f"{gold_dir}/trade_risk_score_detail",
        "csv",
    )


def write_report(
    summary: DataFrame, gold_dir: str, report: str, **records: DataFrame
) -> Published:
    """Write a report's record sets and the JSON document that references them."""
    document = with_text_fields(
        summary, **{name: _records_folder(report, name) for name in records}
    )
    write_tasks = {
        name: partial(write_records, df, gold_dir, report, name)
        for name, df in records.items()
    }
    write_tasks[report] = partial(write_document, document, f"{gold_dir}/{report}.json")
    outputs = run_concurrently(summary.sparkSession, write_tasks)
    return Published(outputs.pop(report), outputs)


def publish_trade_overview(tables: Tables, gold_dir: str) -> Published:
    """Publish contract value and volume totals with their breakdowns."""
    return write_report(
        overview.build_overview_summary(tables.trading), gold_dir, "trade_overview"
    )


def publish_document_compliance(tables: Tables, gold_dir: str) -> Published:
    """Publish document completion, the backlog by stage, and per-order flags."""
    return write_report(
        documents.build_compliance_summary(tables.logistics),
        gold_dir,
        "customs_document_compliance",
        detail=documents.select_document_detail(tables.logistics),
    )


def publish_shipment_monitoring(tables: Tables, gold_dir: str) -> Published:
    """Publish BL gaps, quantity variance and LC timing, with per-shipment check results and lags."""
    shipment_df = silver.build_silver_shipment(tables.trading)
    return write_report(
        shipments.build_monitoring_summary(shipment_df, tables.logistics),
        gold_dir,
        "shipment_bl_monitoring",
        detail=shipments.select_shipment_detail(shipment_df),
        lc_bl_lag_distribution=shipments.select_lc_bl_lags(shipment_df),
    )


def publish_hs_governance(
    tables: Tables, gold_dir: str, as_of: date = policy.AS_OF_DATE
) -> Published:
    """Publish HS code coverage, the volume traded without a code, and each material's classification."""
    product_hs = silver.build_silver_product_hs(tables.product_master, as_of)
    return write_report(
        classification.governance_summary(tables.trading, product_hs),
        gold_dir,
        "hs_code_governance",
        detail=classification.hs_detail(product_hs),
    )


def publish_duty_exposure(tables: Tables, gold_dir: str) -> Published:
    """Publish average costs, total landed cost, and the highest duty exposures."""
    summary = duty.build_exposure_summary(
        joined.get_landed_costs(tables, weighted=True)
    )
    return write_report(
        with_text_fields(summary, label=DUTY_LABEL), gold_dir, "duty_exposure"
    )


def _write_fta_optimization(tables: Tables, gold_dir: str) -> Published:
    name = "hs_fta_optimization"
    detail = tariffs.build_fta_optimization_detail(
        joined.get_shipments_with_tariffs(tables)
    )
    kpis = tariffs.compute_fta_optimization_kpis(
        joined.get_shipments_with_tariffs(tables, weighted=True)
    )
    summary = with_text_fields(
        kpis, note=FTA_NOTE, detail=_records_folder(name, "detail")
    )
    write_tasks = {
        "block": partial(
            write_document,
            nest_summary(summary, name),
            _fta_part_path(gold_dir, "scheduled"),
        ),
        "records": partial(write_records, detail, gold_dir, name),
    }
    document, records = run_concurrently(detail.sparkSession, write_tasks).values()
    return Published(document, {"detail": records})


def _write_fta_opportunity(tables: Tables, gold_dir: str) -> Published:
    summary = fta.build_opportunity_summary(
        joined.get_quoted_preferences(tables, weighted=True)
    )
    return Published(
        write_document(
            with_text_fields(summary, caveat=FTA_CAVEAT),
            _fta_part_path(gold_dir, "quoted"),
        )
    )


def _fta_part_path(gold_dir: str, rates: str) -> str:
    return f"{gold_dir}/parts/fta_opportunity/{rates}_rates.json"


def _publish_fta(
    tables: Tables, gold_dir: str, *writers: Callable[[Tables, str], Published]
) -> Published:
    """Refresh FTA report parts with the given writers, then merge all stored parts into the report."""
    spark = tables.trading.sparkSession
    path = f"{gold_dir}/fta_opportunity.json"
    parts = run_concurrently(
        spark, {write.__name__: partial(write, tables, gold_dir) for write in writers}
    ).values()
    merge_documents(
        spark,
        [_fta_part_path(gold_dir, rates) for rates in ("quoted", "scheduled")],
        path,
    )
    schema = StructType(
        [schema_field for part in parts for schema_field in part.document.schema]
    )
    return Published(
        spark.read.json(path, schema), ChainMap(*[part.records for part in parts])
    )


def publish_fta_optimization(tables: Tables, gold_dir: str) -> Published:
    """Publish the FTA report section on unclaimed preferences, with per-shipment duty."""
    return _publish_fta(tables, gold_dir, _write_fta_optimization)


def publish_fta_opportunity(tables: Tables, gold_dir: str) -> Published:
    """Publish the FTA report metrics on certificates and potential savings from quoted preferential rates."""
    return _publish_fta(tables, gold_dir, _write_fta_opportunity)


def _publish_whole_fta_report(tables: Tables, gold_dir: str) -> Published:
    return _publish_fta(
        tables, gold_dir, _write_fta_opportunity, _write_fta_optimization
    )


def publish_trade_risk(tables: Tables, gold_dir: str) -> Published:
    """Publish counts per risk band, the contributors to Red shipments, and all risk scores."""
    banded_df = joined.materialise_risk_scores(tables)
    summary = risk.build_risk_summary(banded_df, tables.risk_position)
    detail = risk.select_risk_detail(banded_df)
    write_tasks = {
        "report": partial(
            write_report, summary, gold_dir, "trade_risk_score", detail=detail
        ),
        "scores": partial(write_risk_detail, banded_df, gold_dir),
    }
    report, scores = run_concurrently(banded_df.sparkSession, write_tasks).values()
    return Published(report.document, {**report.records, "score_detail": scores})


def publish_reports(tables: Tables, gold_dir: str, as_of: date) -> dict[str, Published]:
    """Publish all seven reports from the same snapshot of the tables and return them in dashboard order."""
    publishers = {
        "trade_overview": publish_trade_overview,
        "customs_document_compliance": publish_document_compliance,
        "shipment_bl_monitoring": publish_shipment_monitoring,
        "hs_code_governance": partial(publish_hs_governance, as_of=as_of),
        "duty_exposure": publish_duty_exposure,
        "fta_opportunity": _publish_whole_fta_report,
        "trade_risk_score": publish_trade_risk,
    }
    shared_tables = joined.JoinedOnce(tables)
    return run_concurrently(
        tables.trading.sparkSession,
        {
            name: partial(publish, shared_tables, gold_dir)
            for name, publish in publishers.items()
        },
    )


def write_report_bundle(
    reports: Mapping[str, Published], gold_dir: str, generated_at: date
) -> DataFrame:
    """Combine the report documents into the single JSON file that the dashboard loads."""
    bundle = combine_summaries(
        *[nest_summary(report.document, name) for name, report in reports.items()]
    )
    dated_bundle = with_text_fields(bundle, generated_at=generated_at.isoformat())
    return write_document(dated_bundle, f"{gold_dir}/dashboard.json")
