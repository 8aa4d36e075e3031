"""Customs document compliance metrics across all logistics rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside import policy
from quayside.functions import trade
from quayside.functions.columns import is_true, named_struct
from quayside.functions.numeric import percent, rounded, total
from quayside.operators.summaries import (
    Breakdown,
    Metrics,
    combine_summaries,
    aggregate_metrics,
    summarise,
)


def _stage_gate_breakdown() -> Breakdown:
    return Breakdown("stage_gate", {"count": F.count("shipment_id")})


def build_compliance_summary(logistics: DataFrame) -> DataFrame:
    """Return the compliance metrics and the backlog by stage as one nested row."""
    backlog = summarise(logistics, orders_by_stage_gate=_stage_gate_breakdown())
    return combine_summaries(compute_document_kpis(logistics), backlog)


def completion_metrics() -> Metrics:
    """Return one metric per document: the percentage on file among the logistics rows that require it."""
    return {
        document: rounded(
            percent(
                F.count_if(trade.is_on_file(document)),
                F.count_if(trade.is_required(document)),
            ),
            1,
        )
        for document in policy.DOCUMENTS
    }


def compliance_gap_metrics() -> Metrics:
    """Return metrics counting documents reported missing and orders delivered but not closed."""
    return {
        "missing_document_count": total(trade.missing_count(policy.DOCUMENTS)),
        "sap_complete_lct_open_count": F.count_if(trade.delivered_not_closed()),
    }


def compute_document_kpis(logistics: DataFrame) -> DataFrame:
    """Aggregate all compliance metrics into one row in a single pass, with completion as a struct by document."""
    return aggregate_metrics(
        logistics,
        {
            "doc_completion_pct": named_struct(**completion_metrics()),
            **compliance_gap_metrics(),
        },
    )


def compute_document_completion(logistics: DataFrame) -> DataFrame:
    """Return each document's percentage on file among the rows that require it, or null if none do."""
    completion = compute_document_kpis(logistics).select("doc_completion_pct.*")
    return completion.unpivot([], list(policy.DOCUMENTS), "document", "completion_pct")


def missing_document_count(logistics: DataFrame) -> DataFrame:
    """Return a single row counting the documents reported missing, across all eight document types."""
    return compute_document_kpis(logistics).select("missing_document_count")


def count_status_mismatches(logistics: DataFrame) -> DataFrame:
    """Return a single row counting the orders delivered in the ERP but still open in the tracker."""
    return compute_document_kpis(logistics).select("sap_complete_lct_open_count")


def orders_by_stage_gate(logistics: DataFrame) -> DataFrame:
    """Count orders per stage gate, sorted lexicographically by stage gate."""
    return _stage_gate_breakdown().of(logistics)


def select_document_detail(logistics: DataFrame) -> DataFrame:
    """Select the stage, statuses and document flags of every order."""
    return logistics.select(
        "shipment_id",
        "contract_ref",
        "delivery_mode",
        "stage_gate",
        "lct_status",
        "sap_status",
        *policy.DOCUMENT_FLAGS,
        "ocr_confidence_pct",
    )


def check_document_readiness(logistics: DataFrame) -> DataFrame:
    """Check each order's stage against the range allowed by its number of missing mandatory documents.

    The expected stage is 10 with none missing, 6 to 9 with one or two missing, and 3 to 6 otherwise.
    An unrecognised stage is flagged as ``out_of_band``.
    """
    missing_count = F.col("missing_count")
    is_in_band = F.col("stage_no").between(F.col("min_stage"), F.col("max_stage"))
    return (
        logistics.select(
            "shipment_id", "stage_gate", trade.missing_count().alias("missing_count")
        )
        .withColumns(
            {
                "min_stage": F.when(missing_count == 0, 10)
                .when(missing_count <= 2, 6)
                .otherwise(3),
                "max_stage": F.when(missing_count == 0, 10)
                .when(missing_count <= 2, 9)
                .otherwise(6),
                "stage_no": trade.stage_number(),
            }
        )
        .withColumn("out_of_band", ~is_true(is_in_band))
    )


def count_missing_document_patterns(logistics: DataFrame) -> DataFrame:
    """Count shipments for each observed set of missing mandatory documents.

    ``shipments`` counts exact matches, while ``containing_shipments`` also includes supersets. Sets are
    encoded as bitmasks, so everything after the first aggregation operates on at most 64 distinct masks.
    """
    document_bits = {
        document: 1 << index
        for index, document in enumerate(policy.MANDATORY_DOCUMENTS)
    }
    mask = sum(
        trade.is_missing(document).cast("int") * bit
        for document, bit in document_bits.items()
    )
    stats_by_mask = logistics.groupBy(mask.alias("mask")).agg(
        F.count("*").alias("rows"), F.avg("ocr_confidence_pct").alias("ocr")
    )
    subset = F.col("subset")
    is_exact_match = subset == F.col("mask")
    patterns = (
        stats_by_mask.withColumn("subset", F.explode(F.sequence(F.lit(0), "mask")))
        .where(subset.bitwiseAND(F.col("mask")) == subset)
        .groupBy("subset")
        .agg(
            F.max(F.when(is_exact_match, F.col("rows"))).alias("shipments"),
            F.sum("rows").alias("containing_shipments"),
            F.max(F.when(is_exact_match, F.col("ocr"))).alias("mean_ocr_pct"),
        )
        .where(F.col("shipments").isNotNull())
    )
    missing_documents = [
        F.when(subset.bitwiseAND(bit) != 0, document)
        for document, bit in document_bits.items()
    ]
    return patterns.select(
        F.when(subset == 0, "none")
        .otherwise(F.concat_ws("+", *missing_documents))
        .alias("pattern"),
        F.bit_count(subset).alias("missing_count"),
        "shipments",
        percent("shipments", F.sum("shipments").over(Window.partitionBy())).alias(
            "share_pct"
        ),
        "containing_shipments",
        "mean_ocr_pct",
    )
