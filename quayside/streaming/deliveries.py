"""Streaming ingestion of trading extract files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import deliveries
from quayside.scaling.concurrency import run_concurrently
from quayside.scaling.joins import lookup_join
from quayside.sources.stores import (
    BatchTable,
    KeyedTable,
    SortedLog,
    empty_dataframe,
    data_skipping_filter,
)
from quayside.sources.workspace import cached, output_folder, materialize
from quayside.streaming.runner import AVAILABLE_NOW, Pace, read_feed, run_batches


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load trading lines into a typed table, quarantine invalid ones, and maintain daily control totals.

    A file's lines may span micro-batches and arrive in any order. Its header is stored for later batches,
    and lines that arrive before it are quarantined and reprocessed once it is available.
    """
    folder = output_folder(spark, out_dir, "live/extract_ingest")
    feed = read_feed(spark, data_dir, "extract_lines", pace).where(
        F.col("extract_name") == "trading"
    )
    empty_df = deliveries.validate_lines(
        empty_dataframe(spark, feed.schema), ["trading"]
    )
    headers = SortedLog(spark, f"{folder}/headers", feed.schema, ["file_name"])
    trading = BatchTable(
        spark,
        f"{folder}/trading",
        deliveries.get_accepted_rows(empty_df, "trading").schema,
    )
    quarantine = KeyedTable(
        spark,
        f"{folder}/quarantine",
        deliveries.get_rejected_lines(empty_df).schema,
        ["line_id"],
    )
    totals = SortedLog(
        spark,
        f"{folder}/file_totals",
        deliveries.compute_file_control_totals(empty_df).schema,
        ["file_name"],
    )
    is_pending = F.col("reason").eqNullSafe(deliveries.NO_HEADER)

    def process_batch(batch_id: int, lines: DataFrame) -> None:
        new_headers = lines.where(F.col("line_no") == 1)
        retry_lines = None
        if batch_id:
            pending = quarantine.read(before=batch_id).where(is_pending)
            retry_lines = lookup_join(
                pending,
                materialize(new_headers.select("file_name")),
                ["file_name"],
                "left_semi",
            )
            known_headers = headers.read(before=batch_id).where(
                data_skipping_filter(lines, "file_name")
            )
            lines = lines.union(known_headers).union(retry_lines.select(lines.columns))
        with cached(deliveries.validate_lines(lines, ["trading"])) as validated:
            writes = {
                "headers": partial(headers.append, batch_id, new_headers),
                "trading": partial(
                    trading.write,
                    batch_id,
                    deliveries.get_accepted_rows(validated, "trading"),
                ),
                "quarantine": partial(
                    quarantine.upsert,
                    batch_id,
                    deliveries.get_rejected_lines(validated),
                    retry_lines,
                ),
                "totals": partial(
                    totals.append,
                    batch_id,
                    deliveries.compute_file_control_totals(
                        validated.where(~is_pending)
                    ),
                ),
            }
            run_concurrently(spark, writes)

    run_batches(feed, process_batch, folder, pace)
    still_pending = empty_df.unionByName(
        quarantine.read().where(is_pending), allowMissingColumns=True
    )
    return deliveries.compute_daily_control_totals(
        totals.read().union(deliveries.compute_file_control_totals(still_pending))
    )
