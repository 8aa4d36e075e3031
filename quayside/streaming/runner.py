"""Read feeds as streams and run streaming queries over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import schemas
from quayside.sources.tables import table_path, without_nan
from quayside.sources.workspace import short_lived_scratch


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    ``interval``, such as "1 minute", makes the job poll for new files instead of terminating.
    ``files_per_batch`` limits the number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def read_feed(
    spark: SparkSession, data_dir: str, name: str, trigger_config: Pace
) -> DataFrame:
    """Stream a table's Parquet files with its declared schema."""
    # By default Spark would skip a file that arrives with a modification time more than a week old.
    reader = spark.readStream.schema(schemas.TABLES[name]).option(
        "maxFileAge", "36500d"
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # Use a glob so that the path can match either a single file or a folder.
    return without_nan(reader.parquet(table_path(data_dir, f"{{{name}}}")))


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    folder: str,
    trigger_config: Pace,
) -> None:
    """Call ``process_batch`` with each micro-batch's ID and its new or updated rows.

    An uncommitted batch is replayed after a restart, so ``process_batch`` must overwrite its earlier output.
    Filters and projections inside it are not pushed down to the scan, so apply them to the stream itself.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_id, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(run_batch)
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
