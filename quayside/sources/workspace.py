"""Room for intermediate results, in the shared folder named by ``spark.checkpoint.dir``."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.sources import files

LOCAL_SCRATCH_ENV_VAR = "QUAYSIDE_LOCAL_SCRATCH"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar(
    "short_lived_scratch_folders"
)


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch root that is accessible to all executors.

    A checkpoint directory is required except in local mode, which falls back to the
    ``QUAYSIDE_LOCAL_SCRATCH`` environment variable and then to the warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_folder(spark: SparkSession, *, lasting: bool = False) -> str:
    """Create a scratch folder under the shared folder, to be deleted when the application exits.

    If ``lasting`` is set, an enclosing :func:`short_lived_scratch` block does not delete it.
    """
    path = f"{shared_folder(spark)}/quayside-{uuid4().hex}"
    files.make_temporary_folder(spark, path)
    if not lasting:
        _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Track the scratch folders this thread creates inside the block and delete them on exit."""
    folders: list[str] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            files.remove_temporary_folder(spark, folder)


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the output path for ``name`` under ``out_dir``, or under a new scratch folder if unset."""
    return f"{out_dir or create_scratch_folder(spark)}/{name}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse by multiple writes inside the block, and unpersist on exit."""
    rows.persist()
    try:
        # Populate the cache up front; otherwise concurrent writes would each start computing it.
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
