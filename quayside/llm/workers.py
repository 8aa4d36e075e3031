"""Helpers for running NumPy code in Spark tasks on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import quayside
from quayside.llm.arrays import lengths_to_offsets, find_runs
from quayside.sources import files
from quayside.sources.workspace import create_scratch_folder

# Maps column names to Arrow arrays, NumPy arrays or lists. Omitted columns are filled with nulls.
Columns = Mapping[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute Quayside to the executors, unless they already have it from a submitted archive."""
    context = spark.sparkContext
    package_dir = Path(quayside.__file__).parent
    with _ship_lock:
        if context in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = (
            f"{create_scratch_folder(spark, lasting=True)}/quayside-{uuid4().hex}.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total size is at most ``limit`` plus one row."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def slice_texts_by_bytes(texts: pa.Array, limit: int) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes each. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def _to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    n_rows = len(next(iter(columns.values())))

    def to_typed_array(field: pa.Field) -> pa.Array | pa.ChunkedArray:
        values = columns.get(field.name)
        if values is None:
            return pa.nulls(n_rows, field.type)
        if isinstance(values, pa.Array | pa.ChunkedArray):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.table([to_typed_array(field) for field in schema], schema=schema)


def _prepare_arrow_udf(spark: SparkSession, schema: str | StructType) -> pa.Schema:
    ship_package(spark)
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_column_dict(table: pa.Table | pa.RecordBatch) -> Columns:
    """Return the table's columns keyed by name."""
    return dict(zip(table.column_names, table.columns))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through a function that yields column mappings."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply a function to each group as a single Arrow table. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_udf(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return _to_arrow_table(func(group), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = 1 << 20,
) -> Callable[[Column], Column]:
    """Wrap a vectorized text function as an Arrow UDF that returns one struct per text."""
    arrow_schema = _prepare_arrow_udf(spark, schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        tables = [
            _to_arrow_table(func(texts[row_slice]), arrow_schema)
            for row_slice in slice_texts_by_bytes(texts, slice_bytes)
        ]
        return pa.concat_tables(tables).to_struct_array().combine_chunks()

    # Mark as nondeterministic so the optimizer does not repeat the call in every filter and field that uses it.
    return F.arrow_udf(process_batch, StructType.fromDDL(schema)).asNondeterministic()
