"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.sources import schemas
from quayside.sources.tables import Tables

Rows = Iterable[Mapping[str, object]]

MFN_COLUMNS = " ".join(schemas.MFN_RATES.names)
FTA_COLUMNS = " ".join(schemas.FTA_RATES.names)

# Base timestamp (a Monday) for the hour offsets in test feeds.
FEED_START = datetime(2026, 8, 10, tzinfo=UTC)


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after ``FEED_START``."""
    return FEED_START + timedelta(hours=hours)


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def arrow_table(name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input schema. Omitted columns are null."""
    schema, rows = to_arrow_schema(schemas.TABLES[name]), list(rows)
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(rows, schema)


def make_input_df(
    spark: SparkSession, name: str, *rows: Mapping[str, object], **shared: object
) -> DataFrame:
    """Build a DataFrame with the named input schema, using ``shared`` as default column values."""
    rows = [{**shared, **row} for row in rows]
    return spark.createDataFrame(arrow_table(name, rows), schemas.TABLES[name])


def table(
    spark: SparkSession, name: str, columns: str, *rows: tuple, **shared: object
) -> DataFrame:
    """Like :func:`make_input_df`, but take tuple rows and space-separated column names."""
    return make_input_df(
        spark,
        name,
        *[dict(zip(columns.split(), row, strict=True)) for row in rows],
        **shared,
    )


def make_tables(spark: SparkSession, **inputs: DataFrame) -> Tables:
    """Build ``Tables`` from the given DataFrames. Omitted tables are empty."""
    return Tables(
        lambda name: inputs[name] if name in inputs else make_input_df(spark, name)
    )


def append_data_file(data_dir: Path | str, name: str, rows: Rows) -> Path:
    """Atomically add one Parquet file to a table in ``data_dir`` and return its path."""
    path = Path(data_dir) / f"{name}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.stem}")
    pq.write_table(arrow_table(name, rows), temp_path)
    return temp_path.rename(path)


def write_tables(data_dir: Path, files: int = 1, **tables: Rows) -> str:
    """Write each input table to ``data_dir`` as ``files`` Parquet files. Omitted tables are empty."""
    for name in schemas.TABLES:
        rows = list(tables.get(name, []))
        for part in range(files):
            append_data_file(data_dir, name, rows[part::files])
    return str(data_dir)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has no NaN values.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for name, schema in schemas.TABLES.items():
        path = Path(data_dir) / f"{name}.parquet"
        columns = [
            (
                f"if(isnan({field.name}), NULL, {field.name}) AS {field.name}"
                if field.dataType == schemas.NUMBER
                else field.name
            )
            for field in schema
        ]
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM '{source}'"
        )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``, reading NaN as null."""
    return _connect_duckdb(data_dir).cursor().sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return (
        exact_keys,
        [value for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _sorted_rows(rows: pa.Table) -> list[tuple]:
    return sorted(zip(*[column.to_pylist() for column in rows.columns]), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a job's result matches a reference SQL query over the same data directory."""
    assert_same_rows(result.toArrow(), run_sql(data_dir, query))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in the order Spark returns them, optionally selecting ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple for multiple columns. Keys must be unique."""
    rows = collect_tuples(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key
