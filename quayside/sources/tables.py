"""Readers for the input tables.

A data folder contains one ``<table>.parquet`` file or folder per table. Batch jobs also accept
``catalog:<database>`` instead of a folder to read that database's tables, which may be bucketed.
"""

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession

from quayside.functions.numeric import nan_to_null
from quayside.sources import schemas

CATALOG_PREFIX = "catalog:"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a data folder."""
    return f"{data_dir}/{name}.parquet"


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN values with null."""
    numeric_columns = [
        field.name for field in df.schema if field.dataType == schemas.NUMBER
    ]
    return df.withColumns({name: nan_to_null(name) for name in numeric_columns})


def read_table(
    spark: SparkSession, data_dir: str, name: str, stored_filter: Column | None = None
) -> DataFrame:
    """Read one table with its declared schema.

    The NaN-to-null conversion blocks predicate pushdown for downstream filters on numeric columns.
    ``stored_filter`` is applied to the raw values before that conversion, so it can be pushed down.
    """
    schema = schemas.TABLES[name]
    source = str(data_dir)
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}").to(schema)
    else:
        df = spark.read.schema(schema).parquet(table_path(source, name))
    return without_nan(df if stored_filter is None else df.where(stored_filter))


class Tables:
    """A lazily loaded snapshot of the input tables.

    Each table is opened on first access and its file listing is cached, so all queries built from
    one instance see the same rows even as new files arrive.
    """

    trading: DataFrame
    logistics: DataFrame
    product_master: DataFrame
    product_history: DataFrame
    risk_position: DataFrame
    freight_cost: DataFrame
    mfn_rates: DataFrame
    fta_rates: DataFrame
    trading_updates: DataFrame
    logistics_updates: DataFrame
    position_updates: DataFrame
    extract_lines: DataFrame

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._lock = Lock()

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._opened:
                self._opened[name] = self._open_table(name)
            return self._opened[name]


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a lazy accessor for the tables in a data folder."""
    return Tables(partial(read_table, spark, data_dir))
