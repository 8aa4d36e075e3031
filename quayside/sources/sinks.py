"""Output writers. Each fully overwrites its target and returns the written data, read back from storage."""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from quayside.scaling.concurrency import run_concurrently
from quayside.scaling.sizing import is_small
from quayside.sources import files
from quayside.sources.workspace import create_scratch_folder

FORMATS = ("parquet", "json", "csv")

# Session setting: the codec for published CSV and JSON Lines, such as "gzip" or "none", regardless of size.
TEXT_COMPRESSION = "spark.quayside.textCompression"

# Compressed files are not splittable, so cap the rows per file.
_ROWS_PER_COMPRESSED_FILE = 1_000_000

_WRITE_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# CSV stores null as an unquoted empty field and an empty string as "". The reader distinguishes them
# only if nullValue is something else, so it is set to a Unicode noncharacter.
_READ_OPTIONS = {
    "parquet": {},
    "json": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": chr(0xFFFF),
    },
}


def text_codec(rows: DataFrame) -> str:
    """Return the configured codec, or gzip unless the data is small, as text is much larger than Parquet."""
    return rows.sparkSession.conf.get(TEXT_COMPRESSION, None) or (
        "none" if is_small(rows) else "gzip"
    )


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    **options: str | int,
) -> DataFrame:
    """Write a folder of Parquet, CSV (with header) or JSON Lines files, one per task and ``partition_by`` value."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    rows.write.save(
        path,
        file_format,
        "overwrite",
        partition_by,
        **_WRITE_OPTIONS[file_format],
        **options,
    )
    written_df = rows.sparkSession.read.load(
        path, file_format, rows.schema, **_READ_OPTIONS[file_format]
    )
    return written_df.select(rows.columns) if partition_by else written_df


def write_compactly(rows: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write a table that grows with trade volume, compressing text formats according to :func:`text_codec`."""
    if file_format == "parquet" or (codec := text_codec(rows)) == "none":
        return write_table(rows, path, file_format)
    return write_table(
        rows,
        path,
        file_format,
        compression=codec,
        maxRecordsPerFile=_ROWS_PER_COMPRESSED_FILE,
    )


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write named tables to a folder concurrently."""
    write_tasks = {
        name: partial(write_compactly, df, f"{folder}/{name}", file_format)
        for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)


def write_document(document: DataFrame, path: str) -> DataFrame:
    """Write a one-row DataFrame as a single JSON file at exactly ``path``.

    Any existing file is replaced only after the new document has been computed.
    """
    spark = document.sparkSession
    temp_path = f"{create_scratch_folder(spark)}/document"
    document.write.json(temp_path, **_WRITE_OPTIONS["json"])
    (part_file,) = files.glob_paths(spark, f"{temp_path}/part-*")
    files.replace_file(spark, part_file, path)
    return spark.read.json(path, document.schema)


def merge_documents(spark: SparkSession, sources: Sequence[str], path: str) -> None:
    """Merge the top-level fields of :func:`write_document` outputs into one JSON file, skipping missing files."""
    documents = [
        json.loads(files.read_bytes(spark, source))
        for source in sources
        if files.exists(spark, source)
    ]
    temp_path = f"{create_scratch_folder(spark)}/document.json"
    files.write_bytes(
        spark,
        temp_path,
        f"{json.dumps(reduce(or_, documents), ensure_ascii=False)}\n".encode(),
    )
    files.replace_file(spark, temp_path, path)
