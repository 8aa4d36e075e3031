"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path, without glob expansion."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    overwrite = False
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def count_parquet_rows(spark: SparkSession, uris: Sequence[str]) -> int:
    """Count the rows in Parquet files using their footer metadata."""
    conf, row_count = _hadoop_conf(spark), 0
    uri_cls, path_cls, reader_cls = (
        getattr(spark._jvm, name)
        for name in (
            "java.net.URI",
            "org.apache.hadoop.fs.Path",
            "org.apache.parquet.hadoop.ParquetFileReader",
        )
    )
    for uri in uris:
        with closing(reader_cls.open(conf, path_cls(uri_cls(uri)))) as reader:
            row_count += reader.getRecordCount()
    return row_count


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically replace ``target`` with a copy of ``source``, so that readers never see a partial file."""
    fs, target_path = _get_fs_and_path(spark, target)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    hadoop = spark._jvm.org.apache.hadoop.fs
    delete_source = False
    hadoop.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        fs,
        temp_path,
        delete_source,
        _hadoop_conf(spark),
    )
    if not fs.rename(temp_path, target_path):
        # Some file systems, including HDFS, need an explicit overwrite option to rename onto an existing file.
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), _hadoop_conf(spark)).rename(
            temp_path, target_path, overwrite
        )


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits, failing if the path already exists."""
    fs, folder = _get_fs_and_path(spark, path)
    if fs.exists(folder):
        raise FileExistsError(path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by :func:`make_temporary_folder` before exit. Other paths are ignored."""
    fs, folder = _get_fs_and_path(spark, path)
    if fs.cancelDeleteOnExit(folder):
        fs.delete(folder, True)
