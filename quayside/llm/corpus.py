"""Shared corpus helpers for reading and hashing texts and materialising intermediate tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import table_path
from quayside.sources.workspace import create_scratch_folder

# Low bits of a text_id reserved for its serial number. The high bits hold the bit length of the text's byte count.
SERIAL_BITS = 56


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def clean_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the full, cleaned ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), clean_text().alias("text")
    )


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return F.unhex(F.sha2(text, 256))


def stored(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared scratch directory and clean up its shuffle files.

    Spark otherwise keeps shuffle files until garbage collection, so a chain of corpus-sized shuffles
    would need disk space for all of them at once. Cleanup is enabled only on a cloned session.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    cloned_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        cloned_session, df._jdf.logicalPlan()
    )
    writer = DataFrame(cloned_jdf, spark).write.option("parquet.block.size", 16 << 20)
    writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``text`` and materialise the result, so each distinct text is processed only once.

    Each row also has the text's ``digest``, ``n_bytes``, input row count (``n_rows``), smallest doc_id
    (``first_id``) and a unique ``text_id``, which orders texts by power-of-two size bucket.
    """
    grouped = select_texts(docs).groupBy(text_digest(F.col("text")).alias("digest"))
    deduped_df = grouped.agg(
        F.min("doc_id").alias("first_id"),
        F.count("*").alias("n_rows"),
        F.first("text").alias("text"),
    )
    n_bytes = F.octet_length("text").cast("long")
    text_id = (
        F.shiftleft(F.length(F.bin(n_bytes)).cast("long"), SERIAL_BITS)
        + F.monotonically_increasing_id()
    )
    return stored(deduped_df.withColumns({"text_id": text_id, "n_bytes": n_bytes}))


def total_bytes(texts: DataFrame) -> int:
    """Return the total text size in bytes of a :func:`distinct_texts` result."""
    return texts.agg(F.sum("n_bytes")).first()[0] or 0
