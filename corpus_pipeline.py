"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and, except for the last, preserves its schema. Texts are
never truncated, all columns are nullable, extra columns pass through, and empty input gives empty output.
Duplicate rows are treated identically, except that deduplication keeps only one row per group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.corpus import read_corpus_table, stored
from quayside.llm.decontamination import remove_contaminated
from quayside.llm.jobs import train_on_training_split, build_document_chunks
from quayside.llm.language import filter_by_language_score
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.packing import best_fit_decreasing
from quayside.llm.secret_scan import redact_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no known majority language, including null texts and texts without letters.

    The language model is trained on the input's own labels. A missing label does not exclude a document.
    """
    return filter_by_language_score(docs, train_on_training_split(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, exact duplicates and repeated rows, keeping the smallest doc_id per group.

    Null texts and texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and empty texts are kept."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for those rows. Other rows are unchanged."""
    redacted_df = redact_secrets(docs.select(F.struct("*").alias("row"), "text"))
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into chunks and pack them into sequences of 4096 tokens.

    A null or empty text yields only the end token, and a long text yields several chunks. Duplicate rows
    are packed once per occurrence.
    """
    return best_fit_decreasing(build_document_chunks(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_overlap),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
