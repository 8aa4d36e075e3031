"""Jobs that run each operator on the full tables in a data directory, with production settings.

Texts, ids and lists are reported as digests, so that results are compact enough to compare between runs.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import personal_data, secret_scan
from quayside.llm.corpus import read_corpus_table
from quayside.llm.decontamination import find_contamination
from quayside.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from quayside.llm.near_duplicates import near_duplicate_groups
from quayside.llm.neighbours import build_index, nearest_neighbours
from quayside.llm.packing import best_fit_decreasing, chunk_documents
from quayside.llm.repeats import remove_repeats
from quayside.llm.spans import covered_length, format_spans
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer import tokenizer_path
from quayside.llm.training_order import write_training_order
from quayside.sources.workspace import output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 50256
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 2


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where(F.col("vec_id") % query_every == 0), k
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier documents, with a digest of the remaining text."""
    return remove_repeats(read_corpus_table(spark, data_dir), window).select(
        "doc_id",
        "n_bytes",
        covered_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 13, percent: int = 5
) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matching item ids."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window, percent).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed ``limit``. The cache is stored in ``out_dir``."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    cache_dir = output_folder(spark, out_dir, "token_cache")
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer, cache_dir)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack document chunks into sequences and return the position of each chunk."""
    chunks = build_document_chunks(
        read_corpus_table(spark, data_dir), capacity, tokenizer_dir
    )
    return best_fit_decreasing(chunks.drop("ids"), capacity)


def secret_findings(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Report the secrets detected in each document."""
    findings = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir), false_discovery_rate
    )
    return _build_span_report(findings, secret_scan.PATTERNS)


def training_shards(
    spark: SparkSession,
    data_dir: str,
    key: str = "epoch-0",
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as binary shards in training order, and return one row per slot."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    folder = output_folder(spark, out_dir, "training_order")
    return write_training_order(
        read_corpus_table(spark, data_dir),
        tokenizer,
        f"{folder}/{key}",
        BYTE_END_ID,
        key,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document, and the terms from which it could be inferred."""
    return _build_span_report(
        personal_data.sanitise(read_corpus_table(spark, data_dir)),
        personal_data.PATTERNS,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the documents held out from training."""
    docs = read_corpus_table(spark, data_dir)
    return identify_languages(docs, train_on_training_split(docs)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
    )


def train_on_training_split(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the labelled documents that are not held out."""
    return train_language_model(docs.where(~_is_held_out()))


def build_document_chunks(
    docs: DataFrame, capacity: int = 4096, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks for packing, each with a checksum of its token ``ids``."""
    chunks = chunk_documents(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir), WORD_END_ID, capacity
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out() -> Column:
    """Flag a deterministic third of the documents as held out. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _build_span_report(findings: DataFrame, base_kinds: Collection[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
