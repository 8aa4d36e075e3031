"""Token counting with a cache keyed by text digest, so each tokenizer encodes a given text only once."""

from collections.abc import Callable, Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.corpus import text_digest, stored, select_texts
from quayside.llm.tokenizer import SLICE_BYTES, Tokenizer
from quayside.llm.workers import Columns, map_partitions, split_text_batches
from quayside.scaling.joins import salted_join
from quayside.scaling.sizing import is_small
from quayside.sources import files
from quayside.sources.stores import empty_dataframe
from quayside.sources.workspace import create_scratch_folder

_COUNT_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Persistent token counts for one tokenizer version, keyed by text digest.

    Each run writes to its own folder, which is read only once it has a ``_SUCCESS`` marker. Failed runs
    never expose partial output, and concurrent runs at worst store duplicate counts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer_version: str
    ) -> None:
        self._spark = spark
        self._folder = f"{folder}/tokenizer={tokenizer_version}"

    def read(self) -> DataFrame:
        """Return the ``digest`` and ``n_tokens`` of all cached entries."""
        success_markers = files.glob_paths(
            self._spark, f"{self._folder}/run=*/_SUCCESS"
        )
        if not success_markers:
            return empty_dataframe(self._spark, StructType.fromDDL(_COUNT_SCHEMA))
        return self._spark.read.schema(_COUNT_SCHEMA).parquet(
            *[path.removesuffix("/_SUCCESS") for path in success_markers]
        )

    def append(self, counts: DataFrame) -> None:
        """Add counts to the cache."""
        writer = counts.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self._folder}/run={uuid4().hex}")


def fold_white_space(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim, for tokenizers that discard whitespace."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each input row.

    The digest of each normalised text is looked up in this tokenizer version's cache under ``cache_dir``.
    Cache misses are deduplicated, encoded once and appended to the cache. Without a ``cache_dir``, a
    temporary cache is used for this call only.

    Null is always treated as an empty text with no tokens, and invalid UTF-8 is repaired. ``normalise``
    may apply further changes that do not affect tokenization; tokens are counted on its output.
    Long texts are not truncated. ``doc_id`` is passed through, so it may be null or duplicated. Other
    columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.load(spark, tokenizer_file)
    cache = TokenCountCache(
        spark, cache_dir or create_scratch_folder(spark), tokenizer.version
    )
    normalised_text = normalise(F.col("text")) if normalise else F.col("text")
    texts = select_texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        text_digest(normalised_text).alias("digest"),
        normalised_text.alias("text"),
    )
    doc_digests = stored(texts.drop("text"))
    cache_misses = stored(
        doc_digests.select("digest")
        .distinct()
        .join(cache.read(), "digest", "left_anti")
    )
    if n_misses := cache_misses.count():
        uncached_texts = _select_distinct_texts(
            texts.select("digest", "text"),
            cache_misses,
            mostly_hits=2 * n_misses < doc_digests.count(),
        )
        cache.append(
            map_partitions(
                uncached_texts,
                partial(_count_batch_tokens, tokenizer=tokenizer),
                _COUNT_SCHEMA,
            )
        )
    return salted_join(doc_digests, cache.read(), ["digest"], has_copies=True).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _select_distinct_texts(
    texts: DataFrame, digests: DataFrame, mostly_hits: bool
) -> DataFrame:
    """Return one text per digest. Prefilter by broadcast if there are few digests; otherwise deduplicate first."""
    if mostly_hits and is_small(digests):
        return texts.join(F.broadcast(digests), "digest", "left_semi").dropDuplicates(
            ["digest"]
        )
    return texts.dropDuplicates(["digest"]).join(digests, "digest")


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[Columns]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        yield {
            "digest": batch["digest"],
            "n_tokens": tokenizer.encoder().count(batch["text"]),
        }
