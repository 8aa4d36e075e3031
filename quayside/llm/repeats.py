"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so identical windows are co-located first:

1. Assign each window an anchor, the minimum hash of its substrings. Identical windows have the same anchor.
2. Count the anchors and drop windows whose anchor occurs in no other text.
3. Extract the remaining windows as fragments and shuffle them by a partition key derived only from the anchor.
4. Build a two-stage suffix array for each shard of fragments. Identical windows are adjacent in it, and
   their common prefix lengths identify those that occur in an earlier document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.llm import arrays, fragments
from quayside.llm.corpus import (
    text_digest,
    distinct_texts,
    stored,
    select_texts,
    total_bytes,
)
from quayside.llm.fingerprints import Census
from quayside.llm.workers import Columns, map_partitions, split_text_batches
from quayside.scaling.joins import salted_join

_SLICE_BYTES = 8 << 20
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    *,
    shard_bytes: int = 1 << 18,
    crowded_anchor: int = 4096
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs in a document with a smaller doc_id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte spans and the
    ``kept`` bytes, which are binary because a span boundary can split a character. Windows are matched against
    the original input and never cross documents. ``shard_bytes`` and ``crowded_anchor`` (an occurrence count)
    limit per-task memory and do not affect the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Texts may be of any length.
    Rows with the same doc_id, including duplicate rows, are not deduplicated against each other. A null doc_id
    sorts last. Other columns are ignored, and empty input produces empty output.
    """
    if window < 8:
        raise ValueError("The window must be at least 8 bytes")
    texts = distinct_texts(docs)
    # Both joins on this projection reuse the same shuffle.
    originals = texts.select("text_id", "first_id", "text")
    spans = _find_repeated_spans(
        originals, total_bytes(texts), window, shard_bytes, crowded_anchor
    )

    # Short texts are kept and later duplicates are removed entirely, so long duplicate texts need not be shuffled.
    short_text = F.when(
        F.octet_length("text") < window, F.col("text").cast("binary")
    ).alias("short")
    doc_keys = stored(
        select_texts(docs).select(
            "doc_id", text_digest(F.col("text")).alias("digest"), short_text
        )
    )
    doc_metadata = stored(
        salted_join(doc_keys, texts.drop("text"), ["digest"], "inner").drop("digest")
    )
    is_long = F.col("short").isNull()
    full_span = F.array(named_struct(start=F.lit(0), end=F.col("n_bytes").cast("int")))
    is_original = is_long & F.col("doc_id").eqNullSafe(F.col("first_id"))
    short_or_duplicate_results = doc_metadata.where(~is_original).select(
        "doc_id",
        "n_bytes",
        F.when(is_long, full_span).otherwise(F.array()),
        F.coalesce("short", F.lit(b"")),
    )
    texts_with_spans = originals.join(spans, "text_id", "left")
    docs_with_spans = salted_join(
        doc_metadata.where(is_original).select("text_id"),
        texts_with_spans,
        ["text_id"],
        "inner",
    )
    return map_partitions(
        docs_with_spans.select("first_id", "text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    ).union(short_or_duplicate_results)


def _find_repeated_spans(
    texts: DataFrame, n_bytes: int, window: int, shard_bytes: int, crowded_anchor: int
) -> DataFrame:
    """Return the ``spans`` of each ``text_id`` that also occur in a text with a smaller ``first_id``. Spans may overlap."""
    expected_anchors = 2 * n_bytes // (window - fragments.anchor_bytes(window) + 2)
    census = Census.sized(
        texts, partial(fragments.anchors_of, window=window), expected_anchors
    )
    shared_anchors = census.shared_features(texts, with_home=True).where(
        F.size("shared") > 0
    )
    owner_id = F.coalesce("first_id", F.lit(fragments.MAX_OWNER_ID)).alias("owner")
    candidates = texts.join(shared_anchors, "text_id").select(
        "text_id", owner_id, "text", "shared"
    )
    partitioned_fragments = (
        map_partitions(
            candidates,
            fragments.FragmentExtractor(census, window, shard_bytes, crowded_anchor),
            fragments.FRAGMENT_SCHEMA,
        )
        .withColumn("route", F.coalesce("route", F.xxhash64("fragment")))
        .repartition("route")
        .sortWithinPartitions("route")
    )
    search = partial(fragments.search_shards, window=window, shard_bytes=shard_bytes)
    spans = map_partitions(partitioned_fragments, search, fragments.SPAN_SCHEMA)
    return spans.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches, _SLICE_BYTES):
        data, offsets = arrays.to_bytes_and_offsets(batch["text"])
        spans = batch["spans"].flatten()
        rows, starts, ends = arrays.merge_spans(
            arrays.lengths_to_row_indices(
                batch["spans"].value_lengths().fill_null(0).to_numpy()
            ),
            spans.field("start").to_numpy(),
            spans.field("end").to_numpy(),
        )
        boundaries = (np.column_stack([starts, ends]) + offsets[rows, None]).ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(data)),
        )
        removed_lengths = np.bincount(rows, ends - starts, batch.num_rows).astype(
            np.int64
        )
        yield {
            "doc_id": batch["first_id"],
            "n_bytes": np.diff(offsets),
            "removed": arrays.to_span_array(rows, starts, ends, batch.num_rows),
            "kept": arrays.to_binary_array(
                data[keep_mask], offsets - arrays.lengths_to_offsets(removed_lengths)
            ),
        }
