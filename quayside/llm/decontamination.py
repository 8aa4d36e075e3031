"""Detect benchmark contamination in training documents using suffix arrays of the training text.

Each task builds word-level suffix arrays over its documents, one shard at a time, and binary-searches
them for every benchmark suffix. The documents are never shuffled. The benchmark is broadcast in
blocks of bounded size, with one pass over the documents per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import arrays
from quayside.llm.corpus import stored, select_texts, clean_text
from quayside.llm.spans import covered_length, merge_overlapping_spans
from quayside.llm.suffix_arrays import doubling_suffix_array, batch_lower_bound
from quayside.llm.workers import (
    Columns,
    map_partitions,
    make_text_udf,
    split_text_batches,
)
from quayside.scaling.ranking import filter_by_rank_range

BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SHARD_BYTES = 4 << 20
_CONTAMINATION_SCHEMA = "n_words long, spans array<struct<start: int, end: int>>, item_ids array<string>, longest_match long"
_MATCH_SCHEMA = (
    "item_id string, item_word long, n_matched long, doc_id long, doc_word long"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Report each document's overlap with the benchmark, returning one row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is
    ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. ``spans`` are the
    word ranges covered by matching n-grams, totalling ``n_hit`` of the document's ``n_words``. ``item_ids``
    lists the matched items as sorted strings, and ``longest_match`` is the length of the longest exact match.
    A document is ``contaminated`` if it has matches and they cover at least ``threshold_pct`` percent of its words.

    Null and empty texts have no words in either input, and long texts are not truncated. The doc_id is only
    passed through, so it may be null or duplicated. Rows with the same item_id are listed as one item; an item
    with a null id still matches but is not listed. Other columns are ignored. An empty benchmark matches
    nothing, and an empty corpus gives an empty result.
    """
    annotated_df = _annotate_contamination(
        select_texts(docs), benchmark, window, threshold_pct, block_bytes
    )
    return annotated_df.select("row.doc_id", *annotated_df.drop("row").columns)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    *,
    block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, leaving the rest unchanged."""
    return (
        _annotate_contamination(docs, benchmark, window, threshold_pct, block_bytes)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact prefix match in the corpus for each benchmark suffix.

    The suffix at ``item_word`` of ``item_id`` matches ``n_matched`` words starting at ``doc_word`` of
    ``doc_id``. Word offsets are zero-based, and unmatched suffixes are omitted. Ties are broken by the
    smallest doc_id (nulls last), then the earliest offset.
    """
    match_dfs = [
        stored(
            map_partitions(
                select_texts(docs),
                partial(_find_longest_shard_matches, items=items),
                _MATCH_SCHEMA,
            )
        )
        for items in _broadcast_benchmark_blocks(benchmark, block_bytes)
    ]
    order_by = [F.desc("n_matched"), F.asc_nulls_last("doc_id"), "doc_word"]
    return filter_by_rank_range(
        reduce(DataFrame.union, match_dfs), ["item_id", "item_word"], order_by
    )


def _annotate_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    threshold_pct: int,
    block_bytes: int,
) -> DataFrame:
    """Wrap each input row in a ``row`` struct and add the contamination columns."""
    df = docs.select(F.struct("*").alias("row"))
    for block_index, items in enumerate(
        _broadcast_benchmark_blocks(benchmark, block_bytes)
    ):
        search_udf = make_text_udf(
            docs.sparkSession,
            partial(_find_block_matches, items=items, window=window),
            _CONTAMINATION_SCHEMA,
            _SHARD_BYTES,
        )
        df = (
            _add_block_findings(df, search_udf)
            if block_index
            else df.withColumn("found", search_udf(clean_text("row.text")))
        )
    n_hit = F.col("n_hit")
    return (
        df.select("row", "found.*")
        .withColumn("n_hit", covered_length(F.col("spans")))
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= threshold_pct * F.col("n_words")),
        )
    )


def _add_block_findings(
    df: DataFrame, search_udf: Callable[[Column], Column]
) -> DataFrame:
    """Merge in the next block's matches, materialising the previous pass so a task holds one block at a time."""
    merged = F.struct(
        F.col("found.n_words"),
        merge_overlapping_spans(F.concat("found.spans", "more.spans")).alias("spans"),
        F.sort_array(F.array_union("found.item_ids", "more.item_ids")).alias(
            "item_ids"
        ),
        F.greatest("found.longest_match", "more.longest_match").alias("longest_match"),
    )
    return (
        stored(df)
        .withColumn("more", search_udf(clean_text("row.text")))
        .select("row", merged.alias("found"))
    )


@dataclass(frozen=True)
class _Words:
    """Texts encoded as 1-based benchmark vocabulary ids. Zero marks an end of text or out-of-vocabulary word."""

    symbols: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "_Words":
        words, lengths = arrays.split_words(texts, _SEPARATORS)
        word_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy() + 1
        return cls(np.insert(word_ids, np.cumsum(lengths), 0), lengths)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each flat position to its text index and its word offset within that text."""
        offsets = arrays.lengths_to_offsets(self.lengths + 1)
        rows = np.searchsorted(offsets, positions, "right") - 1
        return rows, positions - offsets[rows]


class _BenchmarkBlock(NamedTuple):
    """An encoded benchmark block. ``id_numbers`` holds each item's index in the sorted ``ids``, or -1 if null."""

    vocabulary: pa.Array
    words: _Words
    ids: pa.Array
    id_numbers: np.ndarray


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[Broadcast]:
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), clean_text().alias("text")
    )
    n_blocks = (
        1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    )
    for block_index in range(n_blocks):
        table = (
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_index
            )
            .distinct()
            .toArrow()
        )
        texts = table["text"].combine_chunks()
        item_ids = table["item_id"].combine_chunks()
        vocabulary = arrays.split_words(texts, _SEPARATORS)[0].unique()
        ids = item_ids.drop_null().unique().sort()
        id_indices = pc.index_in(item_ids, value_set=ids).fill_null(-1).to_numpy()
        yield benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(vocabulary, _Words.of(texts, vocabulary), ids, id_indices)
        )


def _search_suffix_array(
    shard: _Words, suffix_array: np.ndarray, query_symbols: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each prefix length from 1, the query suffixes that still match, and their suffix array ranges."""
    suffixes, depth = np.flatnonzero(query_symbols), 0
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(suffix_array))
    while len(suffixes):
        targets = query_symbols[suffixes + depth]
        low = batch_lower_bound(shard.symbols, suffix_array, depth, targets, low, high)
        high = batch_lower_bound(
            shard.symbols, suffix_array, depth, targets + 1, low, high
        )
        is_match = (low < high) & (targets > 0)
        suffixes = suffixes[is_match]
        low = low[is_match]
        high = high[is_match]
        depth = depth + 1
        yield depth, suffixes, low, high


def _find_block_matches(texts: pa.Array, items: Broadcast, window: int) -> Columns:
    vocabulary, queries, ids, id_indices = items.value
    shard = _Words.of(texts, vocabulary)
    suffix_array = doubling_suffix_array(shard.symbols)
    item_rows, item_offsets = queries.locate(np.arange(len(queries.symbols)))
    window_sizes = np.where(
        item_offsets == 0, np.minimum(queries.lengths[item_rows], window), window
    )
    match_lengths = np.zeros(len(shard.symbols), np.int64)
    pairs = [np.empty(0, np.int64)]
    for length, suffixes, low, high in _search_suffix_array(
        shard, suffix_array, queries.symbols
    ):
        covers_window = window_sizes[suffixes] <= length
        range_starts, first_indices = np.unique(low[covers_window], return_index=True)
        sizes = high[covers_window][first_indices] - range_starts
        positions = suffix_array[arrays.expand_ranges(range_starts, sizes)]
        match_lengths[positions] = length
        should_record_id = (window_sizes[suffixes] == length) & (
            id_indices[item_rows[suffixes]] >= 0
        )
        if should_record_id.any():
            range_docs = np.unique(
                np.repeat(range_starts, sizes) << 32 | shard.locate(positions)[0]
            )
            range_items = np.unique(
                low[should_record_id] << 32
                | id_indices[item_rows[suffixes[should_record_id]]]
            )
            pairs.append(_join_documents_to_items(range_docs, range_items))
    positions = np.flatnonzero(match_lengths)
    pairs = np.unique(np.concatenate(pairs))
    rows, starts = shard.locate(positions)
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, rows, match_lengths[positions])
    return {
        "n_words": shard.lengths,
        "spans": arrays.to_span_array(
            *arrays.merge_spans(rows, starts, starts + match_lengths[positions]),
            len(texts)
        ),
        "item_ids": arrays.to_list_array(
            ids.take(pairs & 0xFFFFFFFF), np.bincount(pairs >> 32, minlength=len(texts))
        ),
        "longest_match": max_lengths,
    }


def _join_documents_to_items(
    range_docs: np.ndarray, range_items: np.ndarray
) -> np.ndarray:
    """Join two sorted arrays, using the suffix array range in their high 32 bits as the join key.

    Return distinct packed pairs, with the document index in the high bits and the item index in the low bits.
    """
    starts, ends = (
        np.searchsorted(range_docs >> 32, range_items >> 32, side)
        for side in ("left", "right")
    )
    rows = range_docs[arrays.expand_ranges(starts, ends - starts)] & 0xFFFFFFFF
    return np.unique(rows << 32 | np.repeat(range_items & 0xFFFFFFFF, ends - starts))


def _find_longest_shard_matches(
    batches: Iterator[pa.RecordBatch], items: Broadcast
) -> Iterator[Columns]:
    vocabulary, queries, ids, id_indices = items.value
    for batch in split_text_batches(batches, _SHARD_BYTES):
        batch = batch.sort_by("doc_id")
        shard = _Words.of(batch["text"], vocabulary)
        suffix_array = doubling_suffix_array(shard.symbols)
        match_lengths, positions = np.zeros((2, len(queries.symbols)), np.int64)
        for length, suffixes, low, high in _search_suffix_array(
            shard, suffix_array, queries.symbols
        ):
            range_starts, first_indices, range_indices = np.unique(
                low, return_index=True, return_inverse=True
            )
            sizes = high[first_indices] - range_starts
            min_positions = np.minimum.reduceat(
                suffix_array[arrays.expand_ranges(range_starts, sizes)],
                arrays.lengths_to_offsets(sizes)[:-1],
            )
            match_lengths[suffixes], positions[suffixes] = (
                length,
                min_positions[range_indices],
            )
        suffixes = np.flatnonzero(match_lengths)
        (item_rows, item_offsets), (doc_rows, doc_offsets) = queries.locate(
            suffixes
        ), shard.locate(positions[suffixes])
        yield {
            "item_id": ids.take(
                pa.array(id_indices[item_rows], mask=id_indices[item_rows] < 0)
            ),
            "item_word": item_offsets,
            "n_matched": match_lengths[suffixes],
            "doc_id": batch["doc_id"].take(doc_rows),
            "doc_word": doc_offsets,
        }
