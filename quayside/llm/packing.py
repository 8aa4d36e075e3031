"""Pack documents into training sequences with best-fit decreasing, splitting only those that exceed the capacity.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Chunks are hash-partitioned into
pools of bounded size that are packed in parallel. Each pool follows the corpus's length distribution, so
total padding is close to that of a single global packing.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.llm.arrays import (
    to_binary_array,
    expand_ranges,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from quayside.llm.corpus import stored, select_texts
from quayside.llm.tokenizer import SLICE_BYTES, Tokenizer
from quayside.llm.workers import (
    Columns,
    to_column_dict,
    map_groups,
    map_partitions,
    split_text_batches,
)
from quayside.scaling.joins import isin_null_safe
from quayside.scaling.sizing import find_hot_keys

_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PLACEMENT_FIELDS = [
    StructField("sequence_id", LongType()),
    StructField("offset", LongType()),
]


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into chunks of ``capacity`` tokens plus a remainder.

    Each chunk has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and
    its token ``ids`` as little-endian 32-bit integers. A null or empty text yields only ``end_id``. Each row
    is a separate document, even if its doc_id is null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    tokenizer = Tokenizer.load(docs.sparkSession, tokenizer_file)
    chunk_fn = partial(
        _chunk_batches, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    return map_partitions(select_texts(docs), chunk_fn, _CHUNK_SCHEMA)


def best_fit_decreasing(
    chunks: DataFrame, capacity: int = 4096, *, pool_pieces: int = 1 << 13
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, replacing any existing values.

    Chunks are placed longest first, each in the open sequence with the tightest fit. Ties are broken by
    doc_id and start. Offsets are contiguous from 0; sequence ids are unique but not consecutive. Other
    columns are passed through, so ``pool_pieces`` full rows must fit in a task's memory.
    """
    chunks = stored(chunks.drop(*[field.name for field in _PLACEMENT_FIELDS]))
    n_pools = max(1, -(-chunks.count() // pool_pieces))
    # Salt only hot doc_ids, so only their pool assignment depends on physical row order.
    salt = F.when(
        isin_null_safe("doc_id", find_hot_keys(chunks, "doc_id")),
        F.monotonically_increasing_id(),
    )
    pool = F.pmod(F.xxhash64("doc_id", "start", "length", salt), F.lit(n_pools))
    pooled_chunks = chunks.select(pool.alias("pool"), F.struct("*").alias("piece"))
    schema = StructType([*chunks.schema, *_PLACEMENT_FIELDS])
    return map_groups(
        pooled_chunks, ["pool"], partial(_pack_pool, capacity=capacity), schema
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``ids`` padded to ``capacity`` and ``n_tokens`` excluding padding.

    ``doc_ids`` and ``offsets`` list the sequence's chunks, for building an attention mask.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class OpenSequences:
    """Open sequences indexed by remaining capacity, with a segment tree for best-fit lookup."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence_id: int, remaining: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self._with_room[remaining].append(sequence_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        max_remaining = remaining if self._with_room[remaining] else 0
        while node and self._most_room[node] != max_remaining:
            self._most_room[node] = max_remaining
            node, max_remaining = node // 2, max(
                max_remaining, self._most_room[node ^ 1]
            )


def best_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack chunks in the given order and return the 0-based sequence id and offset of each."""
    sequences = OpenSequences(capacity)
    n_sequences = 0
    placements = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} ids does not fit sequences of {capacity}"
            )
        sequence_id, remaining = sequences.take_tightest(length) or (
            n_sequences,
            capacity,
        )
        n_sequences = max(n_sequences, sequence_id + 1)
        placements.append((sequence_id, capacity - remaining))
        if remaining > length:
            sequences.add(sequence_id, remaining - length)
    return placements


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int, capacity: int
) -> Iterator[Columns]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        ids, doc_tokens = tokenizer.encoder().encode_documents(batch["text"], end_id)
        chunk_counts = -(-doc_tokens // capacity)
        rows = lengths_to_row_indices(chunk_counts)
        starts = expand_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[rows] - starts, capacity)
        yield {
            "doc_id": batch["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                ids.astype("<u4", copy=False), _ID_BYTES * lengths_to_offsets(lengths)
            ),
            "doc_tokens": doc_tokens[rows],
        }


def _pack_pool(pool: pa.Table, capacity: int) -> Columns:
    sort_keys = [
        ("length", "descending"),
        ("doc_id", "ascending"),
        ("start", "ascending"),
    ]
    chunks = pa.Table.from_struct_array(pool["piece"]).sort_by(sort_keys)
    sequence_ids, offsets = np.array(
        best_fit(chunks["length"].to_numpy().tolist(), capacity)
    ).T
    return {
        **to_column_dict(chunks),
        "sequence_id": pool["pool"][0].as_py() << 32 | sequence_ids,
        "offset": offsets,
    }
