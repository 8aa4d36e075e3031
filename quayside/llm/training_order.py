"""Write a corpus as token ids, pre-shuffled into the order in which training reads them.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed permutation
assigns each sequence a slot without a lookup table, and each range of slots is a fixed-stride shard file. A
trainer reads the shards sequentially and can resume at any slot by computing its offset.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import nested_literal
from quayside.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    mix64,
)
from quayside.llm.corpus import stored, select_texts
from quayside.llm.tokenizer import SLICE_BYTES, Tokenizer
from quayside.llm.workers import Columns, map_partitions, split_text_batches
from quayside.sources import files

_FEISTEL_ROUNDS = 8
_SEQUENCES_PER_READ = 1024

# Write the shards in multiple passes so that shuffle files hold only part of the token ids at a time.
_WRITING_PASSES = 3

_STREAM_SCHEMA = "part int, place long, doc_id long, n_tokens long, ids binary"
_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens long, ids_crc32 long, doc_ids array<long>"


class FeistelPermutation:
    """A keyed, invertible permutation of ``range(size)`` that maps each value independently.

    A Feistel network permutes a domain rounded up to a power of four. Cycle walking brings out-of-range
    values back into range, as in Black and Rogaway, "Ciphers with Arbitrary Finite
    Domains" (2002).
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
        )

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        """Map sequence numbers to slots."""
        return self._walk(sequences, self._round_keys)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        """Map slots back to sequence numbers."""
        return self._walk(slots, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        mask = (1 << self._half_bits) - 1
        if (values >= self._size).any():
            raise ValueError(f"Only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> self._half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << self._half_bits | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)


@dataclass(frozen=True)
class Manifest:
    """The metadata needed to read a folder of shards. Written after all other output."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_id: int
    key: str
    tokenizer_version: str

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        """Read the manifest of a completed output folder, given as an absolute path or a URI."""
        file_system, path = _resolve_filesystem(folder)
        with file_system.open_input_stream(f"{path}/manifest.json") as stream:
            return cls(**json.loads(stream.read()))

    @property
    def n_sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_order(
    docs: DataFrame,
    tokenizer_file: str,
    folder: str,
    end_id: int,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> DataFrame:
    """Write ``shards/``, ``index/`` and ``manifest.json`` into a new folder, and return the index.

    The index has one row per ``slot``, with its ``shard``, ``byte_offset``, ``sequence`` number in the
    token stream, ``n_tokens``, ``ids_crc32`` (including padding) and ``doc_ids``. Token ids are
    little-endian, and 16-bit if the vocabulary allows. No tokens are dropped: the last sequence
    is padded with ``end_id``, which is also appended to every document.

    The stream is ordered by ``doc_id``, nulls first, with ties broken by a hash of the text. The same documents
    and key therefore produce identical bytes, regardless of storage layout or cluster size.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Rows with a null
    or duplicate ``doc_id`` are included, and other columns are ignored. Empty input produces a manifest with no
    shards. A folder that already has an index or a manifest is never overwritten.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if any(
        files.exists(spark, f"{folder}/{name}") for name in ("index", "manifest.json")
    ):
        raise FileExistsError(f"{folder} already holds a training order")
    tokenizer = Tokenizer.load(spark, tokenizer_file)
    dtype = "<u2" if max(tokenizer.encoder().n_ids - 1, end_id) < 1 << 16 else "<u4"
    encode = partial(_encode, tokenizer=tokenizer, end_id=end_id, dtype=dtype)
    encoded_docs, n_tokens = _with_global_offsets(
        stored(map_partitions(_range_partition_texts(docs), encode, _STREAM_SCHEMA))
    )
    manifest = Manifest(
        n_tokens,
        sequence_length,
        sequences_per_shard,
        dtype,
        end_id,
        key,
        tokenizer.version,
    )

    write = partial(_write_shards, folder=folder, manifest=manifest)
    passes = _partition_write_passes(
        _split_at_sequence_boundaries(encoded_docs, manifest), max(1, manifest.n_shards)
    )
    index = reduce(
        DataFrame.union,
        [
            stored(map_partitions(fragments, write, _INDEX_SCHEMA))
            for fragments in passes
        ],
    )
    index.write.parquet(f"{folder}/index")
    files.write_bytes(
        spark,
        f"{folder}/manifest.json",
        json.dumps(asdict(manifest), indent=2).encode(),
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def iterate_sequences(
    folder: str, start_slot: int = 0, end_slot: int | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(first_slot, ids)`` batches in training order, where ``ids`` has one row per slot."""
    manifest = Manifest.read(folder)
    file_system, path = _resolve_filesystem(folder)
    slot = start_slot
    end = (
        manifest.n_sequences
        if end_slot is None
        else min(end_slot, manifest.n_sequences)
    )
    while slot < end:
        shard, slot_in_shard = divmod(slot, manifest.sequences_per_shard)
        shard_end = min(end, (shard + 1) * manifest.sequences_per_shard)
        with file_system.open_input_file(_shard_path(path, shard)) as file:
            file.seek(slot_in_shard * manifest.stride)
            while batch_size := min(_SEQUENCES_PER_READ, shard_end - slot):
                ids = np.frombuffer(
                    file.read(batch_size * manifest.stride), manifest.dtype
                )
                yield slot, ids.reshape(batch_size, manifest.sequence_length)
                slot += batch_size


def read_training_order(
    spark: SparkSession, folder: str, start_slot: int = 0
) -> DataFrame:
    """Return the ``slot`` and ``ids`` of every sequence from ``start_slot`` onwards."""
    folder = files.qualify_path(spark, folder)
    manifest = Manifest.read(folder)
    shard_size = manifest.sequences_per_shard

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slot, ids in iterate_sequences(
                folder, max(start_slot, shard * shard_size), (shard + 1) * shard_size
            ):
                lengths = np.full(len(ids), manifest.sequence_length)
                yield {
                    "slot": slot + np.arange(len(ids)),
                    "ids": to_list_array(ids.ravel(), lengths),
                }

    return map_partitions(
        spark.range(start_slot // shard_size, manifest.n_shards),
        read_shards,
        "slot long, ids array<int>",
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("/"):
        return FileSystem.from_uri(folder)
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _shard_path(path: str, shard: int) -> str:
    return f"{path}/shards/{shard:08d}.bin"


def _range_partition_texts(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the texts, with the partition id as ``part``. Duplicates may span partitions."""
    sort_keys = {
        "doc_id": F.col("doc_id"),
        "tie": F.xxhash64("text"),
        "copy": F.spark_partition_id(),
    }
    sorted_texts = (
        select_texts(docs)
        .withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return sorted_texts.select(F.spark_partition_id().alias("part"), "doc_id", "text")


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int, dtype: str
) -> Iterator[Columns]:
    """Yield each document's token ids and its token offset within the partition (``place``)."""
    token_offset = 0
    for batch in split_text_batches(batches, SLICE_BYTES):
        ids, lengths = tokenizer.encoder().encode_documents(batch["text"], end_id)
        yield {
            "part": batch["part"],
            "place": token_offset + lengths_to_offsets(lengths)[:-1],
            "doc_id": batch["doc_id"],
            "n_tokens": lengths,
            "ids": to_binary_array(
                ids.astype(dtype),
                lengths_to_offsets(lengths) * np.dtype(dtype).itemsize,
            ),
        }
        token_offset += len(ids)


def _with_global_offsets(encoded_docs: DataFrame) -> tuple[DataFrame, int]:
    """Add global token offsets as ``start`` and return the total token count. Collects one sum per partition."""
    totals = dict(encoded_docs.groupBy("part").sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        [
            totals.get(partition_id, 0)
            for partition_id in range(max(totals, default=0) + 1)
        ]
    ).tolist()
    return (
        encoded_docs.withColumn(
            "start",
            nested_literal(offsets, "array<long>")[F.col("part")] + F.col("place"),
        ),
        offsets[-1],
    )


def _split_at_sequence_boundaries(
    encoded_docs: DataFrame, manifest: Manifest
) -> DataFrame:
    """Split each document's ids at sequence boundaries and assign each fragment a ``slot`` and ``shard``."""
    permutation = FeistelPermutation(manifest.n_sequences, manifest.key)
    seq_len = manifest.sequence_length
    bytes_per_id = np.dtype(manifest.dtype).itemsize

    @F.arrow_udf("long")
    def sequence_to_slot(sequences: pa.Array) -> pa.Array:
        return pa.array(permutation.slots(sequences.to_numpy()))

    def int_div(dividend: Column, divisor: int) -> Column:
        return F.call_function("div", dividend, F.lit(divisor))

    start = F.col("start")
    sequence = F.col("sequence")
    spanned_sequences = F.sequence(
        int_div(start, seq_len), int_div(start + F.col("n_tokens") - 1, seq_len)
    )
    slice_start = F.greatest(sequence * seq_len - start, F.lit(0))
    slice_end = (sequence + 1) * seq_len - start
    ids = F.substring(
        "ids", slice_start * bytes_per_id + 1, (slice_end - slice_start) * bytes_per_id
    )
    return (
        encoded_docs.withColumn("sequence", F.explode(spanned_sequences))
        .select("sequence", "start", "doc_id", ids.alias("ids"))
        .withColumn("slot", sequence_to_slot.asNondeterministic()(sequence))
        .withColumn("shard", int_div(F.col("slot"), manifest.sequences_per_shard))
    )


def _partition_write_passes(fragments: DataFrame, n_shards: int) -> Iterator[DataFrame]:
    """Yield each write pass's fragments in file order, with a contiguous range of whole shards per partition."""
    shards_per_pass = -(-n_shards // _WRITING_PASSES)
    n_partitions = min(
        shards_per_pass,
        int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    for first_shard in range(0, n_shards, shards_per_pass):
        shard_offset = F.col("shard") - first_shard
        pass_fragments = fragments.where(shard_offset.between(0, shards_per_pass - 1))
        yield pass_fragments.repartitionById(
            n_partitions, (shard_offset * n_partitions / shards_per_pass).cast("int")
        ).sortWithinPartitions("slot", "start")


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: Manifest
) -> Iterator[Columns]:
    """Stream each shard's sorted fragments to a temporary file, then rename it once complete.

    Writes are idempotent: every task attempt produces the same bytes, so it does not matter which finishes last.
    """
    file_system, path = _resolve_filesystem(folder)
    pad_token = np.array(manifest.end_id, manifest.dtype).tobytes()
    fragments = (fragment for batch in batches for fragment in batch.to_pylist())
    for shard, shard_group in groupby(fragments, itemgetter("shard")):
        file_system.create_dir(f"{path}/shards")
        temp_path, index = f"{path}/shards/.{uuid4().hex}.draft", []
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for slot, slot_group in groupby(shard_group, itemgetter("slot")):
                slot_fragments = list(slot_group)
                ids = b"".join(fragment["ids"] for fragment in slot_fragments)
                n_tokens = len(ids) // len(pad_token)
                ids += pad_token * (manifest.sequence_length - n_tokens)
                stream.write(ids)
                index.append(
                    {
                        "slot": slot,
                        "shard": shard,
                        "byte_offset": len(index) * manifest.stride,
                        "sequence": slot_fragments[0]["sequence"],
                        "n_tokens": n_tokens,
                        "ids_crc32": zlib.crc32(ids),
                        "doc_ids": [fragment["doc_id"] for fragment in slot_fragments],
                    }
                )
        file_system.move(temp_path, _shard_path(path, shard))
        yield {name: [entry[name] for entry in index] for name in index[0]}
