"""Count hashed features across a corpus and find the features that each text shares with other texts.

Nearly all shingles and anchors occur once, so one row per feature would be many times the corpus size.
Features are instead shuffled to buckets of bounded size as one array per text batch and bucket, and only the
shared ones are expanded into rows. A fingerprint is the leading bits of a hash. Collisions only make features
appear shared, which costs an extra comparison downstream but never changes the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    find_runs,
    mix64,
    stable_argsort,
)
from quayside.llm.corpus import stored
from quayside.llm.workers import (
    Columns,
    map_groups,
    map_partitions,
    slice_texts_by_bytes,
    split_text_batches,
)
from quayside.scaling.joins import salted_join

_FEATURES_PER_BUCKET = 1 << 19
_SLICE_BYTES = 8 << 20
_EXTRACTED_BYTES = 2 << 20

# Two texts prove that a feature is shared, so a batch sends at most two text ids per feature to its bucket.
_WITNESSES = 2

# A posting with a null fingerprint holds the text's feature count. A null count is filled in by a later join.
_POSTING_SCHEMA = "text_id long, fingerprint long, count long, home long"
_PACKED_BUCKET_SCHEMA = f"bucket long, id_steps array<long>, low_bits array<int>, weights array<int>, {_POSTING_SCHEMA}"

# Maps texts to the row index and unsigned 64-bit hash of every feature occurrence, ordered by row.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Census:
    """Counts the features returned by ``extract`` in ``2 ** bucket_bits`` hash buckets."""

    extract: FeatureExtractor
    bucket_bits: int

    @classmethod
    def sized(
        cls, texts: DataFrame, extract: FeatureExtractor, expected_features: int
    ) -> "Census":
        """Create a counter with enough buckets to keep each one small and use every shuffle partition."""
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(
            expected_features // _FEATURES_PER_BUCKET,
            min(2 * n_partitions, expected_features >> 12),
        )
        return cls(extract, min(n_buckets.bit_length(), 31))

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate each hash to its bucket number and the next 32 bits."""
        return (hashes >> (32 - self.bucket_bits)).astype(np.int64)

    def shared_features(self, texts: DataFrame, with_home: bool = False) -> DataFrame:
        """Return the distinct feature count, ``n_features``, and the ``shared`` features of each ``text_id``.

        Each shared feature has a corpus-wide ``count`` and a ``fingerprint``, and the rarest come first.
        With ``with_home``, it also has a ``home``: the smallest text_id that contains it.
        """
        bucketed = map_partitions(
            texts.select("text_id", "text"), self._post, _PACKED_BUCKET_SCHEMA
        )
        fields = (
            ["count", "fingerprint", "home"] if with_home else ["count", "fingerprint"]
        )
        postings = stored(
            map_groups(bucketed, ["bucket"], _count_bucket, _POSTING_SCHEMA).select(
                "text_id", *fields
            )
        )
        is_feature = F.col("fingerprint").isNotNull()
        count = F.col("count")
        totals = (
            postings.where(is_feature & (count > _WITNESSES)).select(fields).distinct()
        )
        uncounted = postings.where(count.isNull()).select("text_id", "fingerprint")
        return (
            postings.where(count.isNotNull())
            .unionByName(salted_join(uncounted, totals, ["fingerprint"], "inner"))
            .groupBy("text_id")
            .agg(
                F.max(F.when(~is_feature, count)).alias("n_features"),
                F.sort_array(
                    F.collect_list(F.when(is_feature, F.struct(*fields)))
                ).alias("shared"),
            )
        )

    def _distinct_features(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, fingerprint and count of each text's distinct features, sorted by fingerprint."""
        extracted = [
            (part.start, *self.extract(texts[part]))
            for part in slice_texts_by_bytes(texts, _EXTRACTED_BYTES)
        ]
        rows = np.concatenate(
            [rows + offset for offset, rows, _ in extracted],
            dtype=np.int32,
            casting="same_kind",
        )
        hashes = np.concatenate([hashes for _, _, hashes in extracted])
        order = stable_argsort(hashes)
        rows, hashes = rows[order], hashes[order]
        starts, occurrences = find_runs(hashes, rows)
        return rows[starts], self.fingerprints(hashes[starts]), occurrences

    def _post(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Assign each batch's features to their buckets, and distribute its other postings evenly."""
        n_buckets = 1 << self.bucket_bits
        for batch in split_text_batches(batches, _SLICE_BYTES):
            batch = batch.sort_by("text_id")
            ids = batch["text_id"].to_numpy()
            rows, fingerprints, occurrences = self._distinct_features(batch["text"])
            id_buckets = mix64(ids.astype(np.uint64)) % n_buckets
            yield {
                "bucket": id_buckets,
                "text_id": ids,
                "count": np.bincount(rows, minlength=len(ids)),
            }
            starts, text_counts = find_runs(fingerprints)
            weights = np.zeros(len(rows), np.int32)
            weights[starts] = np.add.reduceat(occurrences, starts)
            is_packed = expand_ranges(0, text_counts) < _WITNESSES
            overflow = rows[~is_packed]
            yield {
                "bucket": id_buckets[overflow],
                "text_id": ids[overflow],
                "fingerprint": fingerprints[~is_packed],
            }
            yield _pack_buckets(
                ids, rows[is_packed], fingerprints[is_packed], weights[is_packed]
            )


def _pack_buckets(
    ids: np.ndarray, rows: np.ndarray, fingerprints: np.ndarray, weights: np.ndarray
) -> Columns:
    """Pack features into one row per bucket. Text ids are delta-encoded so that they compress well."""
    order = stable_argsort((fingerprints >> 32) * len(ids) + rows)
    text_ids = ids[rows[order]]
    fingerprints = fingerprints[order]
    starts, lengths = find_runs(fingerprints >> 32)
    deltas = np.diff(text_ids, prepend=0)
    deltas[starts] = text_ids[starts]
    return {
        "bucket": fingerprints[starts] >> 32,
        "id_steps": to_list_array(deltas, lengths),
        "low_bits": to_list_array(fingerprints.astype(np.int32), lengths),
        "weights": to_list_array(weights[order], lengths),
    }


def _count_bucket(bucket: pa.Table) -> Columns:
    """Return the postings for a bucket's shared features, followed by its pass-through postings."""
    deltas, low_bits, weights = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("id_steps", "low_bits", "weights")
    )
    lengths = pc.list_value_length(bucket["id_steps"]).drop_null().to_numpy()
    prefix_sums = lengths_to_offsets(deltas)
    text_ids = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    order = stable_argsort(low_bits.view(np.uint32))
    text_ids = text_ids[order]
    low_bits = low_bits.view(np.uint32)[order].astype(np.int64)
    starts, sizes = find_runs(low_bits)
    totals = np.add.reduceat(weights[order], starts, dtype=np.int64)
    min_ids = np.minimum.reduceat(text_ids, starts)
    is_shared = sizes > 1
    shared_indices = expand_ranges(starts[is_shared], sizes[is_shared])
    postings = {
        "text_id": text_ids[shared_indices],
        "fingerprint": bucket["bucket"][0].as_py() << 32 | low_bits[shared_indices],
        "count": np.repeat(totals[is_shared], sizes[is_shared]),
        "home": np.repeat(min_ids[is_shared], sizes[is_shared]),
    }
    passthrough = bucket.select(list(postings)).filter(bucket["text_id"].is_valid())
    return {
        name: pa.chunked_array([pa.array(values), *passthrough[name].chunks])
        for name, values in postings.items()
    }
