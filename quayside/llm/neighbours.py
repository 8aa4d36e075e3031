"""Approximate nearest neighbour search by inner product, using multi-index hashing.

Each vector is encoded as a learned binary code and assigned to a shard of bounded size. Queries run against
the shards in blocks. A query's score threshold (``floor``) is its k-th best score so far, which determines a
Hamming radius. All codes within that radius are retrieved, and their original vectors are scored exactly.

Shards are searched in waves of increasing size, each starting from the previous wave's thresholds. The larger
the index, the smaller the radius used to search most of it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.arrays import expand_ranges, to_list_array, find_runs
from quayside.llm.binary_codes import Coder, MultiIndex
from quayside.llm.corpus import stored
from quayside.llm.workers import Columns, to_column_dict, map_groups, map_partitions
from quayside.scaling.ranking import top_per_key
from quayside.sources.stores import empty_dataframe

_WAVE_GROWTH = 8
_BANDS_PER_DOUBLING = 4
_QUERY_BATCH_SIZE = 128
_PRODUCTS_PER_BATCH = 1 << 19

# Relative tolerance subtracted from score thresholds so that floating-point error cannot exclude a tie.
_ROUNDING_MARGIN = 1e-9

_INDEX_SCHEMA = "vec_id long, vector array<double>, code array<int>"
_SCORE_SCHEMA = "query_id long, vec_id long, score double"

# Candidate pairs to score, as parallel arrays of query indices and shard row indices.
_Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for a vector index.

    Each code has ``substrings`` substrings of ``substring_bits`` bits (at most 16, ideally near log2 of
    ``shard_rows``). Larger shards reduce shuffling but use more memory per task. Rotations are learned from
    at most ``sample_rows`` vectors; all vectors are indexed.
    """

    substrings: int = 16
    substring_bits: int = 12
    shard_rows: int = 8192
    sample_rows: int = 4096


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``vector`` and ``code``, with the coder and settings used to build it."""

    rows: DataFrame
    coder: Coder
    settings: IndexSettings


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``embedding`` cast to doubles) for the valid rows.

    A row is invalid if its id or vector is null, or the vector is zero or has a null or non-finite element.
    Rows are deduplicated by vec_id, keeping the lexicographically smallest vector. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index the vectors from :func:`select_valid_vectors` with the most common dimension (the larger on a tie)."""
    vectors = stored(select_valid_vectors(embeddings))
    dimensions = (
        vectors.agg(-F.mode(-F.size("vector"), deterministic=True)).first()[0] or 1
    )
    vectors = vectors.where(F.size("vector") == dimensions)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(settings.sample_rows).toArrow()
    training_vectors = (
        _to_matrix(sample["vector"]) if sample.num_rows else np.zeros((1, dimensions))
    )
    coder = Coder.fit(training_vectors, settings.substrings * settings.substring_bits)
    encode = partial(_encode, coder=coder, substring_bits=settings.substring_bits)
    return VectorIndex(
        stored(map_partitions(vectors, encode, _INDEX_SCHEMA)), coder, settings
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 20, confidence: float = 0.95
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    The true k-th neighbour is retrieved with probability about ``confidence``, and closer ones with higher
    probability. If the index has at most ``k`` rows, all are returned. Ties go to the smaller vec_id, and the
    row with the query's own id is excluded. Queries that are invalid or have the wrong dimension return no rows.
    """
    finder = partial(
        _MultiProbeFinder,
        coder=index.coder,
        bits=index.settings.substring_bits,
        confidence=confidence,
    )
    return _search_top_k(index, queries, k, finder)


def exact_neighbours(index: VectorIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force version of :func:`nearest_neighbours` to get ground truth for a sample of queries."""
    return _search_top_k(index, queries, k, _BruteForceFinder)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    matched = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return matched.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


class _BruteForceFinder:
    """Yields every row of a shard as a candidate."""

    def __init__(self, shard: pa.Table) -> None:
        self._rows = np.arange(shard.num_rows)

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[_Pairs]:
        return (
            (np.full_like(self._rows, query_idx), self._rows)
            for query_idx in range(len(queries))
        )


class _MultiProbeFinder:
    """Yields the shard rows whose codes are within the Hamming radius implied by a query's score threshold.

    Codes capture only direction from the centre. Centring the vectors preserves each query's ranking, and within
    a narrow band of norms a score determines an angle, so each band has its own hash tables and radii.
    """

    def __init__(
        self, shard: pa.Table, coder: Coder, bits: int, confidence: float
    ) -> None:
        self._coder = coder
        self._bits = bits
        self._confidence = confidence
        codes = _to_matrix(shard["code"]).T.astype(np.uint16)
        self._lengths = np.maximum(
            np.linalg.norm(_to_matrix(shard["vector"]) - coder.centre, axis=1), 1e-150
        )
        bands = np.rint(_BANDS_PER_DOUBLING * np.log2(self._lengths))
        rows_by_band_desc = [
            np.flatnonzero(bands == band) for band in np.unique(bands)[::-1]
        ]
        self._bands = [
            (band_rows, MultiIndex(codes[:, band_rows], bits))
            for band_rows in rows_by_band_desc
        ]

    def candidates(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[_Pairs]:
        """Yield candidate pairs. The caller increases ``thresholds`` in place as it scores them."""
        codes = self._coder.substrings(queries, self._bits)
        norms = np.linalg.norm(queries, axis=1)
        shifts = queries @ self._coder.centre

        def compute_radii(min_norm: float, max_norm: float) -> np.ndarray:
            cutoffs = (
                thresholds
                - shifts
                - _ROUNDING_MARGIN * (np.abs(thresholds) + np.abs(shifts))
            )
            return self._coder.radii(
                cutoffs / norms / np.where(cutoffs > 0, max_norm, min_norm),
                self._confidence,
            )

        for band_rows, tables in self._bands:
            norm_range = self._lengths[band_rows].min(), self._lengths[band_rows].max()
            radii = compute_radii(*norm_range)
            for query_idx, rows in tables.search(codes, radii):
                if len(rows):
                    yield query_idx, band_rows[rows]
                    radii[:] = compute_radii(*norm_range)


_FinderFactory = Callable[[pa.Table], _BruteForceFinder | _MultiProbeFinder]


def _search_top_k(
    index: VectorIndex, queries: DataFrame, k: int, finder: _FinderFactory
) -> DataFrame:
    queries = stored(
        select_valid_vectors(queries).where(F.size("vector") == len(index.coder.centre))
    )
    n_shards, n_blocks = (
        max(1, -(-df.count() // index.settings.shard_rows))
        for df in (index.rows, queries)
    )
    index_df = index.rows.withColumn("shard", _hash_bucket(n_shards))
    query_df = queries.withColumn("block", _hash_bucket(n_blocks))
    top_k = empty_dataframe(
        queries.sparkSession, StructType.fromDDL(f"{_SCORE_SCHEMA}, rank int")
    )
    wave = range(1)
    while wave:
        thresholds = (
            top_k.where(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        tiles = _build_tiles(
            index_df, query_df.join(thresholds, "vec_id", "left"), wave, range(n_blocks)
        )
        scores = map_groups(
            tiles,
            ["task", "tile"],
            partial(_search_tile, k=k, finder=finder),
            _SCORE_SCHEMA,
        )
        candidates = scores.union(top_k.drop("rank"))
        top_k = stored(
            top_per_key(
                candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
            )
        )
        wave = range(wave.stop, min(_WAVE_GROWTH * wave.stop, n_shards))
    return top_k.select("query_id", "rank", "vec_id", "score")


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets))


def _build_tiles(
    index_df: DataFrame, query_df: DataFrame, shards: range, blocks: range
) -> DataFrame:
    """Pair each given shard with each query block to form a ``tile``, and assign each tile to a ``task``."""

    def explode_range(ids: range) -> Column:
        return F.explode(F.sequence(F.lit(ids[0]).cast("long"), F.lit(ids[-1])))

    # Tiles are small but compute-heavy, so adaptive query execution would coalesce too many into one task.
    n_tasks = min(
        len(shards) * len(blocks),
        4 * int(index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        index_df.where(F.col("shard").between(shards[0], shards[-1]))
        .withColumn("block", explode_range(blocks))
        .unionByName(
            query_df.withColumn("shard", explode_range(shards)),
            allowMissingColumns=True,
        )
        .withColumn("tile", F.col("shard") * len(blocks) + F.col("block"))
        .withColumn("task", (F.col("tile") % n_tasks).cast("int"))
        .repartitionById(n_tasks, "task")
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _encode(
    batches: Iterator[pa.RecordBatch], coder: Coder, substring_bits: int
) -> Iterator[Columns]:
    for batch in batches:
        codes = coder.substrings(
            _to_matrix(batch["vector"]) - coder.centre, substring_bits
        )
        yield {
            **to_column_dict(batch),
            "code": to_list_array(codes.T.ravel(), np.full(batch.num_rows, len(codes))),
        }


class _TopK:
    """Tracks the top ``k`` rows per query and the minimum scores (``floors``) that new candidates must reach."""

    def __init__(self, thresholds: np.ndarray, k: int) -> None:
        self.floors, self._k = thresholds.copy(), k
        self.queries = np.empty(0, np.int64)
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        eligible = scores >= self.floors[queries]
        queries = np.append(self.queries, queries[eligible])
        rows = np.append(self.rows, rows[eligible])
        scores = np.append(self.scores, scores[eligible])
        order = np.lexsort((rows, -scores, queries))
        ranks = expand_ranges(0, find_runs(queries[order])[1])
        top_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self.queries, self.rows, self.scores = (
            queries[top_idx],
            rows[top_idx],
            scores[top_idx],
        )
        self.floors[queries[kth_idx]] = scores[kth_idx]


def _search_tile(tile: pa.Table, k: int, finder: _FinderFactory) -> Columns:
    block = tile.filter(tile["code"].is_null())
    shard = tile.filter(tile["code"].is_valid()).sort_by("vec_id")
    if not block.num_rows or not shard.num_rows:
        return {"query_id": []}
    searcher = finder(shard)
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    results = []
    for batch in block.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_matrix(batch["vector"])
        top_k = _TopK(batch["floor"].fill_null(-np.inf).to_numpy(), k)
        for query_idx, rows in searcher.candidates(queries, top_k.floors):
            non_self = np.flatnonzero(query_ids[query_idx] != vec_ids[rows])
            for pairs in np.array_split(
                non_self, 1 + len(non_self) * vectors.shape[1] // _PRODUCTS_PER_BATCH
            ):
                # Unlike matrix multiplication, this uses a fixed summation order, so identical vectors tie exactly.
                top_k.offer(
                    query_idx[pairs],
                    rows[pairs],
                    (queries[query_idx[pairs]] * vectors[rows[pairs]]).sum(axis=1),
                )
        results.append((query_ids[top_k.queries], vec_ids[top_k.rows], top_k.scores))
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )
