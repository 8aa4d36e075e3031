"""Binary quantisation of vectors, and multi-index hashing for Hamming-distance search within a shard."""

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from quayside.llm.arrays import expand_ranges, lengths_to_offsets

_ROTATION_STEPS = 30

# Number of sample vectors, and of nearest neighbours per vector, used to estimate Hamming distance dispersion.
_MEASURED_VECTORS, _MEASURED_NEIGHBOURS = 256, 20


@dataclass(frozen=True)
class Coder:
    """Encode vectors as the sign bits of learned rotations (Gong and Lazebnik, "Iterative Quantization", 2011).

    The normalised Hamming distance between two codes approximates the angle between their vectors divided
    by pi. ``scatter`` is the dispersion above that estimate, measured on the arcsine scale, where it is
    nearly independent of the angle.
    """

    centre: np.ndarray
    projection: np.ndarray
    scatter: float

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int = 0) -> "Coder":
        """Learn a rotation of the principal axes that minimises the sample's quantisation error.

        If ``bits`` exceeds the vector dimension, several rotations are learned, each from its own
        random initialisation.
        """
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        unit_vectors = _unique_unit_vectors(sample - centre)
        axes = np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, -bits:]
        projected, blocks = unit_vectors @ axes, []
        for _ in range(-(-bits // axes.shape[1])):
            rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2)).Q
            for _ in range(_ROTATION_STEPS):
                u, _, vt = np.linalg.svd(
                    projected.T @ np.where(projected @ rotation < 0, -1.0, 1.0)
                )
                rotation = u @ vt
            blocks.append(axes @ rotation)
        projection = np.hstack(blocks)[:, :bits]
        return cls(
            centre,
            projection,
            _estimate_dispersion(
                _unique_unit_vectors(sample[:_MEASURED_VECTORS]),
                unit_vectors,
                projection,
            ),
        )

    def substrings(self, vectors: np.ndarray, substring_bits: int) -> np.ndarray:
        """Encode vectors and split the codes into integer substrings, with shape (n_substrings, n_vectors)."""
        bits = (vectors @ self.projection > 0).reshape(len(vectors), -1, substring_bits)
        return np.ascontiguousarray(
            (bits @ (1 << np.arange(substring_bits))).T, np.uint16
        )

    def radii(self, cosines: np.ndarray, confidence: float) -> np.ndarray:
        """Return the Hamming radius covering each cosine similarity at ``confidence``, or -1 for cosines above 1."""
        upper_bound = (
            _stabilised_hamming_fraction(cosines)
            + NormalDist().inv_cdf(confidence) * self.scatter
        )
        radii = np.ceil(
            self.projection.shape[1] * np.sin(np.clip(upper_bound, 0, np.pi / 2)) ** 2
        )
        return np.where(cosines > 1, -1, radii).astype(np.int64)


def _unique_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Normalise and deduplicate vectors so that duplicates do not bias the rotation."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.unique(vectors / np.where(norms > 0, norms, 1), axis=0)


def _stabilised_hamming_fraction(cosines: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(np.arccos(np.clip(cosines, -1, 1)) / np.pi))


def _estimate_dispersion(
    queries: np.ndarray, points: np.ndarray, projection: np.ndarray
) -> float:
    """Estimate Hamming distance dispersion from nearest-neighbour pairs.

    A tiny sample can underestimate it, so the dispersion of independent bits is used as a lower bound.
    """
    cosines = queries @ points.T
    nearest = np.argsort(-cosines, axis=1)[:, :_MEASURED_NEIGHBOURS]
    fractions = (
        (queries @ projection > 0)[:, None] != (points @ projection > 0)[nearest]
    ).mean(axis=2)
    residuals = np.arcsin(np.sqrt(fractions)) - _stabilised_hamming_fraction(
        np.take_along_axis(cosines, nearest, axis=1)
    )
    return max(
        np.sqrt(2 * np.mean(np.maximum(residuals, 0) ** 2)),
        0.5 / np.sqrt(projection.shape[1]),
    )


class MultiIndex:
    """Multi-index hashing with one table per substring (Norouzi et al., "Fast Search in Hamming Space", 2012).

    If two codes of m substrings differ in at most ``q * m + a`` bits, then one of their first a + 1
    substrings differs in at most q bits, or one of the others in fewer. Each radius increment therefore
    probes just one table, for the keys at the next Hamming distance.
    """

    def __init__(self, codes: np.ndarray, substring_bits: int) -> None:
        self._words = _pack_codes(codes)
        self._rows = np.argsort(codes, axis=1, kind="stable")
        self._sizes = np.array(
            [np.bincount(keys, minlength=1 << substring_bits) for keys in codes]
        )
        self._starts = np.array([lengths_to_offsets(sizes) for sizes in self._sizes])
        masks = np.arange(1 << substring_bits)
        self._rings = [
            masks[np.bitwise_count(masks) == distance]
            for distance in range(substring_bits + 1)
        ]

    def search(
        self, codes: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each (query, row) pair within the query's radius once, in batches of increasing probe radius.

        The caller may lower ``radii`` in place between iterations to terminate the search early.
        """
        (n_tables, n_queries), n_rows = codes.shape, self._rows.shape[1]
        packed_codes = _pack_codes(codes)
        unseen = np.ones(n_queries * n_rows, bool)
        radius = 0
        while len(active_queries := np.flatnonzero(radii >= radius)):
            distance, table = divmod(radius, n_tables)
            keys = codes[table, active_queries, None] ^ self._rings[distance]
            sizes = self._sizes[table].take(keys)
            rows = self._rows[table].take(
                expand_ranges(self._starts[table].take(keys).ravel(), sizes.ravel())
            )
            pair_ids = np.repeat(active_queries * n_rows, sizes.sum(axis=1)) + rows
            pair_ids = pair_ids[unseen.take(pair_ids)]
            unseen[pair_ids], radius = False, radius + 1
            queries = pair_ids // n_rows
            rows = pair_ids - queries * n_rows
            within_radius = sum(
                self._differences(packed_codes, queries, rows)
            ) <= radii.take(queries)
            yield queries[within_radius], rows[within_radius]

    def _differences(
        self, packed_codes: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        for query_words, index_words in zip(packed_codes, self._words):
            yield np.bitwise_count(
                query_words.take(queries) ^ index_words.take(rows)
            ).astype(np.int16)


def _pack_codes(codes: np.ndarray) -> np.ndarray:
    """Pack four substrings into each 64-bit word, returning shape (n_words, n_codes)."""
    padded = np.pad(codes, ((0, -len(codes) % 4), (0, 0)))
    return np.ascontiguousarray(np.ascontiguousarray(padded.T).view(np.uint64).T)
