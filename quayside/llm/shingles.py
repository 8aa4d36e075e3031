"""Task-local shingle set operations: hashing, token-combination signatures and exact comparison."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash

from quayside.llm import arrays

# Frequency thresholds above which shingles are indexed in pairs and triples, respectively.
_CLASS_LIMITS = (1 << 5, 1 << 15)
_WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity 1 to 100 percent"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles that a set of this size shares with any similar set."""
        return -(-self.percent * size // 100)

    def hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of every shingle."""
        vocabulary, word_ids, rows, starts = self._shingles(texts)
        digests = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        word_hashes = np.append(np.fromiter(digests, np.uint64), np.uint64(0))[word_ids]
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.words):
            hashes = arrays.mix64(hashes + word_hashes[starts + offset])
        return rows, hashes

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free integer ids, and the size of each set."""
        _, word_ids, rows, starts = self._shingles(texts)
        shingle_word_ids = np.stack(
            [word_ids[starts + offset] for offset in range(self.words)], axis=1
        )
        shingles = arrays.to_binary_array(
            shingle_word_ids.ravel(),
            np.arange(len(starts) + 1) * self.words * shingle_word_ids.itemsize,
        )
        packed_keys = np.sort(
            rows << 32 | shingles.dictionary_encode().indices.to_numpy()
        )
        packed_keys = packed_keys[arrays.is_run_start(packed_keys)]
        return packed_keys & 0xFFFFFFFF, np.bincount(
            packed_keys >> 32, minlength=len(texts)
        )

    def signatures(
        self, size: int, fingerprints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return hashes of token combinations such that any two similar sets share at least one.

        The set has ``size`` shingles, and ``fingerprints`` lists those that also occur in other sets, rarest
        first. Larger sets split the high-frequency classes into more groups to limit the number of combinations.
        Two sets match on the grouping for the smaller set's size, rounded down to a power of two, so signatures
        are generated for every possible power.
        """
        min_overlap = self.least_overlap(size)
        tokens = list(
            zip(
                fingerprints.tolist(),
                (1 + np.searchsorted(_CLASS_LIMITS, counts)).tolist(),
            )
        )
        padded_combinations = {
            combination + (-1,) * (len(_CLASS_LIMITS) + 1 - len(combination))
            for power in range(min_overlap.bit_length() - 1, size.bit_length())
            for combination in _prefix_combinations(
                tokens, len(tokens) - min_overlap + 1, self._groups(1 << power)
            )
        }
        hashes = np.zeros(len(padded_combinations), np.uint64)
        for column in np.array(list(padded_combinations), np.int64).T:
            hashes = arrays.mix64(hashes + column.view(np.uint64))
        return np.sort(hashes.view(np.int64))

    def _groups(self, min_size: int) -> int:
        """Return the number of groups per high-frequency class.

        This is about one per prefix token, capped so that a prefix never runs out of tokens.
        """
        min_overlap = self.least_overlap(min_size)
        overhead_per_group = sum(range(len(_CLASS_LIMITS) + 1))
        return min(min_size - min_overlap + 1, (min_overlap - 1) // overhead_per_group)

    def _shingles(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the vocabulary, the texts encoded as word ids, and each shingle's row index and start offset.

        Non-empty texts shorter than one shingle are padded with -1.
        """
        words, lengths = arrays.split_words(texts, _WHITE_SPACE)
        encoded = words.dictionary_encode()
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, self.words), 0)
        word_ids = np.insert(
            encoded.indices.to_numpy(),
            np.repeat(np.cumsum(lengths), padded_lengths - lengths),
            -1,
        )
        counts = np.maximum(padded_lengths - self.words + 1, 0)
        starts = arrays.expand_ranges(
            arrays.lengths_to_offsets(padded_lengths)[:-1], counts
        )
        return (
            encoded.dictionary,
            word_ids,
            arrays.lengths_to_row_indices(counts),
            starts,
        )


def _prefix_combinations(
    tokens: list[tuple[int, int]], coverage: int, n_groups: int
) -> Iterator[tuple]:
    """Yield token combinations for prefix filtering.

    The prefix grows until a set would have to lack ``coverage`` of its tokens to match no combination.
    In a group with combination size k, the first k - 1 tokens add no coverage. If ``n_groups`` is 0,
    each token is yielded as a singleton.
    """
    tokens_by_group = defaultdict(list)
    for fingerprint, k in tokens:
        if coverage <= 0:
            return
        k, group = (
            (k, fingerprint % n_groups) if n_groups and k > 1 else (1, fingerprint)
        )
        group_tokens = tokens_by_group[k, group]
        yield from (
            (*others, fingerprint) for others in combinations(group_tokens, k - 1)
        )
        coverage -= len(group_tokens) >= k - 1
        group_tokens.append(fingerprint)
