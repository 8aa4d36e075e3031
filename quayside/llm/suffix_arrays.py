"""Suffix arrays for a single shard. A shard is a symbol array of concatenated, zero-terminated records."""

import numpy as np

from quayside.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    lengths_to_offsets,
    is_run_start,
    find_runs,
    stable_argsort,
)

# Approximate chunk size, in bytes, for comparing adjacent suffixes.
_COMPARED_BYTES = 1 << 19


def suffix_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the number of symbols from each position to the end of its record."""
    ends = np.flatnonzero(symbols == 0)
    return np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(symbols))


def two_stage_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions of all non-zero bytes, sorted by the first ``depth`` bytes of their suffixes.

    Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
    Only S-type suffixes (those smaller than their successors) are sorted directly. They fill the tail of their
    first byte's bucket, and one induced-sorting pass over the buckets places the L-type suffixes before them.
    """
    starts, lengths = find_runs(symbols)
    is_s_type = np.repeat(
        np.append(symbols[starts[:-1]] < symbols[starts[1:]], False), lengths
    )
    is_l_type = ~is_s_type & (symbols > 0)
    bucket_offsets = lengths_to_offsets(np.bincount(symbols, minlength=256))
    s_type_starts = bucket_offsets[:-1] + np.bincount(symbols[is_l_type], minlength=256)

    suffix_array = np.empty(len(symbols), np.int64)
    sorted_s_type = _sort_directly(
        symbols, np.flatnonzero(is_s_type & (symbols > 0)), depth
    )
    suffix_array[expand_ranges(s_type_starts, bucket_offsets[1:] - s_type_starts)] = (
        np.concatenate([np.flatnonzero(symbols == 0), sorted_s_type])
    )

    bucket_heads = bucket_offsets[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        predecessors = suffixes[is_l_type[suffixes - 1]] - 1
        counts = np.bincount(symbols[predecessors], minlength=256)
        suffix_array[expand_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(symbols[predecessors], kind="stable")
        ]
        bucket_heads[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        # A run of the same byte appends to the bucket currently being scanned.
        while scan_start < (scan_end := bucket_heads[byte]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[s_type_starts[byte] : bucket_offsets[byte + 1]])
    return suffix_array[bucket_offsets[1] :]


def _prefixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the ``length``-byte string starting at each position, zero-padded past the end of the array."""
    return np.ndarray(
        len(symbols), f"S{length}", np.pad(symbols, (0, length)), strides=(1,)
    )


def _sort_directly(symbols: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` bytes, presorting on the first eight as an integer for speed."""
    suffixes = suffixes[stable_argsort(sliding_uint64(symbols)[suffixes].byteswap())]
    return suffixes[np.argsort(_prefixes(symbols, depth)[suffixes], kind="stable")]


def common_prefix_lengths(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP array: each suffix's common prefix length with the previous entry, capped at ``limit`` bytes."""
    prefixes = _prefixes(symbols, limit + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    chunk_size = 1 + _COMPARED_BYTES // limit
    for start in range(1, len(suffix_array), chunk_size):
        chunk = (
            prefixes[suffix_array[start - 1 : start + chunk_size]]
            .view(np.uint8)
            .reshape(-1, limit + 1)
        )
        mismatches = chunk[1:] != chunk[:-1]
        mismatches[:, limit] = True
        lcp[start : start + chunk_size] = mismatches.argmax(axis=1)
    return np.minimum(lcp, suffix_lengths(symbols)[suffix_array])


def doubling_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of all non-zero symbols by prefix doubling, which supports large alphabets.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    lengths = suffix_lengths(symbols)
    rank = np.zeros(len(symbols), np.int64)
    suffix_array = np.flatnonzero(symbols)
    slots = np.arange(len(suffix_array))
    keys = symbols[suffix_array]
    depth = 1
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[slots] = suffix_array[slots][sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, slots, 0)) + 1
        is_tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
            lengths[suffixes] >= depth
        )
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        depth = 2 * depth
    return suffix_array


def batch_lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    depth: int,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary-search each suffix array range for the first suffix whose symbol at ``depth`` is at least the target.

    All suffixes in a range must share their first ``depth`` symbols.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = symbols[suffix_array[middle] + depth] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low
