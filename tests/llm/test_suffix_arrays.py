"""Test suffix array construction against a naive sort of the suffixes."""

from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.suffix_arrays import (
    common_prefix_lengths,
    doubling_suffix_array,
    two_stage_suffix_array,
)

PIECES = st.sampled_from([b"a", b"b", b"\xff", b"\0", b"ab" * 30, b"b" * 50])
SHARDS = st.lists(PIECES, max_size=25).map(lambda pieces: b"".join(pieces) + b"\0")


def suffixes_at(shard, positions):
    return [shard[position:].partition(b"\0")[0] for position in positions]


@settings(deadline=None)
@given(SHARDS)
def test_both_algorithms_sort_all_suffixes(shard):
    positions = [position for position, byte in enumerate(shard) if byte]
    symbols = np.frombuffer(shard, np.uint8)
    for suffix_array in (
        two_stage_suffix_array(symbols, len(shard)),
        doubling_suffix_array(symbols),
    ):
        assert sorted(suffix_array) == positions
        assert suffixes_at(shard, suffix_array) == sorted(suffixes_at(shard, positions))


@settings(deadline=None)
@given(SHARDS, st.integers(1, 70))
def test_sort_order_and_lcp_are_correct_up_to_limit_or_record_boundary(shard, limit):
    symbols = np.frombuffer(shard, np.uint8)
    suffix_array = two_stage_suffix_array(symbols, limit)
    prefixes = [suffix[:limit] for suffix in suffixes_at(shard, suffix_array)]
    assert prefixes == sorted(prefixes)
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert common_prefix_lengths(symbols, suffix_array, limit).tolist() == expected
