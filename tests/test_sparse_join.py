"""Tests for Bloom filter joins, which avoid shuffling rows that cannot match."""

from collections import Counter

import pytest

from quayside.scaling.joins import bloom_filter_join
from quayside.sources.stores import KeyedTable

FACTS = [(key, -1) for key in [*range(2000), 7, None, None]]


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_bloom_filter_passes_only_candidate_rows_to_join(crowded, how):
    facts = crowded.createDataFrame(FACTS, "key long, fact long")
    lookup = crowded.createDataFrame(
        [(7, 1), (7, 2), (8, 3), (-5, 4), (None, 5)], "key long, value long"
    )

    def join_candidates(candidates, right):
        assert candidates.count() == 5
        return candidates.join(right, "key", how)

    joined = bloom_filter_join(facts, lookup, ["key"], join_candidates)
    assert Counter(joined.collect()) == Counter(
        facts.join(lookup, "key", how).collect()
    )


def test_bloom_filter_join_matches_long_and_int_keys(crowded):
    facts = crowded.createDataFrame(FACTS, "key long, fact long")
    lookup = crowded.createDataFrame([(7,)], "key int")
    unmatched_df = bloom_filter_join(
        facts, lookup, ["key"], lambda left, right: left.join(right, "key", "left_anti")
    )
    assert unmatched_df.count() == len(FACTS) - 2


def test_upsert_into_large_keyed_table_replaces_duplicate_and_null_keys(
    crowded, tmp_path
):
    initial_df = crowded.createDataFrame(FACTS, "key long, fact long")
    changes = [(7, 1), (None, 2), (-5, 3)]
    table = KeyedTable(crowded, str(tmp_path), initial_df.schema, ["key"])
    table.start_with(initial_df)
    table.upsert(0, crowded.createDataFrame(changes, initial_df.schema))
    assert Counter(table.read().collect()) == Counter(
        [row for row in FACTS if row[0] not in (7, None)] + changes
    )
