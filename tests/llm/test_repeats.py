"""Test exact substring deduplication against a brute-force sliding-window index."""

import math
import random
import re

import pytest

from quayside.llm.repeats import remove_repeats
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text


def brute_force(rows, window=50):
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in encoded_docs:
        for start in range(len(data) - window + 1):
            key = data[start : start + window]
            min_rank_by_window[key] = min(min_rank_by_window.get(key, rank), rank)
    for doc_id, rank, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_rank_by_window[data[start : start + window]] < rank:
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def generate_overlapping_documents(seed, n_docs):
    rng = random.Random(seed)
    source = generate_text(seed, 400) + "ab" * 80 + "a" * 150

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([10, 45, 49, 50, 51, 120])
        ] + rng.choice(["", "é", "|"])

    return [
        (
            rng.randrange(-50, 500),
            "".join(sample_excerpt() for _ in range(rng.randrange(6))),
        )
        for _ in range(n_docs)
    ]


def test_removes_only_repeats_of_at_least_fifty_bytes(spark):
    passage = "The quick brown fox jumps over the lazy dog again."
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"({passage[:49]})"),
        (4, passage[:25]),
        (5, passage[25:]),
    ]
    result = {
        row.doc_id: (to_multiset(row.removed), row.kept)
        for row in remove_repeats(documents(spark, rows)).collect()
    }
    assert result.pop(2) == (to_multiset([(1, 51)]), b"[]")
    assert result == {
        doc_id: (to_multiset([]), text.encode()) for doc_id, text in rows if doc_id != 2
    }


def test_matches_brute_force_on_overlapping_excerpts_and_edge_cases(spark):
    rows = generate_overlapping_documents(1, 150) + edge_case_documents()
    assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(
        brute_force(rows)
    )


@pytest.mark.parametrize("window", [50, 12])
def test_matches_brute_force_with_skewed_anchors_duplicates_and_small_shards(
    crowded, window
):
    footer = generate_text(2, 20)
    duplicate_text = generate_text(3, 40)
    rows = generate_overlapping_documents(4, 60) + [
        (600 + n, generate_text(n + 10, 5) + footer + generate_text(n + 500, 5))
        for n in range(100)
    ]
    rows += [(800 - n, duplicate_text) for n in range(100)]
    result = remove_repeats(
        documents(crowded, rows), window, shard_bytes=2000, crowded_anchor=8
    )
    assert to_multiset(result) == to_multiset(brute_force(rows, window))


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
