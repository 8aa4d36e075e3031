"""Test sequence packing against a linear-scan best fit and check that all token IDs round-trip."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.packing import (
    assemble_sequences,
    best_fit,
    best_fit_decreasing,
    chunk_documents,
)
from quayside.llm.tokenizer import tokenizer_path
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text
from tests.llm.test_tokens import WORD_BPE, library_encoder


@given(st.lists(st.integers(1, 16)), st.integers(16, 19))
def test_best_fit_selects_fullest_sequence_with_enough_capacity(lengths, capacity):
    sequence_lengths = []
    for length, (sequence_id, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        assert offset == max(
            (
                n_tokens
                for n_tokens in sequence_lengths
                if n_tokens + length <= capacity
            ),
            default=0,
        )
        sequence_lengths += [0] * (offset == 0)
        assert sequence_lengths[sequence_id] == offset
        sequence_lengths[sequence_id] += length


def test_rejects_chunk_exceeding_sequence_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit([11], 10)


def test_packs_longest_first_and_breaks_ties_by_id(spark):
    lengths = {1: 2, 2: 6, 3: 8, 4: 6, 5: 4, 6: 3}
    chunks = spark.createDataFrame(list(lengths.items()), "doc_id long, length long")
    packed = best_fit_decreasing(
        chunks.withColumns(
            {"start": F.lit(0), "offset": F.lit("old"), "pool": F.lit(1)}
        ),
        10,
    )
    assert to_multiset(packed.select("doc_id", "sequence_id", "offset")) == to_multiset(
        [(3, 0, 0), (2, 1, 0), (4, 2, 0), (5, 2, 6), (6, 1, 6), (1, 0, 8)]
    )


def test_token_ids_round_trip_including_edge_cases(either_session):
    rows = (
        [(n, generate_text(n, n * 7 % 150)) for n in range(300)]
        + edge_case_documents()
        + [(7, "again")] * 100
    )
    capacity = 512
    chunks = chunk_documents(
        documents(either_session, rows), tokenizer_path(WORD_BPE), 2, capacity
    )
    packed = best_fit_decreasing(chunks, capacity, pool_pieces=200)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, 70_000, capacity).collect()
    }
    sequence_lengths, unpacked = defaultdict(int), []
    for chunk in packed.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ][: chunk.length]
        unpacked.append(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, token_ids.tolist())
        )
    encoded = [
        (doc_id, [*library_encoder(WORD_BPE)(text or ""), 2]) for doc_id, text in rows
    ]
    assert to_multiset(unpacked) == to_multiset(
        (doc_id, start, len(token_ids), token_ids[start : start + capacity])
        for doc_id, token_ids in encoded
        for start in range(0, len(token_ids), capacity)
    )
    for sequence_id, n_tokens in sequence_lengths.items():
        assert sequences[sequence_id].n_tokens == n_tokens
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[n_tokens:].tolist() == [
            70_000
        ] * (capacity - n_tokens)
    assert sum(sequence_lengths.values()) > 0.98 * capacity * len(sequence_lengths)


def test_empty_input(spark):
    assert best_fit_decreasing(
        chunk_documents(documents(spark, []), tokenizer_path(WORD_BPE), 2)
    ).isEmpty()
