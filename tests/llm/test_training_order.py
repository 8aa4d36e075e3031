"""Test that training-order shards round-trip losslessly."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm import training_order
from quayside.llm.tokenizer import tokenizer_path
from quayside.llm.training_order import (
    FeistelPermutation,
    Manifest,
    iterate_sequences,
    read_training_order,
)
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text
from tests.llm.test_tokens import BYTE_BPE, library_encoder

END, LENGTH, PER_SHARD = 50256, 128, 100
ROWS = [(n, generate_text(n, n % 90)) for n in range(200)] + edge_case_documents()


def write(docs, folder, key="a"):
    path = tokenizer_path(BYTE_BPE)
    return training_order.write_training_order(
        docs, path, str(folder), END, key, LENGTH, PER_SHARD
    )


def read_all_token_ids(folder, start=0):
    return np.concatenate([ids for _, ids in iterate_sequences(str(folder), start)])


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards") / "with space"
    return folder, write(documents(spark, ROWS), folder).orderBy("slot").collect()


@given(st.integers(0, 3000), st.text())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == permutation.sequences(slots).tolist() == list(range(size))


def test_permutation_distributes_adjacent_indices_uniformly_over_large_range():
    slots = FeistelPermutation(10**13, "key").slots(np.arange(10_000))
    assert np.bincount(slots // 10**12).min() > 900
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05


def test_inverting_permutation_recovers_all_documents(written):
    folder, _ = written
    manifest = Manifest.read(str(folder))
    slots = FeistelPermutation(manifest.n_sequences, manifest.key).slots(
        np.arange(manifest.n_sequences)
    )
    stream, padding = np.split(
        read_all_token_ids(folder)[slots].ravel(), [manifest.n_tokens]
    )
    encoded_docs = np.split(stream, np.flatnonzero(stream == END)[:-1] + 1)
    assert to_multiset(ids.tolist() for ids in encoded_docs) == to_multiset(
        [*library_encoder(BYTE_BPE)(text or ""), END] for _, text in ROWS
    )
    assert len(padding) < LENGTH and (padding == END).all()


def test_index_maps_each_sequence_to_its_shard_and_offset(written):
    folder, index = written
    shards = [path.read_bytes() for path in sorted((folder / "shards").iterdir())]
    assert {len(shard) for shard in shards[:-1]} == {2 * LENGTH * PER_SHARD}
    assert [row.slot for row in index] == list(
        range(sum(map(len, shards)) // (2 * LENGTH))
    )
    assert all(
        zlib.crc32(shards[row.shard][row.byte_offset :][: 2 * LENGTH]) == row.ids_crc32
        for row in index
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in ROWS
    }


def test_reading_resumes_mid_shard(spark, written):
    folder, _ = written
    remaining = read_all_token_ids(folder)[250:]
    assert (read_all_token_ids(folder, 250) == remaining).all()
    assert to_multiset(read_training_order(spark, str(folder), 250)) == to_multiset(
        enumerate(remaining.tolist(), 250)
    )


def test_order_depends_only_on_permutation_key(crowded, written, tmp_path):
    for key in "ab":
        write(documents(crowded, ROWS[::-1]).repartition(5), tmp_path / key, key)
    baseline, same_key, other_key = (
        read_all_token_ids(folder).tolist()
        for folder in (written[0], tmp_path / "a", tmp_path / "b")
    )
    assert baseline == same_key != other_key
    assert sorted(baseline) == sorted(other_key)


def test_refuses_to_overwrite_completed_output(spark, written):
    with pytest.raises(FileExistsError):
        write(documents(spark, ROWS), written[0])


def test_empty_input(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).isEmpty()
    assert list(iterate_sequences(str(tmp_path))) == []
