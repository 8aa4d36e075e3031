"""Test multi-index hashing against a brute-force scan of all codes and vectors."""

import numpy as np
import pytest

from quayside.llm.binary_codes import Coder, MultiIndex
from quayside.llm.neighbours import (
    IndexSettings,
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm.support import to_multiset


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*", "'x' AS vector", "'x' AS score", "'x' AS rank", "'x' AS shard"
    )


def test_search_returns_each_code_within_hamming_radius_once():
    rng = np.random.default_rng(0)
    codes, queries = (rng.integers(0, 64, (5, count), np.uint16) for count in (600, 32))
    distances = np.bitwise_count(queries[:, :, None] ^ codes[:, None, :]).sum(axis=0)
    radii = np.arange(-1, 31)
    hit_counts = np.zeros_like(distances)
    for pairs in MultiIndex(codes, 6).search(queries, radii):
        np.add.at(hit_counts, pairs, 1)
    assert (hit_counts == (distances <= radii[:, None])).all()


@pytest.mark.parametrize("cosine", [0.3, 0.9, 0.999])
def test_radius_meets_target_recall_with_few_false_positives(cosine):
    rng = np.random.default_rng(0)
    queries, orthogonal = np.linalg.qr(rng.normal(size=(2000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    coder = Coder.fit(rng.normal(size=(500, 64)), 192)

    def fraction_within_radius(candidates):
        distances = np.bitwise_count(
            coder.substrings(queries, 12) ^ coder.substrings(candidates, 12)
        ).sum(axis=0)
        return (distances <= coder.radii(np.array(cosine), 0.95)).mean()

    assert (
        fraction_within_radius(cosine * queries + np.sqrt(1 - cosine**2) * orthogonal)
        >= 0.95
    )
    assert fraction_within_radius(orthogonal) <= (0.2 if cosine < 0.5 else 0)


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(0)
    true_rotation, random_rotation = (
        np.linalg.qr(rng.normal(size=(8, 8))).Q for _ in range(2)
    )
    sample = (
        rng.choice([-1.0, 1.0], (500, 8)) + 0.1 * rng.normal(size=(500, 8))
    ) @ true_rotation
    assert (
        np.abs(sample @ Coder.fit(sample, 8).projection).mean()
        > 1.05 * np.abs(sample @ random_rotation).mean()
    )


@pytest.mark.parametrize(
    "uneven", [False, True], ids=["unit vectors", "uneven lengths off centre"]
)
def test_recall_across_multiple_shards(spark, uneven):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(12_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if uneven:
        vectors = vectors * rng.lognormal(0, 0.5, (len(vectors), 1)) + 2
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, IndexSettings(sample_rows=1000))
    queries = df.where("vec_id % 200 = 0")
    approximate = nearest_neighbours(index, queries)
    exact = exact_neighbours(index, queries)
    assert to_multiset(exact.drop("score")) == to_multiset(
        (query_id, rank, vec_id)
        for query_id in range(0, len(vectors), 200)
        for rank, vec_id in enumerate(
            [
                vec_id
                for vec_id in np.argsort(-vectors @ vectors[query_id])[:21]
                if vec_id != query_id
            ][:20],
            1,
        )
    )
    assert recall(approximate, exact) >= 0.9
    for row in approximate.collect():
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], 1e-12
        )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
        (4, [9.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [8.0, 8.0])]
    )
    result = nearest_neighbours(
        build_index(df, IndexSettings(shard_rows=2)),
        df.where("vec_id NOT IN (3, 4, 5)"),
    )
    assert to_multiset(result) == to_multiset(
        [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 4, -1.0)]
    )


def test_ranks_identical_vectors_by_id(spark):
    df = embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(2000)])
    result = nearest_neighbours(
        build_index(df, IndexSettings(shard_rows=700)), df.where("vec_id = 2"), k=4
    )
    assert to_multiset(result.select("rank", "vec_id")) == to_multiset(
        enumerate([0, 1, 3, 4], 1)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no vector", "one vector"])
def test_returns_no_neighbours_with_fewer_than_two_vectors(spark, rows):
    assert nearest_neighbours(
        build_index(embeddings(spark, rows)), embeddings(spark, rows)
    ).isEmpty()
