"""Test near-duplicate grouping against a brute-force all-pairs Jaccard comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from quayside.llm.shingles import Similarity
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text


def brute_force(rows, shingle_size=5, threshold_percent=80):
    def extract_shingles(text):
        words = tuple((text or "").encode().lower().split())
        return {
            words[start : start + shingle_size]
            for start in range(max(1, len(words) - shingle_size + 1))
        } - {()}

    shingle_sets, groups = [extract_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for left, right in combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        if n_common and 100 * n_common >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        ):
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        member_ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups)
            if other_group == group
        ]
        yield doc_id, len(shingles), min(set(member_ids) - {None}, default=None), len(
            member_ids
        )


def generate_near_duplicates(seed, n_docs, n_words):
    """Generate texts by slightly mutating earlier ones, so that many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    while len(texts) < n_docs:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 1 + n_words // 30)):
            words[rng.randrange(len(words))] = rng.choice(
                ["", "one", "TWO", "two", "three four"]
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


def test_groups_documents_at_exactly_eighty_percent_similarity(spark):
    words = [f"w{n}" for n in range(14)]
    rows = [
        (3, " ".join(words)),
        (2, "\n".join(words[:12]).upper()),
        (1, " ".join(words[3:])),
    ]
    rows += [(4, "É é"), (5, "é é")]
    groups = near_duplicate_groups(documents(spark, rows))
    assert to_multiset(groups) == to_multiset(
        [(3, 10, 2, 2), (2, 8, 2, 2), (1, 7, 1, 1), (4, 1, 4, 1), (5, 1, 5, 1)]
    )


def test_matches_brute_force_on_near_duplicates_and_edge_cases(spark):
    texts = [
        text
        for n_words in (3, 9, 36, 70, 300)
        for text in generate_near_duplicates(n_words, 70, n_words)
    ]
    rows = (
        list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
        + edge_case_documents()
    )
    assert to_multiset(near_duplicate_groups(documents(spark, rows))) == to_multiset(
        brute_force(rows)
    )


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 90)])
def test_matches_brute_force_with_skewed_groups_and_small_tiles(crowded, size, percent):
    rows = list(
        enumerate(generate_near_duplicates(1, 200, 64) + [generate_text(2, 30)] * 100)
    )
    groups = near_duplicate_groups(
        documents(crowded, rows), Similarity(size, percent), tile_shingles=900
    )
    assert to_multiset(groups) == to_multiset(brute_force(rows, size, percent))


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300), st.sampled_from([30, 50, 80, 95, 100]), st.integers(0, 10**6)
)
def test_sets_at_threshold_share_signature_in_every_frequency_class(
    n_common, percent, seed
):
    rng = random.Random(seed)
    n_differing = 100 * n_common // percent - n_common
    frequencies = rng.sample([2, 32, 33, 500, 40_000], rng.randint(1, 3))
    tokens = sorted(
        (rng.choice(frequencies), rng.getrandbits(40))
        for _ in range(n_common + n_differing)
    )
    # Worst case: the sets differ in their rarest tokens.
    differing_tokens = rng.sample(
        tokens[: n_differing + rng.randint(0, n_differing)], n_differing
    )
    split_index = rng.choice([0, n_differing // 2])

    def compute_signatures(excluded_tokens):
        counts, fingerprints = np.array(
            [token for token in tokens if token not in excluded_tokens]
        ).T
        return set(Similarity(5, percent).signatures(len(counts), fingerprints, counts))

    assert compute_signatures(set(differing_tokens[:split_index])) & compute_signatures(
        set(differing_tokens[split_index:])
    )


def test_groups_templated_pages_only_when_similarity_meets_threshold(spark):
    template = " ".join(f"w{n}" for n in range(84))
    unique_word_counts = [10, 10, 11, 11, 12, 20]
    rows = [
        (page, template + "".join(f" p{page}x{n}" for n in range(n_unique)))
        for page, n_unique in enumerate(unique_word_counts)
    ]
    groups = near_duplicate_groups(documents(spark, rows))
    assert dict(groups.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (5, text),
        (5, text + " more"),
        (7, text),
        (None, text),
        (None, other_text),
        (None, other_text),
    ]
    docs = documents(spark, [*rows, (8, None), (9, " "), (9, " "), (10, "alone")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[0] for row in to_multiset(deduplicated).elements()) == {
        5: 1,
        None: 1,
        8: 1,
        9: 2,
        10: 1,
    }
    assert to_multiset(deduplicated) <= to_multiset(docs)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
