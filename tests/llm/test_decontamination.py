"""Test benchmark decontamination against a brute-force n-gram index."""

import random
import re
from collections import defaultdict
from os.path import commonprefix

import pytest

from quayside.llm.decontamination import (
    BLOCK_BYTES,
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text


def items(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, benchmark):
    ngram_index = defaultdict(set)
    for item_id, item in ((item_id, words(text)) for item_id, text in benchmark):
        for start in range(max(1, len(item) - 12) if item else 0):
            ngram_index[item[start : start + 13]].add(item_id)
    for doc_id, doc in ((doc_id, words(text)) for doc_id, text in rows):
        hit_positions, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(doc) - length + 1):
                if doc[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[doc[start : start + length]]
        yield doc_id, len(doc), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), 0 < len(hit_positions) and 20 * len(hit_positions) >= len(doc)


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 1200], ids=["one block", "several blocks"]
)
def test_matches_brute_force_on_excerpts_short_items_and_edge_cases(spark, block_bytes):
    rng = random.Random(0)
    benchmark = [(n, generate_text(n, 30, vocabulary=6)) for n in range(12)]
    benchmark += [
        (20, "Kalo, LOLO!"),
        (21, "x"),
        (22, None),
        (23, "?!"),
        (None, "vé vé vé"),
        (3, "kaka " * 20),
    ]
    benchmark += [benchmark[0], (100, benchmark[1][1])]

    def sample_excerpt():
        item = (rng.choice(benchmark)[1] or "").split()
        start = rng.choice([0, 0, 5, 17])
        return (
            rng.choice([" ", ",\n", "_"])
            .join(item[start : start + rng.choice([12, 13, 14, 30])])
            .title()
        )

    rows = [
        (
            n,
            " ".join(
                [
                    sample_excerpt(),
                    generate_text(100 + n, n, vocabulary=9),
                    sample_excerpt(),
                ]
            ),
        )
        for n in range(80)
    ] + edge_case_documents()
    result = find_contamination(
        documents(spark, rows), items(spark, benchmark), block_bytes=block_bytes
    )
    actual = result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    assert to_multiset(actual) == to_multiset(brute_force(rows, benchmark))


def test_removes_documents_at_five_percent_overlap(spark):
    item = " ".join(f"w{n}" for n in range(15))
    docs = documents(spark, [(1, "z " * 285 + item), (2, "z " * 286 + item), (3, None)])
    benchmark = items(spark, [(7, item)])
    assert to_multiset(
        find_contamination(docs, benchmark).select(
            "doc_id", "spans", "longest_match", "contaminated"
        )
    ) == to_multiset(
        [(1, [(285, 300)], 15, True), (2, [(286, 301)], 15, False), (3, [], 0, False)]
    )
    assert to_multiset(remove_contaminated(docs, benchmark)) == to_multiset(
        docs.where("doc_id > 1")
    )


def test_finds_earliest_longest_match_for_each_benchmark_suffix(spark):
    rows = [(50 - n, generate_text(n, 25, vocabulary=3)) for n in range(12)]
    benchmark = [(1, generate_text(90, 15, vocabulary=4)), (2, rows[4][1])]
    expected = []
    for item_id, item in ((item_id, words(text)) for item_id, text in benchmark):
        for start in range(len(item)):
            neg_length, doc_id, offset = min(
                (
                    -len(commonprefix([item[start:], words(text)[offset:]])),
                    doc_id,
                    offset,
                )
                for doc_id, text in rows
                for offset in range(25)
            )
            expected += (
                [(str(item_id), start, -neg_length, doc_id, offset)]
                if neg_length
                else []
            )
    assert to_multiset(
        longest_matches(documents(spark, rows), items(spark, benchmark))
    ) == to_multiset(expected)


def test_empty_tables(spark):
    docs = documents(spark, [(1, "some words")])
    assert to_multiset(remove_contaminated(docs, items(spark, []))) == to_multiset(docs)
    assert find_contamination(
        documents(spark, []), items(spark, [(1, "some words")])
    ).isEmpty()
