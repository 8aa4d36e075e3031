"""Test each job on the sample tables against the brute-force reference implementations from the operator tests."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from quayside.llm import jobs
from quayside.llm.__main__ import main
from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_personal_data,
    test_repeats,
    test_secret_scan,
)
from tests.llm.support import to_multiset
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, library_encoder
from tests.support import sample_dir

SCALE = "sf0.001"


def sample(table_name, *columns):
    return list(
        zip(
            *pq.read_table(
                f"{sample_dir(SCALE)}/{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def sample_texts():
    return sample("documents", "doc_id", "text")


def collect_job_result(spark, job):
    return job(spark, sample_dir(SCALE)).collect()


def test_embedding_neighbours(spark):
    ids, vectors = map(np.array, zip(*sample("embeddings", "vec_id", "embedding")))
    scores = np.where(np.eye(len(ids)), -np.inf, vectors @ vectors.T)
    queries = np.flatnonzero(ids % 20 == 0)
    exact_pairs = {
        (ids[query], ids[row])
        for query in queries
        for row in np.argsort(-scores[query])[:20]
    }
    result = collect_job_result(spark, jobs.embedding_neighbours)
    assert len(result) == len(exact_pairs)
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in result}
    ) >= 0.9 * len(exact_pairs)


def test_repeated_passages(spark):
    assert to_multiset(
        collect_job_result(spark, jobs.repeated_passages)
    ) == to_multiset(
        (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in test_repeats.brute_force(
            sample_texts()
        )
    )


def test_contamination(spark):
    expected = test_decontamination.brute_force(
        sample_texts(), sample("benchmark", "item_id", "text")
    )
    assert to_multiset(
        row[:6] for row in collect_job_result(spark, jobs.benchmark_contamination)
    ) == to_multiset(
        (*doc_stats, len(item_ids), sha256(",".join(item_ids)), contaminated)
        for *doc_stats, item_ids, contaminated in expected
    )


def test_token_counts(spark):
    counts = [
        (doc_id, len(text.encode()), len(library_encoder(BYTE_BPE)(text)))
        for doc_id, text in sample_texts()
    ]
    assert to_multiset(
        collect_job_result(spark, jobs.document_token_counts)
    ) == to_multiset((*row, row[-1] > 512) for row in counts)
    assert sum(
        row.n_tokens for row in collect_job_result(spark, jobs.training_shards)
    ) == sum(row[-1] + 1 for row in counts)


def test_near_duplicate_components(spark):
    assert to_multiset(
        collect_job_result(spark, jobs.near_duplicate_components)
    ) == to_multiset(test_near_duplicates.brute_force(sample_texts()))


def test_packing(spark):
    tokens_by_doc = {
        doc_id: np.array([*library_encoder(WORD_BPE)(text), 2], "<u4")
        for doc_id, text in sample_texts()
    }
    packed_doc_lengths = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(
        collect_job_result(spark, jobs.packed_pieces), key=lambda chunk: chunk.offset
    ):
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        assert (chunk.doc_tokens, chunk.offset) == (
            len(tokens_by_doc[chunk.doc_id]),
            sequence_lengths[chunk.sequence_id],
        )
        packed_doc_lengths[chunk.doc_id] += chunk.length
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert packed_doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= packed_doc_lengths.total() / 4096 + 2
    )


@pytest.mark.parametrize(
    ("job", "rules"),
    [
        (jobs.secret_findings, test_secret_scan),
        (jobs.personal_data_findings, test_personal_data),
    ],
)
def test_secret_and_pii_findings(spark, job, rules):
    findings_by_doc = {row.doc_id: row for row in collect_job_result(spark, job)}
    for doc_id, text in sample_texts():
        spans = rules.base_spans(text)
        span_strings, counts = [":".join(map(str, span)) for span in spans], Counter(
            span[0] for span in spans
        )
        assert findings_by_doc[doc_id][1:-1] == (
            *[counts[kind] for kind in rules.BASE],
            sha256(",".join(span_strings)),
        )
        assert set(span_strings) <= set(findings_by_doc[doc_id].spans.split(","))


def test_cli_runs_job(spark, tmp_path):
    main(
        [
            "benchmark_contamination",
            sample_dir(SCALE),
            "--out-dir",
            str(tmp_path),
            "--window",
            "8",
        ]
    )
    assert spark.read.parquet(
        f"{tmp_path}/results/benchmark_contamination"
    ).count() == len(sample_texts())
