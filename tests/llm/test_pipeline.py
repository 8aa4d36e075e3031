"""Test the pipeline stages in sequence. The password in this file is a dummy value."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text
from tests.llm.test_tokens import WORD_BPE, library_encoder

BENCHMARK_QUESTION = generate_text(500, 20)
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(30)]
BAD_DOCS_BY_STAGE = {
    "language_id": [(100, "совсем другой язык " * 9), (101, "12 34")],
    "near_duplicates": [
        (102, CLEAN_DOCS[0][1]),
        (103, CLEAN_DOCS[1][1].title() + " kalo"),
    ],
    "decontamination": [(104, f"{generate_text(104, 100)} {BENCHMARK_QUESTION}")],
}
DOC_WITH_SECRET = (105, f"{generate_text(105, 100)} password = madeUpForTheTest1")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [BENCHMARK_QUESTION, None]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def make_labelled_documents(spark, rows):
    langs = ["aa" if doc_id in range(20) else None for doc_id, _ in rows]
    docs = documents(spark, rows, lang=langs, source=[None] * len(rows))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Run the stages in order and return their (input, output) DataFrames keyed by stage name."""
    docs = make_labelled_documents(
        spark,
        [
            *CLEAN_DOCS,
            *[row for rows in BAD_DOCS_BY_STAGE.values() for row in rows],
            DOC_WITH_SECRET,
            *edge_case_documents(),
        ],
    )
    stage_io = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_io[name] = docs, (docs := spark.read.parquet(f"{data_dir}/{name}"))
    return stage_io


@pytest.mark.parametrize("name", BAD_DOCS_BY_STAGE)
def test_filter_stage_drops_bad_documents_and_leaves_others_unchanged(stages, name):
    before, after = stages[name]
    assert after.dtypes == before.dtypes and to_multiset(after) <= to_multiset(before)
    dropped_ids = {row[0] for row in to_multiset(before) - to_multiset(after)} - {
        doc_id for doc_id, _ in edge_case_documents()
    }
    assert dropped_ids == {doc_id for doc_id, _ in BAD_DOCS_BY_STAGE[name]}


def test_masks_secret_without_dropping_document(stages):
    before, after = stages["secrets"]
    masked = after.where("doc_id = 105").first()
    assert (masked.text, masked.n_chars) == (
        f"{generate_text(105, 100)} [SECRET]",
        len(masked.text),
    )
    assert after.dtypes == before.dtypes and after.count() == before.count()
    assert to_multiset(after.where("doc_id < 100")) == to_multiset(
        before.where("doc_id < 100")
    )


def test_packing_preserves_total_token_count(stages):
    docs, chunks = stages["packing"]
    n_tokens = sum(
        len(library_encoder(WORD_BPE)(row.text)) + 1 for row in docs.collect()
    )
    assert chunks.agg(F.sum("length")).first()[0] == n_tokens


@pytest.mark.parametrize("name", ["decontamination", "secrets", "packing"])
def test_downstream_stages_handle_unfiltered_edge_cases(spark, data_dir, name):
    result = dict(corpus_pipeline.STAGES)[name](
        spark, make_labelled_documents(spark, edge_case_documents()), data_dir
    )
    assert len(
        (result.where("start = 0") if name == "packing" else result).collect()
    ) == len(edge_case_documents())


def test_empty_input_produces_no_chunks(spark, data_dir):
    make_labelled_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
