"""Test language identification on held-out documents, mixed-language text and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import jobs
from quayside.llm.corpus import read_corpus_table
from quayside.llm.language import (
    identify_languages,
    infer_mixture,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import to_multiset, documents, edge_case_documents
from tests.support import sample_dir

# Three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su ta vé ri do pu",
    "bb": "sch ung ber eit ach ü st en",
    "cc": "ción ado ño que es os ra",
}


def generate_language_text(lang, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 10
    rows = [
        (n, generate_language_text(lang, n, 200)) for n, lang in enumerate(langs)
    ] + [(50, "unlabelled"), (51, None), (52, "12")]
    return train_language_model(documents(spark, rows, lang=[*langs, None, "dd", "dd"]))


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    predictions = jobs.language_predictions(spark, data_dir).join(
        read_corpus_table(spark, data_dir), "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    n_held_out, accuracy = (
        predictions.where("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert n_held_out > 250 and accuracy > 0.97


def test_training_excludes_held_out_labels(spark):
    # Of IDs 0 to 5, IDs 2, 3, 4 and 5 are held out because their CRC-32 has remainder 1.
    docs = documents(spark, [(n, "some words") for n in range(6)], lang=list("abcdef"))
    assert jobs.train_on_training_split(docs).languages == ("a", "b")


def test_detects_languages_and_proportions_in_mixed_text(spark, model):
    primary_text = generate_language_text("bb", 100, 140)
    secondary_text = generate_language_text("cc", 101, 60)
    rows = [
        (1, f"{primary_text}\n{secondary_text.upper()}"),
        (2, generate_language_text("aa", 102, 500)),
    ]
    mixed, monolingual = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    primary_fraction = len(primary_text.encode()) / len(rows[0][1].encode())
    assert dict(mixed.mixture) == pytest.approx(
        {"bb": primary_fraction, "cc": 1 - primary_fraction}, abs=0.02
    )
    assert (mixed.lang_pred, mixed.score) == tuple(mixed.mixture[0])
    assert dict(monolingual.mixture) == {"aa": 1.0}


def test_mixture_weights_maximise_likelihood_and_penalty_controls_sparsity():
    likelihoods = np.array([[0.7, 0.1, 0.3], [0.2, 0.2, 0.6], [0.1, 0.7, 0.1]])
    counts = 1000 * likelihoods @ [0.6, 0.4, 0.0]
    assert infer_mixture(likelihoods, counts, penalty=4)[0] == pytest.approx(
        [0.6, 0.4, 0], abs=0.01
    )
    assert infer_mixture(likelihoods, counts, penalty=100)[0].tolist() == [1, 0, 0]


def test_handles_edge_case_documents(spark, model):
    rows = [*edge_case_documents(), (1, "12 + 34 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert model.languages == tuple(SYLLABLES)
    assert to_multiset(
        (row.doc_id, row.lang_pred in SYLLABLES) for row in predictions
    ) == to_multiset(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_filter_drops_unknown_languages_and_non_alphabetic_text(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_language_text("cc", 7, 20)),
            (2, "совсем другой язык " * 5),
            (3, "1234"),
            (4, None),
        ],
    )
    assert to_multiset(filter_by_language_score(docs, model)) == to_multiset(
        docs.where("doc_id = 1")
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same"), (2, "same")], lang=["z", "y"])
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {"y"}


def test_empty_model_predicts_undetermined_and_keeps_alphabetic_text(spark):
    empty_docs = documents(spark, [], lang=[])
    docs = documents(spark, [(1, "words"), (2, "")])
    model = train_language_model(empty_docs)
    assert identify_languages(empty_docs, model).isEmpty()
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert to_multiset(
        filter_by_language_score(docs, model).select("doc_id")
    ) == to_multiset([(1,)])
