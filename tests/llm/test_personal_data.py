"""Test PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from quayside.llm.personal_data import DisclosurePolicy, sanitise, find_unsafe_terms
from tests.llm.support import to_multiset, documents, edge_case_documents


def digits_of(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    digits = digits_of(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits_of(value)) <= 15,
    ),
}

LETTERS = [
    "Ask Quillfeather of Zanzibrook at ida@mail.example today",
    "😀 Write to IDA@mail.example, that is quillfeather, in Zanzibrook",
    "Once Nonesuch rang 10.1.2.3 today",
    *[
        f"Ask or write today, that is quite all of it, in or at or to page{n}"
        for n in range(20)
    ],
]


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_entities_in_random_text_and_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        "b.c",
        "x@y.z",
        ".",
        "-",
        " ",
        "é",
        "😀",
        "+",
        "+1 (",
        ") ",
        "0",
        "25",
        "255.",
        "256.",
    ]
    fragments += [
        "1.2.",
        "0000001.",
        "4111 1111 1111 1111",
        "555-0100",
        "00000000000000",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=20))) for n in range(1200)
    ] + edge_case_documents()
    rows += [(-1, "1 " * 50_000), (-2, "a@" + "b." * 50_000), (-3, "é1.1.1.1 " * 3000)]
    result = sanitise(documents(spark, rows)).collect()
    entities = [
        (row.doc_id, [span[:3] for span in row.spans if span.kind != "term"])
        for row in result
    ]
    assert to_multiset(entities) == to_multiset(
        (doc_id, base_spans(text)) for doc_id, text in rows
    )
    assert {span[0] for _, spans in entities for span in spans} == set(BASE)


def test_identifying_terms_are_generalised_when_safe_otherwise_redacted(either_session):
    rows = [*enumerate(LETTERS), (-1, None)]
    result = {
        row.doc_id: row for row in sanitise(documents(either_session, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in range(-1, 4)] == [
        "",
        "Ask qui* of [TERM] at [EMAIL] today",
        "😀 Write to [EMAIL], that is qui*, in [TERM]",
        "Once Nonesuch rang [IP] today",
        LETTERS[3],
    ]
    assert [span[:3] for span in result[1].spans] == [
        ("email", 11, 27),
        ("term", 37, 49),
        ("term", 54, 64),
    ]


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    docs = documents(spark, list(enumerate([*LETTERS, "Quillfeather is away"])))
    policy = DisclosurePolicy(share=0.8)
    disclosure_by_term = {
        row.term: row.discloses for row in find_unsafe_terms(docs, policy).collect()
    }
    prior = 2 / 25
    assert disclosure_by_term == pytest.approx(
        {"zanzibrook": 1, "quillfeather": math.log(2 / 3 / prior) / -math.log(prior)}
    )
    assert sanitise(docs, policy).where("doc_id = 23").first().text == "qui* is away"


def test_duplicate_documents_do_not_make_ordinary_words_unsafe(spark):
    texts = ["garden party 10.0.0.1"] * 300 + ["garden", "party"] + ["other"] * 3000
    assert find_unsafe_terms(documents(spark, list(enumerate(texts)))).isEmpty()


def filler_texts(n):
    return [f"Dear reader, write to us about item {i}" for i in range(n)]


def collect_unsafe_terms(spark, texts):
    return {
        row.term: row.discloses
        for row in find_unsafe_terms(documents(spark, list(enumerate(texts)))).collect()
    }


def test_name_and_email_cooccur_at_any_distance_within_document(either_session):
    bodies = ["write to us " * n for n in (1, 2, 20, 5000)]
    texts = [
        f"Dear Quillfeather, {body}ida@mail.example" for body in bodies
    ] + filler_texts(30)
    result = dict(
        sanitise(documents(either_session, list(enumerate(texts))))
        .select("doc_id", "text")
        .collect()
    )
    assert result == dict(
        enumerate([f"Dear [TERM], {body}[EMAIL]" for body in bodies] + filler_texts(30))
    )


def test_name_more_frequent_than_email_is_unsafe_only_if_disclosure_meets_threshold(
    spark,
):
    texts = [
        f"Quillfeather Zanzibrook {'write to us ' * n}ida@mail.example"
        for n in range(20, 70)
    ]
    texts += (
        [f"Quillfeather Zanzibrook {i}" for i in range(3)]
        + ["Zanzibrook"]
        + filler_texts(945)
    )
    prior = 50 / 1000
    assert collect_unsafe_terms(spark, texts) == pytest.approx(
        {"quillfeather": math.log(50 / 53 / prior) / -math.log(prior)}
    )


def test_distinct_documents_with_shared_passage_are_counted_separately(spark):
    shared_passage = "write to us " * 20 + "Quillfeather ida@mail.example"
    texts = (
        [f"item {i} {shared_passage}" for i in range(1000)]
        + ["Dear Quillfeather"]
        + filler_texts(2998)
    )
    prior = 1000 / 4000
    assert collect_unsafe_terms(spark, texts) == pytest.approx(
        {"quillfeather": math.log(1000 / 1001 / prior) / -math.log(prior)}
    )


def test_duplicate_documents_do_not_dilute_disclosure_score(either_session):
    texts = (
        [f"item {i} Quillfeather ida@mail.example" for i in range(50)]
        + ["Dear Quillfeather"] * 1000
        + filler_texts(448)
    )
    prior = 50 / 500
    expected = {"quillfeather": math.log(50 / 51 / prior) / -math.log(prior)}
    assert collect_unsafe_terms(either_session, texts) == pytest.approx(expected)


def test_name_found_only_in_duplicates_of_one_document_is_unsafe(spark):
    texts = ["Dear Quillfeather, write to ida@mail.example"] * 2 + filler_texts(30)
    assert collect_unsafe_terms(spark, texts) == pytest.approx({"quillfeather": 1})


def test_overlapping_entities_are_replaced_with_one_placeholder(spark):
    row = sanitise(documents(spark, [(1, "é +1 10.20.30.40 55 é")])).first()
    assert ([span.kind for span in row.spans], row.text) == (
        ["phone", "ip"],
        "é [PHONE] é",
    )


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).isEmpty()
