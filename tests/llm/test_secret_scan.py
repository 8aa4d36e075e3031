"""Tests for secret detection and redaction. All keys and passwords here are fake test data."""

import random
import re
from collections import Counter

import pytest

from quayside.llm import randomness
from quayside.llm.secret_scan import find_secrets, select_fdr_threshold, redact_secrets
from tests.llm.support import to_multiset, documents, edge_case_documents, generate_text

BASE = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in BASE.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_key(rng, encoding, length):
    return "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))


def test_known_patterns_match_reference_on_random_text_and_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        "= ",
        ":",
        '"',
        "'",
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += [
        "token=",
        "secret: '",
        "AKIAZZZZZZZZZZZZZ",
        "Z",
        "0123456789a",
        "abcde",
        "f",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(1500)
    ] + edge_case_documents()
    results = find_secrets(documents(spark, rows)).collect()
    pattern_matches = [
        (doc_id, [span for span in spans if span.kind != "random"])
        for doc_id, spans in results
    ]
    assert to_multiset(pattern_matches) == to_multiset(
        (doc_id, base_spans(text)) for doc_id, text in rows
    )


def test_detects_unlabelled_keys_and_ignores_identifiers(spark):
    rng = random.Random(1)
    words = "get set user account balance handler factory request parser stream buffer index utf8 v2".split()
    keys = [
        random_key(rng, encoding, 32)
        for encoding in ("base62", "base64", "base32_upper", "hex_upper") * 50
    ]
    identifiers = [
        "".join(word.title() for word in rng.sample(words, 6)) for _ in range(200)
    ]
    identifiers += [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "X1" * 16,
        "well-known-long-hyphenated-words",
        "A" * 31 + "7",
    ]
    rows = [
        (n, f"{generate_text(n, 60)} {token} {generate_text(-n, 60)}")
        for n, token in enumerate(keys + identifiers)
    ]
    spans = dict(find_secrets(documents(spark, rows)).collect())
    detected = {
        text[span.start : span.end]
        for doc_id, text in rows
        for span in spans[doc_id]
        if span.kind == "random"
    }
    assert len(detected & set(keys)) >= 0.95 * len(keys)
    assert len(detected - set(keys)) <= 0.05 * len(detected)
    assert not detected & set(identifiers[-4:])


@pytest.mark.parametrize(
    ("setting", "encoding"),
    [
        ("example.com/web-hook/{}", "base62"),
        ("example.com/web_hook/{}/send", "base64url"),
        ("example.com/one+two_{}-old", "base62"),
    ],
)
def test_detects_keys_embedded_in_tokens_matching_no_encoding(spark, setting, encoding):
    # The keys and URLs are fake test data.
    rng = random.Random(2)
    keys = [random_key(rng, encoding, 32) for _ in range(100)]
    rows = [
        (n, f"{generate_text(n, 60)} {setting.format(key)} {generate_text(-n, 60)}")
        for n, key in enumerate(keys)
    ]
    spans = dict(find_secrets(documents(spark, rows)).collect())
    detected = {
        text[span.start : span.end] for doc_id, text in rows for span in spans[doc_id]
    }
    assert detected <= set(keys)
    assert len(detected) >= 0.95 * len(keys)


@pytest.mark.parametrize("encoding", ["hex", "base32", "base64"])
@pytest.mark.parametrize("length", [20, 200])
def test_random_key_rejection_rate_is_near_significance_level(encoding, length):
    rng = random.Random(length)
    p_values = [
        randomness.randomness_p_value(random_key(rng, encoding, length), encoding)
        for _ in range(1000)
    ]
    assert 20 <= sum(p_value < 0.05 for p_value in p_values) <= 110


def test_each_randomness_test_detects_its_target_pattern():
    alphabet = randomness.ENCODINGS["hex"]
    ascending = list(range(16)) * 4
    assert randomness.uniformity_p_value(alphabet * 4, alphabet) == 1
    assert randomness.uniformity_p_value("a0b1" * 16, alphabet) < 1e-6
    assert randomness.runs_p_value([0, 8, 7, 15] * 16, 16) < 1e-6
    assert randomness.serial_correlation_p_value(ascending) < 1e-6


@pytest.mark.parametrize(
    ("statistic", "freedom"),
    [(3.841, 1), (5.991, 2), (15.507, 8), (24.996, 15), (82.529, 63)],
)
def test_chi_squared_tail_matches_published_critical_values(statistic, freedom):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        0.05, abs=1e-4
    )


def test_threshold_respects_target_false_discovery_rate():
    counts = Counter(
        {
            (2, False): 40,
            (10, False): 10,
            (31, False): 50,
            (2, True): 2,
            (10, True): 8,
            (31, True): 90,
        }
    )
    assert [select_fdr_threshold(counts, rate) for rate in (0.01, 0.05, 0.2)] == [
        1,
        9,
        30,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    docs = documents(
        spark,
        [
            (1, 'é token = "0123456789abcdef00" and AKIAMADEUPFORTEST00.'),
            (2, "clean"),
            (3, None),
        ],
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert dict(redacted.select("doc_id", "text").collect()) == {
        1: 'é [SECRET]" and [SECRET].',
        2: "clean",
        3: None,
    }


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
