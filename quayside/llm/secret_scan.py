"""Detect credentials using regexes for known formats and randomness tests for unknown ones.

Any long token that is not a plain word or number is a candidate and is scored with the tests in
:mod:`quayside.llm.randomness`. Short tokens often pass by chance, so a separate threshold is calibrated on
the whole corpus for each encoding and length band. Decoys of the same length, sampled from the background
text around the candidates, estimate how many candidates would pass if none were a secret. The most permissive
threshold that meets the target false discovery rate is selected (the Benjamini-Hochberg procedure).
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.corpus import select_texts, clean_text
from quayside.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from quayside.llm.workers import (
    Columns,
    map_partitions,
    make_text_udf,
    split_text_batches,
)

# Known formats: an assignment to a credential-like name, a cloud access key id, and a long hex string.
PATTERNS = {
    "assign": re.compile(
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
RANDOM = "random"
PLACEHOLDER = "[SECRET]"

_ASSIGNED_VALUE = re.compile(r"""[^:=]*[:=]\x20*+["']?+.{12}""")
_MIN_KEY_LENGTH = 16
_LONG_TOKEN = re.compile(rf"([A-Za-z0-9+/_-]{{{_MIN_KEY_LENGTH},}})={{0,2}}")

# Coarsest to finest: whole long tokens, split on slashes, then on hyphens and underscores. The last always fits base64.
_TOKEN_LEVELS = (
    _LONG_TOKEN,
    re.compile(rf"([A-Za-z0-9+_-]{{{_MIN_KEY_LENGTH},}})={{0,2}}"),
    re.compile(rf"([A-Za-z0-9+]{{{_MIN_KEY_LENGTH},}})={{0,2}}"),
)

# A character class transition that never occurs in a plain word, capitalised word or number.
_MIXED = re.compile(r"[a-z][A-Z0-9]|[A-Z][0-9]|[0-9][A-Za-z]|[A-Z]{2}[a-z]")

_DECOYS_PER_CANDIDATE = 4
_MAX_LENGTH_BAND = 12

# A grade is -10 * log10(p-value). Tokens graded above this maximum fail the randomness tests.
_MAX_GRADE = 30

_SCAN_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int>>, redacted string"
)

# The maximum grade classified as a secret, keyed by encoding and length band.
Thresholds = Mapping[tuple[str, int], int]


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``) for each input row.

    The kind is a key of ``PATTERNS`` or ``random``. Each pattern yields its leftmost non-overlapping matches.
    Assigned values need at least 12 characters. Random tokens already covered by a known format are omitted.
    Offsets are in code points, and spans are sorted by start, then by kind in the order above.

    Null and empty texts have no spans, and long texts are not truncated. The doc_id is passed through.
    Duplicate rows each count towards threshold calibration and get the same spans. Other columns
    are ignored, and empty input produces empty output.
    """
    scan_udf = _make_scan_udf(docs, false_discovery_rate)
    return select_texts(docs).select(
        "doc_id", scan_udf(F.col("text"))["spans"].alias("spans")
    )


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Replace each contiguous run of secrets with ``PLACEHOLDER``. Other texts, including nulls, are unchanged."""
    scan_udf = _make_scan_udf(docs, false_discovery_rate)
    return docs.withColumn(
        "text", F.coalesce(scan_udf(clean_text())["redacted"], "text")
    )


def calibrate_thresholds(docs: DataFrame, false_discovery_rate: float) -> Thresholds:
    """Calibrate thresholds on all documents. Only counts per encoding, length band and grade reach the driver."""
    grade_counts = map_partitions(
        docs.select(clean_text().alias("text")),
        _count_grades,
        "encoding string, band int, grade int, decoy boolean, n long",
    )
    strata = defaultdict(Counter)
    for encoding, band, grade, is_decoy, n in (
        grade_counts.groupBy(grade_counts.columns[:-1]).sum("n").collect()
    ):
        strata[encoding, band][grade, is_decoy] = n
    return {
        stratum: select_fdr_threshold(counts, false_discovery_rate)
        for stratum, counts in strata.items()
    }


def select_fdr_threshold(counts: Counter, false_discovery_rate: float) -> int:
    """Return the highest grade that meets the false discovery rate, or -1. ``counts`` is keyed by (grade, is_decoy)."""
    n_candidates, n_decoys = (
        sum(n for (_, is_decoy), n in counts.items() if is_decoy == flag)
        for flag in (False, True)
    )
    threshold = -1
    passing_candidates = 0
    passing_decoys = 0
    for grade in range(_MAX_GRADE + 1):
        passing_candidates = passing_candidates + counts[grade, False]
        passing_decoys = passing_decoys + counts[grade, True]
        if (
            n_candidates * passing_decoys
            <= false_discovery_rate * passing_candidates * n_decoys
        ):
            threshold = grade
    return threshold


def _make_scan_udf(
    docs: DataFrame, false_discovery_rate: float
) -> Callable[[Column], Column]:
    return make_text_udf(
        docs.sparkSession,
        partial(_scan, bars=calibrate_thresholds(docs, false_discovery_rate)),
        _SCAN_SCHEMA,
    )


def _prefilter_texts(
    texts: pa.Array, *patterns: re.Pattern
) -> Iterator[tuple[int, str]]:
    """Return (row index, text) for texts matching all patterns. Arrow filters much faster than Python locates matches."""
    rows = pa.array(range(len(texts)), pa.int64())
    for pattern in patterns:
        match_mask = pc.match_substring_regex(texts, pattern.pattern)
        rows = rows.filter(match_mask)
        texts = texts.filter(match_mask)
    return zip(rows.to_pylist(), texts.to_pylist())


def _candidates(text: str) -> Iterator[tuple[re.Match, str]]:
    """Yield candidate tokens with their encodings. Tokens that fit no encoding, such as URL paths, are split further."""

    def scan_range(start: int, end: int, level: int) -> Iterator[tuple[re.Match, str]]:
        for match in _TOKEN_LEVELS[level].finditer(text, start, end):
            if not _MIXED.search(match[1]):
                continue
            if encoding := infer_encoding(match[1]):
                yield match, encoding
            else:
                yield from scan_range(*match.span(), level + 1)

    return scan_range(0, len(text), 0)


def _band(length: int) -> int:
    """Bucket a token length on a log scale, with two bands per doubling."""
    return min(int(2 * math.log2(length / _MIN_KEY_LENGTH)), _MAX_LENGTH_BAND)


def _grade_randomness(token: str, encoding: str) -> int:
    return min(
        int(-10 * math.log10(max(randomness_p_value(token, encoding), 1e-300))),
        _MAX_GRADE + 1,
    )


def _background_characters(text: str, encoding: str) -> str:
    """Strip long tokens and any characters outside the encoding's alphabet from a text."""
    return re.sub(
        f"[^{re.escape(ENCODINGS[encoding])}]+", "", _LONG_TOKEN.sub("", text)
    )


def _count_grades(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = Counter()
    for batch in split_text_batches(batches, 1 << 20):
        for _, text in _prefilter_texts(batch["text"], _MIXED, _LONG_TOKEN):
            get_background = cache(partial(_background_characters, text))
            for match, encoding in _candidates(text):
                length = len(match[1])
                background = get_background(encoding)
                counts[
                    encoding,
                    _band(length),
                    _grade_randomness(match[1], encoding),
                    False,
                ] += 1
                for decoy_index in range(
                    min(_DECOYS_PER_CANDIDATE, len(background) // length)
                ):
                    start = (match.start() + decoy_index * length) % (
                        len(background) - length + 1
                    )
                    counts[
                        encoding,
                        _band(length),
                        _grade_randomness(background[start : start + length], encoding),
                        True,
                    ] += 1
    if counts:
        yield {
            **dict(zip(("encoding", "band", "grade", "decoy"), zip(*counts))),
            "n": list(counts.values()),
        }


def _scan(texts: pa.Array, bars: Thresholds) -> Columns:
    spans = defaultdict(list)
    for kind, pattern in PATTERNS.items():
        for row, text in _prefilter_texts(texts, pattern):
            matches = pattern.finditer(text)
            spans[row] += [
                (kind, *m.span())
                for m in matches
                if kind != "assign" or _ASSIGNED_VALUE.match(m[0])
            ]
    for row, text in _prefilter_texts(texts, _MIXED, _LONG_TOKEN):
        pattern_mask = _coverage_mask(text, spans[row])
        spans[row] += [
            (RANDOM, *match.span())
            for match, encoding in _candidates(text)
            if 0 in pattern_mask[slice(*match.span(1))]
            and _grade_randomness(match[1], encoding)
            <= bars.get((encoding, _band(len(match[1]))), -1)
        ]
    sorted_spans = [
        sorted(spans[row], key=lambda span: span[1]) for row in range(len(texts))
    ]
    redacted = [
        _redact_spans(texts[row].as_py(), row_spans) if row_spans else None
        for row, row_spans in enumerate(sorted_spans)
    ]
    return {"spans": sorted_spans, "redacted": redacted}


def _coverage_mask(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """Return a per-character mask that is 1 inside a span and 0 elsewhere."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _redact_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    boundaries = [
        0,
        *(
            offset
            for run in re.finditer(b"\1+", _coverage_mask(text, spans))
            for offset in run.span()
        ),
        None,
    ]
    return PLACEHOLDER.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
