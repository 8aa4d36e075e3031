"""Language identification that models each document as a mixture of languages.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents"
(2014). Each language is a distribution over hashed byte n-grams. Expectation-maximisation estimates a
document's mixture weights, and a language is added only if it improves the log-likelihood by more than a
penalty. A uniform distribution represents languages not seen in training.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import arrays
from quayside.llm.corpus import stored, select_texts, clean_text
from quayside.llm.workers import (
    Columns,
    map_partitions,
    make_text_udf,
    split_text_batches,
)

UNDETERMINED = "und"

# The model is broadcast and takes one megabyte per language.
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_NGRAM_ORDERS = (3, 4)
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_COUNTED_BYTES = 1 << 20

# Expectation-maximisation stops once an iteration improves the log-likelihood by less than this.
_TOLERANCE = 0.05

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Likelihoods with one row per feature and one column per language, plus a last column for unknown languages."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of each full ``text`` by ``lang``. Rows missing either are ignored."""
    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), clean_text().alias("text")
    )
    examples = examples.where(F.col("lang").isNotNull())
    if examples.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    partial_counts = map_partitions(
        examples, _count_features, "lang string, feature int, n long"
    )
    totals = partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    by_language = totals.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "n")).alias("seen")
    )
    smoothed = {
        lang: _witten_bell_smooth(np.array(features), np.array(counts))
        for lang, features, counts in stored(
            by_language.select("lang", "seen.feature", "seen.n")
        ).toLocalIterator()
    }
    languages = sorted(smoothed)
    uniform = np.full(1 << _FEATURE_BITS, 2.0**-_FEATURE_BITS, np.float32)
    return LanguageModel(
        tuple(languages), np.column_stack([*map(smoothed.get, languages), uniform])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each row, predicted from its text alone.

    ``mixture`` lists the selected languages by descending weight, with ``und`` for unrecognised text.
    ``lang_pred`` is the known language with the largest weight, falling back to the most likely one, and ``score``
    is that weight. Each extra language must improve the log-likelihood by ``penalty`` times the log n-gram count.

    A text that is null or has no letters is ``und`` with a score of 0, as is every text if the model has no
    languages. Long texts are not truncated, and ties go to the language that sorts first. ``doc_id`` is passed
    through, so it may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    predict = _make_prediction_udf(docs.sparkSession, model, penalty)
    return (
        select_texts(docs)
        .select("doc_id", predict(F.col("text")).alias("found"))
        .select("doc_id", "found.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, penalty: float = 4.0
) -> DataFrame:
    """Return the rows, unchanged, in which a known language has a mixture weight of at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(clean_text().rlike(r"\p{L}"))
    return docs.where(
        _make_prediction_udf(docs.sparkSession, model, penalty)(clean_text())["score"]
        >= min_score
    )


def infer_mixture(
    likelihoods: np.ndarray, counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's mixture weight and monolingual log-likelihood, given one row per document feature.

    Uses greedy forward selection: start with the best single language, then keep adding the one that gains most.
    """
    monolingual_ll = counts @ np.log(likelihoods)
    n = counts.sum()
    selected = [int(monolingual_ll.argmax())]
    weights = np.ones(1)
    log_likelihood = monolingual_ll.max()
    min_gain = penalty * np.log1p(n)
    while True:
        # Upper bound on each language's log-likelihood gain, by Jensen's inequality.
        gain_bounds = n * np.log(
            (counts / (likelihoods[:, selected] @ weights)) @ likelihoods / n
        )
        best, threshold = None, log_likelihood + min_gain
        for index in np.argsort(-gain_bounds).tolist():
            if (
                index not in selected
                and log_likelihood + gain_bounds[index] > threshold
            ):
                candidate = _fit_mixture_weights(
                    likelihoods[:, [*selected, index]],
                    counts,
                    np.append(0.9 * weights, 0.1),
                    threshold,
                )
                if candidate[1] > threshold:
                    best = (index, candidate[0])
                    threshold = candidate[1]
        if best is None:
            return np.bincount(selected, weights, len(monolingual_ll)), monolingual_ll
        selected = [*selected, best[0]]
        weights = best[1]
        log_likelihood = threshold


def _fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray, weights: np.ndarray, threshold: float
) -> tuple[np.ndarray, float]:
    """Fit weights by expectation-maximisation. Stop early if the log-likelihood cannot exceed ``threshold``."""
    n, prev_log_likelihood = counts.sum(), -np.inf
    while True:
        mixture_probs = likelihoods @ weights
        log_likelihood = counts @ np.log(mixture_probs)
        update = (counts / mixture_probs) @ likelihoods / n
        if (
            log_likelihood - prev_log_likelihood < _TOLERANCE
            or log_likelihood + n * np.log(update.max()) <= threshold
        ):
            return weights, log_likelihood
        weights = weights * update
        prev_log_likelihood = log_likelihood


def _extract_ngram_features(text: bytes) -> np.ndarray:
    """Return the hashed n-grams of a lowercase text, collapsing each run of ASCII non-letters into one space."""
    data = np.frombuffer(b" %b " % text.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = data != 32
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[0] = True
    data = data[keep_mask].tobytes()
    words = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    ngrams = [
        words[: max(0, len(data) - order + 1)] << 8 * (4 - order)
        for order in _NGRAM_ORDERS
    ]
    hashes = np.concatenate(ngrams)
    return (hashes ^ hashes >> 15) * 0x9E3779B1 >> 32 - _FEATURE_BITS


def _normalise_texts(texts: pa.Array) -> list[bytes | None]:
    """Return the lowercased texts as bytes, with None for texts that have no letters."""
    return (
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), None)
        .cast(pa.binary())
        .to_pylist()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(partial(np.zeros, 1 << _FEATURE_BITS, np.int64))
    for batch in split_text_batches(batches, _COUNTED_BYTES):
        for lang, text in zip(
            batch["lang"].to_pylist(), _normalise_texts(batch["text"])
        ):
            if text:
                np.add.at(counts[lang], _extract_ngram_features(text), 1)
    for lang, totals in counts.items():
        features = np.flatnonzero(totals)
        yield {
            "lang": pa.repeat(lang, len(features)),
            "feature": features,
            "n": totals[features],
        }


def _witten_bell_smooth(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell smoothing: the probability of unseen n-grams grows with the number of distinct ones seen."""
    weights = np.bincount(features, counts, 1 << _FEATURE_BITS) + len(features) / (
        1 << _FEATURE_BITS
    )
    return (weights / weights.sum()).astype(np.float32)


def _make_prediction_udf(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Callable[[Column], Column]:
    return make_text_udf(
        spark,
        partial(
            _predict_batch, model=spark.sparkContext.broadcast(model), penalty=penalty
        ),
        _PREDICTION_SCHEMA,
    )


def _predict_batch(texts: pa.Array, model: Broadcast, penalty: float) -> Columns:
    predictions = [
        _predict_text(text, model.value, penalty) for text in _normalise_texts(texts)
    ]
    return dict(zip(("lang_pred", "score", "mixture"), zip(*predictions)))


def _predict_text(
    text: bytes | None, model: LanguageModel, penalty: float
) -> tuple[str, float, list]:
    if not text or not model.languages:
        return UNDETERMINED, 0.0, []
    features = np.sort(_extract_ngram_features(text))
    run_starts, counts = arrays.find_runs(features)
    likelihoods = model.likelihoods.take(features[run_starts], axis=0).astype(
        np.float64, order="F"
    )
    weights, monolingual_ll = infer_mixture(
        likelihoods, counts.astype(np.float64), penalty
    )
    labels = (*model.languages, UNDETERMINED)
    best = max(
        range(len(model.languages)),
        key=lambda index: (weights[index], monolingual_ll[index]),
    )
    mixture = [
        (labels[index], weights[index])
        for index in np.argsort(-weights)
        if weights[index]
    ]
    return labels[best], min(weights[best], 1.0), mixture
