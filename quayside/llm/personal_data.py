"""Redact PII, and the terms that could re-identify it, using only built-in Spark functions.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016).
The protected entities are the addresses and numbers matched by ``PATTERNS``. An entity c has an information
content of ``-log p(c)`` bits, of which a term t discloses ``log p(c | t) / p(c)``, their pointwise mutual
information. For example, a surname that only co-occurs with one e-mail address fully discloses it, so
redacting the address alone offers little protection. Such a term is generalised if its generalised form
is safe, and redacted otherwise.

All probabilities are document frequencies over deduplicated texts, so a heavily duplicated page neither makes
its ordinary words look identifying nor makes a name look safe. Texts that only share a passage count separately.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import named_struct
from quayside.llm.corpus import text_digest, stored, select_texts
from quayside.llm.spans import let, merge_overlapping_spans, prefix_scan
from quayside.scaling.joins import lookup_join, pairing_join, salted_join
from quayside.scaling.sizing import is_small

# E-mail addresses, IPv4 addresses, card numbers and international phone numbers. The look-behinds and possessive
# quantifiers do not affect the matches; they keep matching linear and avoid stack overflows on very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = "term"

# A character that every match of the kind contains. Checking for it is much cheaper than running the regex.
_REQUIRED_SUBSTRINGS = {"email": "@", "phone": "+"}

_WORD = r"[\p{L}\p{M}\p{N}]++"

# A term is common if it accounts for at least 1/N of the vocabulary's total count, so at most N terms qualify.
_MAX_COMMON_TERMS = 1 << 18
_MAX_COMMON_TERM_LENGTH = 32

_FORM_KEY = ["form", "general"]

# Relaxes a bound so that floating-point rounding never excludes a form exactly on the boundary.
_ROUNDING_MARGIN = 1 + 1e-9


def first_letters(term: Column) -> Column:
    """Mask a term as its first three characters plus ``*`` (the default generalisation), or null if it is too short."""
    return F.when(F.length(term) > 3, F.concat(F.substring(term, 1, 3), F.lit("*")))


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds and generalisation rule for unsafe terms.

    A term is unsafe if it discloses at least ``share`` of an entity's information content and the two co-occur,
    at any distance, in at least ``min_documents`` documents. ``generalise`` maps a lower-case term to a more
    general one, or to null.
    """

    share: float = 0.98
    min_documents: int = 2
    generalise: Callable[[Column], Column] = first_letters


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, the detected ``spans`` and the sanitised ``text`` for each input row.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``. The kind is
    a key of ``PATTERNS`` or ``term``. Each pattern yields its leftmost non-overlapping matches, and invalid
    ones are dropped: IP octets must be at most 255, cards need 14 to 19 digits and a valid Luhn checksum,
    and phone numbers need 10 to 15 digits. Spans are sorted by start, then by kind in the order above.
    Terms inside an entity are omitted, and overlapping or adjacent spans get a single replacement.

    Null text is treated as empty and has no spans, and long texts are not truncated. The doc_id is passed through.
    Duplicate rows and texts count towards ``min_documents``, do not affect probabilities, and get the same result.
    Other columns are ignored, and empty input produces empty output.
    """
    keyed_texts = select_texts(docs).withColumn("digest", text_digest(F.col("text")))
    parsed_texts = _extract_entities_and_terms(docs)
    frequencies = _count_form_frequencies(parsed_texts, policy)
    vocabulary = frequencies.where(~F.col("general")).withColumnsRenamed(
        {"form": "term", "with_form": "count"}
    )
    positions = _find_unsafe_term_positions(
        keyed_texts, _find_unsafe_terms(parsed_texts, frequencies, policy), vocabulary
    )
    text = F.col("text")
    term_spans = F.when(F.col("places").isNull(), F.array()).otherwise(
        _term_spans(text, F.col("places"))
    )
    texts_with_spans = lookup_join(keyed_texts, positions, ["digest"]).select(
        "doc_id",
        "text",
        _drop_covered_terms(F.concat(entity_spans(text), term_spans)).alias("found"),
    )
    fields = ("kind", "start", "end", "replacement")
    spans = F.transform(
        "found", lambda span: named_struct(**{name: span[name] for name in fields})
    )
    return texts_with_spans.select(
        "doc_id",
        spans.alias("spans"),
        _replace_spans(text, F.col("found")).alias("text"),
    )


def find_unsafe_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each unsafe ``term`` with its maximum disclosure score (``discloses``) and its ``replacement``.

    Words that only occur inside entities are omitted, since they are redacted along with those entities.
    """
    parsed_texts = _extract_entities_and_terms(docs)
    return _find_unsafe_terms(
        parsed_texts, _count_form_frequencies(parsed_texts, policy), policy
    )


def _find_unsafe_terms(
    parsed_texts: DataFrame, frequencies: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    unsafe_forms = stored(
        _compute_disclosure_scores(parsed_texts, frequencies, policy).where(
            F.col("discloses") >= policy.share
        )
    )
    terms = unsafe_forms.where(~F.col("general")).select(
        F.col("form").alias("term"),
        "discloses",
        policy.generalise(F.col("form")).alias("form"),
    )
    flagged_terms = lookup_join(
        terms,
        unsafe_forms.where("general").select("form", F.lit(True).alias("still_unsafe")),
        ["form"],
    )
    safe_form = F.when(F.col("still_unsafe").isNull(), F.col("form"))
    return stored(
        flagged_terms.select(
            "term",
            "discloses",
            F.coalesce(safe_form, F.lit(_placeholder_for(TERM))).alias("replacement"),
        )
    )


def entity_spans(text: Column) -> Column:
    """Return spans for the valid matches of all ``PATTERNS``, grouped by kind."""

    def find_spans(rank: int, kind: str) -> Column:
        pattern = PATTERNS[kind]
        has_match = (
            text.contains(_REQUIRED_SUBSTRINGS[kind]) & text.rlike(pattern)
            if kind in _REQUIRED_SUBSTRINGS
            else text.rlike(pattern)
        )
        valid_matches = F.filter(
            _locate_matches(text, pattern),
            lambda match: _is_valid(kind, match["value"]),
        )
        spans = F.transform(
            valid_matches,
            lambda match: _match_to_span(
                match, rank, kind, F.lit(_placeholder_for(kind))
            ),
        )
        return F.when(has_match, spans).otherwise(F.array())

    return F.concat(*[find_spans(rank, kind) for rank, kind in enumerate(PATTERNS)])


def _placeholder_for(kind: str) -> str:
    return f"[{kind.upper()}]"


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, code point offset (``start``) and byte offset (``byte``).

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return prefix_scan(
                F.transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                )
            )

        return let(
            named_struct(
                characters=compute_end_offsets(F.length),
                bytes=compute_end_offsets(F.octet_length),
            ),
            lambda end_offsets: F.transform(
                values,
                lambda value, i: named_struct(
                    value=value,
                    start=end_offsets["characters"][i + 1] - F.length(value),
                    byte=end_offsets["bytes"][i + 1] - F.octet_length(value),
                ),
            ),
        )

    parts = named_struct(
        values=F.regexp_extract_all(text, F.lit(pattern), 0),
        gaps=F.split(text, pattern),
    )
    return let(parts, lambda bound: add_offsets(bound["values"], bound["gaps"]))


def _match_to_span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    """Convert a located match to a span struct. The field order determines how spans sort."""
    return named_struct(
        start=match["start"],
        rank=F.lit(rank),
        end=match["start"] + F.length(match["value"]),
        kind=F.lit(kind),
        byte_start=match["byte"],
        byte_end=match["byte"] + F.octet_length(match["value"]),
        value=match["value"],
        replacement=replacement,
    )


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
        )
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: F.length(digits).between(14, 19) & _passes_luhn(digits),
        )
    if kind == "phone":
        return F.length(_extract_digits(value)).between(10, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda total, n: total + F.when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _extract_terms(text: Column) -> Column:
    """Return the distinct lower-cased words of a text."""
    return F.array_distinct(_words(F.lower(text)))


def _normalise_entity(span: Column) -> Column:
    """Return the normalised ``kind:value`` key of a span's entity."""
    value = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.concat_ws(":", span["kind"], value)


def _extract_entities_and_terms(docs: DataFrame) -> DataFrame:
    """Return a ``text_id``, row count (``n_rows``), ``entities`` and ``terms`` for each distinct text.

    Terms that only occur inside the text's entities are also listed in ``covered``.
    """
    text, spans = F.col("text"), F.col("spans")
    texts = (
        select_texts(docs)
        .groupBy(text_digest(text))
        .agg(F.count("*").alias("n_rows"), F.first("text").alias("text"))
    )
    parsed = texts.select(
        "n_rows",
        "text",
        entity_spans(text).alias("spans"),
        _extract_terms(text).alias("terms"),
    )
    text_without_entities = _replace_spans(
        text, F.transform(spans, lambda span: span.withField("replacement", F.lit(" ")))
    )
    return stored(
        parsed.select(
            F.monotonically_increasing_id().alias("text_id"),
            "n_rows",
            F.array_distinct(F.transform(spans, _normalise_entity)).alias("entities"),
            "terms",
            F.when(
                F.size(spans) > 0,
                F.array_except("terms", _extract_terms(text_without_entities)),
            ).alias("covered"),
        )
    )


def _explode_forms(policy: DisclosurePolicy) -> Column:
    """Explode ``terms`` into one ``form`` row per term and one per distinct generalisation, flagged ``general``."""
    generalised = F.array_distinct(
        F.array_compact(F.transform("terms", lambda term: policy.generalise(term)))
    )
    return F.inline(
        F.concat(
            F.transform(
                "terms", lambda term: named_struct(form=term, general=F.lit(False))
            ),
            F.transform(
                generalised, lambda form: named_struct(form=form, general=F.lit(True))
            ),
        )
    )


def _count_form_frequencies(
    parsed_texts: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the distinct texts (``with_form``) and input rows (``n_rows``) that contain each ``form``."""
    forms = parsed_texts.select("n_rows", _explode_forms(policy))
    return stored(
        forms.groupBy(_FORM_KEY).agg(
            F.count("*").alias("with_form"), F.sum("n_rows").alias("n_rows")
        )
    )


def _recurring_mentions(parsed_texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``text_id``, ``entity``, ``prior`` and ``ceiling`` for mentions of entities that meet ``min_documents``.

    To reach the disclosure threshold, a form needs ``p(c | t) >= prior ** (1 - share)``. Its co-occurrence count
    cannot exceed the entity's frequency, so ``ceiling`` is an upper bound on the frequency of any such form.
    """
    mentions = parsed_texts.select(
        "text_id", "n_rows", F.explode("entities").alias("entity")
    )
    entity_counts = mentions.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.sum("n_rows").alias("n_rows")
    )
    prior = F.col("with_entity") / (parsed_texts.count() + 1)
    max_form_frequency = (
        F.col("with_entity") / F.pow(prior, 1 - policy.share) * _ROUNDING_MARGIN
    )
    recurring_entities = entity_counts.where(
        F.col("n_rows") >= policy.min_documents
    ).select("entity", prior.alias("prior"), max_form_frequency.alias("ceiling"))
    return stored(salted_join(mentions, recurring_entities, ["entity"], "inner"))


def _candidate_forms(
    parsed_texts: DataFrame,
    frequencies: DataFrame,
    mentions: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return (``text_id``, ``form``) pairs where the form's frequency allows it to disclose an entity in the text."""
    covered_forms = parsed_texts.select(
        F.explode("covered").alias("form"), F.lit(False).alias("general")
    )
    covered_counts = covered_forms.groupBy(_FORM_KEY).agg(
        F.count("*").alias("with_form")
    )
    recurring_forms = frequencies.where(F.col("n_rows") >= policy.min_documents)
    uncovered_forms = stored(
        recurring_forms.join(
            covered_counts, [*_FORM_KEY, "with_form"], "left_anti"
        ).drop("n_rows")
    )
    frequency_bounds = mentions.groupBy("text_id").agg(
        F.max("ceiling").alias("ceiling")
    )
    texts_with_entities = lookup_join(
        parsed_texts.where(F.size("entities") > 0),
        frequency_bounds,
        ["text_id"],
        "inner",
    )
    forms = lookup_join(
        texts_with_entities.select("text_id", "ceiling", _explode_forms(policy)),
        uncovered_forms,
        _FORM_KEY,
        "inner",
    )
    return stored(forms.where(F.col("with_form") <= F.col("ceiling")).drop("ceiling"))


def _compute_disclosure_scores(
    parsed_texts: DataFrame, frequencies: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Compute the maximum fraction of any entity's information content that each candidate ``form`` discloses.

    ``p(c | t)`` is the fraction of distinct texts containing t that also contain c, at any position. A text
    contains a generalised form if it contains any term that maps to it.
    """
    mentions = _recurring_mentions(parsed_texts, policy)
    cooccurrences = (
        pairing_join(
            _candidate_forms(parsed_texts, frequencies, mentions, policy),
            mentions,
            "text_id",
            "inner",
        )
        .where(F.col("with_form") <= F.col("ceiling"))
        .groupBy(*_FORM_KEY, "with_form", "entity", "prior")
        .agg(F.count("*").alias("together"), F.sum("n_rows").alias("n_rows"))
        .where(F.col("n_rows") >= policy.min_documents)
    )
    posterior = F.col("together") / F.col("with_form")
    prior = F.col("prior")
    return cooccurrences.groupBy(_FORM_KEY).agg(
        F.max(F.log2(posterior / prior) / -F.log2(prior)).alias("discloses")
    )


def _find_unsafe_term_positions(
    texts: DataFrame, unsafe_terms: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Collect the word index and replacement of each unsafe term occurrence into ``places``, per ``digest``."""
    words = texts.select(
        "digest", F.posexplode(_words(F.col("text"))).alias("word", "spelling")
    )
    terms = words.select("digest", "word", F.lower("spelling").alias("term"))
    if not is_small(unsafe_terms):
        # A few distinct words make up most of any corpus, so filtering them out first greatly reduces the shuffle.
        safe_common_terms = _common_terms(vocabulary).join(
            unsafe_terms, "term", "left_anti"
        )
        terms = terms.join(F.broadcast(safe_common_terms), "term", "left_anti")
    matches = lookup_join(terms, unsafe_terms.drop("discloses"), ["term"], "inner")
    return stored(
        matches.groupBy("digest").agg(
            F.collect_set(F.struct("word", "replacement")).alias("places")
        )
    )


def _common_terms(vocabulary: DataFrame) -> DataFrame:
    is_common = (
        F.col("count") >= vocabulary.agg(F.sum("count")).scalar() / _MAX_COMMON_TERMS
    )
    return vocabulary.where(
        is_common & (F.length("term") <= _MAX_COMMON_TERM_LENGTH)
    ).select("term")


def _term_spans(text: Column, positions: Column) -> Column:
    return let(
        _locate_matches(text, _WORD),
        lambda words: F.transform(
            positions,
            lambda pos: _match_to_span(
                words[pos["word"]], len(PATTERNS), TERM, pos["replacement"]
            ),
        ),
    )


def _drop_covered_terms(spans: Column) -> Column:
    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans,
                lambda span, i: (span["kind"] != TERM) | (span["end"] > max_ends[i]),
            ),
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace the spans in a text. Slicing is done on bytes, where the cost depends only on the slice length."""

    def apply_replacements(text_bytes: Column, merged_spans: Column) -> Column:
        def get_previous_end(i: Column) -> Column:
            return F.coalesce(F.get(merged_spans, i - 1)["end"], F.lit(0))

        def slice_gap(i: Column, end: Column) -> Column:
            return F.substring(
                text_bytes, get_previous_end(i) + 1, end - get_previous_end(i)
            ).cast("string")

        segments = F.transform(
            merged_spans,
            lambda span, i: F.concat(slice_gap(i, span["start"]), span["replacement"]),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_gap(F.size(merged_spans), F.length(text_bytes)),
        )

    byte_spans = F.transform(
        spans,
        lambda s: named_struct(
            start=s["byte_start"],
            rank=s["rank"],
            end=s["byte_end"],
            replacement=s["replacement"],
        ),
    )
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            merge_overlapping_spans(byte_spans),
            lambda merged_spans: apply_replacements(text_bytes, merged_spans),
        ),
    )
