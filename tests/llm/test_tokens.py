"""Test encoding and cached token counts against the reference tokenizer libraries."""

from functools import cache
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.token_counts import TokenCountCache, count_tokens, fold_white_space
from quayside.llm.tokenizer import Tokenizer, WordEncoder, tokenizer_path
from tests.llm.support import to_multiset, documents, edge_case_documents

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "́",
    "'s",
    "'",
    "a",
    "The",
    "é",
    "Σ",
]
EDGE_CASE_FRAGMENTS += [
    "İ",
    "12",
    ".",
    "日本",
    "😀",
    "\0",
    "<|endoftext|>",
    "<|startoftext|>",
]


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def named_encoder(spark, request):
    return request.param, Tokenizer.load(spark, tokenizer_path(request.param)).encoder()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(named_encoder, texts):
    name, encoder = named_encoder
    expected = list(map(library_encoder(name), texts))
    ids, lengths = encoder.encode(pa.array(texts))
    assert isinstance(encoder, WordEncoder)
    assert ids.tolist() == sum(expected, [])
    assert (
        lengths.tolist()
        == encoder.count(pa.array(texts)).tolist()
        == list(map(len, expected))
    )


def test_rare_words_are_deduplicated_and_batched_before_encoding(spark, monkeypatch):
    # Synthetic words, each followed by several kinds of punctuation.
    words = [
        " zq" + "".join(letters) + "t" for letters in product("aébcßdKx", repeat=4)
    ]
    texts = [
        "".join(word + suffix for word in words)
        for suffix in ("", ",", ".", "?!", "'s")
    ]
    encoder = Tokenizer.load(spark, tokenizer_path(BYTE_BPE)).encoder()
    captured_inputs = []
    original_encode = encoder._encode_strings
    monkeypatch.setattr(
        encoder,
        "_encode_strings",
        lambda batch: captured_inputs.extend(batch) or original_encode(batch),
    )

    ids, lengths = encoder.encode(pa.array(texts))
    expected = list(map(library_encoder(BYTE_BPE), texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert len(captured_inputs) < len(words) / 50
    assert sum(map(len, captured_inputs)) < 1.01 * len(texts[0])


@pytest.mark.parametrize("name", [BYTE_BPE, PIECE_BPE])
def test_token_counts_match_reference_on_edge_cases(either_session, name):
    rows = [
        (1, "one <|endoftext|> two"),
        *[(n, "a copy") for n in range(2, 30)],
        *edge_case_documents(),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(library_encoder(name)(text or "")))
        for doc_id, text in rows
    ]
    assert to_multiset(
        count_tokens(documents(either_session, rows), tokenizer_path(name))
    ) == to_multiset(expected)


def test_appends_only_distinct_cache_misses_per_tokenizer(spark, tmp_path):
    def get_cache_size_after(name, *texts):
        count_tokens(
            documents(spark, list(enumerate(texts))),
            tokenizer_path(name),
            str(tmp_path),
        )
        return (
            TokenCountCache(
                spark,
                str(tmp_path),
                Tokenizer.load(spark, tokenizer_path(name)).version,
            )
            .read()
            .count()
        )

    assert get_cache_size_after(BYTE_BPE, "one", "two", "one", None, "") == 3
    assert get_cache_size_after(BYTE_BPE, "two", "three", "three") == 4
    assert get_cache_size_after(BYTE_BPE, "one") == 4
    assert get_cache_size_after(WORD_BPE, "one") == 1


def test_cache_hit_returns_stored_count(spark, tmp_path):
    path = tokenizer_path(BYTE_BPE)
    cache_entry = spark.sql(
        "SELECT unhex(sha2('known', 256)) AS digest, 777L AS n_tokens"
    )
    TokenCountCache(spark, str(tmp_path), Tokenizer.load(spark, path).version).append(
        cache_entry.union(cache_entry)
    )
    assert to_multiset(
        count_tokens(documents(spark, [(1, "known")]), path, str(tmp_path))
    ) == to_multiset([(1, 5, 777)])


def test_texts_with_same_normalised_form_share_cache_entry(spark, tmp_path):
    docs = documents(spark, [(1, "red fox"), (2, " red\n\tfox ")])
    counts = count_tokens(
        docs, tokenizer_path(WORD_BPE), str(tmp_path), fold_white_space
    )
    assert to_multiset(counts) == to_multiset([(1, 7, 2), (2, 10, 2)])
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), tokenizer_path(BYTE_BPE)).isEmpty()
