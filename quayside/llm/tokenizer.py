"""Run pretrained tokenizers in Spark tasks: ``tokenizers`` for .json files, ``sentencepiece`` for .model."""

import hashlib
import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from importlib import import_module
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from quayside.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
)
from quayside.llm.workers import slice_texts_by_bytes

# Target size, in bytes, of each text batch passed to an encoder.
SLICE_BYTES = 8 << 20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_LIBRARY_CALL_BYTES = 1 << 16
_JOINED_WORDS_BYTES = 1 << 10
_WORD_CACHE_BYTES = 64 << 20

# Steps of a .json tokenizer that never cross a word boundary (whitespace after a visible character).
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]

# Python workers are reused across tasks, so each caches its most recently used encoder.
_encoder_cache: dict[str, "Encoder"] = {}


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(folder, file_name)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file broadcast to the executors. ``version`` is a hash of the file and library release."""

    library: str
    version: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Read the file on the driver and broadcast it; it is only as large as a vocabulary."""
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer is a {' or '.join(_LIBRARIES)} file, not {path}"
            )
        library = _LIBRARIES[Path(path).suffix]
        content = Path(path).read_bytes()
        release = f"{library} {import_module(library).__version__}\n".encode()
        return cls(
            library,
            hashlib.sha256(release + content).hexdigest(),
            spark.sparkContext.broadcast(content),
        )

    def encoder(self) -> "Encoder":
        """Return this process's cached encoder for the tokenizer, loading it if needed."""
        encoder = _encoder_cache.get(self.version)
        if encoder is None:
            _encoder_cache.clear()
            load_encoder = (
                _load_json_encoder
                if self.library == "tokenizers"
                else _load_sentencepiece_encoder
            )
            encoder = _encoder_cache[self.version] = load_encoder(self.content.value)
        return encoder


class Encoder:
    """Encodes full texts without adding special tokens, truncating or padding."""

    def __init__(
        self, encode_strings: Callable[[list[str]], list[list[int]]], n_ids: int
    ) -> None:
        self._encode_strings = encode_strings
        self.n_ids = n_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        encoded = self._call_library(texts)
        return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy().astype(
            np.int64
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return self.encode(texts)[1]

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append ``end_id`` to each text."""
        ids, lengths = self.encode(texts)
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    def _call_library(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for row_slice in slice_texts_by_bytes(texts, _LIBRARY_CALL_BYTES):
            ids = self._encode_strings(
                texts[row_slice].cast(pa.large_string()).to_numpy(False).tolist()
            )
            chunks.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.uint32),
                    list(map(len, ids)),
                )
            )
        return pa.concat_arrays(chunks)


class WordEncoder(Encoder):
    """Produces the same ids several times faster for tokenizers that encode each word independently.

    Each distinct word is encoded by the library once and cached. The cache is cleared when it exceeds
    a fixed size.
    """

    def __init__(
        self, encode_strings: Callable[[list[str]], list[list[int]]], n_ids: int
    ) -> None:
        super().__init__(encode_strings, n_ids)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_by_word, word_indices, text_offsets = self._look_up(texts)
        encoded = ids_by_word.take(word_indices)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[text_offsets]
        ).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        ids_by_word, word_indices, text_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(
                ids_by_word.value_lengths().take(word_indices).to_numpy()
            )[text_offsets]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _look_up(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token ids per distinct word, the texts as word indices, and each text's offset into the indices."""
        if self._words.nbytes + self._ids.nbytes > _WORD_CACHE_BYTES:
            self._forget()
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = self._cuts(data, offsets)
        words = to_binary_array(data, boundaries).dictionary_encode()
        batch_indices = (
            pc.index_in(self._words, value_set=words.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._ids, self._encode_words(uncached_words)]),
        )
        return (
            self._ids.take(cache_indices),
            words.indices,
            np.searchsorted(boundaries, offsets),
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return _find_word_boundaries(data, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return self._call_library(words)


class ByteWordEncoder(WordEncoder):
    """Reduces the cost of rare words for tokenizers whose tokens reproduce the text byte for byte.

    Words are cached without trailing punctuation. Uncached words are concatenated for encoding, then split
    apart using ``token_bytes``, the byte length of each token. Text is never split before a ``reserved``
    character, so special tokens stay intact.
    """

    def __init__(
        self,
        encode_strings: Callable[[list[str]], list[list[int]]],
        n_ids: int,
        token_bytes: np.ndarray,
        reserved: str,
    ) -> None:
        super().__init__(encode_strings, n_ids)
        punctuation = set(string.punctuation) - {"_", *reserved}
        self._token_bytes = token_bytes
        self._is_mark = bytes(chr(byte) in punctuation for byte in range(256))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        punct_positions = (
            np.flatnonzero(
                np.frombuffer(data[1:].tobytes().translate(self._is_mark), bool)
            )
            + 1
        )
        prev_lower = data[punct_positions - 1] | 0x20
        return _find_word_boundaries(
            data,
            np.concatenate(
                [
                    offsets,
                    punct_positions[
                        (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
                    ],
                ]
            ),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Words that start with a space or line feed and end in a visible character encode independently in any order.
        data, offsets = to_bytes_and_offsets(words)
        joinable = np.diff(offsets) >= 2
        joinable[joinable] = _is_blank(data[offsets[:-1][joinable]]) & _follows_visible(
            data, offsets[1:][joinable]
        )
        encoded = [
            self._encode_joined(words.filter(joinable)),
            self._call_library(words.filter(~joinable)),
        ]
        indices = (
            np.where(
                joinable, np.cumsum(joinable), joinable.sum() + np.cumsum(~joinable)
            )
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(words)
        chunk_offsets = np.append(
            offsets[is_run_start(offsets // _JOINED_WORDS_BYTES)], offsets[-1]
        )
        ids = (
            self._call_library(to_binary_array(data, chunk_offsets))
            .flatten()
            .to_numpy()
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )


def _is_blank(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data == 0x0A)


def _follows_visible(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    # Printable ASCII, or a two-byte character from U+00C0 upwards: neither range contains whitespace.
    return (last_byte > 0x20) & (last_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte < 0xE0
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus the position of each space or line feed after a character known to be visible."""
    blank_positions = np.flatnonzero(_is_blank(data[2:])) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[blank_positions[_follows_visible(data, blank_positions)]] = is_boundary[
        offsets
    ] = True
    return np.flatnonzero(is_boundary)


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        step = config.get(stage)
        return step.get(steps_key, [step]) if step else []

    splitter, *later_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(supported.items() <= splitter.items() for supported in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in later_steps)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )


def _token_bytes(config: dict, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if tokens may not reproduce the text exactly."""
    model = config["model"]
    alphabet = import_module("tokenizers.pre_tokenizers").ByteLevel.alphabet()
    if (
        config.get("normalizer")
        or config["pre_tokenizer"]["type"] != "ByteLevel"
        or model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not model["vocab"].keys() >= set(alphabet)
        or not all(
            token["content"].isascii() for token in config.get("added_tokens", [])
        )
    ):
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return byte_lengths


def _load_json_encoder(content: bytes) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = import_module("tokenizers").Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    config = json.loads(content)
    vocab_size = tokenizer.get_vocab_size()
    if not _supports_wordwise_encoding(config):
        return Encoder(encode, vocab_size)
    if (token_bytes := _token_bytes(config, tokenizer.get_vocab())) is None:
        return WordEncoder(encode, vocab_size)
    reserved = "".join(token["content"] for token in config.get("added_tokens", []))
    return ByteWordEncoder(encode, vocab_size, token_bytes, reserved)


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = import_module("sentencepiece").SentencePieceProcessor(
        model_proto=content
    )
    return Encoder(
        lambda strings: processor.encode(strings, num_threads=1),
        processor.get_piece_size(),
    )
