"""Task-local NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

_ASCII_LOWER_CASE = bytes(range(256)).lower()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative keys.

    Sorting values is several times faster than argsort, so each index is packed into the low bits of its
    key. A second pass only has to reorder the few keys that tie on the remaining high bits.
    """
    index_bits = len(keys).bit_length()
    unused_bits = 64 - int(keys.max(initial=1)).bit_length()
    high_bits = keys.astype(np.uint64) << unused_bits >> index_bits << index_bits
    approx_order = (
        np.sort(high_bits | np.arange(len(keys), dtype=np.uint64)).view(np.int64)
        & (1 << index_bits) - 1
    )
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    row_prefix = rows.astype(np.int64) << 32
    order = np.argsort(row_prefix + starts)
    starts = (row_prefix + starts)[order]
    max_ends = np.maximum.accumulate((row_prefix + ends)[order])
    is_start = np.ones(len(order), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] & 0xFFFFFFFF,
        max_ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_span_array(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Build one list of (``start``, ``end``) structs per row. The spans must be sorted by row."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(spans, np.bincount(rows, minlength=n_rows))


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII ``separators`` and lower-case A-Z, returning the flattened words and the count per text."""
    data, offsets = to_bytes_and_offsets(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(
        raw.translate(bytes(code not in separators for code in range(256))), bool
    )
    is_word_start = is_word_byte & is_run_start(is_word_byte)
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = raw.translate(_ASCII_LOWER_CASE, separators)
    words = to_binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
