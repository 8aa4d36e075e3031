"""Executor-side logic for :mod:`quayside.llm.repeats`: anchors, fragment extraction and per-shard search.

A fragment is a byte range with a shuffle key, ``route``. It occurs at one or more byte offsets, ``places``,
in the text ``text_id``. Its ``owner`` is the earliest document with that text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm import arrays
from quayside.llm.corpus import SERIAL_BITS
from quayside.llm.fingerprints import Census
from quayside.llm.suffix_arrays import common_prefix_lengths, two_stage_suffix_array
from quayside.llm.workers import (
    Columns,
    to_column_dict,
    slice_by_size,
    split_text_batches,
)

MAX_OWNER_ID = 2**63 - 1
SPAN_SCHEMA = "text_id long, start int, end int"

# A row is either a fragment, or a span that is already known to repeat.
FRAGMENT_SCHEMA = (
    f"route long, fragment binary, owner long, places array<int>, {SPAN_SCHEMA}"
)

_HASHED_WINDOWS = 1 << 16
_SLICE_BYTES = 8 << 20
_EXCERPT_BYTES = 2 << 20
_WINDOWS_PER_FRAGMENT = 1 << 10


class _Stretches(NamedTuple):
    """Runs of consecutive windows, each with a row index, a starting byte offset and a window count."""

    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "_Stretches":
        return _Stretches(*(column[selection] for column in self))


def anchor_bytes(window: int) -> int:
    """Return an anchor size large enough to make chance matches rare, but small enough for many windows to share."""
    return max(8, 2 * window // 5 - 1)


def anchors_of(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and hash of every anchor. An anchor covering a very long run of windows is repeated."""
    runs, anchors = _group_windows_by_anchor(texts, window)
    n_repeats = -(-runs.counts // window)
    return np.repeat(runs.rows, n_repeats), np.repeat(anchors, n_repeats)


def _window_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each byte window's minimizer: the smallest hash of its anchor-sized substrings."""
    anchor_size = anchor_bytes(window)
    words = arrays.sliding_uint64(data).copy()
    n_hashes = len(data) - anchor_size + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in (*range(0, anchor_size - 8, 8), anchor_size - 8):
        hashes ^= (hashes >> 29) ^ words[offset : offset + n_hashes]
        hashes *= 0x9E3779B97F4A7C15
    n_covered = 1
    n_candidates = window - anchor_size + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _group_windows_by_anchor(
    texts: pa.Array, window: int
) -> tuple[_Stretches, np.ndarray]:
    """Group consecutive windows with the same anchor into runs, and return the runs and their anchor hashes."""
    data, offsets = arrays.to_bytes_and_offsets(texts)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - window + 1, _HASHED_WINDOWS):
        minimizers = _window_minimizers(
            data[chunk_start : chunk_start + _HASHED_WINDOWS + window - 1], window
        )
        is_start = arrays.is_run_start(minimizers)
        low, high = np.searchsorted(
            offsets, [chunk_start, chunk_start + len(minimizers)]
        )
        is_start[offsets[low:high] - chunk_start] = True
        starts.append(np.flatnonzero(is_start) + chunk_start)
        anchors.append(minimizers[is_start])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    rows = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(
        np.diff(starts, append=len(data)), offsets[rows + 1] - window + 1 - starts
    )
    in_bounds = counts > 0
    return _Stretches(rows, starts - offsets[rows], counts).take(
        in_bounds
    ), arrays.mix64(anchors[in_bounds])


@dataclass(frozen=True)
class FragmentExtractor:
    """Extracts the fragments around each text's ``shared`` anchors, giving equal windows the same shuffle key.

    Windows are keyed by their anchor's ``home`` text as long as the worst-case data for that key fits in a shard.
    Adjacent anchors usually have the same ``home``, so a copied passage is shuffled in one piece. More frequent
    anchors are keyed by fingerprint. Windows of a hot anchor are emitted individually, with no ``route`` yet.
    """

    census: Census
    window: int
    shard_bytes: int
    crowded_anchor: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            zero_positions = pa.repeat(
                pa.scalar([0], pa.list_(pa.int32())), batch.num_rows
            )
            texts = pa.table(
                {
                    **to_column_dict(batch),
                    "fragment": batch["text"],
                    "places": zero_positions,
                }
            )
            for fragments in self._excerpts(
                texts, *self._routed_stretches(batch), _WINDOWS_PER_FRAGMENT
            ):
                yield from self._send(fragments)

    def _routed_stretches(self, batch: pa.RecordBatch) -> tuple[_Stretches, pa.Array]:
        runs, anchors = _group_windows_by_anchor(batch["text"], self.window)
        shared = batch["shared"].flatten()
        matches = pc.index_in(
            self.census.fingerprints(anchors), value_set=shared.field("fingerprint")
        )
        rows, starts, counts = runs.take(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        freqs, fingerprints, home_ids = (
            field.to_numpy() for field in shared.take(matches.drop_null()).flatten()
        )
        is_hot = freqs >= self.crowded_anchor
        keys = np.where(
            ~is_hot & (freqs <= self.shard_bytes >> (home_ids >> SERIAL_BITS)),
            ~home_ids,
            fingerprints,
        )
        bytes_skipped = starts - arrays.lengths_to_offsets(counts)[:-1]
        group_starts, _ = arrays.find_runs(rows, keys, bytes_skipped)
        merged_runs = _Stretches(
            rows[group_starts],
            starts[group_starts],
            np.add.reduceat(counts, group_starts),
        )
        return merged_runs, pa.array(keys[group_starts], mask=is_hot[group_starts])

    def _send(self, fragments: pa.Table) -> Iterator[Columns]:
        """Deduplicate fragments map-side and emit them, splitting those with hot anchors into single windows."""
        deduped, duplicate_spans = _deduplicate_fragments(fragments)
        yield {**duplicate_spans, "route": duplicate_spans["text_id"]}
        window_counts = (
            pc.binary_length(deduped["fragment"]).to_numpy() - self.window + 1
        )
        is_ready = deduped["route"].is_valid().to_numpy() | (window_counts == 1)
        yield to_column_dict(deduped.filter(is_ready))
        hot_rows = np.flatnonzero(~is_ready)
        runs = _Stretches(hot_rows, np.zeros_like(hot_rows), window_counts[hot_rows])
        for windows in self._excerpts(
            deduped, runs, pa.nulls(len(hot_rows), pa.int64()), 1
        ):
            yield from self._send(windows)

    def _excerpts(
        self, source: pa.Table, runs: _Stretches, keys: pa.Array, max_windows: int
    ) -> Iterator[pa.Table]:
        """Extract runs from the source fragments as new fragments of at most ``max_windows`` windows."""
        data, offsets = arrays.to_bytes_and_offsets(source["fragment"].combine_chunks())
        n_splits = -(-runs.counts // max_windows)
        run_indices = arrays.lengths_to_row_indices(n_splits)
        split_offsets = arrays.expand_ranges(0, n_splits) * max_windows
        lengths = (
            np.minimum(max_windows, runs.counts[run_indices] - split_offsets)
            + self.window
            - 1
        )
        for part in slice_by_size(lengths, _EXCERPT_BYTES):
            rows = runs.rows[run_indices[part]]
            starts = runs.starts[run_indices[part]] + split_offsets[part]
            content = data[arrays.expand_ranges(offsets[rows] + starts, lengths[part])]
            positions, counts = _get_fragment_positions(source, rows)
            yield pa.table(
                {
                    "route": keys.take(run_indices[part]),
                    "fragment": arrays.to_binary_array(
                        content, arrays.lengths_to_offsets(lengths[part])
                    ),
                    "owner": source["owner"].take(rows),
                    "places": arrays.to_list_array(
                        (positions + np.repeat(starts, counts)).astype(np.int32), counts
                    ),
                    "text_id": source["text_id"].take(rows),
                }
            )


def _get_fragment_positions(
    fragments: pa.Table, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened positions of the selected fragments, and the number of positions per fragment."""
    positions = fragments["places"].take(rows).combine_chunks()
    return positions.flatten().to_numpy(), positions.value_lengths().to_numpy()


def _deduplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, Columns]:
    """Keep the earliest document's copy of each fragment, one row per text, and return later copies as spans."""
    content = fragments["fragment"].combine_chunks()
    codes = content.dictionary_encode().indices.to_numpy()
    owners = fragments["owner"].to_numpy()
    text_ids = fragments["text_id"].to_numpy()
    min_owners = np.full(len(codes), MAX_OWNER_ID)
    np.minimum.at(min_owners, codes, owners)
    duplicates = np.flatnonzero(owners > min_owners[codes])
    originals = np.flatnonzero(owners == min_owners[codes])
    originals = originals[np.lexsort((text_ids[originals], codes[originals]))]
    group_starts, _ = arrays.find_runs(codes[originals], text_ids[originals])
    positions, counts = _get_fragment_positions(fragments, originals)
    merged = arrays.to_list_array(positions, np.add.reduceat(counts, group_starts))
    deduped = pa.table(
        {**to_column_dict(fragments.take(originals[group_starts])), "places": merged},
        fragments.schema,
    )
    lengths = pc.binary_length(content).to_numpy()[duplicates]
    return deduped, _map_spans_to_texts(
        fragments, duplicates, np.zeros_like(lengths), lengths
    )


def _map_spans_to_texts(
    fragments: pa.Table, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Convert fragment-relative spans to merged text-relative spans, for every occurrence of each fragment."""
    positions, counts = _get_fragment_positions(fragments, rows)
    indices = arrays.lengths_to_row_indices(counts)
    text_ids, codes = np.unique(
        fragments["text_id"].to_numpy()[rows], return_inverse=True
    )
    codes, starts, ends = arrays.merge_spans(
        codes[indices], starts[indices] + positions, ends[indices] + positions
    )
    return {"text_id": text_ids[codes], "start": starts, "end": ends}


def search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int
) -> Iterator[Columns]:
    """Split a partition sorted by ``route`` into shards at key boundaries, and find the repeated spans in each."""
    pending = None
    for batch in batches:
        is_fragment = batch["fragment"].is_valid()
        yield to_column_dict(batch.filter(pc.invert(is_fragment)))
        incoming = pa.table(batch.filter(is_fragment)).drop_columns(["start", "end"])
        if not incoming.num_rows:
            continue
        pending = incoming if pending is None else pa.concat_tables([pending, incoming])
        key_starts, _ = arrays.find_runs(pending["route"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(pending["fragment"]).to_numpy(), key_starts, dtype=np.int64
        )
        *full_shards, remainder = slice_by_size(sizes, shard_bytes)
        for key_range in full_shards:
            yield _find_repeated_spans(
                pending[key_starts[key_range.start] : key_starts[key_range.stop]],
                window,
            )
        pending = pending[key_starts[remainder.start] :]
        if sizes[-1] > shard_bytes:
            pending, duplicate_spans = _deduplicate_fragments(pending)
            yield duplicate_spans
    if pending is not None:
        yield _find_repeated_spans(pending, window)


def _find_repeated_spans(shard: pa.Table, window: int) -> Columns:
    """Return the spans of a shard's windows that also occur in a fragment with a smaller ``owner``."""
    data, offsets = arrays.to_bytes_and_offsets(shard["fragment"].combine_chunks())
    # Byte 255 never occurs in UTF-8, so adding one frees up zero as a record terminator.
    symbols = np.insert(data + 1, offsets[1:], 0)
    symbol_rows = arrays.lengths_to_row_indices(np.diff(offsets) + 1)
    suffix_array = two_stage_suffix_array(symbols, window)
    run_starts = np.flatnonzero(
        common_prefix_lengths(symbols, suffix_array, window) < window
    )
    owners = shard["owner"].to_numpy()[symbol_rows[suffix_array]]
    min_owners = np.repeat(
        np.minimum.reduceat(owners, run_starts),
        np.diff(run_starts, append=len(suffix_array)),
    )
    repeat_positions = np.sort(suffix_array[owners > min_owners])
    run_starts, counts = arrays.find_runs(
        repeat_positions - np.arange(len(repeat_positions))
    )
    rows = symbol_rows[repeat_positions[run_starts]]
    starts = repeat_positions[run_starts] - offsets[rows] - rows
    return _map_spans_to_texts(shard, rows, starts, starts + counts + window - 1)
