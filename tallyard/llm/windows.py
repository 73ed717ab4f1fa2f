"""Executor-side routines for finding duplicate windows (fixed-length byte strings).

A window's *key* is the minimum hash of its short substrings (its minimizer), so identical windows
have identical keys. Consecutive windows usually share the same minimizer. Such a run is a
*segment*, and is shuffled as a single byte string.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    Ragged,
    extract_byte_spans,
    hash_spans,
    sliding_uint64_view,
    concat_ranges,
    run_bounds,
)
from tallyard.llm.suffix_sort import suffix_array

# Segment metadata without the text. Its windows begin at consecutive offsets from ``start``.
LOCATION_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i2"),
        ("shared", "<i2"),
    ]
)
SEGMENT_SCHEMA = "key long, doc_id long, start int, text binary"
RUN_SCHEMA = "doc_id long, start int, end int"

MIN_LENGTH, MAX_LENGTH = 8, 10_000

# Number of windows hashed per tile, small enough for the arrays to stay in the CPU cache.
TILE_SIZE = 1 << 15

# Approximate chunk sizes for segment extraction and suffix sorting.
EXTRACT_CHUNK_BYTES = 1 << 22
SORT_CHUNK_BYTES = 1 << 20

# Maximum number of parts per segment when a key that is still hot is split again.
SPLIT_FACTOR = 4


def locate_segments(doc_ids: np.ndarray, texts: Ragged, length: int) -> np.ndarray:
    """Return a ``LOCATION_DTYPE`` record per segment. Each window is in exactly one segment."""
    ends = texts.offsets[1:] - length + 1
    has_windows = ends > texts.starts
    if not has_windows.any():
        return np.zeros(0, LOCATION_DTYPE)
    changes, _, keys = _find_minimizer_changes(texts.values, length)
    bounds = np.concatenate((changes, texts.starts[has_windows], ends[has_windows]))
    bounds.sort(kind="stable")
    starts, sizes = bounds[:-1], np.diff(bounds)
    rows = texts.offsets.searchsorted(starts, "right") - 1
    is_valid = (sizes > 0) & (starts < ends[rows])
    starts, rows = starts[is_valid], rows[is_valid]

    locations = np.zeros(len(starts), LOCATION_DTYPE)
    locations["key"] = keys[changes.searchsorted(starts, "right") - 1]
    locations["doc_id"] = doc_ids[rows]
    locations["start"] = starts - texts.offsets[rows]
    locations["n_windows"] = sizes[is_valid]
    return locations


def _find_minimizer_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes, plus its offset and hash."""
    index_mask = np.uint64(0xFFFFFFFF)
    indices = np.arange(TILE_SIZE + length, dtype=np.uint64)
    tile_results = []
    for base in range(0, len(data) - length + 1, TILE_SIZE):
        hashes = (
            sliding_uint64_view(data[base : base + TILE_SIZE + length - 1])
            * GOLDEN_GAMMA
        )
        width = 8
        while 6 * width <= length:
            left = hashes[:-width]
            hashes = (left ^ (left >> np.uint64(29))) * MIX_MULTIPLIER_1 + hashes[
                width:
            ]
            width = 2 * width
        minima = hashes & ~index_mask
        minima |= indices[: len(minima)]
        span, target_span = 1, length - width + 1
        while step := min(span, target_span - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = run_bounds(minima)[:-1]
        anchors = (minima[changes] & index_mask).astype(np.int64)
        tile_results.append(
            (base + changes, base + anchors, hashes[anchors].view(np.int64))
        )
    changes, anchors, keys = map(np.concatenate, zip(*tile_results))
    run_starts = run_bounds(anchors)[:-1]
    return changes[run_starts], anchors[run_starts], keys[run_starts]


def flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all rows with a duplicated key, and all but one such row per key."""
    order = keys.argsort()
    sorted_keys = keys[order]
    match_indices = (sorted_keys[1:] == sorted_keys[:-1]).nonzero()[0]
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    has_duplicate = is_redundant.copy()
    has_duplicate[order[match_indices]] = True
    return has_duplicate, is_redundant


def extract_segments(
    texts: Ragged, locations: Ragged, length: int
) -> Iterator[pa.Table]:
    """Yield the segments at ``locations`` (one row per text) as ``SEGMENT_SCHEMA`` tables."""
    positions = texts.starts.repeat(locations.lengths) + locations.values["start"]
    chunk_size = EXTRACT_CHUNK_BYTES // length
    for i in range(0, len(positions), chunk_size):
        chunk, starts = (
            locations.values[i : i + chunk_size],
            positions[i : i + chunk_size],
        )
        columns = {name: chunk[name].copy() for name in ("key", "doc_id", "start")}
        text = extract_byte_spans(
            texts.values, starts, chunk["n_windows"].astype(np.int64) + length - 1
        )
        yield deduplicate_segments(pa.table({**columns, "text": text}))


def part_sizes(length: int) -> list[int]:
    """Return the maximum windows per part for each :func:`split_segments` round, down to one."""
    sizes = [1]
    while sizes[0] * SPLIT_FACTOR**2 <= length:
        sizes.insert(0, sizes[0] * SPLIT_FACTOR)
    return sizes


def split_segments(segments: pa.RecordBatch, length: int, part_size: int) -> pa.Table:
    """Split segments into parts of up to ``part_size`` windows, keyed by their common bytes.

    Parts end where the minimizer's offset within the window is a multiple of ``part_size``, so
    identical windows still get identical keys regardless of their position in a document.
    """
    texts = Ragged.of_bytes(segments["text"])
    changes, anchors, _ = _find_minimizer_changes(texts.values, length)
    anchors = anchors[changes.searchsorted(texts.starts, "right") - 1]
    last_starts = texts.offsets[1:] - length
    min_part = (anchors - last_starts) // part_size
    max_part = (anchors - texts.starts) // part_size
    rows = np.arange(len(texts)).repeat(max_part - min_part + 1)
    overlap_starts = (
        anchors[rows] - concat_ranges(min_part, max_part - min_part + 1) * part_size
    )
    keys = hash_spans(
        texts.values, overlap_starts, np.full(len(rows), length - part_size + 1)
    )

    part_starts = np.maximum(overlap_starts - part_size + 1, texts.starts[rows])
    text = extract_byte_spans(
        texts.values,
        part_starts,
        np.minimum(overlap_starts, last_starts[rows]) - part_starts + length,
    )
    starts = (
        segments["start"].to_numpy()[rows] + part_starts - texts.starts[rows]
    ).astype(np.int32)
    columns = [keys.view(np.int64), segments["doc_id"].to_numpy()[rows], starts, text]
    return deduplicate_segments(pa.table(columns, ["key", "doc_id", "start", "text"]))


def deduplicate_segments(segments: pa.Table) -> pa.Table:
    """Keep the earliest segment per distinct text, as only it can contain a first occurrence."""
    codes = segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    return segments.filter(
        _is_earliest(codes, segments["doc_id"].to_numpy(), segments["start"].to_numpy())
    )


def find_first_occurrences(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of first-occurrence windows (``RUN_SCHEMA``) from segments sorted by key.

    Windows within a segment are distinct, because the minimizer has a different offset in each.
    Segments with a unique key can therefore skip the suffix sort.
    """
    pending = []
    for segments in _rebatch_by_key(batches):
        has_duplicate_key, _ = flag_duplicate_keys(segments["key"].to_numpy())
        unique_segments = segments.filter(~has_duplicate_key)
        starts = unique_segments["start"].to_numpy()
        ends = starts + Ragged.of_bytes(unique_segments["text"]).lengths - length + 1
        yield _build_runs_batch(unique_segments["doc_id"].to_numpy(), starts, ends)
        if has_duplicate_key.any():
            pending.append(segments.filter(has_duplicate_key))
        if sum(table["text"].nbytes for table in pending) >= SORT_CHUNK_BYTES:
            yield _find_first_by_suffix_array(pa.concat_tables(pending), length)
            pending = []
    if pending:
        yield _find_first_by_suffix_array(pa.concat_tables(pending), length)


def _rebatch_by_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield deduplicated segments, rebatched so that no key spans two tables."""
    carryover = []
    for batch in batches:
        segments = deduplicate_segments(pa.concat_tables([*carryover, pa.table(batch)]))
        last_key_start = run_bounds(segments["key"].to_numpy())[-2]
        yield segments[:last_key_start]
        carryover = [segments[last_key_start:]]
    yield from carryover


def _find_first_by_suffix_array(segments: pa.Table, length: int) -> pa.RecordBatch:
    """Return first-occurrence runs, grouping identical windows by suffix array adjacency."""
    texts = Ragged.of_bytes(segments["text"])
    positions, doc_ids, starts = _enumerate_windows(segments, texts, length)
    position_to_window = np.full(len(texts.values), -1)
    position_to_window[positions] = np.arange(len(positions))
    order = position_to_window[suffix_array(texts)]
    order = order[order >= 0]

    group_ids = np.empty_like(order)
    group_ids[order] = _differs_from_previous(
        texts.values, positions[order], length
    ).cumsum()
    first_indices = _is_earliest(group_ids, doc_ids, starts).nonzero()[0]
    bounds = run_bounds(positions[first_indices] - np.arange(len(first_indices)))
    run_heads = first_indices[bounds[:-1]]
    return _build_runs_batch(
        doc_ids[run_heads], starts[run_heads], starts[run_heads] + np.diff(bounds)
    )


def _differs_from_previous(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    uint64_words = sliding_uint64_view(data).copy()
    differs = np.zeros(len(positions), bool)
    for offset in [*range(0, length - 8, 8), length - 8]:
        values = uint64_words[offset:].take(positions)
        differs[1:] |= values[1:] != values[:-1]
    return differs


def _enumerate_windows(
    segments: pa.Table | pa.RecordBatch, texts: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's position in ``texts``, document id and offset within the document."""
    counts = texts.lengths - length + 1
    starts = concat_ranges(segments["start"].to_numpy(), counts).astype(np.int32)
    return (
        concat_ranges(texts.starts, counts),
        segments["doc_id"].to_numpy().repeat(counts),
        starts,
    )


def _is_earliest(
    group_ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Flag rows with their group's minimum (doc_id, start). Group ids must be valid row indices."""
    sentinel = np.iinfo(np.int64).max
    is_first = np.ones(len(group_ids), bool)
    for values in (doc_ids, starts.astype(np.int64)):
        group_min = np.full(len(group_ids), sentinel)
        np.minimum.at(group_min, group_ids, np.where(is_first, values, sentinel))
        is_first &= values == group_min[group_ids]
    return is_first


def _build_runs_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": ends.astype(np.int32)}
    )


def find_duplicate_spans(
    locations: np.ndarray, first_runs: np.ndarray, length: int
) -> np.ndarray:
    """Return the merged (start, end) byte spans covered by a document's duplicate windows.

    Duplicates are the windows at ``locations`` minus those in ``first_runs``, whose (start, end)
    rows must lie within those locations.
    """
    starts = np.sort(np.concatenate((locations["start"], first_runs[:, 1])))
    ends = np.sort(
        np.concatenate((locations["start"] + locations["n_windows"], first_runs[:, 0]))
    )
    bounds = np.column_stack((starts, ends + length - 1))[starts < ends].ravel()
    is_outer = np.ones(len(bounds), bool)
    is_outer[1:-1] = (bounds[1:-1:2] < bounds[2::2]).repeat(2)
    return bounds[is_outer].reshape(-1, 2)
