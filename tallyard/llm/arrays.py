"""NumPy utilities for vectorized operations on batches of variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Masks that select the first n bytes of a little-endian uint64, for n from 0 to 8.
LEADING_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> "Ragged":
        """Build from a column of numeric lists. Nulls become empty rows."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Unsigned integers wrap around on overflow."""
        cumulative = self.values.cumsum()
        return np.diff(
            np.concatenate((np.zeros(1, cumulative.dtype), cumulative))[self.offsets]
        )

    def tally(self) -> tuple["Ragged", "Ragged"]:
        """Return each row's distinct values in ascending order, and their counts."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_boundary[self.offsets] = True
        bounds = is_boundary.nonzero()[0]
        offsets = bounds.searchsorted(self.offsets)
        return Ragged(sorted_rows.values[bounds[:-1]], offsets), Ragged(
            np.diff(bounds), offsets
        )

    def padded(self, width: int) -> np.ndarray:
        """Return the rows as a matrix, zero-padded to ``width``."""
        matrix = np.zeros((len(self), width), self.values.dtype)
        matrix[np.arange(width) < self.lengths[:, None]] = self.values
        return matrix

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array of each row's raw bytes."""
        buffers = [None, pa.py_buffer(self.offsets * self.values.itemsize)]
        buffers.append(pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)))
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping byte spans into a binary column."""
    max_length = int(lengths.max(initial=1))
    padded = np.concatenate((data, np.zeros(max_length, np.uint8)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, max_length)[starts]
    in_span = np.arange(max_length, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    return Ragged.of_lengths(windows[in_span], lengths).to_binary()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes starting at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans may have any non-zero length."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n_blocks = (lengths + 7) >> 3
    block_offsets = concat_ranges(0, n_blocks) << 3
    padded = np.concatenate((data, np.zeros(7, np.uint8)))
    values = sliding_uint64_view(padded)[starts.repeat(n_blocks) + block_offsets]
    remaining = lengths.repeat(n_blocks) - block_offsets
    values &= LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
    values += remaining.astype(np.uint64) * GOLDEN_GAMMA
    return Ragged.of_lengths(mix64(values), n_blocks).sums()
