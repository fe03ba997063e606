"""Vectorised tokenization, shingling and MinHash for batches of texts.

Words and shingles are represented by 64-bit hashes. For two documents with a million shingles
each, the probability of a hash collision is less than one in ten million.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def make_byte_mask(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes that match ``predicate`` to 1, others to 0."""
    return bytes(bool(predicate(bytes([value]))) for value in range(256))


NOT_SPACE = make_byte_mask(lambda byte: not byte.isspace())
ALPHANUMERIC = make_byte_mask(lambda byte: byte.isalnum() or not byte.isascii())
CHARACTER_START = make_byte_mask(lambda byte: not 0x80 <= byte[0] < 0xC0)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def sums(self, dtype=np.int64) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.counts > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in np.flatnonzero(self.counts > 1):
            sorted_rows[row].sort()
        is_first = np.ones(len(sorted_rows.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first)
        return Ragged(
            sorted_rows.values[distinct_indices],
            np.searchsorted(distinct_indices, self.offsets),
        )

    def to_binary(self) -> pa.Array:
        """Serialise each row as one Arrow binary value."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    @classmethod
    def from_binary(cls, column: pa.Array, dtype=np.uint8) -> "Ragged":
        """Deserialise a binary or string column without nulls; the inverse of ``to_binary``."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(memoryview(data or b"")[bounds[0] : bounds[-1]], dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def from_matrix(cls, matrix: np.ndarray) -> "Ragged":
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]``, ``step`` apart."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TextBatch:
    """A batch of UTF-8 texts in one buffer, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = Ragged.from_binary(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        self.data = terminated.values.tobytes()
        self.offsets = terminated.offsets

    def marks(self, byte_mask: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that match a ``make_byte_mask`` table."""
        return np.frombuffer(self.data.translate(byte_mask), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return Ragged(mask, self.offsets).sums()

    def split(self, byte_mask: bytes) -> "Spans":
        """Return the maximal runs of bytes matching ``byte_mask``, which must exclude newline."""
        boundaries = np.flatnonzero(np.diff(self.marks(byte_mask), prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return Spans(self, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Spans:
    """Words or lines as byte ranges of a batch, grouped by text through ``offsets``."""

    batch: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Hash each span by summing the hashes of its 8-byte chunks."""
        data = self.batch.data
        windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) >> 3
        chunk_starts = ranges(self.starts, chunk_counts, 8)
        remaining_bytes = np.repeat(self.ends, chunk_counts) - chunk_starts
        chunks = windows[chunk_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        prefix_sums = np.cumsum(
            mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)
        )
        return Ragged(
            np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)),
            self.offsets,
        )

    def tally(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one span index per distinct value in each text, ascending, and its frequency."""
        hashes = self.hashes()
        keys = hashes.values + mix64(hashes.rows.view(np.uint64))
        order = np.argsort(keys)
        group_starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        counts = np.zeros(len(keys), np.int64)
        counts[order[group_starts]] = np.diff(group_starts, append=len(keys))
        return np.flatnonzero(counts), counts[counts > 0]

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the text of the spans at ``indices``."""
        lengths = (self.ends - self.starts)[indices]
        content = np.frombuffer(self.batch.data, np.uint8)[
            ranges(self.starts[indices], lengths)
        ]
        return Ragged(content, counts_to_offsets(lengths)).to_binary().cast(pa.string())


def tokenize_words(texts: pa.Array) -> Spans:
    """Split into lowercase runs of Unicode letters and digits, preserving code point offsets."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    return TextBatch(normalised).split(ALPHANUMERIC)


class HashIndex:
    """An index over a fixed list of hashes. A bitmap filters out most misses before binary search."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._mask = (1 << min(24, max(12, (64 * len(hashes)).bit_length()))) - 1
        self._bitmap = np.zeros(self._mask + 1, bool)
        self._bitmap[hashes & self._mask] = True

    @classmethod
    def of_words(cls, words: list[str]) -> "HashIndex":
        """Build an index of words, which must be non-empty and contain no whitespace."""
        return cls(
            TextBatch(pa.array(words, pa.string())).split(NOT_SPACE).hashes().values
        )

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in ``hashes`` (ascending) and in the indexed list."""
        candidates = np.flatnonzero(
            self._bitmap.take((hashes & self._mask).astype(np.intp))
        )
        match_starts = np.searchsorted(self._sorted, hashes[candidates])
        match_counts = (
            np.searchsorted(self._sorted, hashes[candidates], "right") - match_starts
        )
        return (
            np.repeat(candidates, match_counts),
            self._order[ranges(match_starts, match_counts)],
        )


def shingles(words: Ragged, width: int, *, whole_if_shorter: bool = False) -> Ragged:
    """Hash every window of ``width`` consecutive words, in text order.

    Shorter texts yield no shingles, unless ``whole_if_shorter`` is set, in which case a text with
    at least one word yields a single shingle of all its words.
    """
    counts = words.counts
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    length = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(length + width, np.uint64)
    padded[ranges(starts, counts)] = words.values
    combined = padded[:length].copy()
    for shift in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += padded[shift : length + shift]
    shingle_counts = np.maximum(
        counts - width + 1, np.minimum(counts, int(whole_if_shorter))
    )
    return Ragged(
        mix64(combined[ranges(starts, shingle_counts)]),
        counts_to_offsets(shingle_counts),
    )


def permutation_multipliers(num_perm: int) -> np.ndarray:
    """Return odd multipliers, each defining a different permutation of 32-bit hashes."""
    return mix64(np.arange(1, num_perm + 1, dtype=np.uint64) * _GOLDEN_GAMMA).astype(
        np.uint32
    ) | np.uint32(1)


def to_odd_uint32(hashes: np.ndarray) -> np.ndarray:
    """Convert hashes to odd 32-bit values for use with ``permutation_multipliers``.

    This rules out 0, which would be the minimum under every permutation.
    """
    return hashes.astype(np.uint32) | np.uint32(1)


def minhashes(sets: Ragged, num_perm: int) -> np.ndarray:
    """Return each row's MinHash signature of length ``num_perm``, or zeros for an empty row."""
    hashes32 = to_odd_uint32(sets.values)
    non_empty = np.flatnonzero(sets.counts)
    starts = sets.offsets[non_empty]
    signatures = np.zeros((len(sets), num_perm), np.uint32)
    permuted = np.empty_like(hashes32)
    for column, multiplier in enumerate(permutation_multipliers(num_perm)):
        np.multiply(hashes32, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(permuted, starts)
    return signatures
