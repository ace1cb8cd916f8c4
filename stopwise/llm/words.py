"""Vectorised tokenisation and word hashing for Arrow batches, using flat arrays instead of a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_SPACE = 0x20
_CHUNK_BYTES = 8
_CHUNKED_WORD_BYTES = 64
_CHUNK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(_CHUNK_BYTES + 1)], dtype=np.uint64
)

# Byte translation tables that map separators to spaces. Non-ASCII bytes are always treated as word characters.
WHITESPACE_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to bounds: the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each segment. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    non_empty_sums = np.add.reduceat(values, bounds[non_empty])
    sums = np.zeros(len(bounds) - 1, dtype=non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def distinct_in_segments(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the values and the new segment bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, dtype=bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    first_indices = np.flatnonzero(is_first[:-1])
    return values[first_indices], np.searchsorted(first_indices, bounds)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build one Arrow list per segment. uint64 hashes are reinterpreted as int64, since Spark has no unsigned types."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_batch_slices(
    texts: pa.Array, max_bytes: int = 1 << 20, max_rows: int = 512
) -> Iterator[slice]:
    """Yield row slices of a batch to limit memory use. A text larger than ``max_bytes`` gets its own slice."""
    byte_bounds = sizes_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(byte_bounds, byte_bounds[start] + max_bytes, "right"))
            - 1
        )
        stop = min(max(max_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


class WordBatch(NamedTuple):
    """The words of a batch of texts, stored as byte ranges in a shared buffer.

    ``bounds`` holds each text's word offsets and ``byte_bounds`` its byte offsets, including one trailing space.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed only from its bytes."""
        chunk_view = np.ndarray(
            (len(self.data) - _CHUNK_BYTES + 1,), "<u8", self.data, strides=(1,)
        )

        def read_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return chunk_view[starts] & _CHUNK_MASKS.take(remaining, mode="clip")

        hashes = splitmix64(
            read_chunks(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_RATIO
        )
        long_words = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _CHUNKED_WORD_BYTES, _CHUNK_BYTES):
            remaining = self.lengths[long_words] - offset
            hashes[long_words] = splitmix64(
                hashes[long_words]
                ^ read_chunks(self.starts[long_words] + offset, remaining)
            )
            long_words = long_words[remaining > _CHUNK_BYTES]
        for index in long_words:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] :][: self.lengths[index]]
            )
        return hashes

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as an Arrow binary array."""
        lengths = self.lengths[indices]
        buffers = [
            sizes_to_bounds(lengths),
            self.data[ranges(self.starts[indices], lengths)],
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(indices), [None, *map(pa.py_buffer, buffers)]
        )

    def byte_counts(self) -> np.ndarray:
        """Return a histogram of the 256 byte values for each text, excluding separators."""
        counts = np.zeros((len(self.bounds) - 1, 256), dtype=np.int64)
        for row, start, end in zip(counts, self.byte_bounds, self.byte_bounds[1:]):
            row[:] = np.bincount(self.data[start:end], minlength=256)
        counts[:, _SPACE] = 0
        return counts


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Tokenise texts using a byte translation table. Null texts produce no words."""
    encoded = to_utf8_bytes(texts)
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * _CHUNK_BYTES]).translate(translation_table),
        dtype=np.uint8,
    )
    in_word = data != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    byte_bounds = (
        sizes_to_bounds(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1) + 1
    )
    return WordBatch(
        data,
        starts,
        edges[1::2] - edges[::2],
        np.searchsorted(starts, byte_bounds),
        byte_bounds,
    )


def hash_word_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words that begins at each index in ``starts``."""
    combined = np.full(len(starts), length, dtype=np.uint64)
    for offset in range(length):
        combined *= GOLDEN_RATIO
        combined += hashes[offset:].take(starts)
    return splitmix64(combined)


def window_starts(bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each sliding window of ``length`` words within a text, and the per-text bounds."""
    sizes = np.maximum(np.diff(bounds) - length + 1, 0)
    return ranges(bounds[:-1], sizes), sizes_to_bounds(sizes)
