"""Word-level multi-pattern search, based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).

Each cursor hashes the block of words ending at its position. The shift table gives a lower bound on the distance from
that block to the end of any pattern, so the cursor can skip that many words. On a zero shift, the block's hash bucket
identifies candidate patterns, which are verified against the text. The scan is vectorised, with one cursor per chunk.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stopwise.llm.words import WordBatch, ranges, hash_word_ngrams

BLOCK_WORDS = 2

_SCAN_CHUNK_WORDS = 128
_TABLE_BITS = range(12, 25)
_COMPARE_BATCH_SIZE = 1 << 15


class CompiledPatterns(NamedTuple):
    """Search tables for distinct patterns of ``length`` words, sorted by ``keys``.

    Each key combines the bucket of the last block with a hash of the preceding words, so binary search also works
    within a large bucket. ``starts`` indexes into ``spellings``, the words that the patterns are sliced from.
    """

    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    spellings: pa.Array


def _block_buckets(
    hashes: np.ndarray, ends: np.ndarray, block_size: int, table_size: int
) -> np.ndarray:
    return (
        hash_word_ngrams(hashes, ends - block_size, block_size)
        & np.uint64(table_size - 1)
    ).view(np.int64)


def _keys(
    hashes: np.ndarray, starts: np.ndarray, length: int, table_size: int
) -> np.ndarray:
    block_size = min(BLOCK_WORDS, length)
    prefix_hashes = hash_word_ngrams(hashes, starts, length - block_size) >> np.uint64(
        32
    )
    return _block_buckets(
        hashes, starts + length, block_size, table_size
    ) << 32 | prefix_hashes.view(np.int64)


def compile_patterns(
    hashes: np.ndarray, spellings: pa.Array, starts: np.ndarray, length: int
) -> CompiledPatterns:
    """Build the search tables for the patterns of ``length`` words at ``starts``. The patterns must be distinct."""
    block_size = min(BLOCK_WORDS, length)
    max_shift = length - block_size + 1
    table_size = 1 << min(
        max((64 * len(starts)).bit_length(), _TABLE_BITS[0]), _TABLE_BITS[-1]
    )
    shifts = np.full(table_size, max_shift, dtype=np.min_scalar_type(max_shift))
    for shift in reversed(range(max_shift)):
        shifts[
            _block_buckets(hashes, starts + length - shift, block_size, table_size)
        ] = shift
    keys = _keys(hashes, starts, length, table_size)
    order = np.argsort(keys, kind="stable")
    return CompiledPatterns(length, shifts, keys[order], starts[order], spellings)


def _find_candidate_starts(
    patterns: CompiledPatterns, hashes: np.ndarray
) -> np.ndarray:
    """Return the start positions that the shift table cannot rule out."""
    block_size = min(BLOCK_WORDS, patterns.length)
    cursors = np.arange(patterns.length, len(hashes) + 1, _SCAN_CHUNK_WORDS)
    limits = np.minimum(cursors + _SCAN_CHUNK_WORDS, len(hashes) + 1)
    candidate_ends = [cursors[:0]]
    while len(cursors):
        shifts = patterns.shifts[
            _block_buckets(hashes, cursors, block_size, len(patterns.shifts))
        ]
        candidate_ends.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1)
        is_active = cursors < limits
        cursors = cursors[is_active]
        limits = limits[is_active]
    return np.concatenate(candidate_ends) - patterns.length


def find_occurrences(
    patterns: CompiledPatterns, words: WordBatch, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and pattern index of each match. Matches never span multiple texts."""
    starts = _find_candidate_starts(patterns, hashes)
    starts = starts[
        starts + patterns.length
        <= words.bounds[np.searchsorted(words.bounds, starts, "right")]
    ]
    keys = _keys(hashes, starts, patterns.length, len(patterns.shifts))
    lower, upper = (
        np.searchsorted(patterns.keys, keys, side) for side in ("left", "right")
    )
    starts = np.repeat(starts, upper - lower)
    pattern_indices = ranges(lower, upper - lower)

    offsets = np.arange(patterns.length)
    is_match = np.zeros(len(starts), dtype=bool)
    for batch_start in range(0, len(starts), _COMPARE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _COMPARE_BATCH_SIZE)
        text_words = words.spellings((starts[batch, None] + offsets).ravel())
        pattern_words = patterns.spellings.take(
            (patterns.starts[pattern_indices[batch], None] + offsets).ravel()
        )
        is_equal = pc.equal(text_words, pattern_words).to_numpy(zero_copy_only=False)
        is_match[batch] = is_equal.reshape(-1, patterns.length).all(axis=1)
    return starts[is_match], pattern_indices[is_match]
