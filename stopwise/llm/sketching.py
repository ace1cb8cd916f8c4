"""Shingle sets and similarity sketches, based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017).

Each round hashes every shingle into one of the sketch's bins, and each bin keeps the minimum value from the earliest
round that hit it. After ``NUM_BINS`` rounds, each further round targets a single bin, which guarantees that all bins
are filled. The probability that two sketches match in a bin equals the Jaccard similarity of their sets. The match
count is at least as concentrated as with independent MinHashes, but a long text is hashed once instead of once per bin.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stopwise.llm.words import (
    GOLDEN_RATIO,
    WHITESPACE_LOWER_TABLE,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    distinct_in_segments,
    bounds_to_segment_ids,
    ranges,
    hash_word_ngrams,
    splitmix64,
    segment_sums,
    split_words,
)

NUM_BINS = 256
PLANE_WORDS = NUM_BINS // 64
PARITY_WORDS = 32

_BIN_SHIFT = np.uint64(64 - 8)
_ROUND_SHIFT = np.uint64(54)
_VALUE_MASK = np.uint64((1 << 54) - 1)
_EMPTY_BIN = np.iinfo(np.uint64).max


class Banding(NamedTuple):
    """LSH banding parameters: ``bands`` bands of ``rows`` bins each.

    Candidate pairs match in at least one band, and their low bits differ in at most ``max_differing`` bins.
    """

    bands: int
    rows: int
    max_differing: int


def choose_banding(threshold: float, max_miss_rate: float) -> Banding:
    """Return the most selective banding whose false negative rate at ``threshold`` is about ``max_miss_rate``.

    The rate is far lower for more similar pairs. By the Chernoff bound, the bit comparison adds at most 1% of
    ``max_miss_rate``.
    """
    # Mismatched bins still collide in their two lowest bits with probability 1/4.
    expected_rate = max((1 - threshold) * 3 / 4, 1e-9)

    def chernoff_bound(count: int) -> float:
        rate = count / NUM_BINS
        return math.exp(
            -NUM_BINS
            * (
                rate * math.log(rate / expected_rate)
                + (1 - rate) * math.log((1 - rate) / (1 - expected_rate))
            )
        )

    cutoffs = (
        count
        for count in range(math.ceil(expected_rate * NUM_BINS), NUM_BINS)
        if chernoff_bound(count) < max_miss_rate / 100
    )
    max_differing = next(cutoffs, NUM_BINS)
    for rows in range(NUM_BINS, 0, -1):
        for bands in range(1, NUM_BINS // rows + 1):
            if (1 - threshold**rows) ** bands <= max_miss_rate:
                return Banding(bands, rows, max_differing)
    raise ValueError(
        f"{NUM_BINS} bins cannot find pairs of similarity {threshold} that reliably"
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text bounds.

    A text with fewer than ``shingle_words`` words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, WHITESPACE_LOWER_TABLE)
    hashes = np.append(words.hashes(), np.zeros(shingle_words, dtype=np.uint64))
    counts = words.counts()
    sizes = np.maximum(counts - shingle_words + 1, counts > 0)
    bounds = sizes_to_bounds(sizes)
    shingles = hash_word_ngrams(hashes, ranges(words.bounds[:-1], sizes), shingle_words)
    for length in range(1, shingle_words):
        short_rows = np.flatnonzero(counts == length)
        shingles[bounds[short_rows]] = hash_word_ngrams(
            hashes, words.bounds[short_rows], length
        )
    return distinct_in_segments(shingles, bounds)


def compute_similarity_sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``NUM_BINS`` sketch values per set. Rounds are batched, since later ones never overwrite earlier ones."""
    sizes = np.diff(bounds)
    sketches = np.full((len(sizes), NUM_BINS), _EMPTY_BIN, dtype=np.uint64)
    unfilled, rounds_done = np.flatnonzero(sizes), 0
    while len(unfilled):
        rounds = np.arange(
            rounds_done, rounds_done + rounds_done // 2 + 1, dtype=np.uint64
        )[:, None]
        hashes = splitmix64(
            shingles[ranges(bounds[unfilled], sizes[unfilled])]
            + (rounds + 1) * GOLDEN_RATIO
        )
        bins = hashes >> _BIN_SHIFT
        is_single_bin_round = rounds[:, 0] >= NUM_BINS
        bins[is_single_bin_round] = rounds[is_single_bin_round] % NUM_BINS
        flat_indices = bins.view(np.int64) + np.repeat(
            unfilled * NUM_BINS, sizes[unfilled]
        )
        np.minimum.at(
            sketches.ravel(),
            flat_indices.ravel(),
            (hashes & _VALUE_MASK | rounds << _ROUND_SHIFT).ravel(),
        )
        unfilled = unfilled[(sketches[unfilled] == _EMPTY_BIN).any(axis=1)]
        rounds_done = rounds_done + len(rounds)
    return sketches


def _compute_parity_bitmaps(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a bitmap per set, in which each shingle flips one bit (Sandes, Teodoro and Melo, "Bitmap filter", 2020).

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference, and is
    nearly exact when that difference is small.
    """
    num_bits = 64 * PARITY_WORDS
    flat_indices = bounds_to_segment_ids(bounds) * num_bits + (
        shingles.view(np.int64) & num_bits - 1
    )
    flip_counts = np.zeros((len(bounds) - 1) * num_bits, dtype=np.uint8)
    np.add.at(flip_counts, flat_indices, np.uint8(1))
    return np.packbits(flip_counts & 1).view(np.int64)


def sketch_texts(
    texts: pa.Array, shingle_words: int, banding: Banding
) -> pa.StructArray:
    """Return each text's shingle count, 128-bit set hash, parity bitmap, LSH buckets and two low sketch bit planes."""
    shingles, bounds = compute_shingle_sets(texts, shingle_words)
    sketches = compute_similarity_sketches(shingles, bounds)
    band_starts = (
        np.arange(len(texts))[:, None] * NUM_BINS
        + np.arange(banding.bands) * banding.rows
    ).ravel()
    buckets = hash_word_ngrams(sketches.ravel(), band_starts, banding.rows)
    bit_planes = np.concatenate(
        [sketches & np.uint64(bit) != 0 for bit in (1, 2)], axis=1
    )
    row_offsets = np.arange(len(texts) + 1)
    return to_struct_array(
        n_shingles=np.diff(bounds),
        set_high=segment_sums(shingles, bounds).view(np.int64),
        set_low=segment_sums(splitmix64(shingles), bounds).view(np.int64),
        parity=to_list_array(
            _compute_parity_bitmaps(shingles, bounds), row_offsets * PARITY_WORDS
        ),
        buckets=to_list_array(buckets, row_offsets * banding.bands),
        bits=to_list_array(
            np.packbits(bit_planes).view(np.int64), row_offsets * 2 * PLANE_WORDS
        ),
    )
