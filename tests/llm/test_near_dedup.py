from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from stopwise.llm import near_dedup
from stopwise.llm.near_dedup import drop_near_duplicates, find_duplicate_groups
from stopwise.llm.queries import near_duplicates
from stopwise.llm.sketching import NUM_BINS, compute_similarity_sketches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    ascii_lower,
    random_words,
    stored,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_near_dedup(docs, threshold_percent: int) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row_index, (doc_id, text) in enumerate(docs):
        words = tuple(words_of(ascii_lower(text)))
        shingle_sets.append(
            {
                words[start : start + 5]
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(row_index)
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for (left, right), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[docs[left][0]] | groups[docs[right][0]]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for (doc_id, _), shingles in zip(docs, shingle_sets)
    ]


def distinct_words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}-{i}" for i in range(count)]


def shuffled_documents(texts, seed: int) -> list[tuple]:
    return list(
        zip(Random(seed).sample(range(-50, 5000), len(texts)), map(" ".join, texts))
    )


@pytest.mark.parametrize("size", [2, 30, 3000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(size).integers(
        0, 1 << 63, (60, size * 3 // 2), dtype=np.uint64
    )
    hash_sets = np.concatenate([hashes[:, :size], hashes[:, -size:]])
    left_sketches, right_sketches = np.split(
        compute_similarity_sketches(
            hash_sets.ravel(), np.arange(len(hash_sets) + 1) * size
        ),
        2,
    )
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert left_sketches.max() < np.iinfo(np.uint64).max
    assert (
        abs(jaccard_estimates.mean() - 1 / 3) < 0.015
        and jaccard_estimates.std() < 1.2 * (2 / 9 / NUM_BINS) ** 0.5
    )


def test_sample_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        brute_force_near_dedup(stored(sample_dir, "documents", "doc_id", "text"), 85),
    )


def test_handles_threshold_pairs_transitive_chains_and_edge_case_rows(spark):
    chain_words = distinct_words("chain", 400)
    long_words = random_words(Random(9), 150_000)
    texts = [
        distinct_words(f"pair{pair}", length)
        for pair in range(40)
        for length in (104, 88 + pair % 2)
    ]
    texts += [chain_words[start : start + 104] for start in range(0, 296, 8)] + [
        long_words,
        long_words[:-9],
    ]
    docs = shuffled_documents(texts, 9) + list(
        enumerate(EDGE_CASE_TEXTS * 2, start=6000)
    )
    docs += [
        docs[0],
        (None, docs[2][1]),
        (7000, "ONE two Three"),
        (7001, "one"),
        (7001, "a b a b a b"),
    ]
    assert_same_rows(
        find_duplicate_groups(documents(spark, docs), 0.85),
        brute_force_near_dedup(docs, 85),
    )


def test_skewed_buckets_find_all_duplicates_without_all_pairs_verification(
    spark, as_if_large, monkeypatch
):
    passage = distinct_words("passage", 80)
    original = distinct_words("original", 100)
    candidate_counts = []
    texts = [
        passage + distinct_words(f"page{page}", 26 if page % 2 else 12)
        for page in range(150)
    ]
    texts += (
        [text[:-2] for text in texts[:20]]
        + [[*original, f"edit{copy}"] for copy in range(150)]
        + [original] * 50
    )
    docs = shuffled_documents(texts, 10)
    real_candidates = near_dedup._DuplicateLinker._candidates

    def spy_on_candidates(linker, members_df):
        pairs_df = real_candidates(linker, members_df)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(near_dedup._DuplicateLinker, "_candidates", spy_on_candidates)
    monkeypatch.setattr(near_dedup, "PIECE_MEMBERS", 100)
    assert_same_rows(
        find_duplicate_groups(documents(spark, docs), crowd_documents=10),
        brute_force_near_dedup(docs, 80),
    )
    assert sum(candidate_counts) < 5 * len(docs)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [
        (2, "same text"),
        (2, "same text"),
        (5, "Same  text"),
        (7, None),
        (8, None),
        (None, "same text"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        2: 1,
        7: 1,
        8: 1,
        None: 1,
    }
    assert_clashing_columns_survive(deduplicated_df.collect())


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
