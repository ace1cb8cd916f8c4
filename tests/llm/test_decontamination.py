import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from stopwise.llm.decontamination import drop_contaminated, mark_contamination
from stopwise.llm.queries import benchmark_contamination
from stopwise.llm.words import WHITESPACE_TABLE, split_words
from stopwise.llm.wu_manber import compile_patterns, find_occurrences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    ascii_lower,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, plan_of, collect_rows

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def brute_force_contamination(docs, items) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            items_by_ngram[tokenize(text)[start : start + 10]].add(item_id)
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[words[start : start + length]]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
                bool(hit_positions),
            )
        )
    return rows


def test_sample_matches_brute_force_without_shuffle(spark, sample_dir):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    items = stored(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            docs, items
        )
    ]
    result_df = benchmark_contamination(spark, sample_dir)
    assert_same_rows(result_df.drop("hit_spans"), expected)
    assert any(row[-1] for row in expected) and "Exchange" not in plan_of(result_df)


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 400])
def test_matches_short_overlapping_and_edge_case_items_in_single_or_multiple_passes(
    spark, bytes_per_pass
):
    rng = Random(2)

    def random_text(length):
        return "".join(
            rng.choice(["a", "B"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [(item_id, random_text(rng.randint(7, 16))) for item_id in range(20)]
    items += [
        items[0],
        (100, items[1][1]),
        (101, "ÉTÉ"),
        (102, "two, three"),
        (None, "one"),
        (103, None),
        (104, "?!"),
    ]
    docs = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(60_000),
                *(random_text(rng.randrange(30)) for _ in range(200)),
            ]
        )
    ]
    docs += [docs[-1], (None, "ONE"), (0, "two three")]
    marked_df = mark_contamination(
        documents(spark, docs),
        create_df(spark, items, ITEM_SCHEMA),
        bytes_per_pass=bytes_per_pass,
    )
    assert_same_rows(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        brute_force_contamination(docs, items),
    )


def test_spans_merge_and_never_cross_documents(spark):
    docs_df = documents(spark, [(1, "x a b c y y a b"), (2, "a"), (3, "b")])
    marked_df = mark_contamination(
        docs_df, create_df(spark, [(1, "a b c")], ITEM_SCHEMA), window_words=2
    )
    assert sorted(collect_rows(marked_df, "doc_id", "hit_spans")) == [
        (1, [(1, 4), (6, 8)]),
        (2, []),
        (3, []),
    ]


def test_hash_collisions_do_not_cause_false_matches():
    pattern, text = (
        split_words(pa.array([text]), WHITESPACE_TABLE) for text in ("a b", "a c a b")
    )
    patterns = compile_patterns(
        np.zeros(2, np.uint64), pattern.spellings(np.arange(2)), np.array([0]), 2
    )
    assert find_occurrences(patterns, text, np.zeros(4, np.uint64))[0].tolist() == [2]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "a leak"), (2, "clean"), (3, None)])
    )
    items_df = create_df(spark, [(1, "leak")], ITEM_SCHEMA)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        collect_rows(clean_df, "doc_id")
    ) == [(2,), (3,)]
    assert_clashing_columns_survive(mark_contamination(docs_df, items_df).collect())
    assert (
        drop_contaminated(docs_df, items_df.limit(0)).count() == 3
        and drop_contaminated(docs_df.limit(0), items_df).isEmpty()
    )
