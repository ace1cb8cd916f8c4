from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from stopwise.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix
from stopwise.llm.queries import source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    documents,
    stored,
    with_clashing_columns,
    words_of,
)
from tests.support import create_df, collect_rows


def expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_targets = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * budget_per_weight > 3 * sizes[source]
        }
        targets |= capped_targets or {
            source: weight * budget_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def assert_targets_are_met(rows) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        source_rows = by_source[source]
        assert [*{(row.source_size, row.target) for row in source_rows}] == [
            (sizes[source], pytest.approx(float(target)))
        ]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )


def test_sample_meets_targets_without_python_udfs(spark, sample_dir):
    result_df = source_mix(spark, sample_dir)
    rows = result_df.collect()
    assert_targets_are_met(rows)
    docs = stored(sample_dir, "documents", "doc_id", "text")
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(words_of(text)) for doc_id, text in docs
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_no_python_udfs(result_df)


def test_skewed_source_meets_exact_target_and_smaller_budget_selects_subset(
    spark, as_if_large
):
    rng = Random(3)
    rows = [(doc_id, "hot", 1) for doc_id in range(30_000)] + [
        (-1, "tiny", 5),
        (-2, "empty", 0),
        (-3, "Z", 900),
    ]
    rows += [
        (-doc_id, rng.choice([None, "", "é", "😀", "\uffff"]), rng.randrange(40))
        for doc_id in range(4, 900)
    ]
    docs_df = create_df(spark, rows, "doc_id BIGINT, source STRING, size BIGINT")
    full_budget_rows = plan_mix(
        docs_df, cyclic_weights([1, 2, 3]), col("size")
    ).collect()
    assert_targets_are_met(full_budget_rows)
    half_budget_df = plan_mix(
        docs_df.repartition(5), cyclic_weights([1, 2, 3]), col("size"), share=0.5
    )
    half_budget_copies = dict(collect_rows(half_budget_df, "doc_id", "copies"))
    assert all(half_budget_copies[row.doc_id] <= row.copies for row in full_budget_rows)


def test_mix_sources_upsamples_rows_unchanged(spark):
    rows = [
        (1, "w " * 10, "a"),
        (2, "w " * 20, None),
        (None, "w " * 5, "b"),
        (None, "w " * 5, "b"),
        (3, "w " * 30, "c"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows + [(9, text, "blank") for text in EDGE_CASE_TEXTS[:3]])
    )
    mixed_df = mix_sources(
        docs_df, named_weights({"a": 100, "b": 1, None: 1, "blank": 1})
    )
    mixed_rows = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert sorted(str(row.source) for row in mixed_rows) == ["None", *"aaa", *"bbbb"]
    assert_clashing_columns_survive(mixed_rows)


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), cyclic_weights([1])).isEmpty()
