import re
from collections import Counter
from random import Random

from stopwise.llm.quality_rules import (
    STATISTIC_COLUMNS,
    remove_boilerplate,
    with_text_statistics,
)
from stopwise.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    random_words,
    stored,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, plan_of, collect_rows


def expected_statistics(doc_id, text) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_sample_matches_brute_force_and_keeps_nearly_all_documents_passing_base_rules(
    spark, sample_dir
):
    rows = collect_rows(
        quality_verdicts(spark, sample_dir),
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
    )
    expected = [
        expected_statistics(*row)
        for row in stored(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    verdict_counts = Counter(row[-2:] for row in rows)
    assert (
        not verdict_counts[True, True]
        and verdict_counts[False, False] < 0.02 * verdict_counts[False, True]
    )


def test_text_column_is_not_shuffled_even_with_broadcast_disabled(
    spark, small_dir, as_if_large
):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(quality_verdicts(spark, small_dir))
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)


def test_statistics_for_edge_case_texts_and_threshold_boundaries(spark):
    unique_words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    docs = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *map(" ".join, [*boundary_cases, random_words(Random(5), 300_000)]),
        ]
    ] * 2
    stats_df = with_text_statistics(documents(spark, docs))
    assert_same_rows(
        stats_df.select("doc_id", *STATISTIC_COLUMNS, "base_failed"),
        [expected_statistics(*row) for row in docs],
    )


def test_removes_lines_repeated_within_host_and_counts_duplicate_documents_once(
    spark, as_if_large
):
    bodies = {
        name: f"the own story of {name} is told here at length" for name in "abcdefgh"
    }
    cases = [
        *(
            (
                f"Page {page}: Sign in!\n{bodies[name]}\n---",
                None,
                f"{bodies[name]}\n---",
                False,
            )
            for page, name in enumerate("abc")
        ),
        ("PAGE sign-in\nshort\npage 9 sign in", None, "short", True),
        *(
            (f"Page 1: Sign in!\n{bodies[name]}", "elsewhere", ..., False)
            for name in "def"
        ),
        *[(bodies["g"], None, ..., False)] * 9,
        *((text, None, ..., False) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)] * 2)
    )
    rows = remove_boilerplate(docs_df).collect()
    expected = [
        (doc_id, text if cleaned_text is ... else cleaned_text, depleted)
        for doc_id, (text, _, cleaned_text, depleted) in enumerate(cases)
    ]
    assert_same_rows(
        [(row.doc_id, row.text, row.depleted) for row in rows], expected * 2
    )
    assert_clashing_columns_survive(rows)


def test_boilerplate_line_must_exceed_max_share_of_host_documents(spark):
    docs_df = documents(
        spark,
        [(None, f"{'menu' if i < 5 else ''}\n{'x' * (i + 1)}") for i in range(10)],
    )
    assert (
        not remove_boilerplate(docs_df, max_share=0.5)
        .where("boilerplate_lines > 0")
        .count()
    )
    assert (
        remove_boilerplate(docs_df, max_share=0.4)
        .where("boilerplate_lines > 0")
        .count()
        == 5
    )


def test_detects_boilerplate_below_max_share_on_large_host(spark):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    shared_lines = (
        ["a template that fills most of the page"] * 101
        + ["a notice right at the limit"] * 100
        + [""] * 30_000
    )
    rows = [
        (doc_id, f"{line}\n{str(doc_id).translate(digits_to_letters)}")
        for doc_id, line in enumerate(shared_lines)
    ]
    modified_df = remove_boilerplate(documents(spark, rows)).where(
        "boilerplate_lines > 0"
    )
    assert_same_rows(
        modified_df.select("doc_id", "depleted"),
        [(doc_id, True) for doc_id in range(101)],
    )


def test_empty_input(spark):
    assert remove_boilerplate(with_text_statistics(documents(spark, []))).isEmpty()
