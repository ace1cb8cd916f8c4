"""Rule-based quality checks: per-document text statistics and per-host boilerplate removal."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    xxhash64,
)

from stopwise.llm.corpus import with_derived_columns, with_lookup_columns
from stopwise.llm.lines import split_lines, drop_lines_at
from stopwise.llm.words import (
    WHITESPACE_TABLE,
    WordBatch,
    to_struct_array,
    bounds_to_segment_ids,
    hash_word_ngrams,
    segment_sums,
    iter_batch_slices,
    split_words,
    to_utf8_bytes,
    window_starts,
)
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.sources.workspace import materialize_as_parquet

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# UTF-8 continuation bytes. Every other byte starts a code point.
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def count_repeated_words(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by a ``REPEAT_WORDS``-word n-gram that repeats within that text."""
    starts, bounds = window_starts(words.bounds, REPEAT_WORDS)
    text_ngram_keys = hash_word_ngrams(
        hashes, starts, REPEAT_WORDS
    ) + bounds_to_segment_ids(bounds).view(np.uint64)
    repeated_starts = starts[pd.Index(text_ngram_keys).duplicated(keep=False)]
    covered = np.zeros(len(hashes), dtype=bool)
    for offset in range(REPEAT_WORDS):
        covered[repeated_starts + offset] = True
    return segment_sums(covered, words.bounds)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for batch_slice in iter_batch_slices(texts):
            words = split_words(texts[batch_slice], WHITESPACE_TABLE)
            byte_counts = words.byte_counts()
            yield to_struct_array(
                n_words=words.counts(),
                word_chars=byte_counts.sum(axis=1)
                - byte_counts[:, _CONTINUATION_BYTES].sum(axis=1),
                n_symbols=byte_counts[:, list(SYMBOLS)].sum(axis=1),
                n_dup_lines=np.array(
                    [
                        _count_duplicate_lines(text)
                        for text in to_utf8_bytes(texts[batch_slice])
                    ]
                ),
                n_repeat_words=count_repeated_words(words, words.hashes()),
            )


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add whole-text statistics and a ``base_failed`` flag for texts that are too short or too repetitive.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that
    occurs more than once). All statistics are 0 for null or empty text. Each row is evaluated independently.
    """
    statistics_udf = arrow_udf(
        _compute_text_statistics,
        f"struct<{', '.join(f'{name}: bigint' for name in STATISTIC_COLUMNS)}>",
    )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        failed = (stats.n_words < min_words) | (
            100 * stats.n_repeat_words > max_repeat_percent * stats.n_words
        )
        return {name: stats[name] for name in STATISTIC_COLUMNS} | {
            "base_failed": failed
        }

    return with_derived_columns(docs, statistics_udf("text"), build_output_columns)


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_documents: int = 3,
    max_share: float = 0.005,
    min_remaining_ratio: float = 0.5,
    hard_max_documents: int = 100,
) -> DataFrame:
    """Remove lines shared by many documents of the same ``host``, and flag documents with little text remaining.

    Lines are normalized to lowercase letters for comparison, ignoring numbers, punctuation and whitespace. A line is
    removed if it occurs in more than ``max_documents`` and more than ``max_share`` of its host's documents. A line in
    more than ``hard_max_documents`` is removed regardless of share, so that templates on large hosts are still caught.
    Rewrites ``text`` and adds ``boilerplate_lines``, ``boilerplate_chars`` and ``depleted``, which is true when less
    than ``min_remaining_ratio`` of the characters remain, excluding newlines.

    Identical texts count as one document regardless of id, so that exact duplicates are not mistaken for boilerplate.
    A null host is treated as a regular host. Lines without letters are kept, and null and empty texts are unchanged
    and not flagged as depleted.

    Counting shuffles only hashes, and hot hosts and lines are partially aggregated before the shuffle.
    """
    total_chars = length(replace("text", lit("\n")))
    keys = {
        "host_key": xxhash64(host),
        "text_key": xxhash64("text"),
        "all_chars": total_chars,
    }
    keyed_df = docs.select(*(value.alias(name) for name, value in keys.items()), "text")
    keyed_df = keyed_df.select(
        *keys, posexplode(split_lines("text")).alias("position", "line")
    )
    line_key = xxhash64(regexp_replace(lower("line"), r"\P{L}+", ""))
    lines = materialize_as_parquet(
        keyed_df.select(
            *keys, "position", line_key.alias("line_key"), length("line").alias("chars")
        )
    )

    def count_documents_by(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            count_distinct("text_key").alias("documents")
        )

    host_counts = checkpoint_with_size(
        count_documents_by(lines.where("position = 0"), "host_key").withColumnRenamed(
            "documents", "on_host"
        )
    )
    lines_with_letters = lines.where(col("line_key") != xxhash64(lit("")))
    exceeds_hard_max = col("documents") > hard_max_documents
    exceeds_share = col("documents") > max_share * col("on_host")
    shared_lines = count_documents_by(lines_with_letters, "host_key", "line_key").where(
        exceeds_hard_max | (col("documents") > max_documents)
    )
    boilerplate = host_counts.attach_to(shared_lines, ["host_key"]).where(
        exceeds_hard_max | exceeds_share
    )
    removed_lines = checkpoint_with_size(
        boilerplate.select("host_key", "line_key")
    ).attach_to(lines_with_letters, ["host_key", "line_key"], "left_semi")
    is_depleted = col("all_chars") - F.sum("chars") < min_remaining_ratio * col(
        "all_chars"
    )
    removals = (
        removed_lines.distinct()
        .groupBy(*keys)
        .agg(
            collect_list("position").alias("positions"),
            F.sum("chars").alias("chars"),
            is_depleted.alias("depleted"),
        )
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        return {
            "text": drop_lines_at(col("text"), removal.positions),
            "boilerplate_lines": coalesce(array_size(removal.positions), lit(0)).cast(
                "bigint"
            ),
            "boilerplate_chars": coalesce(removal.chars, lit(0)),
            "depleted": coalesce(removal.depleted, lit(False)),
        }

    return with_lookup_columns(docs, keys, removals, build_output_columns)
