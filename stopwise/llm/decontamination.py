"""Detect benchmark passages in documents to prevent test data from leaking into the training set."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from stopwise.llm.corpus import (
    columns_by_name,
    evaluate_once,
    with_derived_columns,
    with_lookup_columns,
)
from stopwise.llm.words import (
    ALPHANUMERIC_LOWER_TABLE,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    bounds_to_segment_ids,
    ranges,
    iter_batch_slices,
    split_words,
    window_starts,
)
from stopwise.llm.wu_manber import CompiledPatterns, compile_patterns, find_occurrences
from stopwise.sources.workspace import materialize_as_parquet

WINDOW_WORDS = 10
BENCHMARK_BYTES_PER_PASS = 8 << 20

_HITS_SCHEMA = (
    "struct<n_words: bigint, positions: array<bigint>, item_ids: array<string>>"
)


def _compile_benchmark(
    items: pa.Table, window_words: int
) -> list[tuple[tuple, np.ndarray, np.ndarray]]:
    """For each window length, return the search tables, the item indices grouped by pattern, and the group bounds.

    Each length gets its own tables because a single short item would otherwise limit every Wu-Manber shift.
    """
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_LOWER_TABLE)
    hashes = words.hashes()
    counts = words.counts()
    word_to_item = bounds_to_segment_ids(words.bounds)
    word_strings = words.spellings(np.arange(len(hashes)))
    codes = word_strings.dictionary_encode().indices.to_numpy()
    tables = []
    for length in np.unique(np.minimum(counts[counts > 0], window_words)).tolist():
        starts = window_starts(words.bounds, length)[0]
        starts = starts[
            np.minimum(counts[word_to_item[starts]], window_words) == length
        ]
        windows = np.lib.stride_tricks.sliding_window_view(codes, length)[starts].view(
            f"V{codes.itemsize * length}"
        )
        _, first_indices, inverse_indices = np.unique(
            windows.ravel(), return_index=True, return_inverse=True
        )
        patterns = compile_patterns(hashes, word_strings, starts[first_indices], length)
        start_to_pattern = np.zeros(len(hashes), dtype=np.int64)
        start_to_pattern[patterns.starts] = np.arange(len(first_indices))
        pattern_item_pairs = np.unique(
            start_to_pattern[starts[first_indices]][inverse_indices] * len(items)
            + word_to_item[starts]
        )
        tables.append(
            (
                tuple(patterns),
                pattern_item_pairs % len(items),
                sizes_to_bounds(np.bincount(pattern_item_pairs // len(items))),
            )
        )
    return tables


def _find_hits(texts: pa.Array, tables: list, item_ids: pa.Array) -> pa.StructArray:
    """Return each text's word count, matched word positions and matched benchmark item ids."""
    words = split_words(texts, ALPHANUMERIC_LOWER_TABLE)
    hashes = words.hashes()
    is_hit = np.zeros(len(hashes), dtype=bool)
    text_item_pairs = [np.zeros(0, dtype=np.int64)]
    for pattern_fields, pattern_items, item_bounds in tables:
        patterns = CompiledPatterns(*pattern_fields)
        starts, pattern_ids = find_occurrences(patterns, words, hashes)
        for offset in range(patterns.length):
            is_hit[starts + offset] = True
        text_indices, pattern_ids = np.divmod(
            np.unique(
                (np.searchsorted(words.bounds, starts, "right") - 1) << 32 | pattern_ids
            ),
            1 << 32,
        )
        item_counts = item_bounds[pattern_ids + 1] - item_bounds[pattern_ids]
        text_item_pairs.append(
            np.repeat(text_indices, item_counts) << 32
            | pattern_items[ranges(item_bounds[pattern_ids], item_counts)]
        )

    hit_indices = np.flatnonzero(is_hit)
    hit_bounds = np.searchsorted(hit_indices, words.bounds)
    text_indices, item_indices = np.divmod(
        np.unique(np.concatenate(text_item_pairs)), 1 << 32
    )
    return to_struct_array(
        n_words=words.counts(),
        positions=to_list_array(
            hit_indices - words.bounds[bounds_to_segment_ids(hit_bounds)], hit_bounds
        ),
        item_ids=to_list_array(
            item_ids.take(item_indices),
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        ),
    )


def _benchmark_hits_column(items_df: DataFrame, window_words: int) -> Column:
    """Return a column of benchmark hits in ``text``. The caller must check that ``items_df`` fits in memory."""
    items_table = items_df.toArrow()
    benchmark_broadcast = items_df.sparkSession.sparkContext.broadcast(
        (
            _compile_benchmark(items_table, window_words),
            items_table["item_id"].combine_chunks(),
        )
    )

    @arrow_udf(_HITS_SCHEMA)
    def benchmark_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield _find_hits(texts[batch_slice], *benchmark_broadcast.value)

    return benchmark_hits("text")


def _positions_to_spans(positions: Column) -> Column:
    """Collapse consecutive values in a sorted array into spans with a ``start`` and an exclusive ``end``."""
    run_starts = F.filter(
        positions,
        lambda position, index: ~get(positions, index - 1).eqNullSafe(position - 1),
    )
    run_ends = F.filter(
        positions,
        lambda position, index: ~get(positions, index + 1).eqNullSafe(position + 1),
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _contamination_columns(hits: Column) -> dict[str, Column]:
    return {
        "n_words": hits.n_words,
        "n_hit": size(hits.positions).cast("bigint"),
        "hit_spans": evaluate_once(hits.positions, _positions_to_spans),
        "item_ids": sort_array(array_distinct(array_compact(hits.item_ids))),
        "contaminated": size(hits.positions) > 0,
    }


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Flag documents containing any word window from ``benchmark`` (``item_id``, ``text``), using Wu-Manber search.

    Texts are searched in full. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A
    window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``,
    ``n_hit`` (number of matched words), ``hit_spans`` (zero-based word positions, end exclusive), ``item_ids``
    (sorted, distinct strings) and ``contaminated``.

    Null and empty texts have no words, in both documents and items. An item with a null id still matches but is
    omitted from ``item_ids``. Duplicate items count once, and duplicate documents get identical results.

    A benchmark of up to ``bytes_per_pass`` is broadcast, so the corpus is scanned once with no shuffle. A larger
    one is hash-partitioned into passes of about that size, and their hits are merged and joined to the documents.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    items_df = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    n_passes = math.ceil(total_bytes / bytes_per_pass)
    if n_passes <= 1:
        return with_derived_columns(
            docs, _benchmark_hits_column(items_df, window_words), _contamination_columns
        )

    text_key = unhex(sha2(coalesce("text", lit("")), 256))
    shards = (
        items_df.where(pmod(xxhash64("text", "item_id"), n_passes) == index)
        for index in range(n_passes)
    )
    texts_df = docs.select("text", text_key.alias("text_key"))
    shard_results = (
        texts_df.withColumn("hits", _benchmark_hits_column(shard, window_words))
        for shard in shards
    )
    hits_df = reduce(
        DataFrame.union,
        (
            materialize_as_parquet(df.select("text_key", "hits.*"))
            for df in shard_results
        ),
    )
    merged_df = (
        hits_df.distinct()
        .groupBy("text_key", "n_words")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_list(positions)))) AS positions"
            ),
            expr("flatten(collect_list(item_ids)) AS item_ids"),
        )
    )
    return with_lookup_columns(
        docs, {"text_key": text_key}, merged_df, _contamination_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by :func:`mark_contamination` and return the rest unchanged."""
    marked_df = mark_contamination(
        docs.select("text", struct(*columns_by_name(docs)).alias("row")),
        benchmark,
        window_words,
    )
    return marked_df.where("NOT contaminated").select("row.*")
