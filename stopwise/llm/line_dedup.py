"""Deduplicate runs of lines across a corpus using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    exists,
    flatten,
    get,
    ifnull,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stopwise.llm.corpus import evaluate_once, with_lookup_columns
from stopwise.llm.lines import split_lines, drop_lines_at
from stopwise.operators.sizing import checkpoint_with_size
from stopwise.sources.workspace import materialize_as_parquet

WINDOW_LINES = 3

_MAX_ID = (1 << 63) - 1


def _hash_line_windows(text: Column, window_lines: int) -> Column:
    """Return the ``start`` and 128-bit hash of every window with at least one non-blank line."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            hashes = [lines[start + offset].hash for offset in range(window_lines)]
            high, low = (
                xxhash64(lit(half), *hashes).alias(half) for half in ("high", "low")
            )
            return struct(start.alias("start"), high, low)

        def has_non_blank_line(start: Column) -> Column:
            return exists(
                F.slice(lines, start + 1, window_lines), lambda line: line.visible
            )

        starts = F.filter(
            sequence(lit(0), size(lines) - window_lines), has_non_blank_line
        )
        return when(size(lines) >= window_lines, transform(starts, hash_window))

    def hash_line(line: Column) -> Column:
        return struct(xxhash64(line).alias("hash"), line.rlike(r"\S").alias("visible"))

    return evaluate_once(transform(split_lines(text), hash_line), hash_windows)


def _merge_window_ranges(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows at the sorted ``starts`` into line ranges (end exclusive)."""

    def has_gap(prev_start: Column, next_start: Column) -> Column:
        return ifnull(next_start - prev_start > window_lines, lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(get(starts, index - 1), start)
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove every line in a window of ``window_lines`` consecutive lines that duplicates an earlier window.

    Windows overlap and are matched exactly, both across and within documents. Occurrences are ordered by ``doc_id``
    and then by position, so the first occurrence of any line is kept. Rewrites ``text`` and adds ``n_lines`` (before
    removal), ``n_removed`` and ``removed_ranges`` (zero-based line numbers, end exclusive).

    Null texts, texts shorter than a window and all-blank windows are left unchanged. A text with all of its lines
    removed becomes empty. Null ids sort last, and ties on id are broken by text hash. Rows with the same id and text
    are treated as one document and get the same result.

    Finding duplicates shuffles only hashes and positions, and frequent windows are pre-aggregated before the shuffle.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    keys = {
        "doc_key": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)),
        "text_key": xxhash64("text"),
    }
    key_columns = [value.alias(name) for name, value in keys.items()]
    windows_df = materialize_as_parquet(
        docs.select(*key_columns, "text").select(
            *keys, inline(_hash_line_windows(col("text"), window_lines))
        )
    )

    location = struct(*keys, "start")
    first_last_df = windows_df.groupBy("high", "low").agg(
        F.min(location).alias("earliest"), F.max(location).alias("latest")
    )
    repeated_windows = checkpoint_with_size(
        first_last_df.where("earliest != latest").drop("latest")
    )
    duplicates_df = repeated_windows.attach_to(windows_df, ["high", "low"]).where(
        location != col("earliest")
    )
    starts_df = duplicates_df.groupBy(*keys).agg(
        sort_array(collect_set("start")).alias("starts")
    )
    merged_ranges = evaluate_once(
        col("starts"), lambda starts: _merge_window_ranges(starts, window_lines)
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        positions = flatten(
            transform(match.ranges, lambda span: sequence(span.start, span.end - 1))
        )
        return {
            "text": drop_lines_at(col("text"), positions),
            "n_lines": coalesce(array_size(split_lines("text")), lit(0)).cast("bigint"),
            "n_removed": coalesce(array_size(positions), lit(0)).cast("bigint"),
            "removed_ranges": coalesce(match.ranges, array()),
        }

    return with_lookup_columns(
        docs,
        keys,
        starts_df.select(*keys, merged_ranges.alias("ranges")),
        build_output_columns,
    )
