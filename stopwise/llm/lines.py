"""Column expressions for line-level text processing. Lines are delimited by ``\\n`` and indexed from 0."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)

from stopwise.llm.corpus import evaluate_once


def split_lines(text: Column | str) -> Column:
    """Split ``text`` into an array of lines. Empty text gives one empty line, and null text gives null."""
    return split(text, "\n")


def drop_lines_at(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` from ``text`` in linear time. Null ``positions`` leaves it unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(
            transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return when(positions.isNull(), text).otherwise(
        evaluate_once(split_lines(text), join_remaining_lines)
    )
