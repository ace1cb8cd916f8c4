"""Skew-safe row numbers, lags and running aggregates.

A window function sorts each group in a single task. These operators use range partitioning instead, so a large group
can span many tasks, and carry one offset per partition across partition boundaries.
"""

import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lag,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    Sized,
    group_sizes,
    find_hot_groups,
    estimate_group_sizes,
    checkpoint_with_size,
    task_count_for_rows,
    total_bytes,
)
from stopwise.sources.workspace import checkpoint_rows, checkpoint_with_metrics

HOT_GROUP_ROWS = 100_000

# monotonically_increasing_id() stores the position within the partition in this many low bits.
_POSITION_BITS = 33
_SEQUENCE_BLOCK = 4096


def range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Sort ``df`` and checkpoint it with each row's partition id (``_range``) and index within it (``_position``).

    The input partition id breaks ties, so that even a large run of identical rows is split across partitions.
    """
    sort_keys = [*order, "_origin"]
    tagged_df = df.withColumn("_origin", spark_partition_id())
    partitioned_df = (
        tagged_df.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else tagged_df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    position = expr(f"monotonically_increasing_id() % {1 << _POSITION_BITS}")
    return checkpoint_rows(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), "_position": position}
        ).drop("_origin")
    )


def _lookup_by_range(values: dict[int, int | None]) -> Column:
    """Build an expression that maps each row's ``_range`` partition id to its integer in ``values``."""
    ordered_values = (values.get(index) for index in range(max(values, default=0) + 1))
    return expr(
        f"bigint(array({', '.join('NULL' if value is None else f'{value}L' for value in ordered_values)})[_range])"
    )


def with_global_index(df: DataFrame, order: Sequence[Column | str], name: str) -> Sized:
    """Add a zero-based global row index in the given order as the column ``name``."""
    sorted_df = range_partition_and_sort(df, order)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), total_bytes(sorted_df)).collect()
    )
    offsets = list(accumulate((count for _, count, _ in partition_stats), initial=0))
    partition_offset = _lookup_by_range(
        {index: offset for (index, _, _), offset in zip(partition_stats, offsets)}
    )
    result = sorted_df.withColumn(name, partition_offset + col("_position")).drop(
        "_range", "_position"
    )
    return Sized(result, offsets[-1], sum(size for _, _, size in partition_stats))


def null_safe_join(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a table with one row per group, treating null join keys as equal."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(groups_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def aggregate_by_key_range(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by nearly unique ``keys``, range partitioning first so that each task holds a bounded key range.

    By default Spark partially aggregates each input file, which here fills memory without reducing the data. Only hot
    keys use partial aggregation, so that their rows are not all shuffled to one task.
    """
    partitioner = SkewAwarePartitioner(estimate_group_sizes(df, keys))
    regular_df = (
        df
        if partitioner.hot is None
        else null_safe_join(df, partitioner.hot, keys, "left_anti")
    )
    aggregated_df = (
        regular_df.repartitionByRange(partitioner.tasks, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    if partitioner.hot is None:
        return aggregated_df
    return aggregated_df.union(
        null_safe_join(df, partitioner.hot, keys, "left_semi")
        .groupBy(*keys)
        .agg(*aggregates)
    )


def with_running_aggregate(
    df: DataFrame, order: Sequence[Column | str], agg_name: str, value: str, name: str
) -> DataFrame:
    """Add the column ``name`` with the 'sum' or 'min' of ``value`` over all preceding rows (null for the first row).

    ``value`` must be a non-null integer.
    """
    sorted_df = range_partition_and_sort(df, order)
    combine = {"sum": operator.add, "min": min}[agg_name]
    agg_expr = expr(f"{agg_name}({value})")
    partition_aggs = dict(sorted(sorted_df.groupBy("_range").agg(agg_expr).collect()))
    prefix_agg = _lookup_by_range(
        dict(zip(partition_aggs, [None, *accumulate(partition_aggs.values(), combine)]))
    )
    local_agg = agg_expr.over(
        Window.partitionBy("_range")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_agg = (
        least(local_agg, prefix_agg)
        if agg_name == "min"
        else coalesce(local_agg + prefix_agg, local_agg, prefix_agg)
    )
    return sorted_df.withColumn(name, running_agg).drop("_range", "_position")


class SkewAwareGroups:
    """Per-group window operations that handle hot groups (more than ``HOT_GROUP_ROWS`` rows) separately.

    Regular groups use a window function. Hot groups, if any, are numbered using range partitioning.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self.sizes, self._count = checkpoint_with_metrics(
            group_sizes(df, keys), expr("nvl(sum(group_rows), 0)")
        )
        self._ordinary, self._hot = df, None
        if (hot_keys_df := find_hot_groups(self.sizes, HOT_GROUP_ROWS)) is not None:
            self._ordinary, self._hot = (
                null_safe_join(df, hot_keys_df, keys, how)
                for how in ("left_anti", "left_semi")
            )

    def with_row_numbers(
        self,
        order: Sequence[Column | str],
        name: str,
        metadata_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add a one-based row number within each group, in the given order, as the column ``name``.

        ``metadata_df`` has one row per group, and its non-key columns are added too. A join would shuffle the rows
        again and bring each hot group back into one partition, so the metadata row is instead unioned in as the first
        row of its group's window.
        """
        group_window = Window.partitionBy(*self._keys)
        if metadata_df is None:
            result = self._ordinary.withColumn(
                name, row_number().over(group_window.orderBy(*order)).cast("bigint")
            )
        else:
            ordered_window = group_window.orderBy(desc("_is_note"), *order).rowsBetween(
                Window.unboundedPreceding, 0
            )
            metadata_columns = {
                column: first(column).over(ordered_window)
                for column in metadata_df.columns
                if column not in self._keys
            }
            combined_df = self._ordinary.unionByName(
                metadata_df.withColumn("_is_note", lit(True)), allowMissingColumns=True
            )
            combined_df = combined_df.withColumns(
                {
                    name: row_number().over(ordered_window).cast("bigint") - 1,
                    **metadata_columns,
                }
            )
            result = combined_df.where("_is_note IS NULL").drop("_is_note")
        if self._hot is None:
            return result
        indexed_df = with_global_index(self._hot, [*self._keys, *order], name).rows
        offsets_df = indexed_df.groupBy(*self._keys).agg(F.min(name).alias("_first"))
        offsets_df = checkpoint_with_size(
            offsets_df
            if metadata_df is None
            else null_safe_join(offsets_df, metadata_df, self._keys)
        ).join_side()
        renumbered_df = null_safe_join(indexed_df, offsets_df, self._keys).withColumn(
            name, expr(f"{name} - _first + 1")
        )
        return result.unionByName(renumbered_df.drop("_first"))

    def with_previous(self, order: Sequence[str], steps: int = 1) -> DataFrame:
        """Return the distinct values of ``order`` in each group, with their lags as ``previous_1`` and so on.

        Each task processes a bounded range of groups, so groups that share their first key are mostly co-located.
        """
        columns = [*self._keys, *order]
        ordered_window = Window.partitionBy(*self._keys).orderBy(*order)
        lags = {
            f"previous_{step}": lag(struct(*order), step).over(ordered_window)
            for step in range(1, steps + 1)
        }
        num_partitions = task_count_for_rows(self.sizes.sparkSession, self._count)
        result = (
            self._ordinary.select(columns)
            .repartitionByRange(num_partitions, *self._keys)
            .distinct()
            .withColumns(lags)
        )
        if self._hot is None:
            return result
        indexed_df = lagged_df = with_global_index(
            self._hot.select(columns).distinct(), columns, "_place"
        ).rows
        for step, name in enumerate(lags, start=1):
            shifted_df = indexed_df.select(
                *self._keys,
                expr(f"_place + {step} AS _place"),
                struct(*order).alias(name),
            )
            lagged_df = null_safe_join(
                lagged_df, shifted_df, [*self._keys, "_place"], "left"
            )
        return result.unionByName(lagged_df.drop("_place"))


def repeat_rows(df: DataFrame, times: int | str, name: str) -> DataFrame:
    """Repeat each row ``times`` times (a number or a column name), exploding in blocks to avoid one large array.

    The column ``name`` holds the zero-based index of each copy.
    """
    block_starts = expr(
        f"explode(sequence(0L, greatest({times} - 1, 0), {_SEQUENCE_BLOCK}))"
    )
    blocks_df = df.where(f"{times} > 0").withColumn(name, block_starts)
    block_end = f"greatest(least({name} + {_SEQUENCE_BLOCK}, {times}) - 1, 0)"
    return blocks_df.withColumn(name, expr(f"explode(sequence({name}, {block_end}))"))
