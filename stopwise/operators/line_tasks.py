"""Locality-aware partitioning of a feed by line, so that lines in the same district go to the same task.

Nearby lines share stops and areas. Co-locating them means that each stop is sent to about one task, and that partial
aggregation produces about one row per area instead of one per line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from stopwise.operators import sizing
from stopwise.operators.nearest import z_order_code
from stopwise.operators.ordering import with_running_aggregate
from stopwise.operators.points import filter_valid_points
from stopwise.operators.sizing import (
    SkewAwarePartitioner,
    estimate_group_sizes,
    checkpoint_with_size,
)
from stopwise.sources.workspace import checkpoint_rows, checkpoint_with_metrics

# Approximate limit on the number of line-to-task assignments to broadcast. Any remaining lines are hash partitioned.
MAX_PLACED_LINES = 1_000_000

_SAMPLES_PER_TASK = 5000


def _assign_home_tasks(
    arrivals: DataFrame, line_column: str, stops: DataFrame, num_tasks: int
) -> DataFrame:
    """Assign a ``home_task`` per ``line_hash`` by Z-ordering lines on one stop each and splitting into balanced ranges."""
    rows_per_sample = max(sizing.TASK_ROWS // _SAMPLES_PER_TASK, 1)
    sampled = (
        arrivals.select(line_column, "naptan_id")
        .sample(1 / rows_per_sample, seed=0)
        .dropna()
    )
    lines = sampled.groupBy(xxhash64(line_column).alias("line_hash"))
    lines = lines.agg(
        expr(f"count(*) * {rows_per_sample} AS line_rows"),
        expr("min(naptan_id) AS naptan_id"),
    )
    lines = checkpoint_with_size(lines.where(col("line_rows") <= sizing.TASK_ROWS))
    selected_lines = lines.rows.where(
        pmod("line_hash", lines.count // MAX_PLACED_LINES + 1) == 0
    )
    line_locations = filter_valid_points(stops).join(
        lines.join_side(selected_lines), "naptan_id"
    )
    line_locations = line_locations.groupBy("line_hash", "line_rows").agg(
        F.min(z_order_code()).alias("code")
    )
    line_locations, total_rows = checkpoint_with_metrics(
        line_locations, expr("nvl(sum(line_rows), 1)")
    )
    line_offsets = with_running_aggregate(
        line_locations, ["code", "line_hash"], "sum", "line_rows", "rows_before"
    )
    home_task_sql = (
        f"int(nvl(rows_before, 0) * {num_tasks} DIV {total_rows}) AS home_task"
    )
    return checkpoint_rows(line_offsets.selectExpr("line_hash", home_task_sql))


def with_line_task(
    arrivals: DataFrame, line_column: str, stops: DataFrame, salt: Column
) -> tuple[DataFrame, int]:
    """Return the predictions with a ``task`` assigned by line, and the task count. ``stops`` provides the coordinates.

    Skewed lines and rows with a null line are split by ``salt``. Line sizes and locations are estimated from a sample,
    which only affects performance: lines that are not sampled or cannot be located fall back to hash partitioning.
    """
    partitioner = SkewAwarePartitioner(estimate_group_sizes(arrivals, [line_column]))
    assignments = broadcast(
        _assign_home_tasks(arrivals, line_column, stops, partitioner.tasks)
    )
    salted = partitioner.in_one_piece(arrivals, salt).join(
        assignments, xxhash64(line_column) == col("line_hash"), "left"
    )
    assigned_task = expr("IF(piece = 0, home_task, NULL)")
    hash_task = pmod(F.hash(line_column, "piece"), partitioner.tasks)
    return (
        salted.select(
            *arrivals.columns, coalesce(assigned_task, hash_task, lit(0)).alias("task")
        ),
        partitioner.tasks,
    )
