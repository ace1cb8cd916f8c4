"""Filtering and row numbering of historical predictions for listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from stopwise.operators.ordering import SkewAwareGroups, with_running_aggregate
from stopwise.sources.workspace import checkpoint_rows


def filter_by_values(
    df: DataFrame, column: str, values: Sequence, exclude: bool = False
) -> DataFrame:
    """Keep rows whose ``column`` exactly matches one of ``values`` or, with ``exclude``, all others, including nulls."""
    matches = col(column).isin(list(values))
    return df.where(~matches | col(column).isNull() if exclude else matches)


def with_listing_row_numbers(
    arrivals: DataFrame, group_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Number each snapshot's rows, ordered by ``group_column`` and then ``order_by``, with nulls last.

    ``row_no`` is the row number within the snapshot and ``call_no`` within one group, such as a vehicle or a stop.
    Neither a snapshot nor a group has to fit in a single partition.
    """
    keys = ["pulled_at", group_column]
    groups = SkewAwareGroups(arrivals.select(*keys, *order_by), keys)
    group_starts = with_running_aggregate(
        groups.sizes,
        [asc_nulls_last(key) for key in keys],
        "sum",
        "group_rows",
        "start",
    )
    group_starts = group_starts.fillna({"start": 0})
    snapshot_starts = group_starts.groupBy("pulled_at").agg(
        F.min("start").alias("snapshot_start")
    )
    offsets = group_starts.join(snapshot_starts, "pulled_at").selectExpr(
        *keys, "start - snapshot_start AS rows_before"
    )

    calls = groups.with_row_numbers(
        [asc_nulls_last(name) for name in order_by], "call_no", checkpoint_rows(offsets)
    )
    return calls.selectExpr(
        "pulled_at",
        "rows_before + call_no AS row_no",
        group_column,
        f"IF({group_column} IS NULL, NULL, call_no) AS call_no",
        *order_by,
    )
