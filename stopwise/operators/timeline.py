"""Number snapshots chronologically and compare each one with the previous snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stopwise.operators.ordering import with_global_index, repeat_rows
from stopwise.operators.sizing import repartition_for_parallelism


class Timeline:
    """The distinct ``pulled_at`` timestamps of a table, indexed by a zero-based ``snapshot_no``."""

    def __init__(self, arrivals: DataFrame):
        self._pulls = with_global_index(
            arrivals.select("pulled_at").distinct(), ["pulled_at"], "snapshot_no"
        )

    def pulls(self) -> DataFrame:
        """Return one row per snapshot with ``pulled_at``, ``snapshot_no`` and ``previous_at`` (null for the first)."""
        return self.with_previous_at(self._pulls.rows)

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add ``snapshot_no`` by joining on ``pulled_at``."""
        return df.join(self._pulls.join_side(), "pulled_at")

    def with_times(self, df: DataFrame) -> DataFrame:
        """Add ``pulled_at`` by joining on ``snapshot_no``. It is null for out-of-range snapshot numbers."""
        return df.join(self._pulls.join_side(), "snapshot_no", "left")

    def with_previous_at(self, df: DataFrame) -> DataFrame:
        """Add ``previous_at``, the previous snapshot's timestamp, by joining on ``snapshot_no``."""
        previous_snapshots = self._pulls.rows.selectExpr(
            "snapshot_no + 1 AS snapshot_no", "pulled_at AS previous_at"
        )
        return df.join(self._pulls.join_side(previous_snapshots), "snapshot_no", "left")

    def throughout(self, df: DataFrame) -> DataFrame:
        """Repeat each row for every snapshot, forming the spine of a zero-filled time series."""
        return self.with_times(
            repeat_rows(
                repartition_for_parallelism(df, df.columns),
                self._pulls.count,
                "snapshot_no",
            )
        )

    def before_and_now(
        self, df: DataFrame, keys: Sequence[str], value_col: str
    ) -> DataFrame:
        """Return the minimum ``value_col`` per snapshot and key (``now``) and that of the previous snapshot (``before``).

        Each row is exploded into its own snapshot and the next, so one aggregation replaces a full outer self-join.
        """
        exploded = self.with_numbers(df).withColumn("age", expr("explode(array(0, 1))"))
        exploded = exploded.withColumn("snapshot_no", expr("snapshot_no + age"))
        return (
            exploded.where(col("snapshot_no") < self._pulls.count)
            .groupBy("snapshot_no", *keys)
            .agg(
                expr(f"min(IF(age = 1, {value_col}, NULL)) AS before"),
                expr(f"min(IF(age = 0, {value_col}, NULL)) AS now"),
            )
        )
