"""Measure DataFrame sizes and use them to choose broadcast, salting and partitioning strategies."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stopwise.functions.names import quote_identifier, unique_column_name
from stopwise.sources.workspace import (
    checkpoint_rows,
    checkpoint_with_metrics,
    is_local_mode,
)

# Default broadcast threshold, which the session config can override.
BROADCAST_BYTES = 32 << 20
BROADCAST_SETTING = "spark.stopwise.broadcastBytes"
JOIN_PIECE_ROWS = 500_000
MAX_HOT_GROUPS = 20_000
# Target rows per sort or aggregation task. Spark sizes tasks by compressed bytes, and the feed compresses very well.
TASK_ROWS = 500_000

_SLOT_BYTES = 8
_DRAWS_PER_PIECE = 400
_LEAST_TASK_ROWS = 20_000
_TASKS_LEFT_TO_SPARK = 8
_SIEVE_WORDS = 1 << 20


def _bytes_sql(name: str, kind: DataType) -> str:
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _bytes_sql(f"map_entries({name})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        item_bytes = _bytes_sql("item", kind.elementType)
        return f"{_SLOT_BYTES} + coalesce(aggregate({name}, 0L, (total, item) -> total + {item_bytes}), 0)"
    if isinstance(kind, StructType) and kind.fields:
        return " + ".join(
            _bytes_sql(f"{name}.{quote_identifier(field.name)}", field.dataType)
            for field in kind
        )
    if isinstance(kind, (StringType, BinaryType)):
        return f"{_SLOT_BYTES} + coalesce(octet_length({name}), 0)"
    return str(_SLOT_BYTES)


def total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression for the in-memory size of ``rows`` in bytes."""
    row_bytes = " + ".join(
        _bytes_sql(quote_identifier(field.name), field.dataType)
        for field in rows.schema
    )
    return expr(f"coalesce(sum({_SLOT_BYTES} + {row_bytes}), 0)")


@dataclass(frozen=True)
class Sized:
    """A checkpointed DataFrame whose row count and size are measured rather than estimated."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= int(
            self.rows.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
        )

    def join_side(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return this table, or a similarly sized ``derived_df``, with a broadcast hint only if this table is small.

        A large table gets a sort-merge hint regardless of Spark's estimate. A DataFrame derived from it is left
        unhinted because it may still be small, which adaptive query execution (AQE) can detect.
        """
        if self.is_small:
            return broadcast(self.rows if derived_df is None else derived_df)
        return self.rows.hint("merge") if derived_df is None else derived_df

    def like(self, derived_df: DataFrame, extra_columns: int = 0) -> "Sized":
        """Reuse this table's size for ``derived_df``, which must be no larger apart from numeric ``extra_columns``."""
        return Sized(
            derived_df,
            self.count,
            self.size_bytes + self.count * extra_columns * _SLOT_BYTES,
        )

    def attach_to(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        piece_rows: int | None = None,
    ) -> DataFrame:
        """Join possibly skewed ``rows`` to this table, with a broadcast join if it is small and a salted join otherwise.

        Salting counts the keys first, so a stream must be joined per micro-batch. Lower ``piece_rows``, the target
        rows per task, for rows that are wide or expensive to process.
        """
        if self.is_small:
            return rows.join(self.join_side(), list(keys), how)
        return salted_join(
            rows,
            self.rows,
            keys,
            spark_partition_id(),
            piece_rows or JOIN_PIECE_ROWS,
            how,
        )

    def joined_sizes(
        self, rows: DataFrame, keys: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Estimate the :func:`group_sizes` of ``rows`` after joining to this table, grouped by its ``by`` columns."""
        joined = estimate_group_sizes(rows, keys).join(self.join_side(), list(keys))
        return joined.groupBy(*by).agg(F.sum("group_rows").alias("group_rows"))

    def sift(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Prefilter ``rows`` before a shuffle join, dropping most unmatched rows and never a matching one.

        Uses a single-hash Bloom filter on the join keys, whose size is fixed regardless of the size of this table.
        """
        if self.is_small:
            return rows
        word_index = pmod(xxhash64(*keys), _SIEVE_WORDS)
        bit_mask = call_function("shiftleft", expr("1L"), pmod(F.hash(*keys), 64))
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
        might_match = (word_index == col("_word")) & (
            bit_mask.bitwiseAND(col("_bits")) != 0
        )
        return rows.join(
            broadcast(checkpoint_rows(bloom_filter)), might_match, "left_semi"
        )


def checkpoint_with_size(rows: DataFrame) -> Sized:
    """Checkpoint ``rows`` and measure their count and size in a single pass.

    Spark overestimates the size of join outputs. Without a measured size it would shuffle the whole feed before
    discovering that the stop table on the other side is small enough to broadcast.
    """
    return Sized(*checkpoint_with_metrics(rows, F.count("*"), total_bytes(rows)))


def group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per key as ``group_rows``."""
    return rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))


def find_hot_groups(sizes: DataFrame, threshold: int) -> DataFrame | None:
    """Return the largest :func:`group_sizes` above ``threshold`` with a broadcast hint, or None if there are none.

    The result is capped at ``MAX_HOT_GROUPS``. A group excluded by the cap is handled as unskewed, but holds less
    than ``1 / MAX_HOT_GROUPS`` of the rows.
    """
    hot = checkpoint_with_size(
        sizes.where(col("group_rows") > threshold)
        .orderBy(desc("group_rows"))
        .limit(MAX_HOT_GROUPS)
    )
    return broadcast(hot.rows) if hot.count else None


def estimate_group_sizes(
    rows: DataFrame, keys: Sequence[str], piece_rows: int | None = None
) -> DataFrame:
    """Estimate :func:`group_sizes` by sampling. The standard error is at most 5% for groups of ``piece_rows`` or more."""
    scale_factor = max((piece_rows or TASK_ROWS) // _DRAWS_PER_PIECE, 1)
    sampled = rows.select(*keys).sample(1 / scale_factor, seed=0)
    return group_sizes(sampled, keys).withColumn(
        "group_rows", col("group_rows") * scale_factor
    )


class SkewAwarePartitioner:
    """Partitions groups by their ``sizes``, salting ``hot`` groups into buckets of ``piece_rows`` and keeping others whole.

    The sizes may be estimates. They only determine the number of buckets and ``tasks``, so errors never drop rows.
    """

    def __init__(self, sizes: DataFrame, piece_rows: int | None = None):
        self.keys = sizes.drop("group_rows").columns
        self._piece_rows = piece_rows or TASK_ROWS
        hot_key = when(col("group_rows") > self._piece_rows, struct(*self.keys)).alias(
            "hot"
        )
        summary = sizes.groupBy(hot_key).agg(F.sum("group_rows").alias("group_rows"))
        summary, self.count, hot_count = checkpoint_with_metrics(
            summary, expr("nvl(sum(group_rows), 0)"), F.count("hot")
        )
        self.tasks = task_count_for_rows(sizes.sparkSession, self.count)
        self.hot = None
        if hot_count:
            hot_groups = summary.where("hot IS NOT NULL").select("hot.*", "group_rows")
            self.hot = (
                broadcast(hot_groups)
                if hot_count <= MAX_HOT_GROUPS
                else find_hot_groups(hot_groups, self._piece_rows)
            )

    def _with_piece(
        self, rows: DataFrame, name: str, assign_bucket: Callable[[Column], Column]
    ) -> DataFrame:
        if self.hot is None:
            return rows.withColumn(name, lit(0))
        size_col = unique_column_name("_group_rows", rows)
        num_buckets = expr(f"coalesce(ceil({size_col} / {self._piece_rows}), 1)")
        with_sizes = rows.join(
            self.hot.withColumnRenamed("group_rows", size_col), self.keys, "left"
        )
        return with_sizes.withColumn(name, assign_bucket(num_buckets)).drop(size_col)

    def in_one_piece(
        self, rows: DataFrame, salt: Column, name: str = "piece"
    ) -> DataFrame:
        """Assign each row to one salt bucket of its group. When salting, null-key rows use ``salt`` as their bucket."""
        has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in self.keys))
        return self._with_piece(
            rows,
            name,
            lambda num_buckets: when(has_null_key, salt).otherwise(
                pmod(salt, num_buckets)
            ),
        )

    def in_every_piece(self, rows: DataFrame, name: str = "piece") -> DataFrame:
        """Replicate each row across all salt buckets of its group."""
        return self._with_piece(
            rows, name, lambda num_buckets: explode(sequence(lit(0), num_buckets - 1))
        )

    def gather(self, rows: DataFrame, salt: Column) -> DataFrame:
        """Shuffle ``rows`` into partitions of bounded size, ready to be aggregated by the keys and ``piece``."""
        partition_cols = self.keys if self.hot is None else [*self.keys, "piece"]
        return self.in_one_piece(rows, salt).repartition(self.tasks, *partition_cols)


def salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    salt: Column,
    piece_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join ``rows`` to ``partners``, splitting hot keys by ``salt`` into buckets of about ``piece_rows``.

    Only the ``partners`` rows of hot keys are replicated, once per bucket. Rows with a null key never match, so they
    can go in any bucket. Hot keys are detected from a sample, which avoids a second shuffle of all keys. The estimate
    only determines the number of buckets and tasks, so it does not affect the join result.
    """
    partitioner, keys = SkewAwarePartitioner(
        estimate_group_sizes(rows, keys, piece_rows), piece_rows
    ), list(keys)
    bucket_col = unique_column_name("_piece", rows, partners)
    if partitioner.hot is not None:
        rows, partners = partitioner.in_one_piece(
            rows, salt, bucket_col
        ), partitioner.in_every_piece(partners, bucket_col)
        keys.append(bucket_col)
    # Spark would push a semi or anti join below this repartition, causing two shuffles.
    if (
        how in ("inner", "left")
        and partitioner.count > TASK_ROWS * _TASKS_LEFT_TO_SPARK
    ):
        rows, partners = (
            side.repartition(partitioner.tasks, *keys) for side in (rows, partners)
        )
    return rows.join(partners.hint("merge"), keys, how).drop(bucket_col)


def target_parallelism(spark: SparkSession) -> int:
    """Return the task count that uses all cores, and at least the shuffle partition count on a cluster, as it may scale up."""
    cores = max(spark.sparkContext.defaultParallelism, 2)
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def task_count_for_rows(spark: SparkSession, count: int) -> int:
    """Return enough tasks for ``count`` rows at about ``TASK_ROWS`` each, or more if cores would otherwise be idle."""
    return max(
        math.ceil(count / TASK_ROWS),
        min(count // _LEAST_TASK_ROWS, target_parallelism(spark)),
        2,
    )


def repartition_for_parallelism(rows: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Repartition small but compute-heavy data that AQE would otherwise coalesce into a single partition."""
    return rows.repartition(target_parallelism(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
