import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id, xxhash64

from stopwise.operators.sizing import salted_join, checkpoint_with_size
from tests.support import assert_same_rows, create_df, collect_rows


def test_checkpoint_and_size_measurement_run_in_single_job(spark):
    rows = [(1, "été", [1, 2]), (None, None, None)]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "measuring")
    checkpointed = checkpoint_with_size(
        create_df(spark, rows, "id BIGINT, name STRING, parts ARRAY<BIGINT>")
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("measuring")) == 1
    assert (checkpointed.count, checkpointed.size_bytes) == (2, 2 * 4 * 8 + 5 + 2 * 8)
    assert_same_rows(checkpointed.rows, rows)


@pytest.mark.parametrize("condition", ["false", "id < 0"])
def test_empty_input_has_zero_size_whether_detected_at_planning_or_runtime(
    spark, condition
):
    empty_df = spark.range(100).where(condition).distinct()
    for df in (
        empty_df,
        empty_df.join(spark.range(100).distinct(), "id"),
        empty_df.orderBy("id").limit(5),
    ):
        checkpointed = checkpoint_with_size(df)
        assert (checkpointed.count, checkpointed.size_bytes) == (
            0,
            0,
        ) and checkpointed.rows.isEmpty()


def test_range_partition_sampling_does_not_double_count_rows(spark):
    assert (
        checkpoint_with_size(spark.range(1000).repartitionByRange(4, desc("id"))).count
        == 1000
    )


def test_salted_join_spreads_hot_key_and_preserves_all_rows(spark, as_if_large):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(150_000).selectExpr("id AS key", "id + 1 AS partner")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], xxhash64("id"), 4000, "left")
    totals_df = joined_df.selectExpr(
        "count(*)",
        "count(DISTINCT id)",
        "count_if(partner = key + 1)",
        "count(partner)",
    )
    assert collect_rows(totals_df) == [(300_000, 300_000, 150_000, 150_000)]
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        expr("count_if(partner = 1) AS hot")
    )
    assert (
        max(
            hot_key_count for hot_key_count, in collect_rows(partition_counts_df, "hot")
        )
        < 40_000
    )
