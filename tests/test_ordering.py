import operator
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from stopwise.operators import ordering, sizing
from stopwise.operators.listings import with_listing_row_numbers, filter_by_values
from stopwise.plans.feed_sql import ARRIVALS_BY_VEHICLE
from stopwise.sources.tables import Tables
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_same_rows, create_df, plan_of, collect_rows, run_sql


def test_global_index_spreads_duplicate_sort_keys_across_partitions(spark, as_if_large):
    df = spark.range(3000, numPartitions=12).selectExpr("IF(id % 3 = 0, id, 1500) AS v")
    indexed = ordering.with_global_index(df, ["v"], "n")
    assert sorted(collect_rows(indexed.rows, "n", "v")) == list(
        enumerate(sorted(v for v, in df.collect()))
    )
    assert indexed.count == 3000
    assert (
        max(
            size
            for _, size in indexed.rows.groupBy(spark_partition_id()).count().collect()
        )
        < 1000
    )


@pytest.mark.parametrize("statistic, fold", [("min", min), ("sum", operator.add)])
def test_running_aggregate_accumulates_across_partitions(
    spark, as_if_large, statistic, fold
):
    values = [Random(n).randrange(-n - 1, 50) for n in range(200)]
    result_df = ordering.with_running_aggregate(
        create_df(spark, enumerate(values), "n INT, v BIGINT"),
        ["n"],
        statistic,
        "v",
        "before",
    )
    assert [
        running_value for _, _, running_value in sorted(collect_rows(result_df))
    ] == [None, *accumulate(values[:-1], fold)]


def test_lags_are_correct_for_skewed_and_unskewed_groups(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 80)
    rng = Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, None, *"abc"]), rng.randrange(150))
        for _ in range(400)
    ]
    expected = []
    for group in {group for group, _ in rows}:
        values = [
            (value,)
            for value in sorted(
                {value for row_group, value in rows if row_group == group}
            )
        ]
        expected += [
            (group, *current, lag_1, lag_2)
            for current, lag_1, lag_2 in zip(
                values, [None, *values], [None, None, *values]
            )
        ]
    result_df = ordering.SkewAwareGroups(
        create_df(spark, rows, "g STRING, v INT"), ["g"]
    ).with_previous(["v"], steps=2)
    assert set(collect_rows(result_df)) == set(expected) and result_df.count() == len(
        expected
    )


def test_listing_row_numbers_handle_groups_spanning_partitions(
    spark, tables, as_if_large, monkeypatch
):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 10)
    arrivals = make_edge_case_rows()["arrivals"]
    tables.add("arrivals", arrivals + arrivals[:1] * 700)
    order_cols = ["time_to_station", "naptan_id", "line_id"]
    numbered_df = with_listing_row_numbers(
        Tables(spark, tables.path)["arrivals"], "vehicle_id", order_cols
    )
    assert_same_rows(numbered_df, run_sql(ARRIVALS_BY_VEHICLE, tables.path)[1])


def test_repeat_rows_across_blocks(spark):
    assert sorted(
        n for _, n in ordering.repeat_rows(spark.range(1), 9000, "n").collect()
    ) == list(range(9000))
    assert ordering.repeat_rows(spark.range(1), 0, "n").isEmpty()


def test_excluding_values_keeps_all_other_rows(spark):
    df = create_df(spark, [("a",), ("A",), (None,)], "v STRING")
    assert collect_rows(filter_by_values(df, "v", ["a"])) == [("a",)]
    assert collect_rows(filter_by_values(df, "v", ["a"], exclude=True)) == [
        ("A",),
        (None,),
    ]


def test_large_join_side_is_not_broadcast_regardless_of_spark_estimate(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1000)
    lookup = sizing.checkpoint_with_size(
        spark.range(10).selectExpr("id", "repeat('x', 100) AS text")
    )
    assert lookup.count == 10 and lookup.size_bytes > 1000
    assert "Broadcast" not in plan_of(spark.range(100).join(lookup.join_side(), "id"))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_shuffle_join_salts_hot_and_null_keys_across_partitions(
    spark, as_if_large, monkeypatch, how
):
    monkeypatch.setattr(sizing, "JOIN_PIECE_ROWS", 50)
    df = spark.range(6000, numPartitions=40).selectExpr(
        "array(7, NULL, id % 100)[id % 3] AS key"
    )
    lookup = sizing.checkpoint_with_size(
        spark.range(100).selectExpr("id % 50 AS key", "id AS value")
    )
    joined_df = lookup.attach_to(df, ["key"], how)
    assert_same_rows(joined_df, df.join(lookup.rows, "key", how))
    key_counts_per_partition = (
        joined_df.groupBy("key", spark_partition_id()).count().collect()
    )
    for hot_key in {"inner": [7], "left": [7, None], "left_anti": [None]}[how]:
        sizes = [size for key, _, size in key_counts_per_partition if key == hot_key]
        assert max(sizes) < sum(sizes) / 3
