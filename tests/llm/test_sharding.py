import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from stopwise.llm.queries import shard_layout
from stopwise.llm.sharding import Shard, Topology, assign_shards, write_shards
from stopwise.operators import ordering
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    assert_no_python_udfs,
    documents,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

NUM_KEYS = 40_000


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def moves(spark, before: Topology, after: Topology) -> set[tuple]:
    assignments_df = (
        spark.range(NUM_KEYS)
        .select(*(topology.place(col("id")).shard for topology in (before, after)))
        .toDF("old", "new")
    )
    return set(collect_rows(assignments_df.where("old != new").distinct()))


def test_sample_layout_uses_no_udfs_and_moves_rows_only_to_new_shard(spark, sample_dir):
    result = shard_layout(spark, sample_dir)
    rows = result.collect()
    texts = stored(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
    assert_no_python_udfs(result)


def test_keys_are_distributed_by_weight_regardless_of_vacant_shards(spark):
    shards = [
        Shard("a", "x", 0, 1),
        Shard("a", "x", 1, 3),
        Shard("a", "y", 2, 2),
        Shard("b", "x", 3, 4),
    ]
    vacant_shards = [
        Shard(*path, weight=5, vacant=True)
        for path in (("a", "y", 4), ("a", "z", 5), ("c", "x", 6))
    ]
    assignments_df = spark.range(NUM_KEYS).select(
        Topology(shards + vacant_shards).place(col("id")).alias("place")
    )
    counts = dict(collect_rows(assignments_df.groupBy("place").count()))
    assert counts == {
        shard[:3]: pytest.approx(NUM_KEYS * shard.weight / 10, rel=0.05)
        for shard in shards
    }


def test_rebalancing_is_limited_to_subtrees_with_changed_weights(spark):
    shards = Topology.regular(24).shards
    shard_moves = moves(
        spark, Topology(shards), Topology([*shards, Shard("region-0", "rack-0", 24)])
    )
    assert all(
        new in (*range(8), 24) and (old >= 8 or new == 24 or new < 4 <= old)
        for old, new in shard_moves
    )


@pytest.mark.parametrize("shards", [1, 4, 8, 13, 15])
def test_growing_regular_topology_moves_keys_only_to_new_shard(spark, shards):
    shard_moves = moves(spark, Topology.regular(shards), Topology.regular(shards + 1))
    assert shard_moves == {(old, shards) for old in range(shards)}


def test_edge_case_and_hot_key_rows_get_slots_and_are_written_by_node(
    spark, as_if_large, monkeypatch, output
):
    monkeypatch.setattr(ordering, "HOT_GROUP_ROWS", 100)
    rows = [(i % 150 or None, text) for i, text in enumerate(EDGE_CASE_TEXTS * 30)]
    rows += [(7, "copy")] * 600 + [(8, "long " * 200_000)]
    docs_df = with_clashing_columns(documents(spark, rows).repartition(3)).withColumn(
        "SLOT", lit("replaced")
    )
    write_shards(assign_shards(docs_df, Topology.regular(5)), output)
    sharded_rows = spark.read.parquet(output).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 150
    assert_contiguous_slots(sharded_rows)
    assert_clashing_columns_survive(sharded_rows)


@pytest.mark.parametrize(
    "shards", [[], [Shard("a", "x", 0, -1)], [Shard("a", "x", 0), Shard("b", "x", 0)]]
)
def test_rejects_invalid_topology(shards):
    with pytest.raises(ValueError):
        Topology(shards)


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), Topology.regular(16)).isEmpty()
