"""Assign documents to shards by hierarchical weighted rendezvous hashing, using only DataFrame functions.

Each document is routed to a region, then a rack, then a shard. At each level, every child gets an exponentially
distributed score, ``-ln(hash) / weight``, and the lowest is selected, so selection probability is proportional to
weight. A child's score is independent of its siblings, so documents only move into or out of a subtree whose weight has
changed. Based on Weil et al., "CRUSH: controlled, scalable, decentralized placement of replicated data" (2006).
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from stopwise.llm.corpus import columns_by_name
from stopwise.operators.ordering import SkewAwareGroups
from stopwise.operators.sizing import checkpoint_with_size

_TOPOLOGY_LEVELS = ("region", "rack", "shard")
_CHILDREN_SCHEMA = "array<array<struct<place: int, path: string, weight: double, has_vacancy: boolean>>>"
_FRACTION_BITS = 52
_ROWS_PER_BUCKET = 10_000
_BUCKET_BITS_RANGE = range(6, 21)


class Shard(NamedTuple):
    """A leaf of the topology tree. Rack names are scoped to their region; shard numbers are globally unique."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0
    vacant: bool = False


@dataclass(frozen=True)
class Topology:
    """A region/rack/shard hierarchy. The weight of a region or rack is the sum of its shard weights.

    Adding a shard or increasing its weight moves documents into its region and rack; shards elsewhere only lose
    documents. A ``vacant`` shard reserves a position in the tree but receives no documents. Activating it moves
    documents only into that shard, and vacating it moves only that shard's documents. In both cases the other shards
    stay balanced by weight.
    """

    shards: Sequence[Shard]

    def __post_init__(self):
        if len({shard.shard for shard in self.shards}) < len(self.shards):
            raise ValueError("Shard numbers must be distinct")
        if (
            all(shard.vacant for shard in self.shards)
            or min(shard.weight for shard in self.shards) <= 0
        ):
            raise ValueError(
                "Some shard must be in use, and all weights must be positive"
            )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
    ) -> "Topology":
        """Build a topology of equally weighted shards, numbered from 0, that fill racks and regions in order.

        The last region is padded with vacant shards, so adding a shard only ever moves documents into the new shard.
        """
        shards_per_region = shards_per_rack * racks_per_region
        shards = []
        for shard_id in range(
            math.ceil(num_shards / shards_per_region) * shards_per_region
        ):
            region, rack = divmod(shard_id // shards_per_rack, racks_per_region)
            shards.append(
                Shard(
                    f"region-{region}",
                    f"rack-{rack}",
                    shard_id,
                    vacant=shard_id >= num_shards,
                )
            )
        return cls(shards)

    def _levels(self) -> list[Column]:
        """Return one column per level with its nodes grouped by parent. ``place`` is a node's index in its level."""
        levels = []
        for depth in range(1, len(_TOPOLOGY_LEVELS) + 1):
            children = {}
            for index, (path, subtree_shards) in enumerate(
                groupby(sorted(self.shards), itemgetter(slice(depth)))
            ):
                *_, weights, vacancies = zip(*subtree_shards)
                node = {
                    "place": index,
                    "path": json.dumps(path),
                    "weight": sum(weights),
                    "has_vacancy": any(vacancies),
                }
                children.setdefault(path[:-1], []).append(node)
            levels.append(
                from_json(lit(json.dumps(list(children.values()))), _CHILDREN_SCHEMA)
            )
        return levels

    def place(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for a key. Computes one hash per child along the path."""
        levels = self._levels()

        def hash_score(node: Column) -> Column:
            bits = shiftrightunsigned(xxhash64(key, node.path), 64 - _FRACTION_BITS)
            return -log((bits + 0.5) / (1 << _FRACTION_BITS)) / node.weight

        def select_child(depth: int, parent: Column) -> Column:
            def score_child(node: Column) -> Column:
                score = hash_score(node) + when(
                    node.has_vacancy, vacancy_penalty(depth + 1, node.place)
                ).otherwise(0)
                return struct(score.alias("time"), node.place.alias("place"))

            return array_min(transform(levels[depth][parent], score_child))

        def vacancy_penalty(depth: int, parent: Column) -> Column:
            """Return the best active shard's score minus the best overall. Unbiased, as exponentials are memoryless."""
            if depth == len(levels):
                return lit(math.inf)
            return select_child(depth, parent).time - array_min(
                transform(levels[depth][parent], hash_score)
            )

        selected_index = lit(0)
        for depth in range(len(levels)):
            selected_index = select_child(depth, selected_index).place
        leaves_json = json.dumps(
            [dict(zip(_TOPOLOGY_LEVELS, shard)) for shard in sorted(self.shards)]
        )
        return from_json(
            lit(leaves_json), "array<struct<region: string, rack: string, shard: int>>"
        )[selected_index]


def assign_shards(
    docs: DataFrame, topology: Topology, content: str = "text", seed: int = 0
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns derived from ``doc_id``, and each row's ``slot`` in its shard.

    Slots are contiguous from 0, in a pseudorandom order determined by ``seed``. Rows with the same id, including
    null, go to the same shard and get consecutive slots, ordered by the hash of their ``content`` column.

    To avoid processing a whole shard in one task, each shard is split into hash buckets (the ``lane`` column), and
    the cumulative bucket sizes give each bucket's first slot.
    """
    input_df = docs.drop(*_TOPOLOGY_LEVELS, "slot")
    buckets_per_shard = max(docs.count() / len(topology.shards) / _ROWS_PER_BUCKET, 1)
    bucket_bits = min(
        max(math.ceil(math.log2(buckets_per_shard)), _BUCKET_BITS_RANGE[0]),
        _BUCKET_BITS_RANGE[-1],
    )
    assigned_df = input_df.select(
        struct(*columns_by_name(input_df)).alias("row"),
        topology.place(col("doc_id")).alias("place"),
        xxhash64(lit("slot"), lit(seed), "doc_id").alias("lot"),
        xxhash64(content).alias("tie"),
    ).withColumns(
        {"shard": col("place.shard"), "lane": shiftright("lot", 64 - bucket_bits)}
    )

    buckets = SkewAwareGroups(assigned_df, ["shard", "lane"])
    bucket_offset = F.sum("group_rows").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("group_rows")
    first_slots = checkpoint_with_size(
        buckets.sizes.select("shard", "lane", bucket_offset.alias("first_slot"))
    )
    numbered_df = first_slots.attach_to(
        buckets.with_row_numbers(["lot", "tie"], "number"), ["shard", "lane"]
    )
    return numbered_df.selectExpr("row.*", "place.*", "first_slot + number - 1 AS slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write :func:`assign_shards` output to a new directory as Parquet, partitioned by region, rack and shard."""
    sharded_df.write.partitionBy(*_TOPOLOGY_LEVELS).parquet(output_dir)
