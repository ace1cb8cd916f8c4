"""Test feed enrichment for storage when the stop directory is too large to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from stopwise.jobs import results_sql as job_sql
from stopwise.jobs.enrichment import enrich_arrival_history
from stopwise.operators import enrich
from stopwise.sources.tables import Tables
from tests.odd_tables import populate_tables, make_edge_case_rows
from tests.support import make_arrival_row, assert_same_rows, plan_of, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan(spark, tables) -> str:
    tables.add("arrivals", [make_arrival_row(0, "V", "A", 5)])
    tables.add("clustered_stops", [("A", None, 51.5, -0.1, 7)])
    source_tables = Tables(spark, tables.path)
    directory_df = enrich.expand_directory(
        enrich.get_stored_stops(source_tables["clustered_stops"])
    )
    return plan_of(enrich.enrich_for_storage(source_tables["arrivals"], directory_df))


def test_feed_is_sorted_only_by_snapshot_time(plan):
    (sort_order,) = re.findall(r"\) Sort\nInput .*feed_ts.*\nArguments: (.*)", plan)
    assert set(re.findall(r"(\w+)#", sort_order)) == {"pulled_at"}


def test_per_block_stop_lookup_does_not_shuffle_stop_ids(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*block#.*)", plan)
    assert exchange_inputs and not any(
        "naptan_id" in columns for columns in exchange_inputs
    )


def test_stop_hash_collisions_do_not_mismatch_or_duplicate_rows(spark, tables):
    ids_df = spark.range(300_000).selectExpr("md5(string(id)) AS stop")
    hash_groups_df = ids_df.groupBy(F.hash("stop")).agg(
        F.min("stop").alias("one"), F.max("stop").alias("other")
    )
    (_, first_id, second_id), (_, known_id, unknown_id) = hash_groups_df.where(
        "one != other"
    ).take(2)
    tables.add(
        "arrivals",
        [
            make_arrival_row(0, "V", stop_id, 5)
            for stop_id in (first_id, second_id, unknown_id, None)
        ],
    )
    assignments = [
        (first_id, 1),
        (second_id, 2),
        (second_id, 2),
        (known_id, 3),
        (None, 4),
    ]
    tables.add(
        "clustered_stops",
        [
            (stop_id, None, 51.5, -0.1, cluster_id)
            for stop_id, cluster_id in assignments
        ],
    )
    history_df = enrich_arrival_history(spark, tables.path)
    assert_same_rows(
        history_df.select("naptan_id", "cluster_id"),
        [(first_id, 1), (second_id, 2), (second_id, 2)],
    )


def test_edge_case_rows_match_sql_across_multiple_blocks(spark, tables, monkeypatch):
    monkeypatch.setattr(enrich, "FILE_ROWS", 50)
    populate_tables(tables, make_edge_case_rows())
    expected = run_sql(job_sql.ENRICH_ARRIVAL_HISTORY, tables.path)[1]
    assert_same_rows(enrich_arrival_history(spark, tables.path), expected)
