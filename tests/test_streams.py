"""Test that streams match batch results regardless of input order, batching, restarts and replays."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from stopwise.operators import sizing
from stopwise.registry import entry_points
from stopwise.sources.lookup import landed_lookup
from stopwise.sources.published import PublishedTable, read_published
from stopwise.sources.tables import Tables
from stopwise.streaming import results_sql
from stopwise.streaming.archive import PredictionArchive
from stopwise.streaming.catalogue import (
    discover_stops_stream,
    incremental_recluster_stream,
)
from stopwise.streaming.messages import MessageLog
from stopwise.streaming.snapshots import (
    DensityRefresh,
    FeedEnrichment,
    enrich_feed_stream,
)
from stopwise.streaming.traffic import CrowdingAlerts, TrafficWindows
from tests.odd_tables import populate_tables, make_edge_case_rows
from tests.support import (
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    make_feed_response_row,
    plan_of,
    collect_rows,
    run_sql,
    make_stop_response_row,
)

STREAM_SOURCES = {
    "message_log_stream": "run_messages",
    "message_rates_stream": "run_messages",
    "enrich_feed_stream": "feed_responses",
    "density_refresh_stream": "arrivals",
    "discover_stops_stream": "arrivals",
    "cluster_traffic_windows_stream": "arrivals",
    "crowding_alerts_stream": "arrivals",
    "vehicle_last_seen_stream": "arrivals",
    "vehicle_sessions_stream": "arrivals",
    "dedupe_predictions_stream": "arrivals",
}


def delete_last_checkpoint_commit(output: str) -> None:
    """Simulate a crash after a micro-batch writes its output but before Spark commits it to the checkpoint."""
    [commits_dir] = Path(output).glob("*_checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_batch_query(name: str, input_dir: str) -> list[tuple]:
    return run_sql(getattr(results_sql, name.upper()), input_dir)[1]


@pytest.mark.parametrize("name", STREAM_SOURCES)
def test_out_of_order_batches_match_batch_query_after_crash_recovery(
    spark, tables, output, name
):
    rows = make_edge_case_rows(seed=3)
    source = STREAM_SOURCES[name]
    run_stream = entry_points()[name]
    populate_tables(tables, rows, without=source).add(source, rows[source][::2])
    run_stream(spark, tables.path, output)
    delete_last_checkpoint_commit(output)
    tables.add(source, rows[source][1::2])
    assert_same_rows(
        run_stream(spark, tables.path, output), run_batch_query(name, tables.path)
    )


@pytest.mark.parametrize("name", ["crowding_alerts_stream", "vehicle_sessions_stream"])
def test_late_rows_extend_merge_and_split_sessions_across_time_partitions(
    spark, tables, output, name
):
    rng = Random(5)
    rows = [
        make_arrival_row(100 * snapshot_index, f"V{bus}", stop, 5)
        for snapshot_index in range(60)
        for bus in range(6)
        for stop, probability in (("steady", 1.0 if bus < 5 else 0.0), ("patchy", 0.8))
        if rng.random() < probability
    ]
    tables.add(
        "clustered_stops",
        [("steady", None, 0.0, 0.0, 1), ("patchy", None, 0.0, 0.0, 2)],
    )
    late_timestamps = {
        timestamp_at(100 * snapshot_index) for snapshot_index in (27, 44)
    }
    batches = [
        [
            row
            for row in rows
            if row[0] not in late_timestamps
            and (row[0] < timestamp_at(4000)) == is_early
        ]
        for is_early in (True, False)
    ]
    for batch in [*batches, [row for row in rows if row[0] in late_timestamps]]:
        tables.add("arrivals", batch)
        assert_same_rows(
            entry_points()[name](spark, tables.path, output),
            run_batch_query(name, tables.path),
        )


@pytest.mark.parametrize("name", ["crowding_alerts_stream", "vehicle_sessions_stream"])
def test_new_snapshot_reads_only_two_partitions_despite_long_running_session(
    spark, tables, output, monkeypatch, name
):
    tables.add("clustered_stops", [("A", None, 0.0, 0.0, 1)])
    tables.add(
        "arrivals",
        [
            make_arrival_row(
                100 * snapshot_index, f"V{bus}", "A", 5, str(snapshot_index // 20)
            )
            for snapshot_index in range(90)
            for bus in range(5)
        ],
    )
    entry_points()[name](spark, tables.path, output)
    original_read_folders = PublishedTable._read_folders
    partitions_read = set()

    def spy_read_folders(table, folders, **options):
        folders = list(folders)
        if table.root.endswith(("_facts", "_progress")):
            partitions_read.update(folder.partition("=")[2] for folder in folders)
        return original_read_folders(table, folders, **options)

    monkeypatch.setattr(PublishedTable, "_read_folders", spy_read_folders)
    tables.add(
        "arrivals", [make_arrival_row(9000, f"V{bus}", "A", 5) for bus in range(6)]
    )
    assert_same_rows(
        entry_points()[name](spark, tables.path, output),
        run_batch_query(name, tables.path),
    )
    assert len(partitions_read) == 2


@pytest.mark.parametrize("stream_type", [TrafficWindows, CrowdingAlerts])
def test_traffic_streams_salt_skewed_join_key_when_cluster_table_is_large(
    spark, tables, as_if_large, monkeypatch, stream_type
):
    monkeypatch.setattr(sizing, "JOIN_PIECE_ROWS", 10)
    tables.add("clustered_stops", [("hub", None, 0.0, 0.0, 1)])
    tables.add(
        "arrivals", [make_arrival_row(0, f"V{bus}", "hub", 5) for bus in range(50)]
    )
    inputs = Tables(spark, tables.path)
    stream = stream_type(inputs["clustered_stops"])
    facts_df = stream.complete(stream.to_facts(inputs["arrivals"]))
    assert (
        "_piece" in plan_of(facts_df) and facts_df.where("cluster_id = 1").count() == 50
    )


def test_batch_rewrites_only_affected_time_partitions(spark, tables, output):
    stream = PredictionArchive(spark, output)
    versions = []
    for pull_times in ([0, 3600, 7200], [3600]):
        tables.add(
            "arrivals",
            [make_arrival_row(pulled_at, "V", "A", 5) for pulled_at in pull_times],
        )
        stream.run(Tables(spark, tables.path).stream("arrivals"))
        versions.append(stream.archive.folders())
    before, after = versions
    assert [before[partition] == after[partition] for partition in sorted(after)] == [
        True,
        False,
        True,
    ]


def test_enrichment_reloads_stop_tables_and_keeps_latest_non_empty_snapshot(
    spark, tables, output
):
    inputs = Tables(spark, tables.path)
    stream = FeedEnrichment(inputs, output)

    def ingest_and_get_latest(*pages):
        tables.add("feed_responses", pages)
        return collect_rows(stream.run(inputs.stream("feed_responses")), "vehicle_id")

    tables.add("clustered_stops", [("A", None, 0.0, 0.0, 1)])
    assert ingest_and_get_latest(make_feed_response_row(1, 60, ("new", "A", 5))) == [
        ("new",)
    ]
    tables.add("clustered_stops", [("B", None, 0.0, 0.0, 2)])
    assert ingest_and_get_latest(
        make_feed_response_row(2, 0, ("old", "B", 5)), make_feed_response_row(3, 120)
    ) == [("new",)]
    assert_same_rows(
        stream.snapshots.read().select("vehicle_id", "cluster_id"),
        [("new", 1), ("old", 2)],
    )
    assert_same_rows(
        stream.completions.read().select("pulled_at"),
        [(timestamp_at(0),), (timestamp_at(60),)],
    )
    assert (
        ingest_and_get_latest(make_feed_response_row(4, 180, ("lost", "unknown", 5)))
        == []
    )


def test_enrichment_streams_json_files_from_landing_directory(
    spark, tables, output, tmp_path
):
    tables.add("clustered_stops", [("A", None, 0.0, 0.0, 1)])
    page_path = tmp_path / "feed" / "snapshot_id=60" / "page.json"
    page_path.parent.mkdir(parents=True)
    page_path.write_text(make_feed_response_row(1, 0, ("V", "A", 5))[-1])
    latest_df = enrich_feed_stream(
        spark, tables.path, output, feed_folder=str(tmp_path / "feed")
    )
    assert collect_rows(latest_df, "pulled_at", "vehicle_id", "cluster_id") == [
        (datetime(1970, 1, 1, 0, 1), "V", 1)
    ]


def test_late_snapshot_does_not_update_density_table(spark, tables, output):
    inputs = Tables(spark, tables.path)
    stream = DensityRefresh(inputs, output)
    tables.add("clustered_stops", [("A", None, 0.0, 0.0, 1)])
    for pulled_at, bus_count in ((0, 3), (120, 2), (60, 5)):
        tables.add(
            "arrivals",
            [
                make_arrival_row(pulled_at, f"V{pulled_at + bus}", "A", 5)
                for bus in range(bus_count)
            ],
        )
        stream.run(inputs.stream("arrivals"))
    assert collect_rows(stream.result(), "pulled_at", "buses_approaching") == [
        (timestamp_at(120), 2)
    ]
    assert stream.density.last_commit().version == 2


def test_message_log_stays_active_and_preserves_corrupt_payload_bytes(
    spark, tables, output
):
    # The first payload is synthetic and deliberately invalid UTF-8.
    tables.add(
        "run_messages",
        [(1, "t", timestamp_at(0), b"\xff"), (2, "t", timestamp_at(0), b"ok")],
    )
    message_log = MessageLog(spark, output)
    query = message_log.start(Tables(spark, tables.path).stream("run_messages"))
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(0.2)
        assert_same_rows(
            message_log.result(),
            [(1, 1, None, b"\xff"), (2, 2, "Received message: ok", None)],
        )
        assert query.isActive
    finally:
        query.stop()


def test_discovery_skips_added_stops_and_retries_failed_lookups_with_backoff(
    spark, tables, output
):
    tables.add(
        "stop_responses",
        [make_stop_response_row(1, "B"), (2, "C", timestamp_at(0), 429, None)],
    )
    lookup_calls = []

    def spy_lookup(ids_df):
        lookup_calls.append(sorted(stop for stop, in ids_df.collect()))
        return landed_lookup(Tables(spark, tables.path)["stop_responses"])(ids_df)

    for pulled_at, stops in (
        (0, "BBC"),
        (299, "BC"),
        (300, "CD"),
        (899, "C"),
        (900, "BC"),
    ):
        tables.add(
            "arrivals", [make_arrival_row(pulled_at, "V", stop, 5) for stop in stops]
        )
        added_df = discover_stops_stream(spark, tables.path, output, lookup=spy_lookup)
    assert lookup_calls == [["B", "C"], ["D"], ["C"], ["C"]] and collect_rows(
        added_df, "naptan_id"
    ) == [("B",)]
    expected_failures = [
        ("C", timestamp_at(0), 429),
        ("D", timestamp_at(300), None),
        ("C", timestamp_at(300), 429),
        ("C", timestamp_at(900), 429),
    ]
    assert_same_rows(read_published(spark, f"{output}/failures"), expected_failures)


def test_new_stops_join_or_create_clusters_with_stable_ids(spark, tables, output):
    tables.add(
        "clustered_stops",
        [
            ("A", None, 51.5, 0.0, 4),
            ("B", None, 51.501, 0.0, 4),
            ("C", None, 52.0, 0.0, 9),
        ],
    )
    batches = [
        [
            ("A", 51.5, 10),
            ("near", 51.502, 10),
            ("far1", 54.0, 10),
            ("far2", 54.001, 10),
            ("broken", None, 10),
        ],
        [
            ("far3", 54.002, 20),
            ("B", 52.001, 20),
            ("A", 40.0, 5),
            ("further", 57.0, 20),
        ],
    ]
    for batch in batches:
        tables.add(
            "stops",
            [
                (stop, None, latitude, 0.0, timestamp_at(added_at))
                for stop, latitude, added_at in batch
            ],
        )
        assignments_df = incremental_recluster_stream(spark, tables.path, output)
        delete_last_checkpoint_commit(output)
    expected = [
        ("A", 4, "stored"),
        ("near", 4, "joined"),
        ("B", 9, "joined"),
        ("C", 9, "stored"),
    ]
    expected += [
        ("far1", 10, "founded"),
        ("far2", 10, "founded"),
        ("far3", 10, "joined"),
        ("further", 11, "founded"),
    ]
    assert_same_rows(
        assignments_df.select("naptan_id", "cluster_id", "origin"), expected
    )


def test_cluster_ids_are_not_reused_and_no_op_batch_skips_write(spark, tables, output):
    tables.add(
        "clustered_stops", [("A", None, 51.5, 0.0, 4), ("lost", None, None, None, 5)]
    )
    batches = [("B", 57.0, 10), ("B", 51.501, 20), ("B", 57.0, 15), ("C", 60.0, 30)]
    cluster_ids = []
    for stop, latitude, added_at in batches:
        tables.add("stops", [(stop, None, latitude, 0.0, timestamp_at(added_at))])
        assignments_df = incremental_recluster_stream(spark, tables.path, output)
        cluster_ids.append(
            dict(collect_rows(assignments_df, "naptan_id", "cluster_id"))[stop]
        )
    assert (
        cluster_ids == [6, 4, 4, 7]
        and len(list(Path(output, "areas", "data").iterdir())) == 3
    )


def test_batch_rewrites_only_source_and_target_cluster_id_partitions(
    spark, tables, output
):
    stored_stops = [
        ("A", 51.0, 4),
        ("mover", 52.0, 1004),
        ("C", 53.0, 2004),
        ("D", 54.0, 3004),
    ]
    tables.add(
        "clustered_stops",
        [
            (stop, None, latitude, 0.0, cluster_id)
            for stop, latitude, cluster_id in stored_stops
        ],
    )
    files = []
    for stop, latitude, added_at in [("new", 51.001, 10), ("mover", 53.001, 20)]:
        tables.add("stops", [(stop, None, latitude, 0.0, timestamp_at(added_at))])
        assignments_df = incremental_recluster_stream(spark, tables.path, output)
        files.append(set(assignments_df.inputFiles()))
    expected = [("A", 4), ("new", 4), ("mover", 2004), ("C", 2004), ("D", 3004)]
    assert_same_rows(assignments_df.select("naptan_id", "cluster_id"), expected)
    assert [len(files[0]), len(files[0] & files[1]), len(files[1] - files[0])] == [
        4,
        2,
        1,
    ]
