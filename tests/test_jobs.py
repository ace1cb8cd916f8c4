"""Tests for batch job outputs, idempotency and failure recovery."""

import json
from pathlib import Path
from urllib.parse import unquote

import pytest

from stopwise.functions.clock import to_micros
from stopwise.jobs import catalogue, discovery, enrichment
from stopwise.jobs.clustering import cluster_stops_job
from stopwise.jobs.feed_to_map import feed_to_map_job
from stopwise.jobs.network import stop_call_log_job, stop_position_check_job
from stopwise.jobs.refresh import current_map, refresh_cycle_job
from stopwise.operators.sizing import BROADCAST_SETTING
from stopwise.plans.density import density_dashboard_job, density_history
from stopwise.plans.feed import parse_feed_responses
from stopwise.sources import published
from stopwise.sources.files import Location
from stopwise.sources.lookup import http_lookup
from stopwise.sources.published import PublishedTable, PublishError, read_published
from stopwise.sources.snapshots import read_latest
from stopwise.sources.tables import Tables
from tests.brute_force import distances_km
from tests.support import (
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    make_feed_response_row,
    collect_rows,
    make_stop_response_row,
)

CSV_HEADER = "naptanId,commonName,latitude,longitud"


def read_csv_files(directory: str) -> dict[str, list[str]]:
    """Return the lines of each CSV file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_text().splitlines()
        for path in Path(directory).rglob("*.csv")
    }


def inject_commit_failure(monkeypatch, table_name: str, from_version: int = 1) -> None:
    """Make commits to the named table fail with a storage error, starting at `from_version`."""
    original_promote = PublishedTable._promote

    def failing_promote(self, commit):
        if self.root.endswith(table_name) and commit.version >= from_version:
            raise OSError("storage is away")
        original_promote(self, commit)

    monkeypatch.setattr(PublishedTable, "_promote", failing_promote)
    monkeypatch.setattr(published, "FIRST_RETRY_SECONDS", 0)


def inject_promotion_failure(monkeypatch) -> None:
    """Make moving a staged snapshot to its final path fail with a storage error."""
    original_move = Location.move_to

    def failing_move(source, target):
        if "/staging/" in str(source._path):
            raise OSError("storage is away")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", failing_move)
    monkeypatch.setattr(published, "FIRST_RETRY_SECONDS", 0)


def write_feed_response(feed_dir: Path, pull_offset: int, *predictions: tuple) -> None:
    response_path = (
        feed_dir
        / f"snapshot_id={to_micros(timestamp_at(pull_offset)) // 10**6}"
        / "page.json"
    )
    response_path.parent.mkdir(parents=True)
    response_path.write_text(make_feed_response_row(0, pull_offset, *predictions)[-1])


@pytest.fixture
def town(tables):
    tables.add("clustered_stops", [("A", "Mill", 51.5, -0.1, 7)])
    tables.add("stops", [("A", "Mill", 51.5, -0.1, timestamp_at(0))])
    return tables


def test_failed_and_empty_pulls_do_not_replace_latest_snapshot(spark, town, output):
    responses = [
        make_feed_response_row(1, 0, ("V1", "A", 5)),
        make_feed_response_row(2, 60, ("V2", "A", 5)),
        make_feed_response_row(3, 120),
    ]
    town.add(
        "feed_responses",
        [
            *responses,
            (4, timestamp_at(180), timestamp_at(181), 503, "resting"),
            (5, timestamp_at(60), timestamp_at(61), 200, "[{"),
        ],
    )
    for _ in range(2):
        enrichment.enrich_feed_job(spark, town.path, output)
    snapshots = enrichment.csv_snapshots(spark, output)
    assert snapshots.read().count() == 2
    assert collect_rows(read_latest(snapshots)) == [
        (
            timestamp_at(60),
            "V2",
            "A",
            "1",
            timestamp_at(60),
            5,
            51.5,
            -0.1,
            7,
            timestamp_at(3660),
        )
    ]
    outcomes_df = read_published(spark, f"{output}/outcomes").orderBy("pulled_at")
    assert (
        collect_rows(outcomes_df, "outcome")
        == [("published",)] * 4 + [("empty",)] * 2 + [("failed",)] * 2
    )
    rejected_df = read_published(spark, f"{output}/rejected_responses").select(
        "verdict", "body"
    )
    assert_same_rows(rejected_df, [("failed", "resting"), ("malformed", "[{")])


def test_failed_publish_is_recorded_and_exposes_no_rows(
    spark, town, output, monkeypatch
):
    town.add("feed_responses", [make_feed_response_row(1, 0, ("V1", "A", 5))])
    inject_commit_failure(monkeypatch, "snapshots")
    with pytest.raises(PublishError):
        enrichment.enrich_feed_job(spark, town.path, output)
    assert enrichment.csv_snapshots(spark, output).read().isEmpty()
    assert collect_rows(read_published(spark, f"{output}/outcomes"), "outcome") == [
        ("failed",)
    ]


def test_backfill_resumes_and_reprocesses_selected_snapshots(
    spark, town, output, monkeypatch
):
    town.add(
        "arrivals",
        [
            make_arrival_row(pull_offset, "first", "A", 5)
            for pull_offset in (0, 60, 120)
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        inject_commit_failure(patch, "history", from_version=2)
        enrichment.enrich_arrival_history(
            spark, town.path, output, snapshots_per_commit=2
        )
    assert read_published(spark, f"{output}/history").count() == 2

    town.add(
        "arrivals",
        [make_arrival_row(pull_offset, "late", "A", 5) for pull_offset in (0, 60)],
    )
    history_df = enrichment.enrich_arrival_history(
        spark, town.path, output, redo=[timestamp_at(0)]
    )
    expected = [
        (timestamp_at(0), "first"),
        (timestamp_at(0), "late"),
        (timestamp_at(60), "first"),
        (timestamp_at(120), "first"),
    ]
    assert_same_rows(history_df.select("pulled_at", "vehicle_id"), expected)


def test_export_moves_staged_files_and_recovers_from_failed_promotion(
    spark, town, output, monkeypatch
):
    town.add(
        "arrivals",
        [make_arrival_row(0.5, "V1", "A", 5), make_arrival_row(60, "V2", "A", 5)],
    )
    town.add("snapshot_runs", [(1, timestamp_at(0.5), "published", None)])
    enrichment.export_latest_snapshot(spark, town.path, output)
    lines = {
        line
        for file_lines in read_csv_files(f"{output}/latest").values()
        for line in file_lines
    }
    header = (
        "vehicle_id,naptan_id,time_to_station,latitude,longitude,cluster_id,pull_time"
    )
    assert lines == {header, "V1,A,5,51.5,-0.1,7,2025-10-23 08:00:00"}
    assert Location(spark, f"{output}/staging").children() == []

    town.add("snapshot_runs", [(2, timestamp_at(60), "published", None)])
    plain_reader = spark.read.options(header=True, recursiveFileLookup=True)
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        inject_promotion_failure(patch)
        enrichment.export_latest_snapshot(spark, town.path, output)
    assert collect_rows(plain_reader.csv(f"{output}/latest"), "vehicle_id") == [("V1",)]
    enrichment.export_latest_snapshot(spark, town.path, output)
    assert collect_rows(plain_reader.csv(f"{output}/latest"), "vehicle_id") == [("V2",)]


def test_backfill_with_shuffle_join_writes_one_file_per_small_snapshot(
    spark, tables, output
):
    tables.add(
        "clustered_stops", [(f"S{stop}", None, 51.5, 0.0, 1) for stop in range(50)]
    )
    for stops in (range(25), range(25, 50)):
        tables.add(
            "arrivals",
            [
                make_arrival_row(60 * pull, "V", f"S{stop}", 5)
                for pull in range(6)
                for stop in stops
            ],
        )
    spark.conf.set(BROADCAST_SETTING, "0")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        history_df = enrichment.enrich_arrival_history(spark, tables.path, output)
    finally:
        spark.conf.unset(BROADCAST_SETTING)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (history_df.count(), len(history_df.inputFiles())) == (300, 6)


def test_dashboard_reads_snapshots_published_from_feed_files(
    spark, town, output, tmp_path
):
    write_feed_response(tmp_path / "feed", 0, ("V1", "A", 5))
    write_feed_response(tmp_path / "feed", 60, ("V2", "A", 5), ("", "A", 5))
    assert parse_feed_responses(spark, town.path, str(tmp_path / "feed")).count() == 3
    enrichment.enrich_feed_job(spark, town.path, output, str(tmp_path / "feed"))
    dashboard_df = density_dashboard_job(
        spark, "no tables", snapshots=f"{output}/csv_snapshots"
    )
    assert collect_rows(dashboard_df) == [
        (7, 2, 51.5, -0.1, 0.0, [0, 0, 255, 180], "2025-10-23 08:01:00")
    ]


def test_refresh_cycle_recovers_from_failed_promotion_without_duplicates(
    spark, town, output, tmp_path, monkeypatch
):
    feed_dir = tmp_path / "feed"
    write_feed_response(feed_dir, 60, ("V1", "A", 60), ("V2", "A", 61), ("", "A", 5))
    refresh_cycle_job(spark, town.path, output, str(feed_dir))
    write_feed_response(feed_dir, 0, ("late", "A", 5))
    write_feed_response(feed_dir, 120, ("V3", "A", 601))
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        inject_promotion_failure(patch)
        refresh_cycle_job(spark, town.path, output, str(feed_dir))
    assert collect_rows(current_map(spark, output, minutes=1), "buses_approaching") == [
        (1,)
    ]

    maps_df = refresh_cycle_job(spark, town.path, output, str(feed_dir))
    first_map_values = (2, "2025-10-23 08:01:00")
    expected = [
        (1, timestamp_at(60), "published", *first_map_values),
        (2, timestamp_at(0), "late", *first_map_values),
        (3, timestamp_at(120), "published", None, None),
    ]
    assert_same_rows(
        maps_df.select(
            "cycle_no", "pulled_at", "outcome", "buses_approaching", "last_updated"
        ),
        expected,
    )
    cycles_df = read_published(spark, f"{output}/cycles").select("cycle_no", "outcome")
    assert_same_rows(
        cycles_df, [(1, "published"), (2, "late"), (3, "failed"), (3, "published")]
    )
    assert collect_rows(
        spark.read.csv(f"{output}/latest", header=True), "vehicle_id"
    ) == [("V3",)]


def test_bulk_discovery_sends_one_request_per_batch_and_continues_after_failure(
    spark, tables, output, tmp_path
):
    tables.add(
        "arrivals", [make_arrival_row(0, "V", f"S{stop:02d}", 5) for stop in range(45)]
    )
    request_log = tmp_path / "requests.log"

    # Return null for S41, and omit the first entry of the response to the batch that starts with S20.
    def fake_transport(url):
        ids = unquote(url.rpartition("/")[2]).split(",")
        with request_log.open("a") as log_file:
            log_file.write(f"{len(ids)}\n")
        return 200, json.dumps(
            [
                None if stop == "S41" else {"commonName": stop}
                for stop in ids[ids[0] == "S20" :]
            ]
        )

    lookup = http_lookup(
        "https://stops.invalid/{id}", fake_transport, seconds_per_request=0
    )
    outcomes = (
        ["stored"] * 20 + ["failed"] * 20 + ["stored", "missing"] + ["stored"] * 3
    )
    expected = [
        (
            f"S{stop:02d}",
            stop // 20,
            stop % 20 + 1,
            outcome,
            f"S{stop:02d}" if outcome == "stored" else None,
            None,
            None,
        )
        for stop, outcome in enumerate(outcomes)
    ]
    assert_same_rows(
        discovery.bulk_discovery_job(spark, tables.path, output, lookup), expected
    )
    assert sorted(request_log.read_text().split()) == ["20", "20", "5"]
    assert read_published(spark, f"{output}/failures").count() == 21
    assert (
        discovery.bulk_discovery_job(spark, tables.path, output, lookup).count() == 21
    )
    assert sum(map(len, read_csv_files(output).values())) == 24


def test_stop_call_log_splits_calls_on_eta_jumps_and_is_idempotent(
    spark, tables, output
):
    predictions = [
        (3480, 300),
        (3480, 400),
        (3540.5, 299),
        (3660, 299),
        (3720, 119),
        (3780, 180),
        (3800, 39),
        (3840, 1801),
    ]
    tables.add(
        "arrivals",
        [
            make_arrival_row(pull_offset, "V", "A", eta_seconds, line=str(eta_seconds))
            for pull_offset, eta_seconds in predictions
        ]
        * 2,
    )
    stop_call_log_job(spark, tables.path, output)
    expected = [
        (
            "V",
            "A",
            timestamp_at(3480),
            timestamp_at(3720),
            4,
            "119",
            timestamp_at(3839),
            119,
            59.0,
        ),
        (
            "V",
            "A",
            timestamp_at(3780),
            timestamp_at(3780),
            1,
            "180",
            timestamp_at(3960),
            180,
            0.0,
        ),
        (
            "V",
            "A",
            timestamp_at(3800),
            timestamp_at(3800),
            1,
            "39",
            timestamp_at(3839),
            39,
            0.0,
        ),
    ]
    assert_same_rows(stop_call_log_job(spark, tables.path, output), expected)


def test_suspect_and_missing_stop_positions_are_estimated_from_neighbours(
    spark, tables, output
):
    latitudes = {
        "A": 51.500,
        "B": 51.502,
        "C": 40.0,
        "D": 51.508,
        "E": 51.510,
        "G": 51.514,
        "Y": 52.0,
    }
    tables.add(
        "stops",
        [
            (stop, None, latitude, 0.0, timestamp_at(0))
            for stop, latitude in latitudes.items()
        ],
    )
    itinerary = zip("ABCDEFG", (0, 60, 120, 240, 300, 360, 420))
    tables.add(
        "arrivals",
        [
            *(make_arrival_row(0, "V", *stop_call) for stop_call in itinerary),
            make_arrival_row(0, "W", "X", 1),
            make_arrival_row(0, "W", "Y", 2),
        ],
    )
    verdicts = dict(
        collect_rows(
            stop_position_check_job(spark, tables.path, output), "naptan_id", "verdict"
        )
    )
    assert [stop for stop in sorted(verdicts) if verdicts[stop] == "plausible"] == [
        *"ABDE"
    ]
    assert verdicts["G"] == verdicts["Y"] == "unchecked"
    review_df = read_published(spark, f"{output}/positions_to_review")
    expected = [
        ("C", 2, "suspect", 51.504),
        ("F", 2, "unplaced", 51.512),
        ("X", 1, "unplaced", 52.0),
    ]
    assert_same_rows(
        review_df.select("naptan_id", "neighbours", "verdict", "estimated_latitude"),
        expected,
    )


def test_most_plausible_sample_stops_are_near_their_estimated_position(
    spark, sample_dir
):
    rows = stop_position_check_job(spark, sample_dir).collect()
    assert all(
        (row.neighbours == 0) == (row.estimated_latitude is None) for row in rows
    )
    errors_km = [
        distances_km([row[1:3]], [row[-2:]]).item()
        for row in rows
        if row.verdict == "plausible"
    ]
    assert sum(error_km <= 0.35 for error_km in errors_km) >= 0.8 * len(errors_km)


def test_audit_quarantines_invalid_responses_with_their_bodies(spark, tables, output):
    invalid_responses = [
        (2, timestamp_at(0), timestamp_at(1), None, None),
        (3, timestamp_at(0), timestamp_at(1), 200, "{}"),
    ]
    tables.add(
        "feed_responses",
        [make_feed_response_row(1, 0, ("V", "A", 5)), *invalid_responses],
    )
    enrichment.feed_response_audit(spark, tables.path, output)
    quarantine_df = read_published(spark, f"{output}/quarantine")
    assert_same_rows(
        quarantine_df.select("response_id", "body"), [(2, None), (3, "{}")]
    )


def test_discovery_processes_backlog_across_runs(spark, town, output):
    town.add(
        "arrivals",
        [
            make_arrival_row(300, "V", stop, 5)
            for stop in ("A", "B", "C", "D", "null", None)
        ],
    )
    town.add(
        "stop_responses",
        [
            (1, "B", timestamp_at(0), 404, None),
            make_stop_response_row(2, "C"),
            make_stop_response_row(3, "D"),
        ],
    )
    runs = [
        collect_rows(discovery.discover_stops_job(spark, town.path, output, cap=2))
        for _ in range(3)
    ]
    assert [sorted(row[:2] for row in run) for run in runs] == [
        [("B", 0), ("C", 0)],
        [("B", 1), ("D", 0)],
        [("B", 2)],
    ]
    files = read_csv_files(f"{output}/discovered_stops")
    assert {str(Path(name).parent) for name in files} == {
        "year=2025/month=10/day=23/hour=07/minute=05"
    }
    assert sorted(files.values()) == [
        [CSV_HEADER, "C,Stop C,51.5,-0.1"],
        [CSV_HEADER, "D,Stop D,51.5,-0.1"],
    ]
    assert (
        collect_rows(read_published(spark, f"{output}/failures"))
        == [("B", timestamp_at(300), 404)] * 3
    )


def test_discovery_writes_nothing_without_new_stop_ids(spark, town, output):
    town.add("arrivals", [make_arrival_row(0, "V", "A", 5)])
    assert discovery.discover_stops_job(spark, town.path, output).isEmpty()
    assert not Path(output).exists()


def test_catalogue_topup_is_idempotent(spark, tables, output):
    new_stop_ids = ["B", "", "naptanId"]
    tables.add(
        "stop_files", [(1, "flat/a.csv", timestamp_at(0), f'{CSV_HEADER}\n"A",short\n')]
    )
    tables.add(
        "feed_responses",
        [
            make_feed_response_row(
                1, 0, *(("V", stop, 5) for stop in ["A", "lost", *new_stop_ids])
            )
        ],
    )
    tables.add(
        "stop_responses",
        [
            make_stop_response_row(i, stop)
            for i, stop in enumerate(["A", *new_stop_ids])
        ],
    )
    appended_df = discovery.flat_catalogue_topup_job(spark, tables.path, output)
    assert_same_rows(
        appended_df.select("naptan_id"), [(stop,) for stop in new_stop_ids]
    )
    files = read_csv_files(output)
    assert sum(map(len, files.values())) == len(new_stop_ids)
    assert collect_rows(read_published(spark, f"{output}/failures"), "naptan_id") == [
        ("lost",)
    ]
    assert discovery.flat_catalogue_topup_job(spark, tables.path, output).isEmpty()
    assert read_csv_files(output) == files


def test_bulk_lookup_appends_valid_responses_and_rejects_length_mismatches(
    spark, tables, output
):
    body = json.dumps(
        [{"naptanId": "other", "commonName": "Mill", "lat": 1, "lon": 2}, None]
    )
    tables.add(
        "bulk_responses",
        [
            (n, ids, timestamp_at(0), 200, body)
            for n, ids in enumerate(["A,B", "A,C", "A,B,C"])
        ],
    )
    discovery.bulk_lookup_job(spark, tables.path, output)
    assert sum(read_csv_files(output).values(), []) == ["A,Mill,1.0,2.0"] * 2
    rejected_df = read_published(spark, f"{output}/rejected_requests")
    assert collect_rows(rejected_df, "naptan_ids", "http_status") == [("A,B,C", 200)]


def test_batches_in_same_minute_partition_do_not_overwrite_each_other(
    spark, town, output
):
    counts = [
        catalogue.write_stops_partitioned(spark, town.path, output).count()
        for _ in range(2)
    ]
    assert counts == [1, 2] and all(
        lines[0] == CSV_HEADER for lines in read_csv_files(output).values()
    )


def test_catalogue_bootstrap_is_idempotent(spark, tables, output):
    tables.add(
        "stops",
        [
            (stop, "Mill", 1.0, 2.0, timestamp_at(0))
            for stop in ("A", "A", "B", None, "naptanId")
        ],
    )
    for _ in range(2):
        loaded_df = catalogue.catalogue_bootstrap_job(spark, tables.path, output)
        assert_same_rows(loaded_df.select("naptan_id"), [("B",), (None,)])


def test_catalogue_round_trips_through_csv_directory(spark, town, output):
    catalogue.write_stops_partitioned(spark, town.path, output)
    records_df = catalogue.read_stop_files(
        spark, town.path, output, csv_folder=f"{output}/catalogue"
    )
    assert collect_rows(records_df.drop("file_id")) == [
        ("A", "Mill", 51.5, -0.1, timestamp_at(0))
    ]
    assert read_published(spark, f"{output}/rejected_records").isEmpty()


def test_catalogue_upsert_is_idempotent(spark, town, output):
    town.add(
        "stop_files",
        [(1, "a.csv", timestamp_at(9), "A,Quay,51.5,-0.1\nB,Barn,1,2\nC,Lost,tbc,2")],
    )
    town.add("stop_files", [(2, "b.csv", timestamp_at(-9), "A,Old,1,2")])
    for _ in range(2):
        changes_df = catalogue.upsert_stop_catalogue(spark, town.path, output).select(
            "naptan_id", "change"
        )
        assert_same_rows(changes_df, [("A", "updated"), ("B", "inserted")])
        stored_df = read_published(spark, f"{output}/current_stops")
        assert_same_rows(
            stored_df,
            [
                ("A", "Quay", 51.5, -0.1, timestamp_at(9)),
                ("B", "Barn", 1.0, 2.0, timestamp_at(9)),
            ],
        )
    assert collect_rows(
        read_published(spark, f"{output}/unusable_rows"), "naptan_id", "file_id"
    ) == [("C", 1)]


def test_feed_to_map_pipeline_recovers_from_failure_without_duplicates(
    spark, town, output, monkeypatch
):
    latest_nonempty_response = make_feed_response_row(
        2, 60, ("V1", "A", 5), ("V2", "near", 5), ("V2", "far", 5), ("V3", "lost", 5)
    )
    town.add(
        "feed_responses",
        [
            make_feed_response_row(1, 0, ("V9", "old", 5)),
            latest_nonempty_response,
            make_feed_response_row(3, 120),
        ],
    )
    stop_responses = [
        make_stop_response_row(1, "near", 51.502),
        make_stop_response_row(2, "far", 53.0),
        make_stop_response_row(3, "old", 53.001),
    ]
    town.add("stop_responses", stop_responses)
    with monkeypatch.context() as patch, pytest.raises(PublishError):
        inject_commit_failure(patch, "snapshots")
        feed_to_map_job(spark, town.path, output)
    expected = [
        (timestamp_at(60), "A", 2, 0, 2, 51.501, -0.1, 1.0, [255, 0, 0, 180]),
        (timestamp_at(60), "far", 2, 1, 1, 53.0, -0.1, 0.0, [0, 0, 255, 180]),
    ]
    assert_same_rows(feed_to_map_job(spark, town.path, output), expected)
    output_tables = ("extended_stops", "clustered_stops", "snapshots")
    row_counts = [
        read_published(spark, f"{output}/{name}").count() for name in output_tables
    ]
    assert row_counts == [4, 4, 3]


def test_outputs_written_to_input_directory_are_read_by_downstream_jobs(spark, town):
    town.add("arrivals", [make_arrival_row(0, "V", stop, 5) for stop in ("A", "far")])
    town.add("stop_responses", [make_stop_response_row(1, "far", 53.0)])
    discovery.discover_stops_job(spark, town.path, output=town.path)
    assert collect_rows(
        Tables(spark, town.path)["stops"].where("naptan_id = 'far'"), "added_at"
    ) == [(timestamp_at(0),)]
    cluster_stops_job(spark, town.path, output=town.path)
    assert_same_rows(
        density_history(spark, town.path).select("cluster_id", "latitude"),
        [(0, 51.5), (1, 53.0)],
    )
