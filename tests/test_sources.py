import math
import time
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from stopwise.functions.clock import utc_timestamp_literal
from stopwise.operators.discovery import fetch_stops
from stopwise.plans.density import density_dashboard_job
from stopwise.sources import published, stop_csv
from stopwise.sources.feed import FeedFolder, parse_predictions
from stopwise.sources.files import CSV_WITH_HEADER, FileFormat, Location
from stopwise.sources.lookup import http_lookup
from stopwise.sources.published import (
    PublishedTable,
    PublishError,
    publish,
    read_published,
)
from stopwise.sources.schemas import INPUT_TABLE_SCHEMAS, STOP_SCHEMA, STOP_COLUMNS
from stopwise.sources.snapshots import LandedHistory
from stopwise.sources.tables import Tables
from stopwise.sources.workspace import resolve_output_folder, get_shared_folder
from tests.support import (
    InputTables,
    make_arrival_row,
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_rows,
)

KEY_VALUE_SCHEMA = "k BIGINT, v STRING"


def test_partitions_are_replaced_appended_and_emptied_independently(spark, output):
    table = PublishedTable(spark, output, KEY_VALUE_SCHEMA, col("k"))
    assert collect_rows(table.read()) == []
    table.replace(create_df(spark, [(1, "a"), (2, "b"), (3, "c")], KEY_VALUE_SCHEMA))
    table.replace_partitions(create_df(spark, [(2, "B")], KEY_VALUE_SCHEMA), [2, 3])
    table.append(create_df(spark, [(1, "a"), (-4, "d")], KEY_VALUE_SCHEMA))
    assert_same_rows(
        read_published(spark, output), [(1, "a"), (1, "a"), (2, "B"), (-4, "d")]
    )
    assert table.keys() == [-4, 1, 2, 3]
    assert collect_rows(table.read([2, 3, 9])) == [(2, "B")]


def test_write_does_not_list_commits_or_rewrite_history(spark, output, monkeypatch):
    table = PublishedTable(spark, output, KEY_VALUE_SCHEMA, col("k"), keys_per_page=2)
    table.replace(
        create_df(spark, [(key, "old") for key in range(9)], KEY_VALUE_SCHEMA)
    )
    original_children = Location.children
    listed_paths = []
    monkeypatch.setattr(
        Location,
        "children",
        lambda folder: listed_paths.append(str(folder._path))
        or original_children(folder),
    )
    table.append(create_df(spark, [(9, "new")], KEY_VALUE_SCHEMA))
    assert list(table.last_commit().folders) == [8, 9] and not any(
        path.endswith("commits") for path in listed_paths
    )
    assert (table.keys(since=7), table.last_key(), table.last_key(before=8)) == (
        [7, 8, 9],
        9,
        7,
    )
    assert table.read().count() == 10 and table.unused_paths() == []
    for stale_version_hint in ("1", ""):
        Location(spark, f"{output}/version").write_text(
            stale_version_hint, replace=True
        )
        assert table.last_commit().version == 2


def test_repeated_appends_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(published, "APPENDS_PER_MERGE", 2)
    table = PublishedTable(spark, output, KEY_VALUE_SCHEMA)
    folder_counts = []
    for key in range(8):
        table.append(create_df(spark, [(key, "x")], KEY_VALUE_SCHEMA))
        folder_counts.append(len(table.folders()[0]))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1] and sorted(
        collect_rows(table.read(), "k")
    ) == [(key,) for key in range(8)]


def test_readers_have_snapshot_isolation(spark, output):
    old_version_df = publish(
        create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), output
    ).read()
    table = publish(create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA), output)
    assert (collect_rows(old_version_df), collect_rows(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )
    assert [Path(path).parent.name for path in table.unused_paths()] == [
        "data",
        "commits",
    ]


def test_failed_write_leaves_table_unchanged(spark, output):
    table = publish(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), output)
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).selectExpr(
                "id AS k", "IF(id = 3, raise_error('disk full'), 'new') AS v"
            )
        )
    assert collect_rows(table.read()) == [(1, "old")]


def test_append_is_idempotent_for_replayed_batch(spark, output):
    table = PublishedTable(spark, output, KEY_VALUE_SCHEMA)
    for batch_id in (0, 0, 1, 1):
        table.append(create_df(spark, [(batch_id, "x")], KEY_VALUE_SCHEMA), batch_id)
    assert_same_rows(table.read(), [(0, "x"), (1, "x")])
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.append(create_df(spark, [(2, "x")], KEY_VALUE_SCHEMA), 0)


@pytest.mark.parametrize("outages, expected", [(4, "new"), (5, "old")])
def test_publish_makes_up_to_five_attempts(
    spark, output, monkeypatch, outages, expected
):
    table = publish(create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA), output)
    original_move, attempts = Location.move_to, []

    def flaky_move(source, target):
        attempts.append(target)
        if len(attempts) <= outages:
            raise OSError("storage is away")
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", flaky_move)
    monkeypatch.setattr(published, "FIRST_RETRY_SECONDS", 0)
    if expected == "old":
        with pytest.raises(PublishError):
            table.replace(create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA))
    else:
        table.replace(create_df(spark, [(1, "new")], KEY_VALUE_SCHEMA))
    assert len(attempts) == 5 and collect_rows(table.read()) == [(1, expected)]


@pytest.mark.parametrize(
    "file_format",
    [CSV_WITH_HEADER, FileFormat("json"), FileFormat("orc")],
    ids=lambda f: f.name,
)
def test_reads_input_tables_in_non_parquet_formats(spark, output, file_format):
    stops = [("A", 'The "Mill"', 51.5, -0.1, timestamp_at(0.25))]
    file_format.writer(create_df(spark, stops, INPUT_TABLE_SCHEMAS["stops"])).save(
        f"{output}/stops.{file_format.name}"
    )
    assert (
        collect_rows(
            Tables(spark, output, file_format)["stops"], *STOP_COLUMNS, "added_at"
        )
        == stops
    )


def test_default_output_folder_is_under_checkpoint_dir(spark):
    assert resolve_output_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("flat", [False, True])
def test_catalogue_csv_round_trip(spark, output, flat):
    names = [
        'a,"b"',
        "back\\",
        '\\"',
        " padded ",
        "null",
        "#hash",
        "two\nlines",
        "cr\r\nlf",
        "\r",
        '""',
        "\t",
    ]
    names += ["駅 \U0001f68f"]
    stops = [(name, name, 51.123456789012345, -1e-7) for name in names] + [
        (None,) * 4,
        ("x", None, math.nan, math.inf),
    ]
    if flat:
        stop_csv.append_flat(create_df(spark, stops, STOP_SCHEMA), output)
    else:
        stop_csv.append_partitioned(
            create_df(spark, stops, STOP_SCHEMA),
            output,
            utc_timestamp_literal(datetime(2025, 3, 9, 2, 5)),
        )
    partition_path = None if flat else "year=2025/month=03/day=09/hour=02/minute=05"
    assert_same_rows(
        stop_csv.read_catalogue(spark, output, flat),
        [(*stop, partition_path) for stop in stops],
    )


def test_parses_catalogue_files_and_rejects_malformed_records(spark, tmp_path):
    # Synthetic test data with deliberately malformed records.
    header = "naptanId,commonName,latitude,longitud\r\n"
    files = {
        "year=2025/month=09/day=05/hour=14/minute=01/a.csv": f'{header}A,"x, ""y""",1.5,tbc\r\n\r\n{header}B,short\r\n',
        "flat/b.csv": 'null,,1,2\nC,"open,1,2',
        "flat/header_only.csv": header,
        "flat/empty.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    lines_df = stop_csv.read_csv_lines(spark, str(tmp_path))
    expected = [
        ("A", 'x, "y"', 1.5, None, datetime(2025, 9, 5, 14, 1)),
        ("null", None, 1.0, 2.0, None),
    ]
    assert_same_rows(
        stop_csv.parse_stop_records(lines_df).select(*STOP_COLUMNS, "batch_minute"),
        expected,
    )
    rejected = {
        (Path(row.file_path).name, row.reason)
        for row in stop_csv.rejected_records(lines_df).collect()
    }
    assert rejected == {
        ("a.csv", "wrong number of fields"),
        ("b.csv", "broken quoting"),
    }


def test_reads_feed_files_partitioned_by_snapshot(spark, tmp_path):
    pages = {
        "60/a": '[{"vehicleId": "V1"},\n {"vehicleId": "V2"}]',
        "60/cut": '[{"vehicleId": "V9"},',
        "120/a": "[{}]",
    }
    for name, text in pages.items():
        page_path = tmp_path / f"snapshot_id={name}.json"
        page_path.parent.mkdir(exist_ok=True)
        page_path.write_text(text)
    predictions_df = parse_predictions(FeedFolder(spark, str(tmp_path)).responses())
    first_pull = datetime(1970, 1, 1, 0, 1)
    second_pull = datetime(1970, 1, 1, 0, 2)
    expected = [(first_pull, 1, "V1"), (first_pull, 2, "V2"), (second_pull, 1, None)]
    assert_same_rows(
        predictions_df.select("pulled_at", "item_no", "vehicle_id"), expected
    )


def test_latest_published_snapshot_skips_many_empty_runs(spark, tables):
    tables.add(
        "arrivals",
        [make_arrival_row(pull_offset, "V", "A", 1) for pull_offset in (0, 60, 9999)],
    )
    tables.add(
        "snapshot_runs",
        [(n, timestamp_at(60 * n), "published", None) for n in range(40)],
    )
    assert collect_rows(
        LandedHistory(Tables(spark, tables.path)).latest_published(), "pulled_at"
    ) == [(timestamp_at(60),)]


def test_history_prunes_unneeded_files_and_indexes_each_file_once(
    spark, tmp_path, output
):
    tables = InputTables(tmp_path / "with space")
    for pull_offsets in ([0, 60], [60, 120], [180]):
        tables.add(
            "arrivals",
            [
                make_arrival_row(pull_offset, "V", "A", 1)
                for pull_offset in pull_offsets
            ],
        )
    history = LandedHistory(Tables(spark, tables.path), output)
    # Corrupt this file so that the read fails if it is opened.
    (Path(tables.path) / "arrivals.parquet" / "3.parquet").write_text("not Parquet")
    assert_same_rows(
        history.between(timestamp_at(60), timestamp_at(120)).select("pulled_at"),
        [(timestamp_at(60),), (timestamp_at(60),), (timestamp_at(120),)],
    )
    tables.add("arrivals", [make_arrival_row(240, "V", "A", 1)])
    tables.add("clustered_stops", [("A", None, 0.0, 0.0, 1)])
    tables.add("snapshot_runs", [(1, timestamp_at(240), "published", None)])
    assert collect_rows(
        density_dashboard_job(spark, tables.path, output=output), "last_updated"
    ) == [("2025-10-23 08:04:00",)]


def test_landed_responses_can_be_read_by_pull_time(spark, output):
    responses = [
        (1, timestamp_at(0), timestamp_at(1), 200, "[{},\n{}]"),
        (2, timestamp_at(0), timestamp_at(1), 200, "[{}]"),
        (3, timestamp_at(0.25), timestamp_at(1), 200, "[{}]"),
    ]
    feed = FeedFolder(spark, output)
    feed.land(
        create_df(
            spark,
            [*responses, (4, timestamp_at(9), timestamp_at(9), 503, "[{}]")],
            INPUT_TABLE_SCHEMAS["feed_responses"],
        )
    )
    for pull_offset, expected_count in ((0, 3), (0.25, 1), (9, 0)):
        assert (
            collect_rows(
                parse_predictions(feed.pull(timestamp_at(pull_offset))), "pulled_at"
            )
            == [(timestamp_at(pull_offset),)] * expected_count
        )


def test_multi_page_pull_is_written_to_one_file_and_preserves_all_bodies(spark, output):
    # The truncated and blank bodies are synthetic test data.
    bodies = [
        "",
        " ",
        '[{"a": ',
        '[{},\r\n{"é": "\\"\x00"}]',
        "[{}]",
        "[{}]",
        *(f"[{n}]" for n in range(200)),
    ]
    pages = [*((timestamp_at(0), body) for body in bodies), (timestamp_at(60), "[{}]")]
    responses = [
        (response_id, pulled_at, pulled_at, 200, body)
        for response_id, (pulled_at, body) in enumerate(pages)
    ]
    feed = FeedFolder(spark, output)
    feed.land(create_df(spark, responses, INPUT_TABLE_SCHEMAS["feed_responses"]))
    assert len(feed.pull(timestamp_at(0)).inputFiles()) == 1
    assert_same_rows(
        feed.responses().select("pulled_at", "body"),
        [*pages[:-1], (timestamp_at(60), "[{}]\n")],
    )
    assert feed.responses().select("response_id").distinct().count() == len(pages)


def test_http_lookup_requests_each_id_once_respects_rate_limit_and_handles_failures(
    spark, tmp_path
):
    request_log = tmp_path / "requests.log"

    # Stub the HTTP transport so that no network requests are made.
    def fake_transport(url):
        with request_log.open("a") as log_file:
            log_file.write(f"{time.time()} {url}\n")
        if url.endswith("down"):
            raise ConnectionError
        return (
            (404, None)
            if url.endswith("gone")
            else (200, '{"commonName": "Mill", "lat": 1, "lon": 2}')
        )

    stop_ids_df = create_df(
        spark,
        [(stop_id,) for stop_id in ("a/b c", "down", "gone", *"defgh")],
        "naptan_id STRING",
    )
    responses_df = fetch_stops(
        stop_ids_df,
        http_lookup(
            "https://stops.invalid/{id}", fake_transport, seconds_per_request=0.1
        ),
    )
    assert responses_df.where("is_good").count() == 6
    assert_same_rows(
        responses_df.where("NOT is_good").select("naptan_id", "http_status"),
        [("down", None), ("gone", 404)],
    )
    request_times, urls = zip(
        *sorted(line.split() for line in request_log.read_text().splitlines())
    )
    assert (
        len(urls) == len(set(urls)) == 8 and "https://stops.invalid/a%2Fb%20c" in urls
    )
    assert all(
        float(later) - float(earlier) >= 0.6
        for earlier, later in zip(request_times, request_times[6:])
    )
