import csv
import io
import math
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import col, concat_ws, struct

from stopwise.functions import clock, colors, geo, parsing
from tests.support import create_df


def evaluate_column(spark, column, values, data_type="STRING"):
    return [
        row[0]
        for row in create_df(spark, [(value,) for value in values], f"v {data_type}")
        .select(column)
        .collect()
    ]


def test_distance_km(spark):
    pairs = [
        (51.5, -0.1, 51.51, -0.1),
        (51.5, -0.1, 51.5, -0.09),
        (10.0, 20.0, -10.0, -160.0),
        (51.5, None, 51.5, 0.0),
    ]
    rows = (
        create_df(spark, pairs, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE")
        .select(geo.distance_km(*"abcd"))
        .collect()
    )
    assert [row[0] for row in rows[:3]] == pytest.approx(
        [1.111951, 0.692206, math.pi * 6371.0088], rel=1e-6
    )
    assert rows[3][0] is None


def test_is_invalid_position_flags_out_of_range_nan_and_null(spark):
    latitudes = [90.0, -90.0, 90.1, math.nan, math.inf, None]
    assert (
        evaluate_column(spark, geo.is_invalid_position("v", "180"), latitudes, "DOUBLE")
        == [False] * 2 + [True] * 4
    )


def test_z_order_interleaves_bits(spark):
    assert evaluate_column(
        spark, geo.z_order("v", "1"), [0, 0b11, 2**31 - 1], "BIGINT"
    ) == [1, 0b1011, int("10" * 31, 2) + 1]


def test_longitude_180_maps_to_last_tile(spark):
    assert evaluate_column(
        spark,
        geo.map_tile_columns("10", "0D", "v")["tile_x"],
        [-180.0, 0.0, 180.0],
        "DOUBLE",
    ) == [0, 512, 1023]


def test_local_time_handles_dst_overlap_and_truncates_to_seconds(spark):
    timestamps = [
        datetime(2025, 10, 26, 0, 30, 0, 999_999),
        datetime(2025, 10, 26, 1, 30),
    ]
    assert (
        evaluate_column(spark, clock.local_time("v"), timestamps, "TIMESTAMP_NTZ")
        == [datetime(2025, 10, 26, 1, 30)] * 2
    )


def test_time_arithmetic_ignores_session_time_zone_dst_gap(spark):
    timestamp = datetime(2025, 3, 9, 2, 34, 59, 500_000)
    columns = struct(
        clock.period_start("v", 5),
        clock.epoch_micros("v"),
        clock.seconds_between("TIMESTAMP_NTZ '2025-03-09 01:34:59'", "v"),
        concat_ws("/", *clock.minute_partition_columns(col("v")).values()),
        clock.utc_timestamp_literal(
            timestamp.replace(hour=3, tzinfo=timezone(timedelta(hours=1)))
        ),
    )
    expected = (
        datetime(2025, 3, 9, 2, 30),
        clock.to_micros(timestamp),
        3600.5,
        "2025/03/09/02/34",
        timestamp,
    )
    assert (
        tuple(evaluate_column(spark, columns, [timestamp], "TIMESTAMP_NTZ")[0])
        == expected
    )


def test_period_must_evenly_divide_an_hour():
    with pytest.raises(ValueError):
        clock.period_start("v", 7)


def test_parse_iso_time(spark):
    valid_texts = [
        "2025-03-09T02:30:00.1234569Z",
        "2025-03-09T03:30:00.123456+01:00",
        "2025-03-09 02:30:00.123456",
    ]
    invalid_texts = ["n/a", "2025", "now", "2025-13-01T00:00:00Z", "", None]
    expected = [datetime(2025, 3, 9, 2, 30, 0, 123_456)] * len(valid_texts) + [
        None
    ] * len(invalid_texts)
    assert (
        evaluate_column(spark, clock.parse_iso_time("v"), valid_texts + invalid_texts)
        == expected
    )


def test_density_color_ramp(spark):
    ramp = [
        [0, 0, 255, 180],
        [64, 64, 191, 180],
        [128, 128, 128, 180],
        [191, 64, 64, 180],
        [255, 0, 0, 180],
    ]
    assert (
        evaluate_column(
            spark, colors.density_color("v"), [0.0, 0.25, 0.5, 0.75, 1.0], "DOUBLE"
        )
        == ramp
    )


def test_name_colors_are_evenly_distributed(spark):
    red_values = [
        color[0]
        for color in evaluate_column(
            spark, colors.name_color("v"), [f"Stop {n}" for n in range(1000)]
        )
    ]
    assert max(map(red_values.count, red_values)) <= 20 and max(red_values) <= 254


def test_numeric_parsing(spark):
    texts = [
        "1.5",
        "-1e-06",
        " 2 ",
        ".5",
        "12.0",
        "NaN",
        "Infinity",
        "1d",
        "tbc",
        "",
        None,
    ]
    assert (
        evaluate_column(spark, parsing.number("v"), texts)
        == [1.5, -1e-06, 2.0, 0.5, 12.0] + [None] * 6
    )
    assert (
        evaluate_column(spark, parsing.parse_integer("v"), [*texts, "9" * 30])
        == [None, None, 2, None, 12] + [None] * 7
    )


def test_parse_json_array_returns_null_for_malformed_input(spark):
    # Synthetic response bodies, deliberately malformed.
    malformed = [
        '[{"a":1}] x',
        '[{"a":1}]]',
        "[],[]",
        '[{"a":1},]',
        "[{'a':1}]",
        '[{"a":NaN}]',
        '[{"a":1},{"a":2',
    ]
    malformed += ['[{"a":"\\q"}]', '{"a":1}', '"[]"', "null", "", " ", None]
    malformed += ['[{"a":1}]],"x":[1', '[]],"content":[[],[{"a":1}]', '[{"a":1}],[]]}']
    assert evaluate_column(spark, parsing.parse_json_array("v", ["a"]), malformed) == [
        None
    ] * len(malformed)


def test_parse_json_array_preserves_element_positions(spark):
    mixed_type_body = '[1,{"b":{"a":1}},"{\\"a\\":1}",null,[{"a":1}]]'
    bodies = [
        '\n[ {"a": "x\\u00e9"},\n{} ]\n',
        mixed_type_body,
        '[{"a":1,"a":2}]',
        "[]",
        '[{"a":1,"z":1,"z":2},7]',
    ]
    expected = [
        [Row(a="xé"), Row(a=None)],
        [None, Row(a=None), None, None, None],
        [Row(a="2")],
        [],
    ]
    expected += [[Row(a="1"), None]]
    assert (
        evaluate_column(spark, parsing.parse_json_array("v", ["a"]), bodies) == expected
    )


def test_parse_json_object_accepts_only_a_single_object(spark):
    bodies = [
        '{"a":1}',
        "{}",
        '[{"a":1}]',
        '{"a":1}{"a":2}',
        '{"a":1',
        '""',
        '{"a":1}],"x":[1',
    ]
    assert evaluate_column(spark, parsing.parse_json_object("v", ["a"]), bodies) == [
        Row(a="1"),
        Row(a=None),
        *[None] * 5,
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='ab ,"\\é'), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    columns = struct(
        parsing.parse_csv_fields("v"),
        parsing.first_csv_field("v"),
        parsing.is_valid_csv_record("v", 4),
    )
    parsed = evaluate_column(spark, columns, buffer.getvalue().splitlines())
    assert [tuple(row) for row in parsed] == [
        (fields, fields[0], len(fields) == 4) for fields in records
    ]


def test_long_csv_field_is_not_truncated(spark):
    long_field = 'say "hi", ' * 20_000
    assert evaluate_column(
        spark,
        parsing.parse_csv_fields("v"),
        ['a,"{}"'.format(long_field.replace('"', '""'))],
    ) == [["a", long_field]]
