"""Helpers for building small test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.sources.schemas import INPUT_TABLE_SCHEMAS

START_TIME = datetime(2025, 10, 23, 7)
POINT_SCHEMA = "naptan_id STRING, latitude DOUBLE, longitude DOUBLE"


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrival_row(
    offset_seconds: float, vehicle_id, stop_id, time_to_station, line="1", name=None
) -> tuple:
    """Build an arrivals row whose pull and feed timestamps are ``offset_seconds`` after ``START_TIME``."""
    return (
        timestamp_at(offset_seconds),
        vehicle_id,
        stop_id,
        line,
        timestamp_at(offset_seconds),
        time_to_station,
        name,
    )


def make_feed_response_row(
    response_id: int, offset_seconds: float, *predictions: tuple
) -> tuple:
    """Build a valid feed_responses row with one prediction per (vehicle_id, stop_id, time_to_station)."""
    feed_ts = f"{timestamp_at(offset_seconds).isoformat()}Z"
    items = [
        {
            "vehicleId": vehicle_id,
            "naptanId": stop_id,
            "lineId": "1",
            "timestamp": feed_ts,
            "timeToStation": time_to_station,
        }
        for vehicle_id, stop_id, time_to_station in predictions
    ]
    return (
        response_id,
        timestamp_at(offset_seconds),
        timestamp_at(offset_seconds + 1),
        200,
        json.dumps(items),
    )


def make_stop_response_row(
    response_id: int, stop_id: str, latitude: float = 51.5
) -> tuple:
    """Build a valid stop_responses row."""
    return (
        response_id,
        stop_id,
        timestamp_at(0),
        200,
        json.dumps({"commonName": f"Stop {stop_id}", "lat": latitude, "lon": -0.1}),
    )


@cache
def _to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = _to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


class InputTables:
    """Parquet input tables that start empty; each ``add`` appends one file to simulate incremental ingestion."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        for name in INPUT_TABLE_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    def add(self, name: str, rows) -> None:
        folder = Path(self.path) / f"{name}.parquet"
        file_index = len(list(folder.iterdir()))
        pq.write_table(
            _to_arrow_table(rows, INPUT_TABLE_SCHEMAS[name]),
            folder / f"{file_index}.parquet",
        )


def run_sql(statement: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query in DuckDB with the input tables registered as views and return its column names and rows."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(tables_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [f"{value + 0.0:.6f}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(one, other) -> bool:
    if isinstance(one, (tuple, list)) and isinstance(other, (tuple, list)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and floating-point error."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def generate_positions(
    seed: int, count: int, latitude=51.5, longitude=-0.1, spread=0.05
) -> list[tuple]:
    """Generate valid coordinates normally distributed around the given point."""
    random = Random(seed)
    return [
        (
            max(min(random.gauss(latitude, spread), 90.0), -90.0),
            (random.gauss(longitude, spread) + 180) % 360 - 180,
        )
        for _ in range(count)
    ]


def positions_to_stops(positions) -> list[tuple]:
    """Convert positions to stop rows whose IDs sort in input order."""
    return [(f"S{i:05d}", *position) for i, position in enumerate(positions)]


def plan_of(result: DataFrame) -> str:
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
