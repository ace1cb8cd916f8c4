"""Test entry points on sample, edge-case and empty tables, comparing with the reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stopwise.jobs import results_sql as job_sql
from stopwise.plans import (
    catalogue_sql,
    clustering_sql,
    density_sql,
    feed_sql,
    network_sql,
    spatial_sql,
)
from stopwise.registry import entry_points
from stopwise.streaming import results_sql as stream_sql
from tests.odd_tables import populate_tables, make_edge_case_rows
from tests.support import InputTables, assert_same_rows, plan_of, collect_rows, run_sql

ENTRY_POINTS = entry_points()
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        catalogue_sql,
        clustering_sql,
        density_sql,
        feed_sql,
        network_sql,
        spatial_sql,
        job_sql,
        stream_sql,
    )
    for name in ENTRY_POINTS
    if hasattr(module, name.upper())
}
CASES = [("sample", name) for name in SQL_QUERIES] + [
    (kind, name) for kind in ("odd", "empty") for name in ENTRY_POINTS
]
# Summary queries return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"clustering_study_job": 1, "ward_threshold_sweep": 4}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because one small query leaves most cores idle."""
    dataset_dirs = {
        "sample": sample_dir,
        "odd": populate_tables(
            InputTables(tmp_path_factory.mktemp("odd")), make_edge_case_rows()
        ).path,
        "empty": InputTables(tmp_path_factory.mktemp("empty")).path,
    }

    def run_case(dataset: str, name: str):
        result = ENTRY_POINTS[name](spark, dataset_dirs[dataset])
        return dataset_dirs[dataset], result, collect_rows(result)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_case, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_entry_point(outcomes, case):
    dataset, name = case
    tables_dir, result, rows = outcomes.pop(case).result()
    assert "CartesianProduct" not in plan_of(
        result
    ) and "NestedLoopJoin" not in plan_of(result)
    if name in SQL_QUERIES:
        columns, expected = run_sql(SQL_QUERIES[name], tables_dir)
        assert result.columns == columns
        assert_same_rows(rows, expected)
    elif dataset == "empty":
        assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    assert rows or dataset == "empty"
