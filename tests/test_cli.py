import pytest

from stopwise import cli
from stopwise.registry import entry_points
from tests.support import make_arrival_row, collect_rows


def test_list_shows_all_entry_points_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == entry_points().keys()


def test_run_applies_parameters_and_saves_output(spark, tables, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    tables.add(
        "arrivals", [make_arrival_row(0, "V", "A", 5), make_arrival_row(0, "V", "B", 5)]
    )
    param_args = [
        "--set",
        "column=naptan_id",
        "--set",
        'values=["A"]',
        "--set",
        "exclude=true",
    ]
    cli.main(
        [
            "run",
            "station_arrivals",
            "--tables",
            tables.path,
            "--save",
            output,
            *param_args,
        ]
    )
    assert collect_rows(spark.read.parquet(output), "naptan_id") == [("B",)]


def test_rejects_unknown_parameter_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "dataset_sizes", "--tables", "anywhere", "--live"])
    assert "live" in capsys.readouterr().err
