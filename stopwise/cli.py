"""Command-line interface for listing and running queries, jobs and streams."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from stopwise.registry import entry_points
from stopwise.session import build_session
from stopwise.sources.lookup import http_lookup


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stopwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show what can be run")
    run_parser = subparsers.add_parser("run", help="run a query, job or stream")
    run_parser.add_argument("name", choices=names, metavar="NAME")
    run_parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    run_parser.add_argument(
        "--output",
        help="where a job or stream keeps its tables; use the same one to resume",
    )
    run_parser.add_argument(
        "--save",
        help="a new folder for the returned rows as Parquet; without it the first are shown",
    )
    run_parser.add_argument(
        "--live", action="store_true", default=None, help="keep a stream running"
    )
    run_parser.add_argument(
        "--lookup-url",
        help="ask a live stop service at this URL, with {id} for the stop id",
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter, as JSON or text",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the requested command."""
    registry = entry_points()
    parser = _build_parser(list(registry))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, entry_point in registry.items():
            print(f"{name:32}{inspect.getdoc(entry_point).splitlines()[0]}")
        return

    lookup = http_lookup(args.lookup_url) if args.lookup_url else None
    flags = {"output": args.output, "live": args.live, "lookup": lookup}
    kwargs = {name: value for name, value in flags.items() if value is not None} | dict(
        args.set
    )
    entry_point = registry[args.name]
    try:
        inspect.signature(entry_point).bind_partial(**kwargs)
    except TypeError as error:
        parser.error(f"{args.name}: {error}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    result_df = entry_point(
        build_session(f"stopwise {args.name}"), args.tables, **kwargs
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)
