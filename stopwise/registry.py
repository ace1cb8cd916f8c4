"""Registry of the queries, jobs and streams that run on a directory of input tables, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from stopwise import jobs, plans, streaming


def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in ``plans``, ``jobs`` and ``streaming`` that take ``spark, tables_dir`` first."""
    functions_by_name = {}
    for package in (plans, jobs, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(function).parameters)[:2]
                if leading_params == ["spark", "tables_dir"] and not name.startswith(
                    "_"
                ):
                    functions_by_name[name] = function
    return dict(sorted(functions_by_name.items()))
