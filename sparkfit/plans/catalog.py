"""Discover jobs and their reference SQL queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from sparkfit import plans

HELPER_MODULES = ("catalog", "inputs")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``(spark, data_dir)``."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__):
        if module_info.name not in HELPER_MODULES:
            module = importlib.import_module(f"{plans.__name__}.{module_info.name}")
            jobs |= {
                name: function
                for name, function in inspect.getmembers(module, inspect.isfunction)
                if function.__module__ == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(function).parameters)[:2]
                == ["spark", "data_dir"]
            }
    return jobs


def get_result_queries() -> dict[str, str]:
    """Return DuckDB reference queries by job name. They expect views named after the tables."""
    sql_files = sorted((files(plans) / "sql").iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
