"""Predefined jobs over the exam tables.

Every public function in this package's modules is a job: it takes a SparkSession and the data directory,
and returns a DataFrame. All other parameters have defaults. Jobs that write tables write them to
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Unless a job documents otherwise, labels and scores are used exactly as stored.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name, in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(job_name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default arguments, or None if it cannot be expressed in SQL.

    The queries are written for clarity rather than scale, and the tests compare job results against them.
    """
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
