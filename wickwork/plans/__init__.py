"""Predefined jobs that read from a data directory containing each table as ``<name>.parquet``.

A job takes ``(spark, data_dir)`` and returns its result. Jobs that write tables or run a stream
also take ``out_dir``: rerunning with the same directory resumes or overwrites the job's output.
If it is omitted, the job uses a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with independent DuckDB reference queries, which the
tests compare against the job results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "feed",
    "topics",
    "audits",
    "quality",
    "candles",
    "live",
    "market",
    "models",
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    jobs = {}
    for module in (import_module(f"{__name__}.{name}") for name in JOB_MODULES):
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return a job's DuckDB reference query, or None if its result is approximate or not fully specified."""
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)
