"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from phrasewell.plans import (
    archives,
    corpus,
    indexing,
    quality,
    query_log,
    search,
    terms,
)

_MODULES = (
    corpus,
    indexing,
    search,
    query_log,
    archives,
    quality,
    terms,
)
_SIGNATURES = (["spark", "data_dir"], ["spark", "data_dir", "output_dir"])


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and _get_parameter_names(function) in _SIGNATURES
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job by name, passing ``output_dir`` only to jobs that write files."""
    job = JOBS[name]
    if "output_dir" in _get_parameter_names(job):
        return job(spark, data_dir, output_dir)
    return job(spark, data_dir)
