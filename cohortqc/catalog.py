"""Catalog of the named queries that run on a directory of study tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from cohortqc.sources.sinks import write_table

PACKAGES = ("plans", "operators", "sources", "audits", "genetics", "stats", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"cohortqc.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def save_query(
    spark: SparkSession, name: str, tables_dir: str, output_dir: str
) -> None:
    """Run a named query on a directory of study tables and save the result as Parquet.

    The result is written to ``<output_dir>/<name>.parquet``, alongside any other query output.
    """
    query = discover_queries().get(name)
    if query is None:
        raise ValueError(f"There is no query named {name}")
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, tables_dir, output_dir)
        if accepts_output_dir
        else query(spark, tables_dir)
    )
    write_table(result, f"{output_dir}/{name}.parquet")
