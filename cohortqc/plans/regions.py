"""Build a region store from a study's tables, and run region queries against it."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.sources.region_store import look_up_regions, write_region_store
from cohortqc.sources.sinks import write_table
from cohortqc.sources.tables import read_lines

REGION_CALLS = "region_calls.parquet"


def index_tables(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str,
    rule: CallFilter = STANDARD_FILTER,
) -> None:
    """Filter the ingested variant files and write them to an indexed store, sorted by position."""
    write_region_store(read_lines(spark, tables_dir), store_dir, rule)


def save_region_calls(
    spark: SparkSession, store_dir: str, output_dir: str, regions: Sequence[str]
) -> None:
    """Look up all stored calls in regions such as chr1:100-200, and save them as Parquet."""
    write_table(
        look_up_regions(spark, store_dir, regions), f"{output_dir}/{REGION_CALLS}"
    )
