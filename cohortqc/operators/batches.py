"""Split a long-running job into batches of files, so completed work survives an interruption."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from cohortqc.columns import FILE_KEY
from cohortqc.operators.running import with_range_bucket, with_running_aggregates
from cohortqc.workspace import checkpoint_eagerly


class FileBatch(NamedTuple):
    """A batch of ``files`` with an ``in_range`` predicate that lets scans prune other cohorts."""

    files: DataFrame
    in_range: Column


def iter_file_batches(
    files: DataFrame, size_col: str, batch_size: int
) -> Iterator[FileBatch]:
    """Yield batches of files, in file key order, whose ``size_col`` sums to about ``batch_size``."""
    aggregates = {"_size_before": (F.sum, size_col)}
    running_totals = with_running_aggregates(
        with_range_bucket(files, *FILE_KEY),
        [],
        FILE_KEY,
        col("range_bucket"),
        aggregates,
    )
    batch_id_expr = floor(coalesce("_size_before", lit(0)) / batch_size)
    batched_files = checkpoint_eagerly(
        running_totals.select(*files.columns, batch_id_expr.alias("_batch"))
    )
    cohort_ranges = batched_files.groupBy("_batch").agg(
        F.min("cohort"), F.max("cohort")
    )
    for batch_id, min_cohort, max_cohort in sorted(cohort_ranges.collect()):
        files_in_batch = batched_files.filter(col("_batch") == batch_id).drop("_batch")
        yield FileBatch(files_in_batch, col("cohort").between(min_cohort, max_cohort))
