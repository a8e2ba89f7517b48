"""Step 2: filter variant files to their well-supported heterozygous calls, and log the counts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cohortqc.columns import FILE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.names import filtered_file_name
from cohortqc.operators.batches import iter_file_batches
from cohortqc.operators.funnel import FUNNEL_COUNTERS, count_outcomes, with_outcome
from cohortqc.operators.joins import join_file_counts
from cohortqc.sources.saved import read_work_list
from cohortqc.sources.sinks import (
    LOG_FILE,
    read_table_or_empty,
    write_filtered_files,
    write_log,
    write_table,
)
from cohortqc.sources.storage import exists
from cohortqc.sources.study import scan_variant_lines
from cohortqc.workspace import checkpoint_eagerly, stored, temporary_tables

BYTES_PER_BATCH = 2**40
FINISHED_FILES = "finished_files"

_OUTPUT_COLUMNS = [*FILE_KEY, "filtered_gz_file"]
_FINISHED_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _OUTPUT_COLUMNS),
        *(f"{name} bigint" for name in FUNNEL_COUNTERS),
    ]
)


class FilterResult(NamedTuple):
    """The retained lines, and one row of funnel counters per file, including empty files."""

    kept: DataFrame
    funnel: DataFrame

    def write(self, output_dir: str, mode: str = "append") -> None:
        """Write the filtered files first, then the log entries that mark them as complete."""
        write_filtered_files(self.kept, self.funnel, output_dir, mode)
        write_log(self.funnel, output_dir, mode)


def filter_files(
    files: DataFrame, lines: DataFrame, rule: CallFilter = STANDARD_FILTER
) -> FilterResult:
    """Filter the ``lines`` of ``files``, reading and decoding them in a single pass.

    The pass materialises every line's outcome, but the text of retained lines only. A dropped line
    therefore takes a few bits, and both the counters and the output come from this small table.
    """
    is_retained = col("outcome").isin("header", "pass")
    masked_columns = {
        name: when(is_retained, col(name)) for name in ("line_no", "line")
    }
    outcomes = stored(with_outcome(lines, rule).withColumns(masked_columns))
    output_name_column = {"filtered_gz_file": filtered_file_name("file_name", rule)}
    funnel = join_file_counts(files, count_outcomes(outcomes)).withColumns(
        output_name_column
    )
    retained_lines = outcomes.filter(is_retained).withColumns(output_name_column)
    return FilterResult(retained_lines, checkpoint_eagerly(funnel))


def filter_work_list(
    spark: SparkSession,
    work_list: str,
    output_dir: str,
    rule: CallFilter = STANDARD_FILTER,
    resume: bool = False,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Filter every file in a work list, and write the filtered files and the log.

    Existing filtered files are kept and the log is appended to, so a work list can be processed
    incrementally. Files are processed in batches, and ``resume`` skips those that the last run
    finished. A missing or unreadable file raises an error, and an empty work list produces an
    empty log. Returns each file's counters.
    """
    progress_path = f"{output_dir}/{FINISHED_FILES}"
    files = read_work_list(spark, work_list)
    files = files.withColumn("filtered_gz_file", filtered_file_name("file_name", rule))
    if not resume:
        write_table(spark.createDataFrame([], _FINISHED_SCHEMA), progress_path)
    pending = files.join(
        read_table_or_empty(spark, progress_path, _FINISHED_SCHEMA),
        _OUTPUT_COLUMNS,
        "left_anti",
    )
    for batch, _ in iter_file_batches(pending, "size_bytes", batch_bytes):
        with temporary_tables():
            filtered = filter_files(batch, scan_variant_lines(batch), rule)
            filtered.write(output_dir)
            filtered.funnel.select(*_OUTPUT_COLUMNS, *FUNNEL_COUNTERS).write.mode(
                "append"
            ).parquet(progress_path)
    finished = read_table_or_empty(spark, progress_path, _FINISHED_SCHEMA).join(
        files, _OUTPUT_COLUMNS, "left_semi"
    )
    if not exists(spark, f"{output_dir}/{LOG_FILE}"):
        write_log(finished, output_dir, "append")
    return finished
