"""A filter job that can be interrupted at any point and resumed."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit

from cohortqc.columns import FILE_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.operators.batches import iter_file_batches
from cohortqc.operators.funnel import kept_lines, line_counts
from cohortqc.operators.joins import filter_by_keys
from cohortqc.operators.records import is_header
from cohortqc.sources.sinks import (
    repartition_by_cohort,
    read_table_or_empty,
    write_table,
)
from cohortqc.sources.tables import SCHEMAS

# About 100 GB of variant text. Batches are sized in lines, which can be counted without reading it.
LINES_PER_BATCH = 10**9

_COMMIT_LOG_SCHEMA = "cohort string, file_name string, batch string, attempt int"


@dataclass(frozen=True)
class ResumableFilter:
    """Filters files in batches, and appends a batch's files to a commit log once it is written.

    Each batch is written once, to its own folder. Readers take a file's lines only from the batch
    recorded for it in the commit log, so uncommitted output from an interrupted attempt is
    ignored, and its files are reprocessed.
    """

    spark: SparkSession
    output_dir: str
    rule: CallFilter = STANDARD_FILTER

    def attempt(self, lines: DataFrame, lines_per_batch: int = LINES_PER_BATCH) -> None:
        """Filter all uncommitted files. An interruption loses at most one batch of work."""
        commit_log = self.finished()
        attempt_no = (commit_log.agg(F.max("attempt")).first()[0] or 0) + 1
        pending_files = line_counts(lines).join(commit_log, FILE_KEY, "left_anti")
        for files, in_range in iter_file_batches(
            pending_files, "line_count", lines_per_batch
        ):
            self.record(
                files,
                self.write_batch(filter_by_keys(lines.filter(in_range), files)),
                attempt_no,
            )

    def write_batch(self, lines: DataFrame) -> str:
        """Write the filtered lines as an uncommitted batch partitioned by cohort, and return its ID."""
        batch = uuid.uuid4().hex
        batch_dir = f"{self.output_dir}/lines/batch={batch}"
        write_table(
            repartition_by_cohort(kept_lines(lines, self.rule), lines),
            batch_dir,
            by=["cohort"],
        )
        return batch

    def record(self, files: DataFrame, batch: str, attempt: int) -> None:
        """Commit the batch as holding the complete output of these files."""
        entries = files.select(
            *FILE_KEY, lit(batch).alias("batch"), lit(attempt).alias("attempt")
        )
        entries.write.mode("append").parquet(f"{self.output_dir}/finished")

    def finished(self) -> DataFrame:
        """Return the commit log: each committed file with its ``batch`` and ``attempt``."""
        return read_table_or_empty(
            self.spark, f"{self.output_dir}/finished", _COMMIT_LOG_SCHEMA
        )

    def lines(self) -> DataFrame:
        """Return the filtered lines of all committed files."""
        schema = f"{SCHEMAS['gvcf_lines']}, batch string"
        all_lines = read_table_or_empty(self.spark, f"{self.output_dir}/lines", schema)
        commit_log = self.finished()
        batch_ids = commit_log.agg(collect_set("batch")).first()[0]
        committed = filter_by_keys(
            all_lines.filter(col("batch").isin(batch_ids)),
            commit_log,
            [*FILE_KEY, "batch"],
        )
        return committed.select(*FILE_KEY, "line_no", "line")

    def summary(self) -> DataFrame:
        """Return line statistics for each committed file, and the attempt that committed it."""
        file_stats = (
            self.lines()
            .groupBy(*FILE_KEY)
            .agg(
                count_if(is_header()).alias("header_lines"),
                count_if(~is_header()).alias("het_count"),
                F.max("line_no").alias("last_line_no"),
            )
        )
        files = (
            self.finished()
            .join(file_stats, FILE_KEY, "left")
            .select(*file_stats.columns, "attempt")
        )
        return files.fillna(0, ["header_lines", "het_count"])
