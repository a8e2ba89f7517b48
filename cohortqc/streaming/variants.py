"""Streaming jobs over variant lines and file notifications."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cohortqc.columns import FILE_KEY, MISSING, SHEET_ROW_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.names import in_cohort_folder, is_gzip_file
from cohortqc.operators.funnel import filter_funnel, kept_lines
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.matching import match_samples, with_file_values
from cohortqc.operators.records import passing_calls
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.sources.sinks import read_table_or_empty
from cohortqc.sources.tables import SCHEMAS
from cohortqc.streaming.base import StreamJob
from cohortqc.workspace import checkpoint_eagerly, run_concurrently


@dataclass(frozen=True)
class StreamingVariantFilter(StreamJob):
    """Appends lines that pass the filter exactly once, and maintains each file's funnel counts."""

    rule: CallFilter = STANDARD_FILTER

    def start(self, lines_df: DataFrame) -> list[StreamingQuery]:
        writer = kept_lines(lines_df, self.rule).writeStream.format("parquet")
        funnel_df = filter_funnel(lines_df, self.rule).drop("after_gq")
        return [
            self._launch(
                writer.option("path", f"{self.output_dir}/kept_lines"), "kept_lines"
            ),
            self._keep_current(self._funnel, funnel_df),
        ]

    def result(self) -> DataFrame:
        return self._funnel.read()

    def kept_lines(self) -> DataFrame:
        """Return the headers and passing records written so far."""
        return read_table_or_empty(
            self.spark, f"{self.output_dir}/kept_lines", SCHEMAS["gvcf_lines"]
        )

    @property
    def _funnel(self) -> KeyedTable:
        return self._table("funnel", FILE_KEY)


@dataclass(frozen=True)
class StreamingCohortTable(StreamJob):
    """Maintains the matched file and heterozygous call count for each sample sheet row.

    Lines may arrive before their file's notification. A stream-stream join would keep every line in
    state, so the two streams are unioned and aggregated to one row per file, holding whether the
    file is listed and its running count.
    """

    rule: CallFilter = STANDARD_FILTER

    def start(
        self, samples_df: DataFrame, files_df: DataFrame, lines_df: DataFrame
    ) -> list[StreamingQuery]:
        unmatched_df = samples_df.filter(in_cohort_folder()).select(
            *SHEET_ROW_KEY,
            "sample_id",
            lit(MISSING).alias("note"),
            lit(None).cast("string").alias("file_name"),
            lit(None).cast("long").alias("het_count"),
        )
        self._people.upsert(unmatched_df, version=0)
        notifications_df = files_df.select(*FILE_KEY, lit(True).alias("is_notice"))
        calls_df = passing_calls(lines_df, self.rule).select(
            *FILE_KEY, lit(False).alias("is_notice")
        )
        per_file_df = (
            notifications_df.union(calls_df)
            .filter(in_cohort_folder() & is_gzip_file())
            .groupBy(*FILE_KEY)
            .agg(
                bool_or("is_notice").alias("is_listed"),
                count_if(~col("is_notice")).alias("het_count"),
            )
        )
        return [self._keep_current(self._files, per_file_df, then=self._update_people)]

    def result(self) -> DataFrame:
        return self._people.read()

    def _update_people(self, batch_id: int) -> None:
        """Rematch samples in the cohorts affected by the batch and upsert the changed rows."""
        affected_cohorts_df = (
            self._files.written_by(batch_id)
            .filter("is_listed")
            .select("cohort")
            .distinct()
        )

        def read_affected_cohorts(table: KeyedTable) -> DataFrame:
            return checkpoint_eagerly(
                join_lookup(table.read(), affected_cohorts_df, ["cohort"], "left_semi")
            )

        files_df, people_df = run_concurrently(
            self.spark,
            lambda: read_affected_cohorts(self._files),
            lambda: read_affected_cohorts(self._people),
        )
        listed_df = files_df.filter("is_listed")
        status = struct("note", "file_name", "het_count")
        samples_df = people_df.select(
            *SHEET_ROW_KEY, "sample_id", status.alias("old_status")
        )
        matched_df = with_file_values(
            match_samples(samples_df, listed_df), listed_df.drop("is_listed")
        )
        changed_df = matched_df.filter(status != col("old_status")).select(
            people_df.columns
        )
        self._people.upsert(changed_df, batch_id + 1)

    @property
    def _files(self) -> KeyedTable:
        return self._table("files", FILE_KEY)

    @property
    def _people(self) -> KeyedTable:
        return self._table("people", SHEET_ROW_KEY)
