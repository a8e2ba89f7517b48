"""Incrementally update the published cohort table as files arrive, without recounting old ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, trunc, when

from cohortqc.columns import FILE_KEY, MISSING, NORMAL, SHEET_COLUMNS, SHEET_ROW_KEY
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter
from cohortqc.functions.names import in_cohort_folder, is_gzip_file
from cohortqc.functions.times import utc_date
from cohortqc.operators.counts import cast_published_columns
from cohortqc.operators.funnel import het_counts
from cohortqc.operators.joins import join_lookup, join_file_counts, filter_by_keys
from cohortqc.operators.matching import match_note, match_samples, with_file_values
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.sources.sinks import (
    read_table_or_empty,
    read_back_table,
    write_cohort_tables,
    write_table,
)
from cohortqc.workspace import checkpoint_eagerly, run_concurrently

_FILES_SCHEMA = "cohort string, file_name string, het_count bigint"
_CHANGES_SCHEMA = (
    "cohort string, row_no bigint, batch_start date, old_note string, note string, "
    "old_het_count bigint, het_count bigint"
)


@dataclass(frozen=True)
class CohortRefresh:
    """Applies delivered files to the stored people table, in one batch per calendar quarter.

    A batch first writes its file list and change log, then upserts the changed people with the
    batch ID as the version. That upsert commits the batch: anything written under a higher ID is
    ignored, and is overwritten when a restart reaches that ID again.
    """

    spark: SparkSession
    output_dir: str
    rule: CallFilter = STANDARD_FILTER

    @property
    def people(self) -> KeyedTable:
        """The table of all sample sheet rows with their current ``note`` and ``het_count``."""
        return KeyedTable(self.spark, f"{self.output_dir}/people", SHEET_ROW_KEY)

    def catch_up(self, samples: DataFrame, files: DataFrame, lines: DataFrame) -> None:
        """Apply all files that are not in a committed batch, and republish the changed cohorts.

        ``samples`` only initializes the table. New files from all quarters are counted in one scan.
        """
        initial_people = samples.filter(in_cohort_folder()).withColumns(
            {"note": lit(MISSING), "het_count": lit(None).cast("long")}
        )
        self.people.upsert(initial_people, version=0)
        new_files = checkpoint_eagerly(
            files.filter(in_cohort_folder() & is_gzip_file())
            .join(self.applied_files(), FILE_KEY, "left_anti")
            .select(
                *FILE_KEY,
                trunc(utc_date("delivered_at"), "quarter").alias("batch_start"),
            )
        )
        new_counts = het_counts(filter_by_keys(lines, new_files), self.rule)
        files_with_counts = checkpoint_eagerly(join_file_counts(new_files, new_counts))
        for quarter in sorted(
            files_with_counts.agg(collect_set("batch_start")).first()[0]
        ):
            self._apply(
                files_with_counts.filter(col("batch_start") == quarter), lit(quarter)
            )
        self._publish()

    def applied_files(self) -> DataFrame:
        """Return the files of all committed batches, with their counts."""
        return self._finished("files", _FILES_SCHEMA)

    def changes(self) -> DataFrame:
        """Return the change log: one row per sheet row and committed batch that changed its note."""
        return self._finished("changes", _CHANGES_SCHEMA)

    def _apply(self, new_files: DataFrame, batch_start: Column) -> None:
        batch_id = self.people.latest_version() + 1
        changed_people = get_changed_people(self.people.read(), new_files)
        changes = changed_people.withColumn("batch_start", batch_start)
        changes_path = f"{self.output_dir}/changes/batch={batch_id}"
        run_concurrently(
            self.spark,
            lambda: write_table(changes, changes_path),
            lambda: write_table(new_files, f"{self.output_dir}/files/batch={batch_id}"),
        )
        saved_changes = read_back_table(changes, changes_path)
        self.people.upsert(
            saved_changes.select(*SHEET_ROW_KEY, *SHEET_COLUMNS, "note", "het_count"),
            batch_id,
        )

    def _publish(self) -> None:
        """Rewrite the Parquet tables of only the cohorts that changed since the last publish."""
        publish_state = KeyedTable(
            self.spark, f"{self.output_dir}/published_cohorts", ["cohort"]
        )
        published_version = publish_state.latest_version()
        latest_version = self.people.latest_version()
        if published_version < latest_version:
            people = checkpoint_eagerly(self.people.read_with_version())
            stale_cohorts = (
                people.filter(col("version") > published_version)
                .select("cohort")
                .distinct()
            )
            output_df = cast_published_columns(
                join_lookup(people, stale_cohorts, ["cohort"], "left_semi")
            )
            write_cohort_tables(output_df, self.output_dir, keep_others=True)
            publish_state.upsert(stale_cohorts, latest_version)

    def _finished(self, table_name: str, schema: str) -> DataFrame:
        df = read_table_or_empty(
            self.spark, f"{self.output_dir}/{table_name}", f"{schema}, batch bigint"
        )
        return df.filter(col("batch") <= self.people.latest_version()).drop("batch")


def get_changed_people(people: DataFrame, new_files: DataFrame) -> DataFrame:
    """Return the people whose note is changed by ``new_files``, with old and new values.

    Match counts only increase, so the stored note is enough to account for all earlier deliveries.
    """
    candidates = people.filter(col("note").isin(MISSING, NORMAL)).withColumnsRenamed(
        {"note": "old_note", "het_count": "old_het_count"}
    )
    matched = match_samples(candidates, new_files).filter(col("n_matches") > 0)
    n_matches = col("n_matches") + (col("old_note") == NORMAL).cast("int")
    return with_file_values(matched, new_files.select(*FILE_KEY, "het_count")).select(
        *SHEET_ROW_KEY,
        *SHEET_COLUMNS,
        "old_note",
        match_note(n_matches).alias("note"),
        "old_het_count",
        when(n_matches == 1, col("het_count")).alias("het_count"),
    )
