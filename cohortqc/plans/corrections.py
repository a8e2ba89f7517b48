"""Merge uploaded correction sheets into a stored sample table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortqc.columns import PERSON_KEY
from cohortqc.functions.text import is_missing
from cohortqc.operators import sheets
from cohortqc.operators.named_cells import ParsedDocuments
from cohortqc.operators.sheets import UPLOAD_KEY
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.workspace import run_concurrently


@dataclass(frozen=True)
class SampleTable:
    """A table with one current row per person and cohort. Uploads may be replayed or out of order."""

    spark: SparkSession
    output_dir: str

    def start(self, samples: DataFrame) -> None:
        """Initialise the table from the original sheets, unless it is already initialised."""
        self._people.upsert(sheets.samples_to_versioned(samples), version=0)

    def merge(self, upload_lines: DataFrame) -> None:
        """Upsert the uploaded rows, and quarantine rows and uploads that have no sample ID."""
        uploads = sheets.read_uploads(upload_lines)
        people, rejects = self._people, self._rejects
        updates = sheets.apply_corrections(
            people.read(), sheets.uploads_to_versioned(uploads.rows)
        )
        run_concurrently(
            self.spark,
            lambda: people.upsert(updates, people.latest_version() + 1),
            lambda: rejects.upsert(
                _collect_rejected_uploads(uploads), rejects.latest_version() + 1
            ),
        )

    def current(self) -> DataFrame:
        """Return each person's current values and action: inserted, updated or unchanged."""
        return sheets.get_current_samples(self._people.read())

    def set_aside(self) -> DataFrame:
        """Return rejected rows and uploads with reasons. A whole upload has a null ``line_no``."""
        return self._rejects.read()

    @property
    def _people(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/people", PERSON_KEY)

    @property
    def _rejects(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output_dir}/set_aside", [*UPLOAD_KEY, "line_no"]
        )


def _collect_rejected_uploads(uploads: ParsedDocuments) -> DataFrame:
    rejected_rows = uploads.rows.filter(is_missing("sample_id")).withColumn(
        "reason", lit("MISSING_ID")
    )
    rejected_uploads = uploads.refused.select(
        *UPLOAD_KEY, lit("NO_SAMPLE_ID_COLUMN").alias("reason")
    )
    return rejected_rows.unionByName(rejected_uploads, allowMissingColumns=True)
