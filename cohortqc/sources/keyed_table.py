"""A versioned Parquet table with upserts by key that are safe under retries and restarts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from cohortqc.sources.sinks import write_table
from cohortqc.sources.storage import list_entry_names, is_complete, literal_path


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts write versioned deltas, and reads take each key's latest row.

    Upserts are atomic and idempotent: a version becomes visible only once its write has completed,
    and repeating a committed version is a no-op. Every ``snapshot_every``-th upsert compacts the
    table into a full snapshot, which bounds how much a reader has to merge. Older folders are then
    no longer read. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    snapshot_every: int = 16

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return _latest_version(self._live_folders())

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Insert or replace the rows of ``df``, which must have unique keys.

        Returns False, without evaluating ``df``, if the table has already reached that version.
        """
        live_folders = self._live_folders()
        if version <= _latest_version(live_folders):
            return False
        df = df.withColumn("version", lit(version).cast("long"))
        if len(live_folders) >= self.snapshot_every:
            df = self._latest(self._scan(live_folders).unionByName(df))
            live_folders = []
        write_table(
            df,
            f"{self.path}/{version:012d}-{'changes' if live_folders else 'snapshot'}",
        )
        return True

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read_with_version().drop("version")

    def read_with_version(self) -> DataFrame:
        """Return the latest row for each key, with the ``version`` that wrote it."""
        live_folders = self._live_folders()
        if not live_folders:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return (
            self._scan(live_folders)
            if len(live_folders) == 1
            else self._latest(self._scan(live_folders))
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the rows upserted by ``version``, which must not predate the last snapshot."""
        folders = [
            name for name in self._live_folders() if _latest_version([name]) == version
        ]
        return self._scan(folders).filter(col("version") == version).drop("version")

    def _live_folders(self) -> list[str]:
        """List the committed version folders from the last snapshot onward, oldest first."""
        folders = []
        for name in reversed(list_entry_names(self.spark, self.path)):
            if is_complete(self.spark, f"{self.path}/{name}"):
                folders.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(literal_path(f"{self.path}/{name}") for name in folders)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in self.keys))
        latest_df = df.groupBy(*self.keys).agg(
            max_by(values, "version").alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*").select(df.columns)


def _latest_version(folders: Sequence[str]) -> int:
    return int(folders[-1].partition("-")[0]) if folders else -1
