"""Shared source, checkpointing and upsert sink for the streaming jobs.

Every job uses Spark's state store and upserts each micro-batch's changed rows, versioned by batch
ID. Replayed batches are therefore skipped, and a restart resumes from the checkpoint. Late rows are
never dropped. State size grows with the number of files, people and runs, not with their lines.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.sources.tables import SCHEMAS


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream new rows of a study table from Parquet files that land in a directory."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_dir)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints in ``output_dir``.

    With a trigger ``interval`` such as ``"5 minutes"``, the job runs until it is stopped. Without
    one, it processes all available data and terminates.
    """

    spark: SparkSession
    output_dir: str
    interval: str | None = None

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints if present."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def run(self, *inputs: DataFrame) -> None:
        """Start the job and await termination. If one query fails, all are stopped."""
        queries = self.start(*inputs)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def _table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/{name}", keys)

    def _keep_current(
        self,
        table: KeyedTable,
        aggregated_df: DataFrame,
        then: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Upsert each batch's updated rows into ``table``, then call ``then`` with the batch ID."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.upsert(batch_df, batch_id):
                # Force evaluation: state is only committed when a batch is computed, even on replay.
                batch_df.write.format("noop").mode("append").save()
            if then:
                then(batch_id)

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return self._launch(writer, table.path.rpartition("/")[2])

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = f"{self.output_dir}/progress/{name}"
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
