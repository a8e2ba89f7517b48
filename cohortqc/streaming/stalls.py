"""Detect stalled runs, which stop logging before all files in their manifests are processed.

Each run has fixed-size state and a timeout that resets on every new log line. Completed file names
are tracked in separate deduplication state, so a run's own state does not grow with its file count.

Timeouts are driven by a heartbeat stream rather than by log lines. They therefore fire even when no
data arrives, including right after a restart, when Spark would not trigger a batch for a
processing-time timeout.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cohortqc.functions.names import base_name
from cohortqc.operators.counts import filter_processable_rows
from cohortqc.operators.logs import (
    ERROR_PREFIX,
    RUN_KEY,
    is_loggable_name,
    parse_log_entries,
)
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.sources.sinks import read_back_table, write_table
from cohortqc.streaming.base import StreamJob

_RUN_FILE_KEY = [*RUN_KEY, "gz_file"]
_LINE_NO_SENTINEL = -(2**63)
_STATE_SCHEMA = "n_expected bigint, n_done bigint, last_line_no bigint, failed boolean, is_stalled boolean"
_ALERT_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in (*RUN_KEY, "n_expected", "n_pending", "last_line_no")
    ]
    + [StructField(name, BooleanType()) for name in ("failed", "is_stalled")]
)

# Event time assigned to every log line. It is ahead of any watermark, so no line is dropped as late.
_FAR_FUTURE_EVENT_TIME = "2200-01-01"


@dataclass(frozen=True)
class StalledRunMonitor(StreamJob):
    """Maintains one alert per run that has pending files and has logged nothing for ``silence``.

    A new log line clears the alert, and another timeout raises it again. Lines may arrive out of
    order. Manifests are read once at startup, and lines from runs not listed in them are ignored.
    """

    silence: timedelta = timedelta(minutes=30)

    def start(self, manifests_df: DataFrame, log_df: DataFrame) -> list[StreamingQuery]:
        expected_df = expected_names(manifests_df)
        path = f"{self.output_dir}/expected_names"
        write_table(expected_df, path)
        updates_df = _extract_run_updates(log_df, read_back_table(expected_df, path))
        updates_df = updates_df.withColumn(
            "time", lit(_FAR_FUTURE_EVENT_TIME).cast("timestamp")
        )
        timeout_ms = self.silence // timedelta(milliseconds=1)
        alert_changes_df = (
            self._heartbeat()
            .unionByName(updates_df, allowMissingColumns=True)
            .groupBy(*RUN_KEY)
            .applyInPandasWithState(
                lambda key, batches, state: _update_stall_state(
                    key, batches, state, timeout_ms
                ),
                _ALERT_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return [
            self._launch(
                alert_changes_df.writeStream.foreachBatch(self._store), "alerts"
            )
        ]

    def result(self) -> DataFrame:
        """Return each stalled run's file counts, last line number and that line's error flag."""
        if self._alerts.latest_version() < 0:
            return self.spark.createDataFrame([], _ALERT_SCHEMA).drop("is_stalled")
        return self._alerts.read().filter("is_stalled").drop("is_stalled")

    @property
    def _alerts(self) -> KeyedTable:
        return self._table("alerts", RUN_KEY)

    def _heartbeat(self) -> DataFrame:
        reader = self.spark.readStream.format("rate-micro-batch")
        heartbeat_df = reader.options(rowsPerBatch=1, numPartitions=1).load()
        return heartbeat_df.select(current_timestamp().alias("time")).withWatermark(
            "time", "0 seconds"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert alert changes. Most batches are empty and create no new table version."""
        try:
            if batch_df.persist().count():
                self._alerts.upsert(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def expected_names(manifests_df: DataFrame) -> DataFrame:
    """Return the distinct base names in each run's manifest that can appear in a log entry."""
    names_df = filter_processable_rows(manifests_df).select(
        *RUN_KEY, base_name("gz_file").alias("gz_file")
    )
    return names_df.filter(is_loggable_name("gz_file")).distinct()


def _extract_run_updates(log_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return partial aggregates per run: the highest line number and newly completed file count."""
    entries_df = parse_log_entries(log_df).select(*_RUN_FILE_KEY).dropDuplicates()
    completed_df = entries_df.join(expected_df, _RUN_FILE_KEY, "left_semi")
    line_updates_df = log_df.select(
        *RUN_KEY, "line_no", col("line").startswith(ERROR_PREFIX), lit(0).cast("long")
    )
    file_updates_df = completed_df.select(
        *RUN_KEY, lit(_LINE_NO_SENTINEL), lit(False), lit(1)
    )
    updates_df = line_updates_df.union(file_updates_df).toDF(
        *RUN_KEY, "line_no", "failed", "n_done"
    )
    expected_counts_df = expected_df.groupBy(*RUN_KEY).agg(
        count("*").alias("n_expected")
    )
    return updates_df.mapInArrow(_preaggregate_batches, updates_df.schema).join(
        expected_counts_df, list(RUN_KEY)
    )


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate rows by run before the shuffle, as streaming has no stateless ``groupBy``."""
    for batch in batches:
        grouped = (
            pa.table(batch)
            .sort_by("line_no")
            .group_by(list(RUN_KEY), use_threads=False)
        )
        aggregated = grouped.aggregate(
            [("line_no", "last"), ("failed", "last"), ("n_done", "sum")]
        )
        yield from aggregated.rename_columns(batch.schema.names).to_batches()


def _update_stall_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, timeout_ms: int
) -> Iterator[pd.DataFrame]:
    """Update a run's state and emit a row whenever its alert is raised or cleared.

    Heartbeat rows have a null run key and are skipped.
    """
    if pd.isna(key[0]):
        return
    n_expected, n_done, *last_line, was_stalled = state.getOption or (
        0,
        0,
        _LINE_NO_SENTINEL,
        False,
        False,
    )
    if not state.hasTimedOut:
        for update in (row for batch in batches for row in batch.itertuples()):
            n_expected = update.n_expected
            n_done = n_done + update.n_done
            last_line = max(last_line, [update.line_no, update.failed])
    state.update((n_expected, n_done, *last_line, state.hasTimedOut))
    if n_done < n_expected and not state.hasTimedOut:
        now_ms = max(state.getCurrentProcessingTimeMs(), state.getCurrentWatermarkMs())
        state.setTimeoutTimestamp(now_ms + timeout_ms)
    if state.hasTimedOut or was_stalled:
        alert = (*key, n_expected, n_expected - n_done, *last_line, state.hasTimedOut)
        yield pd.DataFrame([alert], columns=_ALERT_SCHEMA.names)
