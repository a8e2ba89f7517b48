"""Sessionize incoming variant files into the lab sessions that wrote them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, inline, lag, struct
from pyspark.sql.streaming import StreamingQuery

from cohortqc.functions.names import is_gzip_file
from cohortqc.functions.times import is_later_by, utc_date
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.streaming.base import StreamJob

SESSION_GAP_HOURS = 24
LATE_AFTER_HOURS = 48


class StreamingDeliverySessions(StreamJob):
    """Maintains each cohort's sessions. An arbitrarily late file may merge two sessions.

    Spark's session windows need a watermark to emit updates, and a watermark drops late files.
    Instead, the state holds one row per cohort and day, since files from the same day always share
    a session. Each batch recomputes the affected cohorts' sessions from these daily aggregates, so
    the cost is bounded by the number of days rather than the number of files.
    """

    def start(self, files_df: DataFrame) -> list[StreamingQuery]:
        is_late = is_later_by("delivered_at", "modified_at", LATE_AFTER_HOURS)
        daily_df = (
            files_df.filter(is_gzip_file())
            .groupBy("cohort", utc_date("modified_at").alias("day"))
            .agg(
                F.min("modified_at").alias("first_modified"),
                F.max("modified_at").alias("last_modified"),
                count("*").alias("n_files"),
                F.sum("size_bytes").alias("total_bytes"),
                count_if(is_late).alias("n_late"),
            )
        )
        return [self._keep_current(self._days, daily_df, then=self._update_sessions)]

    def result(self) -> DataFrame:
        return self._sessions.read().select("cohort", inline("sessions"))

    def _update_sessions(self, batch_id: int) -> None:
        affected_cohorts_df = (
            self._days.written_by(batch_id).select("cohort").distinct()
        )
        sessions_df = sessionize_days(
            self._days.read().join(affected_cohorts_df, "cohort", "left_semi")
        )
        session_struct = struct(*sessions_df.drop("cohort").columns)
        per_cohort_df = sessions_df.groupBy("cohort").agg(
            collect_list(session_struct).alias("sessions")
        )
        self._sessions.upsert(per_cohort_df, batch_id)

    @property
    def _days(self) -> KeyedTable:
        return self._table("days", ["cohort", "day"])

    @property
    def _sessions(self) -> KeyedTable:
        """One row per cohort holds all its sessions, so merging sessions requires no deletes."""
        return self._table("sessions", ["cohort"])


def sessionize_days(daily_df: DataFrame) -> DataFrame:
    """Merge each cohort's days into sessions, splitting at gaps over ``SESSION_GAP_HOURS``."""
    cohort_window = Window.partitionBy("cohort").orderBy("day")
    prev_modified = lag("last_modified").over(cohort_window)
    return (
        daily_df.withColumn(
            "is_start", is_later_by("first_modified", prev_modified, SESSION_GAP_HOURS)
        )
        .withColumn("session", count_if("is_start").over(cohort_window))
        .groupBy("cohort", "session")
        .agg(
            F.min("first_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
            *(F.sum(name).alias(name) for name in ("n_files", "total_bytes", "n_late")),
        )
        .drop("session")
    )
