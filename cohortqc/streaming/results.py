"""Streaming aggregations over the run logs and the published cohort tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from cohortqc.functions.moments import summary_stats
from cohortqc.operators.logs import RUN_KEY, get_latest_entries, parse_log_entries
from cohortqc.operators.summary import (
    COHORT_MEASURE_KEY,
    coerce_numeric,
    unpivot_measures,
)
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.streaming.base import StreamJob


class StreamingLogCounts(StreamJob):
    """Maintains the latest log entry per file, ordered by line number rather than arrival time."""

    def start(self, log_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._keep_current(
                self._counts, get_latest_entries(parse_log_entries(log_df))
            )
        ]

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return self._table("counts", [*RUN_KEY, "gz_file"])


class StreamingCohortSummary(StreamJob):
    """Maintains summary statistics for each measure, per cohort and overall."""

    def start(self, published_df: DataFrame) -> list[StreamingQuery]:
        stats_df = (
            unpivot_measures(coerce_numeric(published_df))
            .withColumn("is_total", explode(lit([False, True])))
            .withColumn("cohort", when(~col("is_total"), col("cohort")))
            .groupBy(*self._summary.keys)
            .agg(*summary_stats("value"))
        )
        return [self._keep_current(self._summary, stats_df)]

    def result(self) -> DataFrame:
        return self._summary.read()

    @property
    def _summary(self) -> KeyedTable:
        return self._table("summary", ["is_total", *COHORT_MEASURE_KEY])
