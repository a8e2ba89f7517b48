"""Capture Spark task metrics for a block of code using a dedicated event log."""

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetricsLog:
    """Shuffle records written per stage, plus output records and peak execution memory per task."""

    shuffled_rows: Counter = field(default_factory=Counter)
    written_rows: list[int] = field(default_factory=list)
    peak_bytes: list[int] = field(default_factory=list)

    def add(self, stage_id: int, metrics: dict) -> None:
        shuffle_metrics = metrics["Shuffle Write Metrics"]
        self.shuffled_rows[stage_id] += shuffle_metrics["Shuffle Records Written"]
        self.written_rows.append(metrics["Output Metrics"]["Records Written"])
        self.peak_bytes.append(metrics["Peak Execution Memory"])


@contextmanager
def logged_tasks(spark: SparkSession) -> Iterator[TaskMetricsLog]:
    """Yield a task metrics log that is populated when the `with` block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log = TaskMetricsLog()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield log
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "tasks").read_bytes().splitlines()):
            if "Task Metrics" in event:
                log.add(event["Stage ID"], event["Task Metrics"])
