"""Build a Spark session with the configuration these jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Variant text compresses well and is costly to decode, so even small inputs are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # Lines arrive grouped by cohort, so a table partitioned by cohort can be written without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and checkpoint directory come from the cluster config."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    spark = SparkSession.builder.appName("cohortqc").config(map=conf).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(partitions_key, None) is None:
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
