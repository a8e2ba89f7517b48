"""Materialize intermediate results in a shared scratch directory so they survive executor loss."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortqc.sources.storage import TempFolder

SCRATCH_DIR_ENV_VAR = "COHORTQC_SCRATCH_DIR"

# Table directories created in the innermost ``temporary_tables`` block.
_temporary: ContextVar[list[TempFolder]] = ContextVar("temporary")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, it is the one named by ``COHORTQC_SCRATCH_DIR``. Failing that, a cluster
    gets a folder in its warehouse, and only a session that runs in one process a temporary one.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or os.environ.get(SCRATCH_DIR_ENV_VAR)
        or get_default_scratch_dir(
            spark.sparkContext.master, spark.conf.get("spark.sql.warehouse.dir")
        )
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def get_default_scratch_dir(master: str, warehouse_dir: str) -> str:
    """Return a directory that is accessible to all executors for the given master URL."""
    if re.fullmatch(r"local(\[.*\])?", master):
        return tempfile.mkdtemp(prefix="cohortqc-")
    return f"{warehouse_dir}/cohortqc-scratch"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame immediately so that it can be reused without recomputation."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Use this to truncate lineage in loops.

    A checkpoint inherits its plan's size estimate, and estimates multiply at every join until
    query planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    return _write_and_reload(rows, _create_table_dir(rows.sparkSession), schema)


class IterationCheckpointer:
    """Materializes each iteration's result like ``stored``, retaining only the latest table.

    A table is deleted only after the next is fully written, so partitions lost with an executor
    can always be recomputed.
    """

    def __init__(self, spark: SparkSession):
        self._folder = _create_table_dir(spark)
        self._latest: TempFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous table.

        ``rows`` may depend on the previous table, but nothing may read that table afterwards.
        """
        folder = TempFolder(rows.sparkSession, self._folder.path, "step")
        stored_df = _write_and_reload(rows, folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return stored_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that the current thread stored inside the block.

    To retain a result, store it in an ``IterationCheckpointer`` created outside the block, or write
    it as an output.
    """
    folders: list[TempFolder] = []
    token = _temporary.set(folders)
    try:
        yield
    finally:
        _temporary.reset(token)
        for folder in folders:
            folder.remove()


def create_small_table(
    spark: SparkSession, schema: str, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame, such as for model parameters, with exact size statistics."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns), schema=to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_table_dir(spark: SparkSession) -> TempFolder:
    folder = TempFolder(spark, get_scratch_dir(spark), "table")
    _temporary.get([]).append(folder)
    return folder


def _write_and_reload(
    rows: DataFrame, folder: TempFolder, schema: StructType | None = None
) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(folder.path)
