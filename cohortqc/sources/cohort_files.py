"""A Spark data source over a tree of cohort folders, with one row per file directly inside one.

Filters on ``cohort`` are pushed down to prune the folders that get listed. If they name the cohorts
explicitly (``=`` or ``IN``), even the root listing is skipped. Spark evaluates all other filters.
"""

import operator
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortqc.sources.files import list_folder_entries, resolve_file_system
from cohortqc.sources.storage import require_path
from cohortqc.workspace import checkpoint_eagerly

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.EqualNullSafe: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda name, names: name in names,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def cohort_files(
    spark: SparkSession, root: str, condition: Column | str = "true"
) -> DataFrame:
    """Return a snapshot of the files under ``root`` that match ``condition``.

    It may use any column: ``cohort``, ``file_name``, ``path``, ``size_bytes`` or ``modified_at``.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(CohortFilesDataSource)
    reader = spark.read.format(CohortFilesDataSource.name())
    reader = reader.option("partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark 4.1 shares one set of pushed filters across all queries on a loaded Python source, so a
    # second query would see the folders of the first. Checkpoint so each load serves only one query.
    return checkpoint_eagerly(
        reader.load(require_path(spark, root, "Input folder")).filter(condition)
    )


class CohortFilesDataSource(ds.DataSource):
    """Lists cohort files. Options: ``path`` (root folder) and ``partitions`` (maximum count)."""

    @classmethod
    def name(cls) -> str:
        return "cohort_files"

    def schema(self) -> str:
        return "cohort string, file_name string, path string, size_bytes bigint, modified_at timestamp"

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        n_partitions = int(self.options.get("partitions", 8))
        return CohortFilesReader(
            self.options["path"], n_partitions, to_arrow_schema(schema)
        )


class CohortFilesReader(ds.DataSourceReader):
    """Plans partitions from folder names only. The files are listed on the executors."""

    def __init__(self, root: str, n_partitions: int, schema: pa.Schema):
        self._root = root
        self._n_partitions = n_partitions
        self._schema = schema
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self._filters = [pushed for pushed in filters if _to_cohort_predicate(pushed)]
        return [pushed for pushed in filters if not _to_cohort_predicate(pushed)]

    def partitions(self) -> list[ds.InputPartition]:
        predicates = list(map(_to_cohort_predicate, self._filters))
        cohorts = sorted(
            name
            for name in self._candidates()
            if all(pred(name) for pred in predicates)
        )
        n_partitions = max(min(self._n_partitions, len(cohorts)), 1)
        return [
            ds.InputPartition(cohorts[i::n_partitions]) for i in range(n_partitions)
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        for cohort in partition.value:
            file_system, fs_path = resolve_file_system(
                folder := f"{self._root}/{cohort}"
            )
            if file_system.get_file_info(fs_path).type == pafs.FileType.Directory:
                entries = list_folder_entries(folder)
                key_cols = {
                    "cohort": [cohort] * len(entries["name"]),
                    "file_name": entries["name"],
                }
                batch = pa.RecordBatch.from_pydict(
                    {**entries, **key_cols}, self._schema
                )
                yield batch.filter(
                    pc.invert(pa.array(entries["is_folder"], pa.bool_()))
                )

    def _candidates(self) -> set[str]:
        for pushed in self._filters:
            if isinstance(pushed, ds.EqualTo | ds.In):
                names = pushed.value if isinstance(pushed, ds.In) else [pushed.value]
                return {
                    name
                    for name in names
                    if name not in ("", ".", "..") and "/" not in name
                }
        return set(list_folder_entries(self._root)["name"])


def _to_cohort_predicate(pushed: ds.Filter) -> Callable[[str], bool] | None:
    """Convert a filter to a folder name predicate, or None if unsupported (e.g. null comparisons)."""
    if isinstance(pushed, ds.Not):
        predicate = _to_cohort_predicate(pushed.child)
        return predicate and (lambda name: not predicate(name))
    compare = _COMPARISONS.get(type(pushed))
    if compare is None or pushed.attribute != ("cohort",):
        return None
    values = pushed.value if isinstance(pushed, ds.In) else [pushed.value]
    return None if None in values else lambda name: compare(name, pushed.value)
