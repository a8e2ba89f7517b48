"""Union Parquet files with different columns and types.

Footers are read on the executors, then Spark reads all files that share a schema in one scan.
"""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    regexp_replace,
    replace,
    struct,
    url_decode,
)

from cohortqc.operators.joins import join_lookup
from cohortqc.sources.files import open_file, flat_map_paths
from cohortqc.sources.storage import qualify_path, literal_path
from cohortqc.sources.text_files import new_file
from cohortqc.workspace import new_scratch_path, stored

_FOOTER_SCHEMA = "readable_path string, names array<string>, layout string"


class StoredColumn(NamedTuple):
    value: Column
    type_name: str


@dataclass(frozen=True)
class ParquetStack:
    """Parquet files grouped by schema.

    ``scans`` holds the column names and the DataFrame for each schema, in file order.
    """

    scans: list[tuple[list[str], DataFrame]]
    sources: DataFrame

    @classmethod
    def of(cls, files: DataFrame) -> "ParquetStack":
        """Build a stack from the files at each ``path``, tagging rows with their ``file_name``."""
        spark = files.sparkSession
        read_footer = partial(
            _read_footer,
            copies=qualify_path(spark, new_scratch_path(spark, "readable")),
        )
        footers = stored(
            flat_map_paths(files, ["file_name", "path"], _FOOTER_SCHEMA, read_footer)
        )
        schema_groups = footers.groupBy("layout", "names").agg(
            collect_list("readable_path").alias("paths"),
            F.min(struct("file_name", "path")).alias("first"),
        )
        scans = [
            (schema.names, spark.read.parquet(*map(literal_path, schema.paths)))
            for schema in sorted(
                schema_groups.collect(), key=lambda schema: schema.first
            )
        ]
        source_file = col("file_name").alias("source_file")
        return cls(
            scans,
            footers.select(
                _strip_scheme_and_authority(col("readable_path")), source_file
            ),
        )

    def column_names(self) -> list[str]:
        """Return the distinct, case-sensitive column names in order of first appearance."""
        return list(dict.fromkeys(name for names, _ in self.scans for name in names))

    def select(
        self, projection: Callable[[Mapping[str, StoredColumn]], list[Column]]
    ) -> DataFrame:
        """Apply ``projection`` to each schema's columns, union the rows and add ``source_file``."""

        def project_scan(names: list[str], df: DataFrame) -> DataFrame:
            columns = {
                name: StoredColumn(
                    col(f"`{stored_name.replace('`', '``')}`"), type_name
                )
                for name, (stored_name, type_name) in zip(names, df.dtypes)
            }
            path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
            values = (
                value.alias(f"_{i}") for i, value in enumerate(projection(columns))
            )
            return df.select(_strip_scheme_and_authority(path), *values)

        unioned = reduce(
            lambda acc, df: acc.unionByName(df), starmap(project_scan, self.scans)
        )
        with_source = join_lookup(unioned, self.sources, ["location"], "left")
        return with_source.select("source_file", *unioned.drop("location").columns)

    def table(self) -> DataFrame:
        """Return ``source_file`` and all columns, casting to string where types conflict."""
        types_by_column = {name: set() for name in self.column_names()}
        for names, df in self.scans:
            for name, (_, type_name) in zip(names, df.dtypes):
                types_by_column[name] |= {type_name} - {"void"}

        def align_columns(columns: Mapping[str, StoredColumn]) -> list[Column]:
            values = (
                columns[name].value if name in columns else lit(None)
                for name in types_by_column
            )
            target_types = (
                min(types) if len(types) == 1 else "string"
                for types in types_by_column.values()
            )
            return [value.cast(dtype) for value, dtype in zip(values, target_types)]

        return self.select(align_columns).toDF("source_file", *types_by_column)


def _strip_scheme_and_authority(path: Column) -> Column:
    return regexp_replace(path, r"\A\w+:(//[^/]*)?", "").alias("location")


def _read_footer(file: dict, copies: str) -> Iterator[dict]:
    with open_file(file["path"]) as source:
        parquet_file, path = pq.ParquetFile(source), file["path"]
        schema = parquet_file.schema_arrow
        if needs_copy := not _is_spark_compatible(path, schema):
            path = _write_compatible_copy(parquet_file, copies)
    schema_key = f"{needs_copy} {schema.types}"
    yield {"readable_path": [path], "names": [schema.names], "layout": [schema_key]}


def _is_spark_compatible(path: str, schema: pa.Schema) -> bool:
    """Check whether Spark can read the file directly.

    Spark skips hidden files, and fails on colons in paths, nanosecond precision and column names
    that differ only in case.
    """
    return not (
        path.rpartition("/")[2].startswith(("_", "."))
        or ":" in path.split("://")[-1].partition("/")[2]
        or len({name.lower() for name in schema.names}) < len(schema)
        or any(getattr(dtype, "unit", None) == "ns" for dtype in schema.types)
    )


def _write_compatible_copy(parquet_file: pq.ParquetFile, folder: str) -> str:
    name = f"{uuid.uuid4().hex}.parquet"
    schema = pa.schema(
        (str(i), dtype) for i, dtype in enumerate(parquet_file.schema_arrow.types)
    )
    options = {"coerce_timestamps": "us", "allow_truncated_timestamps": True}
    with new_file(folder, name) as output, pq.ParquetWriter(
        output, schema, **options
    ) as writer:
        for batch in parquet_file.iter_batches(use_threads=False):
            writer.write_batch(pa.record_batch(batch.columns, schema=schema))
    return f"{folder}/{name}"
