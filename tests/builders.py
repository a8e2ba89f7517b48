"""Builders for small test inputs. All people, files and calls in the tests are synthetic."""

import gzip
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortqc.operators.summary import coerce_numeric
from cohortqc.sources.tables import SCHEMAS

HEADERS = [
    "##fileformat=VCFv4.2",
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS",
]

# Each case is (FORMAT field, sample field, first filter that the call fails or "pass").
CALL_CASES = [
    ("GT:AD:DP:GQ", "1|0:12,9:21:80", "pass"),
    ("GT:AD:DP:GQ", "0|1:9,8:17:60", "dp"),
    ("GT:AD:DP:GQ", "1|1:0,33:33:70", "gt"),
    ("GT:DP:GQ", "0|1:20:99", "dp"),
    ("GT:DP:GQ", "0|1:21:30", "pass"),
    ("GT:DP:GQ", "0|1:21:29", "gq"),
    ("GT:DP:GQ", "0/1:40:99", "gt"),
    ("GT:DP:GQ", "1|2:40:99", "gt"),
    ("GT:DP:GQ", "0|0:40:99", "gt"),
    ("GT:DP:GQ", "./.:40:99", "nocall"),
    ("GT:DP:GQ", ".|.:40:99", "nocall"),
    ("GT:DP:GQ", ".", "nocall"),
    ("DP:GQ", "40:99", "nocall"),
    ("GT:DP:GQ", ".|1:40:99", "gt"),
    ("GT:DP:GQ", "0|1:.:99", "dp"),
    ("GT:DP:GQ", "0|1:+25:99", "dp"),
    ("GT:DP:GQ", "0|1:25.0:99", "dp"),
    ("GT:DP:GQ", "0|1:025:030", "pass"),
    ("GT:DP:GQ", "0|1:25", "gq"),
    ("GT:DP:GQ", "0|1:25:45.5", "gq"),
    ("GQ:DP:GT", "50:25:1|0", "pass"),
    ("GT:DP:DP:GQ", "0|1:5:30:99", "pass"),
    ("GT:GQ:DP:DP", "0|1:99:30", "pass"),
    ("GT:DP:GQ", "0|1:25:50:extra", "pass"),
    ("GT:DP:GQ", "0|1:99999999999999999999:99", "pass"),
    ("GT:MIN_DP:GQ", "0|1:40:99", "dp"),
    ("GT:DP:GQ", "", "gt"),
]


def record(
    pos,
    sample="0|1:30:60",
    keys="GT:DP:GQ",
    chrom="chr1",
    ref="A",
    alt="G",
    info=".",
    qual="50",
) -> str:
    return "\t".join([chrom, str(pos), ".", ref, alt, qual, "PASS", info, keys, sample])


def call(pos, gt: str, **fields) -> str:
    """Build a VCF record with passing depth and genotype quality."""
    return record(pos, f"{gt}:30:60", **fields)


def block(pos, end, gt: str = "0/0", **fields) -> str:
    return call(pos, gt, alt="<NON_REF>", info=f"END={end}", **fields)


CASE_RECORDS = [
    record(pos, sample, keys) for pos, (keys, sample, _) in enumerate(CALL_CASES, 1)
]


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of a study table."""
    table = make_arrow_table(rows, schema)
    return spark.createDataFrame(table, StructType.fromDDL(SCHEMAS.get(schema, schema)))


def make_lines_df(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> DataFrame:
    """Build a single-cohort ``gvcf_lines`` DataFrame from a mapping of file name to lines."""
    rows = [
        ("Cohort_A", file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, "gvcf_lines")


def make_people_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build a ``published_rows`` DataFrame, filling omitted columns with nulls."""
    columns = StructType.fromDDL(SCHEMAS["published_rows"]).names
    string_rows = (
        [None if row.get(name) is None else str(row[name]) for name in columns]
        for row in rows
    )
    return coerce_numeric(make_df(spark, string_rows, "published_rows"))


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write all study tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def write_tree(root: Path, files: Mapping[str, Sequence[str] | bytes]) -> str:
    """Write files by relative path. Lines are gzipped for ``.gz`` paths; bytes are written as is."""
    for path, content in files.items():
        if not isinstance(content, bytes):
            content = "".join(f"{line}\n" for line in content).encode()
            content = gzip.compress(content) if path.endswith(".gz") else content
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def gzip_lines(path: Path) -> list[str]:
    assert path.stat().st_size > 0, "a gzip file is never zero bytes long"
    return gzip.decompress(path.read_bytes()).decode().split("\n")[:-1]


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of all text part files under a directory."""
    part_files = sorted(folder.rglob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
