"""List and read files whose paths come from the rows of a DataFrame.

The list of files to read is itself the result of a join, and files outside it may be corrupt and
must not be opened. Spark's text source needs the list on the driver, skips names that start with
``_`` or ``.`` and provides no line numbers. Instead, a task opens each file once and streams its
lines as Arrow batches. Spark does everything else, including decoding.
"""

import gzip
import io
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortqc.operators.tasks import spread
from cohortqc.sources.sheet_records import parse_sheet_records
from cohortqc.sources.storage import require_path

CHUNK_BYTES = 4 * 2**20
BATCH_ROWS = 10_000

_ENTRY_SCHEMA = "name string, path string, is_folder boolean, size_bytes bigint, modified_at timestamp"
_FILE_SYSTEM_CACHE: dict[str, tuple[pafs.FileSystem, str]] = {}


def resolve_file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """Return the Arrow file system for a path and the path within it, treating names literally."""
    scheme, separator, remainder = path.partition("://")
    if not separator or scheme == "file":
        return pafs.LocalFileSystem(), remainder or path.removeprefix("file:")
    authority, _, relative_path = remainder.partition("/")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _FILE_SYSTEM_CACHE:
        _FILE_SYSTEM_CACHE[root_uri] = pafs.FileSystem.from_uri(root_uri)
    file_system, base_path = _FILE_SYSTEM_CACHE[root_uri]
    return file_system, f"{base_path.rstrip('/')}/{relative_path}"


def list_folder(spark: SparkSession, folder: str, what: str = "Folder") -> DataFrame:
    """List each entry's ``name``, ``path``, ``is_folder``, ``size_bytes`` and ``modified_at``."""
    root_df = spark.range(1, numPartitions=1).select(
        lit(require_path(spark, folder, what)).alias("path")
    )
    return _flat_map_rows(root_df, [], _ENTRY_SCHEMA, _iter_folder_entries)


def list_folders(folders: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """List each row's ``path`` in parallel, returning ``keep_cols`` and the ``list_folder`` columns."""
    return flat_map_paths(folders, keep_cols, _ENTRY_SCHEMA, _iter_folder_entries)


def with_file_sizes(files: DataFrame) -> DataFrame:
    """Add the ``size_bytes`` of each ``path``. Fails if a path is not a file."""
    return flat_map_paths(files, files.columns, "size_bytes bigint", _size)


def read_gzip_lines(
    files: DataFrame, keep_cols: Sequence[str], by: Sequence[str] = ("path",)
) -> DataFrame:
    """Read the gzip file at each ``path`` into rows of ``line_no`` (1-based) and ``line``.

    Invalid UTF-8 bytes are replaced, and LF, CRLF and CR all end a line. A corrupt file raises an
    error. Files with the same values in the ``by`` columns are read by the same task.
    """
    chunks = flat_map_paths(
        files,
        keep_cols,
        "lines_before bigint, lines array<string>",
        _iter_numbered_chunks,
        by,
    )
    return explode_lines(chunks, keep_cols)


def explode_lines(chunks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``lines`` into one row per line, with line numbers offset by ``lines_before``."""
    lines = chunks.select(
        *keep_cols, "lines_before", posexplode("lines").alias("place", "line")
    )
    line_no = col("lines_before") + col("place") + 1
    return lines.select(*keep_cols, line_no.alias("line_no"), "line")


def read_sheet_records(files: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Read TSV files into ``line_no`` and ``cells``. An empty file yields one record with no cells.

    The ``strict_quotes`` column of ``files`` controls quote handling for each file.
    """

    def read_records(file: dict) -> Iterator[dict]:
        records = enumerate(
            parse_sheet_records(_iter_text_lines(file["path"]), file["strict_quotes"]),
            1,
        )
        while batch := list(islice(records, BATCH_ROWS)):
            yield dict(zip(("line_no", "cells"), zip(*batch)))

    return flat_map_paths(
        files, keep_cols, "line_no bigint, cells array<string>", read_records
    )


def rename_files(files: DataFrame) -> None:
    """Move the file at each ``path`` to its ``new_path``. Fails if it exists at neither."""
    moves = files.select("path", "new_path")
    moves.mapInArrow(_rename_batches, moves.schema).write.format("noop").mode(
        "append"
    ).save()


def open_file(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_file_system(path)
    return file_system.open_input_file(fs_path)


@contextmanager
def open_gzip(path: str) -> Iterator[pa.NativeFile]:
    """Open a gzip file without decompressing it. Read errors are re-raised with the file's path."""
    with open_file(path) as source:
        try:
            yield source
        except (OSError, EOFError, zlib.error) as error:
            raise OSError(f"Unreadable gzip file {path}: {error}") from error


def iter_gzip_chunks(source: pa.NativeFile) -> Iterator[bytes]:
    """Decompress a gzip file from the start, yielding chunks of complete lines."""
    source.seek(0)
    with gzip.open(source) as stream:
        while chunk := stream.read(CHUNK_BYTES) + stream.readline():
            yield chunk


def as_lines(text: bytes) -> pa.Array:
    """Split text into lines on LF, CRLF or CR. Invalid UTF-8 bytes are replaced."""
    if b"\r" in text:
        text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
    decoded = [text.removesuffix(b"\n").decode("utf-8", "replace")] if text else []
    return pc.split_pattern(pa.array(decoded, pa.string()), "\n").flatten()


def list_folder_entries(path: str) -> dict[str, list]:
    """Return the ``list_folder`` columns as a dict of lists, for use inside a task."""
    file_system, fs_path = resolve_file_system(path)
    entries = file_system.get_file_info(pafs.FileSelector(fs_path))
    return {
        "name": [entry.base_name for entry in entries],
        "path": [f"{path}/{entry.base_name}" for entry in entries],
        "is_folder": [entry.type == pafs.FileType.Directory for entry in entries],
        "size_bytes": [entry.size for entry in entries],
        "modified_at": [entry.mtime for entry in entries],
    }


def flat_map_paths(
    rows: DataFrame,
    keep_cols: Sequence[str],
    schema: str,
    read_fn: Callable[[dict], Iterator[dict]],
    by: Sequence[str] = ("path",),
) -> DataFrame:
    """Flat-map each row to the column batches that ``read_fn`` yields, passing ``keep_cols`` through.

    Rows with different values in the ``by`` columns may be read by different tasks.
    """
    return _flat_map_rows(
        spread(rows, by).sortWithinPartitions(*by), keep_cols, schema, read_fn
    )


def _flat_map_rows(
    rows: DataFrame,
    keep_cols: Sequence[str],
    schema: str,
    read_fn: Callable[[dict], Iterator[dict]],
) -> DataFrame:
    output_schema = StructType(
        [rows.schema[name] for name in keep_cols] + StructType.fromDDL(schema).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for columns in read_fn(row):
                    n_rows = len(next(iter(columns.values())))
                    passthrough = {name: [row[name]] * n_rows for name in keep_cols}
                    yield pa.RecordBatch.from_pydict(
                        {**passthrough, **columns}, schema=arrow_schema
                    )

    return rows.mapInArrow(read_partition, output_schema)


def _iter_folder_entries(folder: dict) -> Iterator[dict]:
    yield list_folder_entries(folder["path"])


def _size(file: dict) -> Iterator[dict]:
    file_system, fs_path = resolve_file_system(file["path"])
    file_info = file_system.get_file_info(fs_path)
    if not file_info.is_file:
        raise FileNotFoundError(f"Input file not found: {file['path']}")
    yield {"size_bytes": [file_info.size]}


def _rename_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for move in batch.to_pylist():
            _rename(move["path"], move["new_path"])
        yield batch


def _rename(path: str, new_path: str) -> None:
    """Move a file idempotently, since an earlier task attempt may have moved it already."""
    (file_system, source), (_, target) = resolve_file_system(path), resolve_file_system(
        new_path
    )
    if (
        file_system.get_file_info(source).is_file
        or not file_system.get_file_info(target).is_file
    ):
        file_system.create_dir(target.rpartition("/")[0])
        file_system.move(source, target)


def _iter_numbered_chunks(file: dict) -> Iterator[dict]:
    lines_before = 0
    with open_gzip(file["path"]) as source:
        for lines in map(as_lines, iter_gzip_chunks(source)):
            list_array = pa.ListArray.from_arrays([0, len(lines)], lines)
            yield {"lines_before": [lines_before], "lines": list_array}
            lines_before += len(lines)


def _iter_text_lines(path: str) -> Iterator[str]:
    """Yield a file's lines with line endings preserved. An empty file yields one empty line."""
    with open_file(path) as source:
        stream = io.TextIOWrapper(
            source, encoding="utf-8-sig", errors="replace", newline=""
        )
        yield stream.readline()
        yield from stream
