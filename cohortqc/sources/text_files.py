"""Write ordered text files named by a column, such as one gzip file per sample.

Genomics tools expect ``Cohort_A/001.vcf.gz`` to be a single file. Spark's text sink would write a
folder of part files, commit those folders serially, and omit files with no lines. Instead, tasks
compress segments of a file in parallel as gzip members, and only the compressed chunks are shuffled
to the task that concatenates them. Concatenated members form a valid gzip file.
The task that compresses the first segment also writes it, so a small file is shuffled only once.
"""

import gzip
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, xxhash64

from cohortqc.functions.names import GZIP_SUFFIX
from cohortqc.operators.running import line_bucket
from cohortqc.operators.tasks import spread
from cohortqc.sources.files import (
    CHUNK_BYTES,
    resolve_file_system,
    open_file,
    rename_files,
)
from cohortqc.sources.storage import draft_folder, qualify_path, mark_complete
from cohortqc.workspace import stored

# One row per file chunk: the file name, the chunk's first line number and its encoded bytes.
CHUNKS_SCHEMA = "name string, line_no bigint, content binary"
COMPRESSION_LEVEL = 1

_STAGED_CHUNK_TYPES = {
    "name": "string",
    "line_no": "int64",
    "content": "binary",
    "draft": "string",
}
_CHUNKS_PER_BATCH = 64


def encoded(name: str, text: bytes) -> bytes:
    """Compress ``text`` if ``name`` has a gzip suffix. The output is deterministic."""
    return (
        gzip.compress(text, COMPRESSION_LEVEL, mtime=0)
        if name.endswith(GZIP_SUFFIX)
        else text
    )


def lines_to_chunks(lines: DataFrame) -> DataFrame:
    """Encode rows of ``name``, ``line_no`` and ``line`` as chunks with ``CHUNKS_SCHEMA``."""
    schema = "name string, stretch bigint, line_no bigint, content binary"
    return (
        _partition_by_segment(lines)
        .mapInArrow(_encode_segments, schema)
        .drop("stretch")
    )


def write_text_files(
    pieces: DataFrame, folder: str, names: DataFrame | None = None, mode: str = "append"
) -> None:
    """Write each file to ``<folder>/<name>``. ``names`` lists files to create even if empty.

    All files are first staged next to the output folder, so a failure during staging leaves it
    unchanged. The save ``mode`` then determines whether existing files are kept, the staged files
    are renamed in parallel, and ``_SUCCESS`` is written. The renames use no output committer.
    """
    root = qualify_path(pieces.sparkSession, folder)
    with draft_folder(pieces.sparkSession, root) as staging_dir:
        _finish(
            pieces.withColumn("draft", lit(None).cast("string")),
            names,
            staging_dir,
            root,
            mode,
        )


def write_lines(
    lines: DataFrame, folder: str, names: DataFrame | None = None, mode: str = "append"
) -> None:
    """Write rows of ``name``, ``line_no`` and ``line`` to files, as in ``write_text_files``."""
    root = qualify_path(lines.sparkSession, folder)
    with draft_folder(lines.sparkSession, root) as staging_dir:
        stage_segments = partial(_stage_first_segments, folder=staging_dir)
        chunks = _partition_by_segment(lines).mapInArrow(
            stage_segments, f"{CHUNKS_SCHEMA}, draft string"
        )
        _finish(chunks, names, staging_dir, root, mode)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file and rename it on success, so failed or retried tasks are safe."""
    file_system, root = resolve_file_system(folder)
    temp_path = f"{root}/_temporary/{uuid.uuid4().hex}"
    target_path = _join_path(root, name)
    for path in (temp_path, target_path):
        file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(temp_path, compression=None) as output:
        yield output
    file_system.move(temp_path, target_path)


def _join_path(folder: str, name: str) -> str:
    if ".." in name.split("/"):
        raise ValueError(f"The name {name!r} leads out of {folder}")
    return f"{folder}/{name}"


def _partition_by_segment(lines: DataFrame) -> DataFrame:
    line = concat("line", lit("\n"))
    terminated_lines = lines.select(
        "name", line_bucket().alias("stretch"), "line_no", line.alias("line")
    )
    return spread(terminated_lines, ["name", "stretch"]).sortWithinPartitions(
        xxhash64("name"), "name", "line_no"
    )


def _finish(
    pieces: DataFrame, names: DataFrame | None, drafts: str, root: str, mode: str
) -> None:
    """Assemble and commit files. Each chunk has inline ``content`` or a staged ``draft`` path."""
    if names is not None:
        pieces = pieces.unionByName(names, allowMissingColumns=True)
    sorted_chunks = spread(pieces, ["name"]).sortWithinPartitions("name", "line_no")
    stage_files = partial(_stage_complete_files, folder=drafts, root=root)
    commit_staged_files(
        stored(sorted_chunks.mapInArrow(stage_files, "path string, new_path string")),
        root,
        mode,
    )


def commit_staged_files(staged_files: DataFrame, root: str, mode: str) -> None:
    """Apply the save ``mode`` to ``root`` and move staged files from ``path`` to ``new_path``."""
    if mode != "append":
        _apply_save_mode(staged_files, root, mode)
    rename_files(staged_files)
    mark_complete(staged_files.sparkSession, root)


class StagedFiles:
    """Staging files private to one task attempt. Only one attempt's rows are passed downstream."""

    def __init__(self, folder: str):
        self._folder = f"{folder}/{uuid.uuid4().hex}"
        self._numbers = count()
        self._file_system, self._inside = resolve_file_system(self._folder)
        self._file_system.create_dir(self._inside)

    @contextmanager
    def open(self) -> Iterator[tuple[str, pa.NativeFile]]:
        """Create a staging file and yield its path and output stream."""
        file_no = next(self._numbers)
        with self._file_system.open_output_stream(
            f"{self._inside}/{file_no}"
        ) as output:
            yield f"{self._folder}/{file_no}", output

    def write(self, name: str, contents: Iterable[bytes]) -> str:
        """Write ``contents`` to a new staging file and return its path."""
        with self.open() as (path, output):
            output.writelines(contents)
            if not output.tell():
                output.write(encoded(name, b""))
        return path


def _stage_first_segments(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[dict]:
        staging = StagedFiles(folder)
        chunks = (
            row for batch in _encode_segments(batches) for row in batch.to_pylist()
        )
        for (name, segment_no), segment_chunks in groupby(
            chunks, itemgetter("name", "stretch")
        ):
            if segment_no == 0:
                staged_path = staging.write(
                    name, map(itemgetter("content"), segment_chunks)
                )
                yield {"name": name, "line_no": 0, "draft": staged_path}
            else:
                yield from segment_chunks

    rows = generate_rows()
    while batch := list(islice(rows, _CHUNKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, pa.schema(_STAGED_CHUNK_TYPES))


def _stage_complete_files(
    batches: Iterator[pa.RecordBatch], folder: str, root: str
) -> Iterator[pa.RecordBatch]:
    staging = StagedFiles(folder)
    paths = []
    new_paths = []
    rows = (row for batch in batches for row in batch.to_pylist())
    for name, file_rows in groupby(rows, itemgetter("name")):
        chunks = (chunk for chunk in file_rows if chunk["content"] or chunk["draft"])
        first_chunks = list(islice(chunks, 2))
        reusable_path = len(first_chunks) == 1 and first_chunks[0]["draft"]
        paths.append(
            reusable_path
            or staging.write(name, _iter_chunk_bytes(chain(first_chunks, chunks)))
        )
        new_paths.append(_join_path(root, name))
    if paths:
        yield pa.record_batch({"path": paths, "new_path": new_paths})


def _iter_chunk_bytes(pieces: Iterable[dict]) -> Iterator[bytes]:
    for chunk in pieces:
        if chunk["draft"]:
            with open_file(chunk["draft"]) as source:
                yield from iter(partial(source.read, CHUNK_BYTES), b"")
        else:
            yield chunk["content"]


def _apply_save_mode(staged_files: DataFrame, root: str, mode: str) -> None:
    """Apply a save mode to ``root`` via an empty partitioned write, which creates no part files."""
    (
        staged_files.limit(0)
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        .partitionBy("path")
        .text(root)
    )


def _encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[key]).run_ends for key in ("name", "stretch"))
        )
        boundaries = np.concatenate([[0], run_ends]).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(boundaries, batch["line"]), "")
        first_rows = batch.select(["name", "stretch", "line_no"]).take(boundaries[:-1])
        contents = map(
            encoded, first_rows["name"].to_pylist(), texts.cast(pa.binary()).to_pylist()
        )
        yield first_rows.append_column("content", pa.array(contents, pa.binary()))
