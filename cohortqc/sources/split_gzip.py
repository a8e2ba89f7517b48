"""Read gzip files in byte ranges, so that a whole-genome file does not become a straggler task.

Files are split into ranges by size alone. Each task locates the block boundaries in its own range,
so no index or preliminary scan is needed. Plain gzip is not splittable: the first range reads the
entire file as a single block, and the remaining ranges produce no rows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftleft,
)

from cohortqc.operators.joins import attach_measured
from cohortqc.sources.bgzf import BlockReader
from cohortqc.sources.files import (
    CHUNK_BYTES,
    as_lines,
    iter_gzip_chunks,
    explode_lines,
    open_gzip,
    flat_map_paths,
    read_gzip_lines,
)
from cohortqc.workspace import checkpoint_eagerly, stored

RANGE_BYTES = 8 * 2**20

_LINE_BITS = 40
_SPLITS_SCHEMA = (
    "piece_offset bigint, lines_before bigint, n_lines bigint, lines array<string>"
)

# (offset of the gzip member, decompressed text from that member)
_Fragment = tuple[int, bytes]


def read_splits(
    files: DataFrame, keep_cols: Sequence[str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read the ``lines`` that start in each non-empty block, given ``path`` and ``size_bytes``.

    A block is identified by its ``piece_offset``. It may span several rows or have no lines.
    ``lines_before`` is relative to the start of the row's ``range_no``. Lines match those of
    ``read_gzip_lines``, and a corrupt block raises an error that names its file.
    """
    last_range = floor(greatest(col("size_bytes") - 1, lit(0)) / range_bytes)
    ranges = files.withColumn(
        "range_no", explode(sequence(lit(0).cast("long"), last_range))
    )
    read_range = partial(_read_range_splits, range_bytes=range_bytes)
    return flat_map_paths(
        ranges,
        [*keep_cols, "range_no"],
        _SPLITS_SCHEMA,
        read_range,
        by=["path", "range_no"],
    )


def read_ordered_lines(
    files: DataFrame, keep_cols: Sequence[str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all lines in one pass. ``line_no`` increases from 1, with gaps between ranges."""
    lines_before = shiftleft("range_no", _LINE_BITS) + col("lines_before")
    splits = read_splits(files, keep_cols, range_bytes)
    return explode_lines(splits.withColumn("lines_before", lines_before), keep_cols)


def read_numbered_lines(
    files: DataFrame,
    keep_cols: Sequence[str],
    range_bytes: int = RANGE_BYTES,
    by: Sequence[str] = ("path",),
) -> DataFrame:
    """Return the same rows as ``read_gzip_lines``, splitting large BGZF files across tasks.

    A range's first line number is known only after the preceding ranges have been read, so the
    lines of split files are materialized to avoid decompressing them twice.
    """
    large_files = files.filter(col("size_bytes") > range_bytes)
    flagged_files = flat_map_paths(
        large_files, files.columns, "has_blocks boolean", _detect_bgzf
    )
    splittable_files = checkpoint_eagerly(flagged_files.filter("has_blocks"))
    if splittable_files.isEmpty():
        return read_gzip_lines(files, keep_cols, by)
    splits = stored(
        read_splits(splittable_files, list({*keep_cols, "path"}), range_bytes)
    )
    line_counts = splits.groupBy("path", "range_no").agg(
        F.sum("n_lines").alias("n_lines")
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("range_no")
    )
    line_offsets = line_counts.select(
        "path", "range_no", (running_total - col("n_lines")).alias("earlier")
    )
    numbered_splits = attach_measured(splits, line_offsets, ["path", "range_no"])
    numbered_splits = numbered_splits.withColumn(
        "lines_before", col("earlier") + col("lines_before")
    )
    unsplit_files = files.join(splittable_files.select("path"), "path", "left_anti")
    return read_gzip_lines(unsplit_files, keep_cols, by).union(
        explode_lines(numbered_splits, keep_cols)
    )


def _detect_bgzf(file: dict) -> Iterator[dict]:
    with open_gzip(file["path"]) as source:
        yield {"has_blocks": [BlockReader(source).has_blocks()]}


def _read_range_splits(file: dict, range_bytes: int) -> Iterator[dict]:
    start = file["range_no"] * range_bytes
    lines_before = 0
    with open_gzip(file["path"]) as source:
        reader = BlockReader(source)
        if reader.has_blocks():
            chunks = _chunk_at_line_boundaries(
                reader.owned_text(start, start + range_bytes)
            )
        else:
            chunks = (
                ([(0, chunk)] for chunk in iter_gzip_chunks(source))
                if not start
                else ()
            )
        for fragments in chunks:
            offsets, texts = zip(*fragments)
            text = b"".join(texts)
            boundaries = np.searchsorted(
                _find_line_starts(text), np.cumsum([0, *map(len, texts)])
            )
            yield {
                "piece_offset": offsets,
                "lines_before": lines_before + boundaries[:-1],
                "n_lines": np.diff(boundaries),
                "lines": pa.ListArray.from_arrays(
                    boundaries.astype(np.int32), as_lines(text)
                ),
            }
            lines_before += boundaries[-1]


def _chunk_at_line_boundaries(
    fragments: Iterator[_Fragment],
) -> Iterator[list[_Fragment]]:
    """Group fragments into chunks of about ``CHUNK_BYTES`` that end on a line boundary."""
    chunk, n_bytes = [], 0
    for offset, text in fragments:
        n_bytes += len(text)
        if n_bytes >= CHUNK_BYTES and (split_at := text.rfind(b"\n") + 1):
            yield [*chunk, (offset, text[:split_at])]
            chunk = []
            n_bytes = len(text) - split_at
            text = text[split_at:]
        chunk.append((offset, text))
    if chunk:
        yield chunk


def _find_line_starts(text: bytes) -> np.ndarray:
    byte_values = np.frombuffer(b"\n" + text, np.uint8)
    is_lf = byte_values == ord("\n")
    return np.flatnonzero(is_lf[:-1] | (byte_values[:-1] == ord("\r")) & ~is_lf[1:])
