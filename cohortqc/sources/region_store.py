"""Store filtered variant files sorted by position, with a shared index for region lookups.

A store is a folder that contains:

- ``files/<cohort>/<name>.sorted.gz``: BGZF text with the headers first, then each chromosome's
  records by position. It consists of line-aligned splits that can be decompressed independently.
- ``index``: Parquet, with one row per split and bin in which that split has records. Rows are
  sorted by chromosome and bin, so a lookup also skips most of the index.
- ``shelves``: the non-empty groups of 512 bins, so a wide region only enumerates those groups.
"""

import gzip
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    crc32,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
)

from cohortqc.columns import FILE_KEY
from cohortqc.functions.bins import MAX_POSITION, overlapping_bins, smallest_bin
from cohortqc.functions.calls import STANDARD_FILTER, CallFilter, line_contains_genotype
from cohortqc.operators.joins import attach_measured
from cohortqc.operators.records import (
    decode,
    distinct_files,
    is_header,
    record_end_position,
    with_record_fields,
)
from cohortqc.operators.running import with_running_aggregates
from cohortqc.sources import bgzf
from cohortqc.sources.files import as_lines, open_gzip, flat_map_paths
from cohortqc.sources.sinks import write_table
from cohortqc.sources.storage import literal_path, require_path
from cohortqc.sources.text_files import write_text_files
from cohortqc.workspace import checkpoint_eagerly, create_small_table, stored

SORTED_SUFFIX = ".sorted.gz"
SPLIT_TEXT_BYTES = 60_000

# One task fetches all matching splits that start in the same byte range of this size in a file.
_FETCH_BYTES = 8 * 2**20
_BIN_GROUP_BITS = 9
_LINE_ORDER = [*FILE_KEY, "chrom", "pos", "line_no"]
_SPLIT_COLUMNS = ["offset", "n_bytes", "checksum"]
_REQUEST_SCHEMA = (
    "request_no int, region string, chrom string, first bigint, last bigint"
)
_SPANS_SCHEMA = "array<struct<chrom: string, pos: bigint, end_pos: bigint>>"


class Region(NamedTuple):
    """The inclusive range from ``first`` to ``last`` on ``chrom``, which is matched exactly."""

    chrom: str
    first: int
    last: int

    @classmethod
    def parse(cls, text: str) -> "Region":
        """Parse a region such as ``chr1:100-200``. The chromosome name may contain colons."""
        match = re.fullmatch(r"(.*):([0-9]+)-([0-9]+)", text, re.DOTALL)
        if not match or int(match[2]) > int(match[3]):
            raise ValueError(
                f"A region must be CHROM:FIRST-LAST with FIRST <= LAST, not {text!r}"
            )
        return cls(
            match[1], *(min(int(bound), MAX_POSITION) for bound in match.group(2, 3))
        )


def write_region_store(
    lines: DataFrame,
    folder: str,
    call_filter: CallFilter = STANDARD_FILTER,
    piece_bytes: int = SPLIT_TEXT_BYTES,
) -> None:
    """Write each file's headers and its passing records that have a position, and index them.

    The input may be in any order; records at the same position keep their original order. A large
    file is sorted and compressed in parallel, and only its compressed splits are gathered in a
    single task. Any existing store is overwritten.
    """
    partitioned = stored(_select_lines_to_store(lines, call_filter)).repartitionByRange(
        *_LINE_ORDER
    )
    schema = f"cohort string, file_name string, content binary, spans {_SPANS_SCHEMA}"
    compress = partial(_compress_splits, piece_bytes=piece_bytes)
    splits = partitioned.sortWithinPartitions(*_LINE_ORDER).mapInArrow(compress, schema)
    metadata_columns = {
        "piece": monotonically_increasing_id(),
        "n_bytes": length("content"),
        "checksum": crc32("content"),
    }
    splits = stored(splits.withColumns(metadata_columns))
    _write_files(splits, distinct_files(lines), f"{folder}/files")
    entries = checkpoint_eagerly(_build_index_entries(splits))
    write_table(entries.orderBy("chrom", "bin", *FILE_KEY), f"{folder}/index")
    write_table(
        entries.select("chrom", _bin_group("bin")).distinct(), f"{folder}/shelves"
    )


def look_up_regions(
    spark: SparkSession, folder: str, regions: Sequence[str]
) -> DataFrame:
    """Return one row per ``region`` and overlapping stored record, with the record's ``line``.

    Only the splits that match in the index are read. Duplicate regions produce duplicate rows.
    Raises an error if the store is missing or a file no longer matches the index.
    """
    root = require_path(spark, folder, "Region store")
    offset_bucket = floor(col("offset") / _FETCH_BYTES).alias("stretch")
    fetches = (
        find_matching_splits(spark, root, regions)
        .groupBy(*FILE_KEY, offset_bucket)
        .agg(
            sort_array(collect_list(struct(*_SPLIT_COLUMNS, "requests"))).alias(
                "pieces"
            )
        )
        .withColumn("path", concat(lit(f"{root}/files/"), _stored_file_name()))
    )
    schema = f"requests array<struct<{_REQUEST_SCHEMA}>>, lines array<string>"
    splits = flat_map_paths(
        fetches, FILE_KEY, schema, _fetch_splits, by=["path", "stretch"]
    )
    records = with_record_fields(
        splits.select(*FILE_KEY, "requests", explode("lines").alias("line"))
    )
    spans = records.withColumn("end_pos", record_end_position()).withColumnRenamed(
        "chrom", "own_chrom"
    )
    return (
        spans.select("*", inline("requests"))
        .filter((col("own_chrom") == col("chrom")) & _overlaps("pos", "end_pos"))
        .select("region", *FILE_KEY, "pos", "end_pos", "line")
    )


def find_matching_splits(
    spark: SparkSession, folder: str, regions: Sequence[str]
) -> DataFrame:
    """Return the distinct splits a lookup must read, each with the ``requests`` it may match."""
    index, bin_groups = (
        spark.read.parquet(
            literal_path(require_path(spark, f"{folder}/{name}", "Region index"))
        )
        for name in ("index", "shelves")
    )
    chroms, starts, ends = list(zip(*map(Region.parse, regions))) or [()] * 3
    columns = map(list, (range(len(regions)), regions, chroms, starts, ends))
    requests = create_small_table(spark, _REQUEST_SCHEMA, list(columns))
    bins = _bins_to_search(requests, bin_groups)
    pruned_index = index.filter(
        col("chrom").isin(*set(chroms))
        & (col("first_pos") <= max(ends, default=0))
        & (col("last_pos") >= min(starts, default=0))
    )
    matches = attach_measured(pruned_index, bins, ["chrom", "bin"]).filter(
        _overlaps("first_pos", "last_pos")
    )
    matched_requests = collect_set(struct(*requests.columns))
    return matches.groupBy(*FILE_KEY, *_SPLIT_COLUMNS).agg(
        matched_requests.alias("requests")
    )


def _bins_to_search(requests: DataFrame, bin_groups: DataFrame) -> DataFrame:
    bin_ranges = requests.select("*", inline(overlapping_bins("first", "last")))
    candidate_groups = bin_ranges.withColumn(
        "shelf", explode(sequence(_bin_group("low"), _bin_group("high")))
    )
    group_start = shiftleft("shelf", _BIN_GROUP_BITS)
    bins = sequence(
        greatest("low", group_start),
        least("high", group_start + 2**_BIN_GROUP_BITS - 1),
    )
    non_empty_groups = candidate_groups.join(
        bin_groups, ["chrom", "shelf"], "left_semi"
    )
    return non_empty_groups.select(*requests.columns, explode(bins).alias("bin"))


def _bin_group(bin_col: str) -> Column:
    return shiftright(bin_col, _BIN_GROUP_BITS).alias("shelf")


def _overlaps(start_col: str, end_col: str) -> Column:
    return (col(start_col) <= col("last")) & (col(end_col) >= col("first"))


def _stored_file_name() -> Column:
    return concat(concat_ws("/", *FILE_KEY), lit(SORTED_SUFFIX)).alias("name")


def _select_lines_to_store(lines: DataFrame, call_filter: CallFilter) -> DataFrame:
    """Select headers and passing records. Headers have a null ``chrom``, so they sort first."""
    candidates = decode(
        lines.filter(is_header() | line_contains_genotype(call_filter.genotypes))
    )
    filtered = candidates.filter(is_header() | call_filter.passes() & isnotnull("pos"))
    return filtered.select(*_LINE_ORDER, record_end_position().alias("end_pos"), "line")


def _write_files(splits: DataFrame, files: DataFrame, folder: str) -> None:
    contents = splits.select(
        _stored_file_name(), col("piece").alias("line_no"), "content"
    )
    eof_blocks = files.select(_stored_file_name(), lit(2**63 - 1), lit(bgzf.EOF_BLOCK))
    write_text_files(contents.union(eof_blocks), folder, mode="overwrite")


def _build_index_entries(splits: DataFrame) -> DataFrame:
    sizes = splits.select(*FILE_KEY, "piece", "n_bytes", "checksum")
    bucket = shiftright("piece", 16)
    aggregates = {"offset": (F.sum, "n_bytes")}
    offsets = with_running_aggregates(
        sizes, FILE_KEY, ["piece"], bucket, aggregates
    ).fillna(0)
    return (
        splits.select("piece", inline("spans"))
        .filter(isnotnull("chrom"))
        .groupBy("piece", "chrom", smallest_bin("pos", "end_pos").alias("bin"))
        .agg(F.min("pos").alias("first_pos"), F.max("end_pos").alias("last_pos"))
        .join(offsets, "piece", "left")
        .drop("piece")
    )


def _compress_splits(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted lines at file boundaries and about every ``piece_bytes``, then compress them."""
    for batch in filter(len, batches):
        file_ends = np.union1d(
            *(pc.run_end_encode(batch[key]).run_ends for key in FILE_KEY)
        )
        file_bounds = np.concatenate([[0], file_ends])
        line_sizes = pc.binary_length(batch["line"]).to_numpy() + 1
        line_offsets = np.cumsum(line_sizes) - line_sizes
        offsets_in_file = line_offsets - np.repeat(
            line_offsets[file_bounds[:-1]], np.diff(file_bounds)
        )
        size_bounds = np.flatnonzero(np.diff(offsets_in_file // piece_bytes)) + 1
        split_bounds = np.union1d(file_bounds, size_bounds).astype(np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(split_bounds, batch["line"]), "\n"
        )
        contents = [
            bgzf.compress_blocks(text + b"\n")
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        spans = batch.select(["chrom", "pos", "end_pos"]).to_struct_array()
        splits = (
            batch.select(FILE_KEY)
            .take(split_bounds[:-1])
            .append_column("content", pa.array(contents))
        )
        yield splits.append_column(
            "spans", pa.ListArray.from_arrays(split_bounds, spans)
        )


def _fetch_splits(file: dict) -> Iterator[dict]:
    """Read, verify and decompress a file's splits, coalescing contiguous ones into one read."""
    contiguous_runs = []
    for split in file["pieces"]:
        if (
            not contiguous_runs
            or contiguous_runs[-1][-1]["offset"] + contiguous_runs[-1][-1]["n_bytes"]
            != split["offset"]
        ):
            contiguous_runs.append([])
        contiguous_runs[-1].append(split)
    with open_gzip(file["path"]) as source:
        for run in contiguous_runs:
            n_bytes = sum(split["n_bytes"] for split in run)
            reader = pa.BufferReader(source.read_at(n_bytes, run[0]["offset"]))
            for split in run:
                if (
                    zlib.crc32(content := reader.read(split["n_bytes"]))
                    != split["checksum"]
                ):
                    raise OSError(
                        f"the piece at byte {split['offset']} is not the one indexed"
                    )
                lines = as_lines(gzip.decompress(content))
                lines_array = pa.ListArray.from_arrays([0, len(lines)], lines)
                yield {"requests": [split["requests"]], "lines": lines_array}
