"""Merge each cohort's single-sample files into one position-sorted multi-sample VCF.

A joint VCF has a cell for every site and sample, but only the rendered text is dense. Sites and
samples are indexed, and each reference block becomes a range of site indices. Only these sparse
rows are shuffled, partitioned by output *part*. Each task renders its part one *tile* (a batch of
whole lines) at a time and compresses it directly to the output, so the dense text is never shuffled
or sorted.
"""

import gzip
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import HOM_REF
from cohortqc.functions.text import as_integer, is_full_match
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.records import decode, filter_valid_sites
from cohortqc.operators.running import (
    position_bucket,
    with_row_number,
    with_running_aggregates,
)
from cohortqc.operators.tasks import (
    estimate_partitions,
    get_shuffle_partitions,
    required_task_count,
)
from cohortqc.sources.storage import draft_folder, qualify_path
from cohortqc.sources.text_files import StagedFiles, commit_staged_files
from cohortqc.workspace import checkpoint_eagerly, stored

JOINT_FOLDER = "joint_vcf"
JOINT_SUFFIX = ".vcf.gz"
PEOPLE_PER_PANEL = 10_000
SITES_PER_TILE = 512
COMPRESSION_LEVEL = 6

# ALT values that mean "any other allele" or no allele.
PLACEHOLDER_ALLELES = ("<NON_REF>", "<*>", ".", "")
META_LINES = (
    "##fileformat=VCFv4.2",
    '##INFO=<ID=NS,Number=1,Type=Integer,Description="People with a called genotype">',
    '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
)
FIXED_HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
FIXED_FIELDS_FORMAT = b"%s\t%d\t.\t%s\t%s\t.\t.\tNS=%d\tGT"
UNKNOWN, FROM_BLOCK = "./.", "0/0"

_RECORD_KEY = ["cohort", *SITE_KEY, "ref"]
_RECORD_COLUMNS = ["site_no", *SITE_KEY, "ref", "alt"]
_WRITE_RESULT_SCHEMA = (
    "cohort string, site_no bigint, chrom string, pos bigint, ref string, alt string, "
    "n_people bigint, n_called bigint, n_from_blocks bigint, own_calls string, "
    "path string, new_path string"
)
_HEADER_TILE = -1
# Characters that Spark escapes in partition directory names.
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_joint_vcfs(
    owners: DataFrame,
    lines: DataFrame,
    output_dir: str,
    people_per_panel: int = PEOPLE_PER_PANEL,
    sites_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Write one VCF per cohort, with a column per file in ``owners``, in sample sheet order.

    Each VCF is written to ``joint_vcf/file=<cohort>.vcf.gz`` as gzip parts; concatenating them in
    name order gives the full file. Any existing output in ``joint_vcf`` is overwritten.

    There is one record per position and REF at which any sample in the cohort has an ALT allele.
    A sample's genotype comes from its last record there, remapped to the merged alleles. Without
    a record, it is ``0/0`` inside one of the sample's reference blocks and ``./.`` elsewhere.

    Returns one row per written record. ``own_calls`` lists the genotypes taken from variant records
    as tab-separated ``id=genotype``, and ``n_from_blocks`` counts those taken from blocks.

    A tile holds at most ``people_per_panel * sites_per_tile`` cells, but always at least one line.
    """
    samples = checkpoint_eagerly(_assign_sample_columns(owners))
    calls = stored(_extract_calls(samples, lines))
    cells = _cells(samples, calls, people_per_panel * sites_per_tile, sites_per_tile)
    cells = cells.unionByName(
        _headings(samples, people_per_panel), allowMissingColumns=True
    )
    sorted_cells = _partition_and_sort_cells(
        cells, estimate_partitions(calls, calls.count())
    )
    root = qualify_path(lines.sparkSession, f"{output_dir}/{JOINT_FOLDER}")
    schema = StructType.fromDDL(_WRITE_RESULT_SCHEMA)
    with draft_folder(lines.sparkSession, root) as staging_dir:
        write_parts = partial(
            _write_staged_parts,
            folder=staging_dir,
            root=root,
            schema=to_arrow_schema(schema),
        )
        write_results = stored(sorted_cells.mapInArrow(write_parts, schema))
        commit_staged_files(
            write_results.select("path", "new_path").dropna(), root, "overwrite"
        )
    joint_file = concat("cohort", lit(JOINT_SUFFIX)).alias("joint_file")
    return write_results.filter(isnull("path")).select(
        "cohort",
        joint_file,
        *_RECORD_COLUMNS,
        "n_people",
        "n_called",
        "n_from_blocks",
        "own_calls",
    )


def _assign_sample_columns(owners: DataFrame) -> DataFrame:
    """Assign each file a column index in its cohort (``place``) and a column name (``heading``)."""
    numbered = with_row_number(
        checkpoint_eagerly(owners),
        "no",
        ["cohort"],
        ["row_no"],
        shiftright("row_no", 16),
    )
    return numbered.select(
        *FILE_KEY,
        (col("no") - 1).alias("place"),
        coalesce(nullif("sample_id", lit("")), "file_name").alias("heading"),
    )


def _headings(samples: DataFrame, people_per_panel: int) -> DataFrame:
    """Build the header's sample names, one row per panel of samples, to start the first part."""
    sample_names = sort_array(collect_list(struct("place", "heading")))["heading"]
    return (
        samples.groupBy("cohort", floor(col("place") / people_per_panel).alias("panel"))
        .agg(array_join(sample_names, "\t").alias("heading"))
        .withColumnRenamed("panel", "place")
        .withColumns({"part": lit(0), "tile": lit(_HEADER_TILE)})
    )


def _extract_calls(samples: DataFrame, lines: DataFrame) -> DataFrame:
    upper_bases = {name: translate(name, "acgtn", "ACGTN") for name in ("ref", "alt")}
    return (
        filter_valid_sites(decode(attach_measured(lines, samples, FILE_KEY)))
        .withColumns(
            {"ref": upper_bases["ref"], "alts": split(upper_bases["alt"], ",")}
        )
        .select(
            "cohort",
            "place",
            "heading",
            "line_no",
            *SITE_KEY,
            "block_end",
            "ref",
            "alts",
            "gt",
        )
    )


def _cells(
    samples: DataFrame, calls: DataFrame, cells_per_tile: int, sites_per_tile: int
) -> DataFrame:
    """Union the records, variant calls and reference blocks, and assign ``part`` and ``tile``."""
    is_variant = col("block_end").isNull() & (size(_non_placeholder_alleles()) > 0)
    variants = calls.filter(is_variant)
    blocks = calls.filter(~is_variant & col("gt").isin(*HOM_REF)).select(
        "cohort", "place", *SITE_KEY, coalesce("block_end", "pos").alias("end")
    )
    sites, boundaries = _index_records(variants, blocks)
    variant_calls = join_lookup(variants, sites, _RECORD_KEY).select(
        "cohort",
        "place",
        "heading",
        "line_no",
        "site_no",
        _remap_genotype().alias("gt"),
    )
    cells = (
        sites.withColumn("alt", array_join("merged", ","))
        .drop("merged")
        .unionByName(variant_calls, allowMissingColumns=True)
        .unionByName(
            _map_blocks_to_record_ranges(blocks, boundaries), allowMissingColumns=True
        )
    )
    layouts = checkpoint_eagerly(
        _compute_cohort_layouts(samples, calls, sites, cells_per_tile, sites_per_tile)
    )
    # Emit a block once per part it overlaps; the writer carries it forward across tiles.
    first_site = col("site_no")
    part_length = col("part_length")
    last_site = coalesce(col("stop") - 1, first_site)
    return (
        attach_measured(cells, layouts, ["cohort"])
        .withColumn(
            "part",
            explode(
                sequence(
                    floor(first_site / part_length), floor(last_site / part_length)
                )
            ),
        )
        .withColumn("site_no", greatest(first_site, col("part") * part_length))
        .withColumn("tile", floor(first_site % part_length / col("tile_length")))
        .drop("part_length", "tile_length")
    )


def _compute_cohort_layouts(
    samples: DataFrame,
    calls: DataFrame,
    sites: DataFrame,
    cells_per_tile: int,
    sites_per_tile: int,
) -> DataFrame:
    """Compute each cohort's ``n_people`` and its number of records per part and per tile."""
    n_people = col("n_people")
    n_sites = col("n_sites")
    n_full_tiles = ceil(n_people * n_sites / cells_per_tile)
    n_parts = greatest(
        "n_tasks", least(n_full_tiles, lit(get_shuffle_partitions(calls)))
    )
    max_tile_length = greatest(floor(cells_per_tile / n_people), lit(1))
    return (
        samples.groupBy("cohort")
        .agg(count("*").alias("n_people"))
        .join(sites.groupBy("cohort").agg(count("*").alias("n_sites")), "cohort")
        .join(
            calls.groupBy("cohort").agg(required_task_count().alias("n_tasks")),
            "cohort",
        )
        .select(
            "cohort",
            "n_people",
            ceil(n_sites / n_parts).alias("part_length"),
            least(max_tile_length, lit(sites_per_tile)).alias("tile_length"),
        )
    )


def _partition_and_sort_cells(cells: DataFrame, n_partitions: int) -> DataFrame:
    """Assign parts to partitions round-robin, then deduplicate and sort the cells.

    Each cell keeps its last call and the longest reference block that starts there.
    """
    partition_id = pmod(F.hash("cohort") + col("part"), lit(n_partitions)).cast("int")
    sort_columns = ["task", "cohort", "part", "tile", "site_no", "place", "is_block"]
    cell_window = Window.partitionBy(*sort_columns).orderBy("line_no", "stop")
    return (
        cells.withColumn("task", partition_id)
        .repartitionById(n_partitions, "task")
        .withColumn("is_block", col("stop").isNotNull())
        .withColumn("is_superseded", lead("task").over(cell_window).isNotNull())
        .filter(~col("is_superseded"))
        .sortWithinPartitions(*sort_columns)
        .drop("task", "is_block", "is_superseded", "line_no")
    )


def _non_placeholder_alleles() -> Column:
    return array_except("alts", lit(list(PLACEHOLDER_ALLELES)))


def _index_records(
    variants: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Index each cohort's records from 0, and count the records before each block boundary."""
    sites = (
        variants.select(
            *_RECORD_KEY, explode(_non_placeholder_alleles()).alias("allele")
        )
        .distinct()
        .groupBy(*_RECORD_KEY)
        .agg(sort_array(collect_list("allele")).alias("merged"))
    )
    boundary_pos = explode(array("pos", col("end") + 1))
    boundaries = blocks.select("cohort", "chrom", boundary_pos.alias("pos")).distinct()
    chrom_number = as_integer(regexp_replace("chrom", "^chr", ""))
    karyotype_order = struct(
        chrom_number.isNull(), chrom_number, "chrom", position_bucket()
    )
    is_site = col("merged").isNotNull()
    # A boundary has a null REF, so it sorts before the records at the same position.
    running_counts = with_running_aggregates(
        stored(sites.unionByName(boundaries, allowMissingColumns=True)),
        keys=["cohort"],
        order=["pos", "ref"],
        bucket=karyotype_order,
        before={"site_no": (F.sum, is_site.cast("int"))},
    )
    indexed = stored(running_counts.fillna(0, ["site_no"]))
    return indexed.filter(is_site), indexed.filter(~is_site).select(
        "cohort", *SITE_KEY, "site_no"
    )


def _map_blocks_to_record_ranges(blocks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Map each block to the record range ``[site_no, stop)``, dropping empty ranges."""
    stops = boundaries.select(
        "cohort", "chrom", (col("pos") - 1).alias("end"), col("site_no").alias("stop")
    )
    ranges = join_lookup(
        join_lookup(blocks, boundaries, ["cohort", *SITE_KEY]),
        stops,
        ["cohort", "chrom", "end"],
    )
    return ranges.filter("site_no < stop").select("cohort", "place", "site_no", "stop")


def _remap_genotype() -> Column:
    """Remap the allele indices in ``gt`` from the record's ``alts`` to the ``merged`` alleles."""

    def remap_allele(allele: Column) -> Column:
        index = allele.try_cast("int")
        merged_index = nullif(array_position("merged", get("alts", index - 1)), lit(0))
        return coalesce(
            when(index == 0, 0).otherwise(merged_index).cast("string"), lit(".")
        )

    alleles = transform(split(translate("gt", "|", "/"), "/"), remap_allele)
    is_unchanged = is_full_match("gt", "[01.][|/][01.]") & (
        get("alts", 0) == get("merged", 0)
    )
    return (
        when(is_unchanged, col("gt"))
        .when(is_full_match("gt", "[0-9.|]+"), array_join(alleles, "|"))
        .when(is_full_match("gt", "[0-9.|/]+"), array_join(alleles, "/"))
        .otherwise(UNKNOWN)
    )


def _write_staged_parts(
    batches: Iterator[pa.RecordBatch], folder: str, root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stage a task's parts, yielding each part's records and a row of its staged and final paths."""
    staged_files = StagedFiles(folder)
    for (cohort, part), part_batches in groupby(
        _split_batches_by_tile(batches),
        partial(_get_first_row_values, ["cohort", "part"]),
    ):
        with staged_files.open() as (path, output):
            for text, records in _render_part(part_batches):
                output.write(gzip.compress(text, COMPRESSION_LEVEL, mtime=0))
                for batch in records:
                    null_paths = pa.nulls(len(batch), pa.string())
                    yield pa.record_batch(
                        [*batch.columns, null_paths, null_paths], schema=schema
                    )
        escaped_name = _PATH_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", f"{cohort}{JOINT_SUFFIX}"
        )
        commit_row = {
            "path": path,
            "new_path": f"{root}/file={escaped_name}/part-{part:06}.txt.gz",
        }
        yield pa.RecordBatch.from_pylist([commit_row], schema)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        run_ends = [
            pc.run_end_encode(batch[key]).run_ends for key in ("cohort", "part", "tile")
        ]
        for start, end in pairwise([0, *np.unique(np.concatenate(run_ends)).tolist()]):
            yield batch[start:end]


def _get_first_row_values(names: list[str], rows: pa.RecordBatch | pa.Table) -> tuple:
    return tuple(rows[name][0].as_py() for name in names)


def _render_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, list[pa.RecordBatch]]]:
    """Yield the VCF text and the records of each tile in a part."""
    covered_until = None
    for (tile,), tile_batches in groupby(
        batches, partial(_get_first_row_values, ["tile"])
    ):
        cells = pa.Table.from_batches(list(tile_batches))
        if tile == _HEADER_TILE:
            header_prefix = "\n".join([*META_LINES, FIXED_HEADER]).encode()
            yield b"\t".join(
                [header_prefix, *_to_bytes_list(cells["heading"])]
            ) + b"\n", []
            continue
        if covered_until is None:
            covered_until = np.zeros(
                _get_first_row_values(["n_people"], cells), np.int64
            )
        yield _render_tile(cells, covered_until)


def _render_tile(
    cells: pa.Table, covered_until: np.ndarray
) -> tuple[bytes, list[pa.RecordBatch]]:
    """Render a tile using a records-by-samples matrix of indices into ``genotypes``."""
    records = cells.select(["cohort", *_RECORD_COLUMNS, "n_people"]).filter(
        cells["alt"].is_valid()
    )
    first_site_no = records["site_no"][0].as_py()
    blocks = cells.select(["site_no", "place", "stop"]).filter(cells["stop"].is_valid())
    matrix = _block_coverage(blocks, first_site_no, len(records), covered_until)

    calls = cells.select(["site_no", "place", "heading", "gt"]).filter(
        cells["gt"].is_valid()
    )
    call_rows = calls["site_no"].to_numpy() - first_site_no
    encoded_gt = calls["gt"].combine_chunks().dictionary_encode()
    genotypes = [UNKNOWN, FROM_BLOCK, *encoded_gt.dictionary.to_pylist()]
    matrix[call_rows, calls["place"].to_numpy()] = encoded_gt.indices.to_numpy() + 2

    n_from_blocks = np.count_nonzero(matrix == 1, axis=1)
    is_called = np.array(pc.match_substring_regex(calls["gt"], "[0-9]"), bool)
    n_called = n_from_blocks + np.bincount(call_rows[is_called], minlength=len(records))
    records = (
        records.append_column("n_called", pa.array(n_called))
        .append_column("n_from_blocks", pa.array(n_from_blocks))
        .append_column(
            "own_calls", _join_calls_by_record(calls, call_rows, len(matrix))
        )
    )
    return _render_lines(records, matrix, genotypes), records.to_batches()


def _block_coverage(
    blocks: pa.Table, first_site_no: int, n_records: int, covered_until: np.ndarray
) -> np.ndarray:
    """Return a matrix with 1 where a sample's reference block covers a record, and 0 elsewhere.

    ``covered_until`` holds each sample's largest ``stop`` so far, and is updated in place for the
    next tile.
    """
    sample_indices = blocks["place"].to_numpy()
    stops = blocks["stop"].to_numpy()
    matrix = np.zeros((n_records, len(covered_until)), np.int32)
    matrix[blocks["site_no"].to_numpy() - first_site_no, sample_indices] = np.minimum(
        stops - first_site_no, n_records
    )
    max_stops = np.clip(covered_until - first_site_no, 0, n_records).astype(np.int32)
    for row_index, row in enumerate(matrix):
        np.maximum(max_stops, row, out=max_stops)
        row[:] = max_stops > row_index
    np.maximum.at(covered_until, sample_indices, stops)
    return matrix


def _to_bytes_list(strings: pa.ChunkedArray) -> list[bytes]:
    return strings.cast(pa.binary()).to_numpy().tolist()


def _render_lines(records: pa.Table, matrix: np.ndarray, genotypes: list[str]) -> bytes:
    """Render one VCF line per record, stripping the null bytes that NumPy pads genotypes with."""
    padded = np.array([f"\t{genotype}".encode() for genotype in genotypes])
    chroms, refs, alts = (
        _to_bytes_list(records[name]) for name in ("chrom", "ref", "alt")
    )
    positions, n_called = (
        records[name].to_numpy().tolist() for name in ("pos", "n_called")
    )
    return b"".join(
        FIXED_FIELDS_FORMAT % fields
        + padded.take(row).tobytes().translate(None, b"\0")
        + b"\n"
        for fields, row in zip(zip(chroms, positions, refs, alts, n_called), matrix)
    )


def _join_calls_by_record(
    calls: pa.Table, call_rows: np.ndarray, n_records: int
) -> pa.Array:
    labeled_calls = pc.binary_join_element_wise(
        calls["heading"], calls["gt"], "="
    ).combine_chunks()
    offsets = call_rows.searchsorted(np.arange(n_records + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, labeled_calls), "\t")
