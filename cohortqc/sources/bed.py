"""Read and write BED, the text format for the regions of capture kits, gene panels and masks.

BED intervals are 0-based and half-open. Tables in this package use 1-based, closed intervals, as
variant files do, so the line ``chr1 99 200`` is the interval from 100 to 200.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    split,
    struct,
)

from cohortqc.functions.text import as_integer
from cohortqc.sources.sinks import write_ordered_text
from cohortqc.sources.storage import literal_path, require_path
from cohortqc.workspace import checkpoint_eagerly

_NON_DATA_LINE_PATTERN = r"\A(\s*\z|#|(track|browser)(\s|\z))"


def read_bed(spark: SparkSession, path: str) -> DataFrame:
    """Read ``chrom``, ``start_pos`` and ``end_pos`` from a BED file or a folder of part files.

    Fields are delimited by tabs or spaces, and only the first three are used. Comments, track lines
    and zero-length regions are skipped. Any other line that is not a valid region raises an error.
    """
    lines = spark.read.text(literal_path(require_path(spark, path, "BED file")))
    fields = split("value", r"[\t ]+", 4)
    regions = checkpoint_eagerly(
        lines.filter(~col("value").rlike(_NON_DATA_LINE_PATTERN)).select(
            get(fields, 0).alias("chrom"),
            (as_integer(get(fields, 1)) + 1).alias("start_pos"),
            as_integer(get(fields, 2)).alias("end_pos"),
            "value",
        )
    )
    length = coalesce(col("end_pos") - col("start_pos") + 1, lit(-1))
    n_invalid, example_line = (
        regions.filter(length < 0).agg(count("*"), F.min("value")).first()
    )
    if n_invalid:
        raise ValueError(
            f"{n_invalid} lines of {path} are no regions, such as {example_line[:80]!r}"
        )
    return regions.filter(length > 0).drop("value")


def write_bed(regions: DataFrame, path: str) -> None:
    """Overwrite ``path`` with part files that concatenate to BED sorted by chromosome and start."""
    sort_key = struct("chrom", "start_pos", "end_pos").alias("place")
    line = concat_ws("\t", "chrom", col("start_pos") - 1, "end_pos").alias("line")
    write_ordered_text(
        regions.select(sort_key, line).repartitionByRange("place"), path, by=()
    )
