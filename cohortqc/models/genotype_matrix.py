"""Sparse binary matrix of files by common sites, stored as one row per nonzero entry.

Both dimensions can be very large, since whole genomes have millions of common sites. The models
therefore use joins, aggregations or sparse vectors and never materialize a dense matrix.
"""

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.genetics.sites import COMMON_FREQUENCY_DENOMINATOR
from cohortqc.operators.joins import attach_measured, filter_by_keys
from cohortqc.operators.records import decode, distinct_files, filter_valid_sites
from cohortqc.operators.running import position_bucket, with_row_number
from cohortqc.workspace import checkpoint_eagerly, stored, run_concurrently

SITES_PER_PIECE = 2**16


@dataclass(frozen=True)
class GenotypeMatrix:
    """Sparse genotype matrix. ``ones`` has one row per file and common site that it carries."""

    files: DataFrame
    sites: DataFrame
    ones: DataFrame
    n_files: int

    def vectors(self) -> DataFrame:
        """Materialize each file's exact matrix row as a sparse ``features`` vector."""
        numbered_sites = self._numbered_sites()
        n_features = max(numbered_sites.count(), 1)
        indices = sort_array(collect_list(col("number") - 1)).alias("slots")
        file_indices = (
            attach_measured(self.ones, numbered_sites, SITE_KEY)
            .groupBy(*FILE_KEY)
            .agg(indices)
        )
        indices = coalesce("slots", array()).cast("array<int>")
        # Match the storage schema of VectorUDT so the struct is read back from Parquet as a vector.
        features = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(n_features).alias("size"),
            indices.alias("indices"),
            array_repeat(lit(1.0), size(indices)).alias("values"),
        )
        vectors = self.files.join(file_indices, FILE_KEY, "left").select(
            *FILE_KEY, features.alias("features")
        )
        return stored(
            vectors, StructType(list(self.files.schema)).add("features", VectorUDT())
        )

    def pieces(self) -> DataFrame:
        """Materialize each file's site ``numbers``, chunked into arrays of bounded length."""
        entries = attach_measured(self.ones, self._numbered_sites(), SITE_KEY)
        chunks = entries.groupBy(
            *FILE_KEY, floor(col("number") / SITES_PER_PIECE).alias("piece")
        )
        site_numbers = sort_array(collect_list(col("number").cast("int")))
        return stored(chunks.agg(site_numbers.alias("numbers")).drop("piece"))

    def _numbered_sites(self) -> DataFrame:
        bucket = struct("chrom", position_bucket())
        return checkpoint_eagerly(
            with_row_number(self.sites, "number", [], ["pos"], bucket)
        )


def build_genotype_matrix(lines: DataFrame) -> GenotypeMatrix:
    """Build the genotype matrix over sites carried by at least 5% of files.

    A file carries a site if it has a variant record at that site whose GT contains a 1.
    """
    carrier_records = filter_valid_sites(decode(lines).filter(col("gt").contains("1")))
    carried_sites, files = run_concurrently(
        lines.sparkSession,
        lambda: checkpoint_eagerly(
            carrier_records.filter(col("block_end").isNull())
            .select(*FILE_KEY, *SITE_KEY)
            .distinct()
        ),
        lambda: checkpoint_eagerly(distinct_files(lines)),
    )
    n_files = files.count()
    carrier_counts = carried_sites.groupBy(*SITE_KEY).count()
    common_sites = checkpoint_eagerly(
        carrier_counts.filter(
            col("count") * COMMON_FREQUENCY_DENOMINATOR >= n_files
        ).select(*SITE_KEY)
    )
    return GenotypeMatrix(
        files,
        common_sites,
        filter_by_keys(carried_sites, common_sites, SITE_KEY),
        n_files,
    )
