"""Detect people who were sequenced twice by finding near-duplicate sets of heterozygous sites.

Files with identical sets are first deduplicated to one representative. Locality-sensitive hashing
(LSH) pairs representatives that share a bucket, and each candidate pair's similarity is estimated
from a sample of its sites. A pair with similarity 0.8 is found with probability above 99%; two
unrelated people, at about 0.25, become a candidate with probability below one in 100,000.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pandas_udf,
    pmod,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    xxhash64,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.calls import ANY_HET
from cohortqc.genetics.relatedness import pair_columns
from cohortqc.operators.fingerprints import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    with_duplicate_groups,
)
from cohortqc.operators.graphs import symmetrize_edges
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.pairs import generate_pairs_by_key
from cohortqc.operators.records import filter_by_genotype, filter_valid_sites
from cohortqc.workspace import checkpoint_eagerly

NUM_BINS = 2048
NUM_BANDS = 100
BAND_WIDTH = 12
SITE_SAMPLE_SIZE = 4096
# Seven standard errors of a similarity estimated from a small fraction of the sites.
SIMILARITY_MARGIN = 0.05


def find_duplicate_people(lines: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Find file pairs whose heterozygous sites have a Jaccard similarity of at least ``min_similarity``.

    ``similarity`` is an estimate, and is exact when the samples contain all of the files' sites.
    Pairs below the threshold by less than their margin of error are also returned.
    """
    het_sites = checkpoint_eagerly(
        filter_valid_sites(filter_by_genotype(lines, ANY_HET))
        .select(*FILE_KEY, xxhash64(*SITE_KEY).alias("site"))
        .distinct()
    )
    fingerprints = het_sites.groupBy(*FILE_KEY).agg(
        count("*").alias("n_sites"), *fingerprint("site")
    )
    files = checkpoint_eagerly(
        with_duplicate_groups(
            fingerprints, ["n_sites", *FINGERPRINT_COLUMNS]
        ).withColumn("member", struct(*FILE_KEY))
    )
    representatives = files.filter(col("member") == col("first"))
    candidate_pairs = checkpoint_eagerly(_candidates(het_sites, representatives))
    margin = SIMILARITY_MARGIN * sqrt(1 - col("rate"))
    similar_pairs = _estimate_similarity(candidate_pairs, het_sites, files)
    similar_pairs = similar_pairs.filter(col("similarity") >= min_similarity - margin)

    group_members = files.select("first", "member")
    similar_pairs = join_lookup(
        group_members.toDF("low", "one"), similar_pairs, ["low"]
    ).hint("rebalance")
    similar_pairs = join_lookup(
        similar_pairs, group_members.toDF("high", "other"), ["high"]
    ).select(
        least("one", "other").alias("low"),
        greatest("one", "other").alias("high"),
        "similarity",
    )
    identical_pairs = generate_pairs_by_key(group_members, ["first"]).withColumn(
        "similarity", lit(1.0)
    )
    return similar_pairs.unionByName(identical_pairs).select(
        *pair_columns(), "similarity"
    )


def _candidates(sites: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return pairs of representatives whose MinHash signatures match in at least one LSH band.

    Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): Spark reduces a file of any
    size to its minimum hash per bin, and only those minima are sent to the Python UDF.
    """
    bin_minima = (
        sites.groupBy(*FILE_KEY, pmod("site", lit(NUM_BINS)))
        .agg(F.min("site").alias("least"))
        .groupBy(*FILE_KEY)
        .agg(collect_list("least").alias("minima"))
        .join(representatives, FILE_KEY)
    )
    band_keys_udf = pandas_udf(_compute_band_keys, "array<bigint>")
    buckets = checkpoint_eagerly(
        bin_minima.select("member", band_keys_udf("minima").alias("buckets"))
    )
    bucket_members = buckets.select("member", explode("buckets").alias("bucket"))
    return generate_pairs_by_key(bucket_members, ["bucket"]).distinct()


def _compute_band_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Build a MinHash signature from each file's bin minima and hash it to one key per LSH band.

    Each signature entry has its own random bin order and takes the first non-empty bin's minimum.
    """
    rng = np.random.default_rng(0)
    bin_priorities = rng.integers(
        2**16, size=(NUM_BINS, NUM_BANDS * BAND_WIDTH), dtype=np.uint16
    )
    hash_multipliers = rng.integers(2**63, size=(NUM_BANDS, BAND_WIDTH)) | 1

    def hash_bands(minima: np.ndarray) -> np.ndarray:
        minima = np.sort(minima)
        signature = minima[bin_priorities[minima % NUM_BINS].argmin(axis=0)]
        return (signature.reshape(hash_multipliers.shape) * hash_multipliers).sum(
            axis=1
        )

    for batch in batches:
        yield batch.map(hash_bands)


def _estimate_similarity(
    candidate_pairs: DataFrame, sites: DataFrame, files: DataFrame
) -> DataFrame:
    """Estimate each candidate pair's Jaccard ``similarity`` and return it with the sampling ``rate``.

    Sampling is hash-based, so it is consistent across files: a site has the same ``draw`` in every
    file, and a file's sample is the sites whose ``draw`` is below its sampling rate.
    """
    candidate_files = files.join(
        symmetrize_edges(candidate_pairs).select("node.*"), FILE_KEY, "left_semi"
    )
    rates = candidate_files.select(
        *FILE_KEY, least(SITE_SAMPLE_SIZE / col("n_sites"), lit(1)).alias("rate")
    )
    uniform_hash = shiftrightunsigned(xxhash64("site"), 11) / 2**53
    samples = (
        attach_measured(sites.withColumn("draw", uniform_hash), rates, FILE_KEY)
        .filter("draw < rate")
        .groupBy(struct(*FILE_KEY), "rate")
        .agg(collect_list("draw"))
    )
    pairs = join_lookup(
        candidate_pairs, samples.toDF("low", "low_rate", "low_draws"), ["low"]
    )
    pairs = join_lookup(
        pairs, samples.toDF("high", "high_rate", "high_draws"), ["high"]
    )
    pair_rate = least("low_rate", "high_rate")
    sample_union = F.filter(
        array_union("low_draws", "high_draws"), lambda value: value < pair_rate
    )
    similarity = size(array_intersect("low_draws", "high_draws")) / size(sample_union)
    return pairs.select(
        "low", "high", pair_rate.alias("rate"), similarity.alias("similarity")
    )
