"""Bootstrap confidence intervals for each cohort's mean heterozygous count.

A resample is a multinomial draw over a cohort's distinct counts, which decomposes exactly into two
stages: allocate the draws among chunks of those counts, then sample within each chunk. Chunks can
therefore be resampled in separate tasks while every resample keeps exactly the cohort's size.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from cohortqc.functions.moments import clamp
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.summary import get_het_count_values
from cohortqc.operators.tasks import repartition_and_group
from cohortqc.workspace import checkpoint_eagerly

_CHUNK_KEY = ["cohort", "chunk"]
_RESAMPLED_SCHEMA = (
    "cohort string, chunk bigint, n bigint, min double, max double, sums array<double>"
)


def bootstrap_het_means(
    samples: DataFrame,
    n_resamples: int = 1000,
    seed: int = 0,
    values_per_chunk: int = 2048,
) -> DataFrame:
    """Return each cohort's mean and 95% percentile interval, independent of input partitioning."""
    value_counts = checkpoint_eagerly(
        get_het_count_values(samples).groupBy("cohort", "value").count()
    )
    cohort_sizes = value_counts.groupBy("cohort").agg(
        ceil(count("*") / values_per_chunk).alias("n_chunks"), F.sum("count").alias("n")
    )
    chunked = join_lookup(
        value_counts, cohort_sizes.filter(col("n") > 1), ["cohort"]
    ).withColumn("chunk", pmod(xxhash64("value"), "n_chunks"))
    chunk_sizes = chunked.groupBy(*_CHUNK_KEY).agg(F.sum("count").alias("size"))

    def allocate_draws(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("chunk")
        sizes = chunks["size"].to_numpy()
        draws = _create_rng(chunks, seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), n_resamples
        )
        return chunks.select(_CHUNK_KEY).append_column("draws", pa.array(list(draws.T)))

    def resample_chunk(rows: pa.Table) -> pa.Table:
        """Compute one chunk's observed sum, followed by its sum in each resample."""
        draws = rows["draws"].drop_null()[0].values.to_numpy()
        rows = rows.filter(rows["value"].is_valid()).sort_by("value")
        values = rows["value"].to_numpy()
        frequencies = rows["count"].to_numpy()
        rng = _create_rng(rows, seed, rows["chunk"][0].as_py())
        sums = [
            (frequencies * values).sum(),
            *_resample_sums(rng, values, frequencies, draws),
        ]
        stats = {"n": [frequencies.sum()], "min": values[:1], "max": values[-1:]}
        key = rows.select(_CHUNK_KEY)[:1].to_pydict()
        return pa.table({**key, **stats, "sums": [sums]})

    allocations = chunk_sizes.groupBy("cohort").applyInArrow(
        allocate_draws, "cohort string, chunk bigint, draws array<bigint>"
    )
    rows = chunked.select(*_CHUNK_KEY, "value", "count").unionByName(
        allocations, allowMissingColumns=True
    )
    return _compute_confidence_intervals(
        repartition_and_group(rows, _CHUNK_KEY).applyInArrow(
            resample_chunk, _RESAMPLED_SCHEMA
        ),
        n_resamples,
    )


def _resample_sums(
    rng: np.random.Generator,
    values: np.ndarray,
    frequencies: np.ndarray,
    draws: np.ndarray,
) -> Iterable[float]:
    """Sum each resample. With many ties, a multinomial draw is cheaper than sampling rows."""
    if frequencies.mean() > 10:
        return (rng.multinomial(draws, frequencies / frequencies.sum()) * values).sum(
            axis=1
        )
    observations = values.repeat(frequencies)
    return (
        observations.take(rng.integers(len(observations), size=size)).sum()
        for size in draws
    )


def _create_rng(rows: pa.Table, seed: int, *stream_ids: int) -> np.random.Generator:
    """Create a random generator determined only by the seed, the cohort and the stream IDs."""
    entropy = [seed, *rows["cohort"][0].as_py().encode()]
    return np.random.default_rng(np.random.SeedSequence(entropy, spawn_key=stream_ids))


def _compute_confidence_intervals(resampled: DataFrame, n_resamples: int) -> DataFrame:
    """Compute the intervals, summing chunks in a fixed order so that rounding is reproducible."""
    sums = aggregate(
        sort_array(collect_list(struct("chunk", "sums")))["sums"],
        array_repeat(lit(0.0), n_resamples + 1),
        lambda acc, chunk_sums: zip_with(acc, chunk_sums, lambda x, y: x + y),
    )
    cohort_totals = resampled.groupBy("cohort").agg(
        F.sum("n").alias("n"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        sums.alias("sums"),
    )
    sorted_sums = sort_array(F.slice("sums", 2, n_resamples))
    tail_size = n_resamples // 40
    sums_by_statistic = {
        "mean": element_at("sums", 1),
        "ci_low": element_at(sorted_sums, tail_size),
        "ci_high": element_at(sorted_sums, -tail_size),
    }
    means = (
        clamp(total / col("n"), col("min"), col("max")).alias(name)
        for name, total in sums_by_statistic.items()
    )
    return cohort_totals.select("cohort", "n", *means)
