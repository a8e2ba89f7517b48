"""Unsupervised k-means clustering of files by genotype."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.models.genotype_matrix import GenotypeMatrix
from cohortqc.operators.joins import join_lookup, attach_measured, join_file_counts
from cohortqc.workspace import checkpoint_eagerly, run_concurrently

# Run until the centroids stop moving. Every iteration lowers the cost, so this always terminates.
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 0.0}

# Each running fit keeps several sets of dense centroids in driver memory.
MAX_CONCURRENT_FITS = 4


def cluster_genotypes(
    matrix: GenotypeMatrix, n_clusters: int = 5, n_starts: int = 10
) -> DataFrame:
    """Return each file's k-means ``cluster`` and squared distance to its centroid.

    Uses the lowest-cost model from ``n_starts`` random initializations.
    """
    if matrix.n_files == 0:
        return with_centroid_distances(
            matrix, matrix.files.withColumn("cluster", lit(0))
        )
    vectors = matrix.vectors()
    estimators = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster", **_CONVERGENCE_PARAMS)
        for seed in range(n_starts)
    )
    fit_tasks = (partial(estimator.fit, vectors) for estimator in estimators)
    models = run_concurrently(
        vectors.sparkSession, *fit_tasks, at_most=MAX_CONCURRENT_FITS
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return with_centroid_distances(
        matrix,
        checkpoint_eagerly(best_model.transform(vectors).select(*FILE_KEY, "cluster")),
    )


def with_centroid_distances(
    matrix: GenotypeMatrix, assignments: DataFrame
) -> DataFrame:
    """Add each file's exact squared distance to the centroid of its ``cluster``.

    If c of a cluster's n files carry a site, the centroid's value at that site is c / n. The squared
    distance is therefore the file's number of carried sites, minus twice the sum of c / n over those
    sites, plus the sum of (c / n) squared over all sites.
    """
    entries = attach_measured(matrix.ones, assignments, FILE_KEY)
    carrier_counts = checkpoint_eagerly(entries.groupBy("cluster", *SITE_KEY).count())
    file_stats = (
        attach_measured(entries, carrier_counts, ["cluster", *SITE_KEY])
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("n_carried"), F.sum("count").alias("overlap"))
    )
    sq_norms = carrier_counts.groupBy("cluster").agg(
        F.sum(F.pow("count", 2)).alias("norm")
    )
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("size"))
    cluster_stats = cluster_sizes.join(sq_norms, "cluster", "left").fillna(0)
    size = col("size")
    sq_distance = col("n_carried") - 2 * col("overlap") / size + col("norm") / size**2
    return join_lookup(
        join_file_counts(assignments, file_stats), cluster_stats, ["cluster"]
    ).select(
        *FILE_KEY,
        "n_carried",
        "cluster",
        greatest(sq_distance, lit(0.0)).alias("sq_distance")
    )
