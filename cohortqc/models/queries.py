"""Entry points that train each model on a directory of study tables."""

from pyspark.sql import DataFrame, SparkSession

from cohortqc.models import ancestry, clusters, missing_quality, pca
from cohortqc.models.genotype_matrix import build_genotype_matrix
from cohortqc.sources.tables import read_lines, read_file_owners


def genotype_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first four principal components over the common variants."""
    return pca.compute_principal_components(
        build_genotype_matrix(read_lines(spark, data_dir))
    )


def genotype_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the files into five genetic clusters without using sample sheet ancestry."""
    return clusters.cluster_genotypes(
        build_genotype_matrix(read_lines(spark, data_dir))
    )


def ancestry_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported and genotype-predicted ancestry of each file with an owner."""
    matrix = build_genotype_matrix(read_lines(spark, data_dir))
    return ancestry.predict_ancestry(read_file_owners(spark, data_dir), matrix)


def missing_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each high-depth heterozygous call passes the quality filter.

    Calls without a usable GQ are scored as well.
    """
    return missing_quality.predict_pass_probability(read_lines(spark, data_dir))
