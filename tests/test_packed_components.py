"""Test that PCA iterates over packed genotype matrix rows."""

import numpy as np
from pyspark.sql import functions as F

from cohortqc.models import genotype_matrix
from cohortqc.models.pca import compute_principal_components
from tests.builders import call, make_lines_df
from tests.comparison import assert_rows_equal
from tests.task_log import logged_tasks


def two_populations(spark):
    """Build a matrix of 200 files, each carrying either the even or the odd sites out of 400."""
    files = {
        str(i): [call(pos, "0|1") for pos in range(i % 2, 400, 2)] for i in range(200)
    }
    return genotype_matrix.build_genotype_matrix(make_lines_df(spark, files))


def assert_single_principal_component(components_df):
    expected = [(200, np.sqrt(400) / 2, 0.0)] * 200
    assert_rows_equal(components_df.select("n_carried", F.abs("pc1"), "pc2"), expected)


def test_pca_does_not_shuffle_one_row_per_nonzero_entry(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    matrix = two_populations(spark)
    with logged_tasks(spark) as task_log:
        assert_single_principal_component(compute_principal_components(matrix))
    assert 0 < max(task_log.shuffled_rows.values()) < matrix.ones.count() / 2


def test_pca_handles_chunked_rows_and_loadings_too_large_to_broadcast(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(genotype_matrix, "SITES_PER_PIECE", 64)
    monkeypatch.setattr("cohortqc.models.pca.BROADCAST_LIMIT_BYTES", 0)
    assert_single_principal_component(
        compute_principal_components(two_populations(spark))
    )
