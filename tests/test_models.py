"""Test the models against exact NumPy solutions computed on the same genotypes."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.models import pca, queries
from cohortqc.models.ancestry import predict_ancestry
from cohortqc.models.clusters import cluster_genotypes
from cohortqc.models.genotype_matrix import GenotypeMatrix, build_genotype_matrix
from cohortqc.models.missing_quality import predict_pass_probability
from cohortqc.models.pca import compute_principal_components
from cohortqc.sources.tables import read_lines
from cohortqc.workspace import stored
from tests.builders import HEADERS, call, make_df, make_lines_df, record
from tests.comparison import assert_rows_equal, query_rows

COMPONENTS = ["pc1", "pc2", "pc3", "pc4"]


@pytest.fixture(scope="module")
def matrix(spark, study_dir):
    return build_genotype_matrix(read_lines(spark, study_dir))


@pytest.fixture(scope="module")
def vectors(study_dir):
    """Return the study's genotype matrix as a pandas DataFrame indexed by file."""
    sql = """SELECT DISTINCT cohort, file_name, chrom || ':' || pos FROM decoded_records
        WHERE is_variant AND contains(gt, '1')"""
    entries = pd.Series(1.0, pd.MultiIndex.from_tuples(query_rows(sql, study_dir)))
    genotypes = (
        entries.unstack().reindex(query_rows("FROM variant_files", study_dir)).fillna(0)
    )
    return genotypes.loc[:, 20 * genotypes.sum() >= len(genotypes)]


@pytest.fixture(scope="module")
def wide(spark):
    """Simulate five weakly differentiated populations at 5,000 common sites."""
    rng = np.random.default_rng(0)
    frequencies = rng.uniform(0.1, 0.3, 5000) + rng.normal(0, 0.06, (5, 5000))
    is_carrier = rng.random((100, 5000)) < frequencies[np.arange(100) % 5]
    files = [("Cohort_A", f"{i:03}") for i in range(100)]
    entries = [
        (*files[row], "chr1", pos) for row, pos in np.argwhere(is_carrier).tolist()
    ]
    entries = stored(
        make_df(
            spark, entries, "cohort string, file_name string, chrom string, pos bigint"
        )
    )
    key_dfs = (stored(entries.select(*key).distinct()) for key in (FILE_KEY, SITE_KEY))
    vectors = pd.DataFrame(is_carrier.astype(float), pd.MultiIndex.from_tuples(files))
    return GenotypeMatrix(*key_dfs, entries, len(files)), vectors


@pytest.fixture(params=["study", "wide"])
def population(request):
    """Return a genotype matrix and the equivalent pandas DataFrame."""
    if request.param == "wide":
        return request.getfixturevalue("wide")
    return request.getfixturevalue("matrix"), request.getfixturevalue("vectors")


def align_by_file(result_df, vectors):
    result_pdf = result_df.toPandas().set_index(FILE_KEY)
    assert len(result_pdf) == len(vectors)
    return result_pdf.loc[vectors.index]


def test_pca_captures_leading_variance(population):
    matrix, vectors = population
    result = align_by_file(compute_principal_components(matrix), vectors)
    centred = (vectors - vectors.mean()).to_numpy()
    scores = result[COMPONENTS].to_numpy()
    eigenvalues = np.linalg.svd(centred, compute_uv=False)[:4] ** 2
    assert ((scores**2).sum(axis=0).cumsum() >= 0.99 * eigenvalues.cumsum()).all()
    loadings = np.linalg.lstsq(centred, scores)[0]
    assert np.allclose(centred @ loadings, scores) and np.allclose(
        loadings.T @ loadings, np.eye(4), atol=1e-6
    )
    assert (result["n_carried"] == vectors.sum(axis=1)).all()


def test_components_beyond_matrix_rank_are_zero(spark):
    carrier_calls = [call(pos, "0|1") for pos in range(9)]
    files = {"a": carrier_calls, "b": carrier_calls * 2, "c": HEADERS}
    result = compute_principal_components(
        build_genotype_matrix(make_lines_df(spark, files))
    )
    expected = [("a", 1.0, 0, 0, 0), ("b", 1.0, 0, 0, 0), ("c", 2.0, 0, 0, 0)]
    assert_rows_equal(
        result.select("file_name", F.abs("pc1"), *COMPONENTS[1:]), expected
    )


def test_pca_warns_and_stops_when_tolerance_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(pca, "PATIENCE", 1)
    files = {"a": [call(pos, "0|1") for pos in range(9)], "c": HEADERS}
    matrix = build_genotype_matrix(make_lines_df(spark, {**files, "b": files["a"]}))
    with pytest.warns(UserWarning, match="stalled"):
        result = compute_principal_components(matrix, tolerance=-1)
    assert_rows_equal(
        result.select("file_name", F.abs("pc1")), [("a", 1.0), ("b", 1.0), ("c", 2.0)]
    )


def k_means_cost(points, seed):
    rng = np.random.default_rng(seed)

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < 5:
        min_distances = squared_distances(centroids).min(axis=1)
        centroids.append(rng.choice(points, p=min_distances / min_distances.sum()))
    for _ in range(50):
        assignments = squared_distances(centroids).argmin(axis=1)
        centroids = [
            points[assignments == cluster].mean(axis=0) for cluster in set(assignments)
        ]
    return squared_distances(centroids).min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(population):
    matrix, vectors = population
    result = align_by_file(cluster_genotypes(matrix), vectors)
    centroids = vectors.groupby(result["cluster"]).transform("mean")
    assert set(result["cluster"]) <= set(range(5))
    assert np.allclose(result["sq_distance"], ((vectors - centroids) ** 2).sum(axis=1))
    best_cost = min(k_means_cost(vectors.to_numpy(), seed) for seed in range(10))
    assert result["sq_distance"].sum() <= 1.05 * best_cost


def test_files_without_common_sites_get_same_cluster_and_zero_scores(spark):
    matrix = build_genotype_matrix(
        make_lines_df(spark, {"a": HEADERS, "b": [call(1, "0|0")]})
    )
    assert_rows_equal(cluster_genotypes(matrix).drop(*FILE_KEY), [(0, 0, 0.0)] * 2)
    assert_rows_equal(
        compute_principal_components(matrix).drop(*FILE_KEY),
        [(0, 0.0, 0.0, 0.0, 0.0)] * 2,
    )


def test_ancestry_prediction_matches_leave_one_out_nearest_centroid(
    spark, study_dir, vectors
):
    result = (
        queries.ancestry_prediction(spark, study_dir).toPandas().set_index(FILE_KEY)
    )
    matched_files_sql = (
        "SELECT cohort, file_name FROM file_owners INTERSECT FROM variant_files"
    )
    assert sorted(result.index) == query_rows(matched_files_sql, study_dir)
    label_frequencies = result["stated"].map(
        result["stated"].value_counts(normalize=True)
    )
    assert (result["labelled"] == (label_frequencies >= 0.02)).all()
    labels = result.loc[result["labelled"], "stated"]
    for file_key, predicted in result["predicted"].items():
        train_labels = labels[labels.index != file_key]
        centroids = vectors.loc[train_labels.index].groupby(train_labels).mean()
        assert (
            predicted == ((centroids - vectors.loc[file_key]) ** 2).sum(axis=1).idxmin()
        )


def test_ancestry_prediction_does_not_leak_own_label(spark):
    owners = [("Cohort_A", "a", "Coastal"), ("Cohort_A", "b", "NA")]
    result = predict_ancestry(
        make_df(spark, owners, "cohort string, file_name string, ancestry string"),
        build_genotype_matrix(
            make_lines_df(spark, {"a": [call(1, "0|1")], "b": HEADERS})
        ),
    )
    assert_rows_equal(
        result.drop("cohort"),
        [("a", "Coastal", True, None), ("b", None, False, "Coastal")],
    )


def test_quality_model_log_loss_is_close_to_in_sample_logistic_regression(
    spark, study_dir
):
    result = queries.missing_quality_model(spark, study_dir)
    sql = """SELECT cohort, file_name, line_no,
            least(split_part(ad, ',', 1)::BIGINT, split_part(ad, ',', 2)::BIGINT), quality >= 30
        FROM decoded_records
        WHERE is_het AND depth > 20 AND regexp_matches(ad, '^[0-9]{1,12},[0-9]{1,12}(,|$)')"""
    assert_rows_equal(result.drop("p_pass"), query_rows(sql, study_dir))
    calls = result.toPandas()
    assert calls["p_pass"].between(0, 1, inclusive="neither").all()
    calls = calls.dropna(subset="passed").astype({"passed": bool})

    def log_loss(probs):
        return -np.log(np.where(calls["passed"], probs, 1 - probs)).mean()

    design_matrix = np.column_stack(
        [np.ones(len(calls)), np.log1p(calls["minor_reads"])]
    )
    coefficients = np.zeros(2)
    for _ in range(25):
        fitted_probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
        gradient = design_matrix.T @ (calls["passed"] - fitted_probs)
        coefficients += np.linalg.solve(
            design_matrix.T * (fitted_probs * (1 - fitted_probs)) @ design_matrix,
            gradient,
        )
    assert log_loss(calls["p_pass"]) <= log_loss(fitted_probs) + 0.005


def test_quality_is_predicted_from_other_files_only(spark):
    def make_calls(quality):
        return [
            record(pos, f"0|1:{pos},40:50:{quality}", "GT:AD:DP:GQ") for pos in range(9)
        ]

    result = predict_pass_probability(
        make_lines_df(spark, {"labelled": make_calls(99), "blank": make_calls(".")})
    )
    probs_by_file = result.toPandas().groupby("file_name")["p_pass"]
    assert (probs_by_file.get_group("labelled") == 0.5).all()
    assert probs_by_file.get_group("blank").between(0.9, 1, inclusive="neither").all()
