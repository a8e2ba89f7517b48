"""Principal component analysis (PCA) of common variants, to estimate population structure.

Uses subspace iteration on the sparse rows, which scales to any number of sites. Each iteration
multiplies a few trial ``scores`` per file by the file-by-file scatter matrix, by summing them per
site and then per file. Only the small matrix of their inner products is collected to the driver.
Each file's sites are kept in arrays and exploded only in the tasks that compute the sums.
"""

import warnings
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    broadcast,
    coalesce,
    explode,
    expr,
    get,
    lit,
    size,
)

from cohortqc.columns import FILE_KEY
from cohortqc.models.genotype_matrix import GenotypeMatrix
from cohortqc.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    join_lookup,
    join_file_counts,
)
from cohortqc.workspace import IterationCheckpointer, stored

# Oversampling the subspace speeds up convergence of the requested components.
N_OVERSAMPLES = 28
# Eigenvalues below this fraction of the largest are treated as zero when determining the rank.
RANK_TOLERANCE = 1e-10
# Stop early if the residuals improve by less than 1% over this many iterations.
PATIENCE = 10

_LOADING_OVERHEAD_BYTES = 64


def compute_principal_components(
    matrix: GenotypeMatrix, n_components: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Project each file's centered row onto the leading components, as ``pc1``, ``pc2`` and so on.

    Iterates until the residuals, which bound the error in the variances, are at most ``tolerance``
    relative to those variances. If the residuals plateau first, as they do at the limit of
    floating-point precision, stops with a warning.
    """
    site_chunks = matrix.pieces()
    n_sites = matrix.sites.count()
    random_init = (
        F.hash(lit(i), *FILE_KEY) / 2**31 for i in range(n_components + N_OVERSAMPLES)
    )
    rows = matrix.files.select(*FILE_KEY, array(*random_init).alias("image"))
    weights = np.eye(n_components + N_OVERSAMPLES)
    variances = np.ones(n_components + N_OVERSAMPLES)
    mean, _ = _compute_mean_and_scatter(rows, ["image"], len(weights))
    checkpointer = IterationCheckpointer(site_chunks.sparkSession)
    errors = []
    while not _should_stop(errors, tolerance):
        n_dims = weights.shape[1]
        scores = checkpointer.store(_project_scores(rows, mean, weights))
        rows = checkpointer.store(
            _with_scatter_product(site_chunks, scores, n_dims, n_sites)
        )
        means, scatter = _compute_mean_and_scatter(rows, ["scores", "image"], n_dims)
        variances, weights, residuals = _ritz_pairs(scatter)
        mean = means[n_dims:]
        errors.append(
            (np.cumsum(residuals) / np.cumsum(variances))[:n_components].max(initial=0)
        )

    scores = _project_scores(rows, mean, weights * np.sqrt(variances))
    # Round so that identical rows get identical scores regardless of summation order.
    components = (
        F.round(coalesce(get("scores", i), lit(0.0)), 10).alias(f"pc{i + 1}")
        for i in range(n_components)
    )
    site_counts = site_chunks.groupBy(*FILE_KEY).agg(
        F.sum(size("numbers")).alias("n_carried")
    )
    return join_file_counts(scores, site_counts).select(
        *FILE_KEY, "n_carried", *components
    )


def _should_stop(errors: Sequence[float], tolerance: float) -> bool:
    if errors and errors[-1] <= tolerance:
        return True
    if len(errors) <= PATIENCE or min(errors[-PATIENCE:]) < 0.99 * min(
        errors[:-PATIENCE]
    ):
        return False
    warnings.warn(
        f"The components stalled at a residual of {errors[-1]:.2g}", stacklevel=3
    )
    return True


def _with_scatter_product(
    site_chunks: DataFrame, scores: DataFrame, n_dims: int, n_sites: int
) -> DataFrame:
    """Add ``image``, the uncentered product of the scatter matrix and the centered ``scores``."""
    elementwise_sum = expr(
        f"array({', '.join(f'sum(scores[{i}])' for i in range(n_dims))})"
    )
    site = explode("numbers").alias("site")
    site_scores = join_lookup(site_chunks, scores, FILE_KEY, "left").select(
        site, "scores"
    )
    loadings = site_scores.groupBy("site").agg(elementwise_sum.alias("scores"))
    # Broadcast explicitly: AQE would only learn the size after shuffling every nonzero entry.
    if n_sites * (8 * n_dims + _LOADING_OVERHEAD_BYTES) <= BROADCAST_LIMIT_BYTES:
        loadings = broadcast(loadings)
    file_loadings = join_lookup(
        site_chunks.select(*FILE_KEY, site), loadings, ["site"], "left"
    )
    products = file_loadings.groupBy(*FILE_KEY).agg(elementwise_sum.alias("image"))
    zero_vector = array_repeat(lit(0.0), n_dims)
    return scores.join(products, FILE_KEY, "left").withColumn(
        "image", coalesce("image", zero_vector)
    )


def _ritz_pairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run a Rayleigh-Ritz step, given the joint scatter matrix of ``scores`` and ``image``.

    Returns the variances (Ritz values), the weights that map ``image`` to the next scores, and the
    residual norms.
    """
    (score_scatter, cross_scatter), (_, image_scatter) = (
        np.hsplit(half, 2) for half in np.vsplit(scatter, 2)
    )
    eigenvalues, eigenvectors = _leading_eigenpairs(score_scatter)
    basis = eigenvectors / np.sqrt(eigenvalues)
    variances, rotation = _leading_eigenpairs(basis.T @ cross_scatter @ basis)
    ritz_coefs = basis @ rotation
    residuals = np.sqrt(
        np.maximum(np.diag(ritz_coefs.T @ image_scatter @ ritz_coefs) - variances**2, 0)
    )
    return variances, ritz_coefs / variances, residuals


def _leading_eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a scatter matrix's eigenvalues and eigenvectors up to its rank, largest first."""
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    top_indices = np.flatnonzero(
        eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=1)
    )[::-1]
    return eigenvalues[top_indices], eigenvectors[:, top_indices]


def _as_matrix(list_array: pa.Array, n_dims: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), n_dims)


def _compute_mean_and_scatter(
    rows: DataFrame, names: Sequence[str], n_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and centered scatter matrix of the concatenated array columns ``names``."""
    gram_size = 1 + len(names) * n_dims

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = (_as_matrix(batch[name], n_dims) for name in names)
            values = np.column_stack([np.ones(len(batch)), *blocks])
            yield pa.record_batch(
                {"cell": np.arange(gram_size**2), "part": (values.T @ values).ravel()}
            )

    partial_sums = rows.select(*names).mapInArrow(
        compute_partial_sums, "cell bigint, part double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    gram = np.zeros((gram_size, gram_size))
    gram.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    mean = gram[0, 1:] / max(gram[0, 0], 1)
    return mean, gram[1:, 1:] - np.outer(gram[0, 1:], mean)


def _project_scores(
    rows: DataFrame, mean: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Compute each file's ``scores`` by centering its ``image`` and multiplying by ``weights``."""

    def project(vectors: pa.Array) -> pa.Array:
        scores = (_as_matrix(vectors, len(mean)) - mean) @ weights
        return pa.array(list(scores), pa.list_(pa.float64()))

    return rows.select(
        *FILE_KEY, arrow_udf(project, "array<double>")("image").alias("scores")
    )
