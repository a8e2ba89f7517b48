"""Predict ancestry from genotypes to impute missing sample sheet values and flag suspect ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from cohortqc.columns import FILE_KEY, SITE_KEY
from cohortqc.functions.text import null_if_missing
from cohortqc.models.genotype_matrix import GenotypeMatrix
from cohortqc.operators.joins import attach_measured, join_file_counts
from cohortqc.workspace import checkpoint_eagerly

# A class label must account for at least 1 in 50 reported ancestries, so there are at most 50 labels.
LABEL_SAMPLE_INTERVAL = 50


def predict_ancestry(file_owners: DataFrame, matrix: GenotypeMatrix) -> DataFrame:
    """Predict the ancestry of each file with an owner, using leave-one-out nearest centroids.

    The model consists of carrier counts per label and site. Each file's contribution to those
    counts is known exactly, so it is subtracted instead of refitting the model. This yields
    leave-one-out predictions for all files in a single pass.
    """
    reported_ancestry = col("stated")
    samples = checkpoint_eagerly(
        file_owners.join(matrix.files, FILE_KEY).select(
            *FILE_KEY, null_if_missing("ancestry").alias("stated")
        )
    )
    with_ancestry = samples.filter(reported_ancestry.isNotNull())
    frequent_labels = (
        with_ancestry.groupBy(reported_ancestry)
        .count()
        .filter(col("count") * LABEL_SAMPLE_INTERVAL >= with_ancestry.count())
    )
    label_counts = dict(sorted(frequent_labels.collect()))
    samples = samples.withColumn(
        "labelled", reported_ancestry.isin(list(label_counts)).eqNullSafe(True)
    )
    if not label_counts:
        return samples.withColumn("predicted", lit(None).cast("string"))

    label_columns = {label: f"label_{i}" for i, label in enumerate(label_counts)}
    carrier_counts = checkpoint_eagerly(
        attach_measured(matrix.ones, samples.filter("labelled"), FILE_KEY)
        .groupBy(*SITE_KEY)
        .agg(
            *(
                count_if(reported_ancestry == label).alias(name)
                for label, name in label_columns.items()
            )
        )
    )
    sq_norms = carrier_counts.agg(
        *(F.sum(F.pow(name, 2)) for name in label_columns.values())
    ).first()
    sum_exprs = (F.sum(name).alias(name) for name in label_columns.values())
    dot_products = (
        attach_measured(matrix.ones, carrier_counts, SITE_KEY, "left")
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("n_carried"), *sum_exprs)
    )
    candidates = (
        _label_distance(label, label_counts[label], sq_norm or 0.0, col(name))
        for (label, name), sq_norm in zip(label_columns.items(), sq_norms)
    )
    predicted = array_min(array(*candidates))["label"]
    return join_file_counts(samples, dot_products).select(
        *samples.columns, predicted.alias("predicted")
    )


def _label_distance(
    label: str, label_count: int, sq_norm: float, dot_product: Column
) -> Column:
    """Return a struct that ranks a label by the file's squared distance to its centroid.

    The centroid excludes the file itself, and the distance omits the term common to all labels.
    Returns null if no other file has the label. Ties are broken in favor of the larger class.
    """
    has_label = col("stated").eqNullSafe(label).cast("int")
    n_others = label_count - has_label
    others_dot_product = dot_product - has_label * col("n_carried")
    others_sq_norm = sq_norm - has_label * (2 * dot_product - col("n_carried"))
    distance = try_divide(
        others_sq_norm - 2.0 * others_dot_product * n_others, n_others**2
    )
    sort_fields = {"distance": distance, "rarity": -n_others, "label": lit(label)}
    return when(
        n_others > 0,
        struct(*(value.alias(name) for name, value in sort_fields.items())),
    )
