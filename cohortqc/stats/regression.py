"""Per-cohort ordinary least squares regression of the heterozygous count on age and IQ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    first,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cohortqc.functions.moments import is_non_constant
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.summary import get_het_count_values

PLAUSIBLE_RANGE = (0, 250)
MIN_SAMPLE_SIZE = 10
# Age and IQ are treated as collinear if their squared correlation is within this tolerance of 1.
COLLINEARITY_TOLERANCE = 1e-12


def het_count_regression(samples: DataFrame) -> DataFrame:
    """Return coefficients, standard errors and R squared, all null if the fit is not estimable.

    One aggregation solves the normal equations. A second computes the residuals directly, since
    deriving them from the moments would lose half the significant digits for a close fit.
    """
    age = col("age")
    iq = col("iq")
    het_count = col("value")
    samples = get_het_count_values(samples).filter(
        age.between(*PLAUSIBLE_RANGE) & iq.between(*PLAUSIBLE_RANGE)
    )
    n = count("*")
    age_var = var_pop(age)
    iq_var = var_pop(iq)
    age_iq_cov = covar_pop(age, iq)
    age_het_cov = covar_pop(age, het_count)
    iq_het_cov = covar_pop(iq, het_count)
    determinant = age_var * iq_var - age_iq_cov * age_iq_cov
    is_estimable = (n >= MIN_SAMPLE_SIZE) & (
        determinant > COLLINEARITY_TOLERANCE * age_var * iq_var
    )
    divisor = when(
        is_estimable & is_non_constant("age") & is_non_constant("iq"), determinant
    )
    age_slope = (age_het_cov * iq_var - iq_het_cov * age_iq_cov) / divisor
    iq_slope = (iq_het_cov * age_var - age_het_cov * age_iq_cov) / divisor
    fits = samples.groupBy("cohort").agg(
        (avg(het_count) - age_slope * avg(age) - iq_slope * avg(iq)).alias("intercept"),
        age_slope.alias("age_slope"),
        iq_slope.alias("iq_slope"),
        (iq_var / divisor / n).alias("age_scale"),
        (age_var / divisor / n).alias("iq_scale"),
    )
    residual = (
        het_count - col("intercept") - col("age_slope") * age - col("iq_slope") * iq
    )
    residual_ss = F.sum(residual * residual)
    residual_var = try_divide(residual_ss, n - 3)
    r_squared = 1 - try_divide(residual_ss, n * var_pop(het_count))
    return (
        join_lookup(samples, fits, ["cohort"])
        .groupBy("cohort")
        .agg(
            n.alias("n"),
            *(
                first(name).alias(name)
                for name in ("intercept", "age_slope", "iq_slope")
            ),
            sqrt(residual_var * first("age_scale")).alias("age_se"),
            sqrt(residual_var * first("iq_scale")).alias("iq_se"),
            when(is_non_constant("value"), r_squared).alias("r_squared"),
        )
    )
