"""Parse sample sheets by column name and merge corrections into them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when

from cohortqc.columns import ATTRIBUTE_COLUMNS, PERSON_KEY, SHEET_COLUMNS
from cohortqc.functions.names import in_cohort_folder
from cohortqc.functions.text import is_missing, null_if_missing
from cohortqc.operators.named_cells import ParsedDocuments, parse_by_header, split_lines

UPLOAD_KEY = ["cohort", "uploaded_at"]


def read_uploads(upload_lines: DataFrame) -> ParsedDocuments:
    """Parse the sheets uploaded for cohort folders. Only the ``SampleID`` column is required."""
    records = split_lines(upload_lines.filter(in_cohort_folder()))
    return parse_by_header(records, UPLOAD_KEY, SHEET_COLUMNS, required=["sample_id"])


def uploads_to_versioned(upload_rows: DataFrame) -> DataFrame:
    """Return one row per person with the latest non-null value of each attribute.

    Each value is versioned by upload time and line number, which makes merging sheets idempotent
    and order-independent.
    """

    def latest_versioned_value(name: str) -> Column:
        versioned = struct("uploaded_at", "line_no", col(name).alias("cell"))
        return F.max(when(col(name).isNotNull(), versioned)).alias(name)

    valid_rows = upload_rows.filter(in_cohort_folder() & ~is_missing("sample_id"))
    return valid_rows.groupBy(*PERSON_KEY).agg(
        *map(latest_versioned_value, ATTRIBUTE_COLUMNS)
    )


def samples_to_versioned(samples: DataFrame) -> DataFrame:
    """Convert the original sheets to versioned rows. Their null timestamp sorts before any upload."""
    upload_rows = samples.withColumns(
        {"uploaded_at": lit(None).cast("timestamp"), "line_no": col("row_no")}
    )
    return uploads_to_versioned(upload_rows).withColumn("original", _current_values())


def apply_corrections(people: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return a versioned row per person in ``corrections``, keeping each attribute's latest value."""
    existing = people.withColumnsRenamed(
        {name: f"stored_{name}" for name in ATTRIBUTE_COLUMNS}
    )
    latest_values = (
        greatest(name, f"stored_{name}").alias(name) for name in ATTRIBUTE_COLUMNS
    )
    return corrections.join(existing, PERSON_KEY, "left").select(
        *PERSON_KEY, *latest_values, "original"
    )


def get_current_samples(people: DataFrame) -> DataFrame:
    """Flatten versioned rows to current values, with the corrections' net effect as ``action``."""
    action = (
        when(col("original").isNull(), "inserted")
        .when(col("original") == col("current"), "unchanged")
        .otherwise("updated")
    )
    current = people.withColumn("current", _current_values())
    return current.select(*PERSON_KEY, "current.*", action.alias("action"))


def _current_values() -> Column:
    return struct(
        *(null_if_missing(f"{name}.cell").alias(name) for name in ATTRIBUTE_COLUMNS)
    )
