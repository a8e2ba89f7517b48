"""Data-skipping layout for published people that lets Parquet readers prune most row groups.

Rows are Z-ordered by the three measures, so each row group covers a narrow range of each and its
min/max statistics can prune range filters on any of them. That order scatters IDs, so each row
group also has a Bloom filter on SampleID. Both are standard Parquet features that benefit any
reader with predicate pushdown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cohortqc.columns import COLUMN_HEADERS, MEASURE_COLUMNS, PUBLISHED_COLUMNS
from cohortqc.operators.z_order import with_z_value
from cohortqc.workspace import checkpoint_eagerly

ROWS_PER_GROUP = 100_000


def sort_by_z_order(people: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Z-order the published columns within each ``by`` group and rename them to their headers.

    Range partitioning balances the load: a large cohort spans many tasks and small ones share one.
    """
    # The hash breaks ties to avoid skew when many people have identical or all-null measures.
    sort_keys = [*by, "z_value", xxhash64(*PUBLISHED_COLUMNS)]
    keyed_people = with_z_value(
        checkpoint_eagerly(people.select(*PUBLISHED_COLUMNS, *by)), MEASURE_COLUMNS
    )
    sorted_people = keyed_people.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_people.drop("z_value").withColumnsRenamed(COLUMN_HEADERS)


def data_skipping_options(
    rows_per_group: int = ROWS_PER_GROUP,
) -> dict[str, int | bool]:
    """Return Parquet writer options that cap row group size and size the Bloom filter to match."""
    id_column = COLUMN_HEADERS["sample_id"]
    return {
        "parquet.block.row.count.limit": rows_per_group,
        f"parquet.enable.dictionary#{id_column}": False,
        f"parquet.bloom.filter.enabled#{id_column}": True,
        f"parquet.bloom.filter.expected.ndv#{id_column}": rows_per_group,
    }
