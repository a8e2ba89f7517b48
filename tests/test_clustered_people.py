"""Tests that Z-order clustering and Bloom filters preserve rows and let lookups skip most row groups."""

import pytest
from pyspark.sql.functions import (
    col,
    exp,
    format_string,
    lit,
    pmod,
    rint,
    when,
    xxhash64,
)

from cohortqc.columns import COLUMN_HEADERS
from cohortqc.operators.z_order import with_z_value
from cohortqc.sources.clustered import find_people, write_clustered_people
from cohortqc.sources.sinks import COHORT_TABLES_DIR, write_cohort_tables
from tests.builders import make_df

N_PEOPLE, ROWS_PER_GROUP = 128_000, 500


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> tuple[str, str]:
    """Write the same synthetic data unclustered and clustered, with equal row group sizes."""

    def hash_uniform(salt: str):
        return pmod(xxhash64(lit(salt), "id"), lit(10_000)) / 10_000

    people_df = spark.range(N_PEOPLE, numPartitions=4).select(
        format_string("S%d", xxhash64("id")).alias("sample_id"),
        rint(hash_uniform("age") * 80).alias("age"),
        lit("North").alias("ancestry"),
        when(hash_uniform("known") > 0.1, 50 + hash_uniform("iq") * 100).alias("iq"),
        format_string("Cohort_%d", col("id") % 7).alias("cohort"),
        rint(exp(hash_uniform("count") * 15)).alias("het_count"),
    )
    plain_path, clustered_path = (
        str(tmp_path_factory.mktemp("people") / "table") for _ in range(2)
    )
    writer = people_df.withColumnsRenamed(COLUMN_HEADERS).write
    writer.option("parquet.block.row.count.limit", ROWS_PER_GROUP).parquet(plain_path)
    write_clustered_people(people_df, clustered_path, ROWS_PER_GROUP)
    return plain_path, clustered_path


def collect_with_row_groups_read(df) -> tuple[list, float]:
    rows = sorted(df.collect())
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return rows, scan.metrics().apply("numOutputRows").value() / ROWS_PER_GROUP


@pytest.mark.parametrize(
    ("ranges", "most_groups"),
    [
        ({"age": (31, 33)}, 100),
        ({"iq": (130, 135)}, 100),
        ({"het_count": (100, 150)}, 64),
        ({"age": (31, 39), "iq": (130, 140), "het_count": (100, 300)}, 10),
    ],
)
def test_range_filter_on_any_clustering_column_skips_row_groups(
    spark, tables, ranges, most_groups
):
    plain, clustered = (
        collect_with_row_groups_read(find_people(spark, path, **ranges))
        for path in tables
    )
    assert clustered[0] == plain[0] != []
    assert plain[1] == 256 and clustered[1] <= most_groups


def test_id_lookup_uses_bloom_filters(spark, tables):
    ids = [row.sample_id for row in find_people(spark, tables[0]).take(3)] + ["S5"]
    plain, clustered = (
        collect_with_row_groups_read(find_people(spark, path, ids)) for path in tables
    )
    assert clustered[0] == plain[0] and len(plain[0]) == 3
    assert plain[1] == 256 and clustered[1] <= 12


def test_clustering_preserves_all_rows(spark, tables):
    plain_df, clustered_df = (find_people(spark, path) for path in tables)
    assert (
        clustered_df.count() == N_PEOPLE and plain_df.exceptAll(clustered_df).isEmpty()
    )


def test_clustered_cohort_tables_preserve_rows_and_skip_row_groups(
    spark, tables, tmp_path
):
    people_df = find_people(spark, tables[0])
    path = f"{tmp_path}/{COHORT_TABLES_DIR}"
    write_cohort_tables(
        people_df, str(tmp_path), clustered=True, rows_per_group=ROWS_PER_GROUP
    )
    assert spark.read.parquet(path).filter("dataset = Cohort").count() == N_PEOPLE
    assert people_df.exceptAll(find_people(spark, path)).isEmpty()
    ranges = {"age": (31, 39), "iq": (130, 140), "het_count": (100, 300)}
    for filters, max_groups in [
        (ranges, 32),
        ({"sample_ids": [people_df.first().sample_id]}, 6),
    ]:
        rows, n_groups = collect_with_row_groups_read(
            find_people(spark, path, **filters)
        )
        assert rows == sorted(find_people(spark, tables[0], **filters).collect()) != []
        assert n_groups <= max_groups


def test_z_value_uses_ranks_not_raw_values(spark):
    values = [-1e9, 0.1, 0.2, 1e30]
    points_df = make_df(
        spark, [(x, y) for y in values for x in values], "x double, y double"
    )
    expected = [0, 1, 4, 5, 2, 3, 6, 7, 8, 9, 12, 13, 10, 11, 14, 15]
    assert [
        row.z_value for row in with_z_value(points_df, ["x", "y"], bits=2).collect()
    ] == expected
