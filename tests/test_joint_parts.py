"""Tests that dense joint VCFs are built by shuffling only sparse data."""

from cohortqc.genetics.joint_vcf import write_joint_vcfs
from tests.builders import HEADERS, block, call, make_df, make_lines_df
from tests.task_log import logged_tasks
from tests.test_genetics import OWNERS_SCHEMA, read_joint_lines, make_owners_df


def test_shuffle_size_scales_with_input_lines_not_people_times_sites(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    people = [f"P{i}" for i in range(600)]
    files = {name: [block(0, 999), call(pos, "0|1")] for pos, name in enumerate(people)}
    owners_df = make_owners_df(spark, people)
    lines_df = make_lines_df(spark, files)
    with logged_tasks(spark) as log:
        write_joint_vcfs(owners_df, lines_df, str(tmp_path), sites_per_tile=4).collect()
    rows = [
        line.split("\t")
        for line in read_joint_lines(tmp_path / "joint_vcf/file=Cohort_A.vcf.gz")
    ]
    expected = [
        ["0|1" if name == carrier else "0/0" for name in people] for carrier in people
    ]
    assert [row[9:] for row in rows[3:]] == [people, *expected]
    assert 0 < log.shuffled_rows.total() < 30 * lines_df.count()


def test_output_dirs_use_spark_partition_naming_and_include_empty_cohorts(
    spark, tmp_path
):
    cohorts = {"Cohort_5% [a=b]:é#": call(1, "0|1"), "Cohort_None": HEADERS[0]}
    owners_df = make_df(
        spark, [(cohort, "a", 1, "A") for cohort in cohorts], OWNERS_SCHEMA
    )
    lines_df = make_df(
        spark,
        [(cohort, "a", 1, line) for cohort, line in cohorts.items()],
        "gvcf_lines",
    )
    write_joint_vcfs(owners_df, lines_df, str(tmp_path))
    names_df = make_df(
        spark, [(f"{cohort}.vcf.gz", "") for cohort in cohorts], "file string, x string"
    )
    names_df.write.partitionBy("file").text(str(tmp_path / "names"))
    vcf_dirs = [
        tmp_path / "joint_vcf" / path.name for path in tmp_path.glob("names/file=*")
    ]
    assert [len(read_joint_lines(vcf_dir)) for vcf_dir in sorted(vcf_dirs)] == [5, 4]
