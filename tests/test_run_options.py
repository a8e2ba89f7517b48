"""Test the job with the --resolve, --clustered and --scatter-cells options."""

import pyarrow.parquet as pq
import pytest

from cohortqc.cli import main
from cohortqc.sources import sinks
from cohortqc.sources.saved import read_cohort_tables, read_manifest
from cohortqc.workspace import run_concurrently
from tests.builders import call, write_tree
from tests.comparison import assert_rows_equal

# Sample ID -> (manifest note, het count). The count is None unless the ID resolves to a file.
EXPECTED = {
    "S1": ("NORMAL", 1),
    "S10": ("NORMAL", 2),
    "T1": ("CONTESTED", None),
    "T10": ("CONTESTED", None),
    "U": ("MULTIPLE_MATCH", None),
    "V": ("MISSING", None),
}


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("options")
    # Deliberately corrupt: files with an ambiguous sample match must never be opened.
    ambiguous_files = dict.fromkeys(["T10.gz", "U.a.gz", "U.b.gz"], b"no gzip")
    sheet = [
        "SampleID\tAge",
        *(f"{sample_id}\t{age}" for age, sample_id in enumerate(EXPECTED, 30)),
    ]
    files = {
        "metadata.tsv": sheet,
        "S1.gz": [call(1, "0|1")],
        "S10.gz": [call(1, "0|1")] * 2,
    }
    tree = {
        f"Cohort_A/{name}": content
        for name, content in (files | ambiguous_files).items()
    }
    root = write_tree(base_dir / "input", tree)
    options = ["--resolve", "--clustered"]
    exit_codes = run_concurrently(
        spark,
        lambda: main(
            ["run", root, f"{base_dir}/run", *options, "--scatter-cells"], spark
        ),
        lambda: main(["steps", root, f"{base_dir}/steps", *options], spark),
    )
    assert exit_codes == [0, 0]
    return base_dir


@pytest.mark.parametrize("command", ["run", "steps"])
def test_counts_resolved_files_and_skips_ambiguous_files(spark, outputs, command):
    manifest_df = read_manifest(spark, f"{outputs}/{command}/{sinks.MANIFEST_FILE}")
    samples_df = read_cohort_tables(
        spark, f"{outputs}/{command}/{sinks.COHORT_TABLES_DIR}"
    )
    result = manifest_df.join(samples_df, "sample_id").select(
        "sample_id", "note", "het_count"
    )
    assert_rows_equal(
        result, [(sample_id, *outcome) for sample_id, outcome in EXPECTED.items()]
    )


@pytest.mark.parametrize("command", ["run", "steps"])
def test_sample_id_dictionary_encoding_is_disabled_for_bloom_filter(outputs, command):
    (part_file,) = (outputs / command / sinks.COHORT_TABLES_DIR).rglob("part-*.parquet")
    assert not pq.read_metadata(part_file).row_group(0).column(0).has_dictionary_page


def test_report_contains_scatter_cells_instead_of_points(spark, outputs):
    report_dir = outputs / "run" / sinks.REPORT_DIR
    cells_df = spark.read.parquet(str(report_dir / "scatter_cells")).select(
        "n", "mean_x", "mean_y"
    )
    assert_rows_equal(cells_df, [(1, 30.0, 1.0), (1, 31.0, 2.0)])
    assert not (report_dir / "scatter").exists()
