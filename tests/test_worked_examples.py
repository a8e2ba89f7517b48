"""Test the boundary conditions of each rule against hand-computed results."""

from cohortqc.audits.saved_runs import detect_count_drift
from cohortqc.audits.variant_files import audit_file_integrity
from cohortqc.genetics import coverage
from cohortqc.genetics.concordance import compute_rerun_concordance
from cohortqc.genetics.sites import count_hets_after_call_rate_filter
from tests.builders import HEADERS, block, call, make_df, make_lines_df, record
from tests.comparison import assert_rows_equal


def test_site_counts_use_last_record_and_inclusive_block_bounds(spark):
    files = {
        "a": [call(10, "1|1"), call(10, "0/1"), call(20, "1/1"), call(21, "./.")],
        "b": [block(10, 20), block(15, 20)],
        "c": [block(1, 30), call(20, "1|2")],
        "d": [block(1, 30, "./."), block(11, 19), block(30, 1)],
    }
    assert_rows_equal(
        coverage.count_site_genotypes(make_lines_df(spark, files)).drop("chrom"),
        [
            (10, 2, 1, 0, 0, 1 / 6, 1.2),
            (20, 1, 0, 1, 1, 0.5, 0.0),
            (21, 1, 0, 0, 1, 0.0, None),
        ],
    )


def test_callable_bases_count_overlaps_once_and_use_min_depth(spark):
    low_depth = record(500, "0/0:40:60:20", "GT:DP:GQ:MIN_DP", info="END=900")
    hets = [
        call(150, "0|1"),
        call(150, "1|0"),
        call(200, "1|0"),
        record(300, "0|1:20:60"),
    ]
    files = {
        "a": [block(1, 100), block(100, 199), low_depth, *hets],
        "b": [low_depth],
        "c": hets,
    }
    rates_df = coverage.compute_het_rate_per_callable_base(make_lines_df(spark, files))
    assert_rows_equal(
        rates_df.drop("cohort"), [("a", 200, 2, 10_000.0), ("b", 0, 0, None)]
    )


def test_homozygosity_run_requires_eight_sites_and_breaks_only_on_confident_het(spark):
    hom_calls = [call(pos, "1/1") for pos in range(10, 170, 10)]
    other_calls = [
        call(90, "0/2"),
        record(45, "0|1:20:60"),
        call(55, "./1"),
        call(100, "0|0"),
    ]
    runs_df = coverage.find_homozygosity_runs(
        make_lines_df(spark, {"a": other_calls + hom_calls})
    )
    assert_rows_equal(runs_df.select("start_pos", "end_pos", "n_sites"), [(10, 80, 8)])


def test_integrity_audit_counts_each_error_type(spark):
    # Synthetic file, deliberately malformed for this test.
    malformed = [
        HEADERS[0],
        call(9, "0|1"),
        HEADERS[1],
        "",
        call(1, "0|1", chrom="chr2"),
    ]
    malformed += [
        call("x", "0|1"),
        block(5, 6),
        call(5, "0|1") + "\textra",
        call(6, "0|1"),
        "cut",
    ]
    audit_df = audit_file_integrity(
        make_lines_df(spark, {"a": malformed, "b": ["cut", ""]})
    )
    expected = [
        ("a", 2, 2, 6, 1, 1, 1, 1, 1, True),
        ("b", 0, 2, 0, 0, 0, 0, 0, 0, False),
    ]
    assert_rows_equal(audit_df.drop("cohort"), expected)


def test_site_is_excluded_only_above_ten_percent_failure_rate(spark):
    files = {f"good {i}": [call(1, "0|1"), call(2, "0|1")] for i in range(7)}
    files["rescued"] = [call(1, "./."), call(1, "0|1"), call(1, "0|1"), call(2, "0/0")]
    files["fails both"] = [call(1, "./."), call(2, ".")]
    files["fails the bad"] = [call(1, "1|1"), call(2, ".|.")]
    expected = [(f"good {i}", 1, 0, 1, 1, False) for i in range(7)]
    expected += [("rescued", 1, 0, 2, 0, False), ("fails both", 1, 1, 0, 0, True)]
    expected += [("fails the bad", 1, 0, 0, 0, False)]
    assert_rows_equal(
        count_hets_after_call_rate_filter(make_lines_df(spark, files)).drop("cohort"),
        expected,
    )


def test_drift_skips_missing_counts_and_uses_max_count_per_run(spark):
    counts = [
        (1, "a", 5),
        (2, "a", "NA"),
        (3, "a", 5),
        (4, "a", 2),
        (4, "b", 3),
        (7, "a", 0),
    ]
    manifests = [
        (run, "S1", None, None, None, "C", f"in/{name}.gz") for run, name, _ in counts
    ]
    logs = [
        (run, ord(name), f"[OK] in={name}.gz Het_Count={n}") for run, name, n in counts
    ]
    duplicated_manifests_df = make_df(spark, manifests * 2, "saved_manifests")
    drift_df = detect_count_drift(
        duplicated_manifests_df, make_df(spark, logs, "run_logs")
    )
    assert_rows_equal(
        drift_df, [("C", "S1", 4, 3, 3, 5, -2), ("C", "S1", 7, 4, 0, 3, -3)]
    )


def test_rerun_concordance_uses_last_confident_call_and_ignores_phase(spark):
    first_run = [
        call(1, "0|1"),
        call(2, "0|1"),
        call(3, "1|1"),
        call(4, "0|1"),
        record(4, "0|1:20:60"),
    ]
    second_run = [call(1, "1|0"), call(2, "01/0"), call(3, "1|2"), call(4, "0|1")]
    files = {
        "a": HEADERS + first_run,
        "b": HEADERS + second_run,
        "c": HEADERS,
        "nameless": first_run,
    }
    assert_rows_equal(
        compute_rerun_concordance(make_lines_df(spark, files)).drop(
            "cohort", "header_sample"
        ),
        [
            ("a", "b", 3, 2, 2 / 3, 2, 2, 1),
            ("a", "c", 0, 0, None, 2, 0, 0),
            ("b", "c", 0, 0, None, 2, 0, 0),
        ],
    )
