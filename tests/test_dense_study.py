"""Tests for LD pruning and imputation against NumPy references on the dense dosage matrix."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from cohortqc.genetics import queries
from cohortqc.genetics.imputation import impute_dosages
from cohortqc.genetics.inbreeding import inbreeding
from cohortqc.sources.tables import read_table
from tests.builders import HEADERS, call, make_lines_df
from tests.comparison import assert_rows_equal, query_dense_rows

LATEST_CALLS_SQL = """SELECT cohort, file_name, chrom, pos, ad,
        CASE WHEN regexp_full_match(gt, '[0-9]{1,12}[|/][0-9]{1,12}')
            THEN len(regexp_extract_all(gt, '0*[1-9][0-9]*')) END
    FROM decoded_records WHERE is_variant
    QUALIFY line_no = max(line_no) OVER (PARTITION BY cohort, file_name, chrom, pos)"""


def build_dosage_matrix(data_dir: str) -> tuple[list, dict, dict]:
    """Return the files, the dosages per site (NaN if missing), and the AD of each missing call."""
    files = query_dense_rows("FROM variant_files", data_dir)
    site_dosages, missing_call_ads = {}, {}
    for cohort, file_name, chrom, pos, ad, dosage in query_dense_rows(
        LATEST_CALLS_SQL, data_dir
    ):
        dosages = site_dosages.setdefault((chrom, pos), np.zeros(len(files)))
        dosages[files.index((cohort, file_name))] = dosage
        if dosage is None:
            missing_call_ads[cohort, file_name, chrom, pos] = ad
    return files, dict(sorted(site_dosages.items())), missing_call_ads


def are_correlated(x: np.ndarray, y: np.ndarray) -> bool:
    x, y = (dosages[~np.isnan(x + y)] for dosages in (x, y))
    xy, xx, yy = (
        int(len(x) * a @ b - a.sum() * b.sum()) for a, b in ((x, y), (x, x), (y, y))
    )
    return 5 * xy**2 > xx * yy


def test_inbreeding_matches_sequential_ld_pruning(spark, data_dir):
    files, site_dosages, _ = build_dosage_matrix(data_dir)
    retained_sites = {}
    for (chrom, pos), x in site_dosages.items():
        alt_freq = Fraction(int(np.nansum(x)), 2 * max(int(np.isfinite(x).sum()), 1))
        nearby = (
            site_dosages[site]
            for site in retained_sites
            if site[0] == chrom and pos - site[1] <= 100_000
        )
        if 1 <= 20 * alt_freq <= 19 and not any(are_correlated(x, y) for y in nearby):
            retained_sites[chrom, pos] = float(2 * alt_freq * (1 - alt_freq))
    dosage_matrix = np.array([site_dosages[site] for site in retained_sites]).T
    expected = []
    for file, dosages in zip(files, dosage_matrix):
        n_het = (dosages == 1).sum()
        expected_het = np.isfinite(dosages) @ list(retained_sites.values())
        inbreeding_coeff = 1 - n_het / expected_het if expected_het else None
        expected.append(
            (*file, np.isfinite(dosages).sum(), n_het, expected_het, inbreeding_coeff)
        )
    lines_df = read_table(spark, data_dir, "dense_lines")
    assert_rows_equal(
        inbreeding(lines_df, sites_per_chunk=16, files_per_share=40), expected
    )


def test_ld_pruning_at_window_boundaries(spark):
    """Sites 1, 100,001 and 200,001 form an LD chain in which no sample carries two adjacent sites."""
    het_calls = [call(1, "0|1"), call(200_001, "0/1"), call(300_002, "1|0")]
    files = {
        "a": het_calls,
        "b": [call(100_001, "1|1")],
        "c": [call(100_001, "2/1")],
        "d": het_calls,
    }
    result_df = inbreeding(
        make_lines_df(spark, files), sites_per_chunk=1, files_per_share=1
    )
    expected = [(3, n_het, 1.125, 1 - n_het / 1.125) for n_het in (0, 0, 3, 3)]
    assert_rows_equal(result_df.drop("cohort", "file_name"), expected)


def test_imputation_is_as_accurate_as_flanking_marker_baseline(spark, study_dir):
    files, site_dosages, missing_call_ads = build_dosage_matrix(study_dir)
    imputed = {
        row[:4]: row[4]
        for row in queries.impute_missing_calls(spark, study_dir).collect()
    }
    assert imputed.keys() == missing_call_ads.keys()
    markers = [
        site for site, x in site_dosages.items() if 20 * (x > 0).sum() >= len(files)
    ]
    squared_errors = []
    for key, ad in missing_call_ads.items():
        depths = pd.to_numeric((ad or "").split(","), errors="coerce")
        if not depths.sum() >= 20:
            continue
        truth = (
            1
            + int(depths[0] < 0.05 * depths.sum())
            - int(depths[0] > 0.95 * depths.sum())
        )
        file_idx, site = files.index(key[:2]), key[2:]
        chrom_markers = [marker for marker in markers if marker[0] == site[0]]
        flanks = [m for m in chrom_markers if m < site][-2:] + [
            m for m in chrom_markers if m > site
        ][:2]
        is_match = is_called = np.isfinite(site_dosages[site])
        for x in (
            site_dosages[flank]
            for flank in flanks
            if np.isfinite(site_dosages[flank][file_idx])
        ):
            is_match = is_match & (x == x[file_idx])
        estimates = (
            imputed[key],
            site_dosages[site][is_match if is_match.any() else is_called].mean(),
        )
        squared_errors.append(
            [(est - truth) ** 2 for est in (*estimates, np.nanmean(site_dosages[site]))]
        )
    imputed_mse, flank_mse, freq_mse = np.mean(squared_errors, axis=0)
    assert (
        len(squared_errors) > 200
        and imputed_mse <= flank_mse + 0.005
        and imputed_mse < freq_mse / 2
    )


def test_imputation_matches_hand_computed_example(spark):
    linked_calls = [call(1, "1|1"), call(2, "1|1")]
    files = {"a": linked_calls, "b": HEADERS, "gap": [linked_calls[0], call(2, "./.")]}
    files = {
        name: [*lines, call(9, ".", chrom="chr2")] for name, lines in files.items()
    }
    rows = (
        impute_dosages(make_lines_df(spark, files))
        .select("file_name", "pos", "dosage")
        .collect()
    )
    assert {row[:2]: row.dosage for row in rows} == {
        ("gap", 2): pytest.approx((2 + 2 / 1.0025) / 2),
        **{(name, 9): None for name in files},
    }
