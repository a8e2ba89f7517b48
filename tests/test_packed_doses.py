"""Test imputation from dosages packed into chunks of consecutive markers."""

import numpy as np
import pytest

from cohortqc.genetics.imputation import MISMATCH_WEIGHT, UNKNOWN_WEIGHT, impute_dosages
from tests.builders import call, make_lines_df
from tests.task_log import logged_tasks


def reference_dosage(dosages: np.ndarray, file_idx: int, site_idx: int) -> float:
    """Compute the expected imputed dosage. Every site is a marker, and 3 encodes a missing dosage."""
    flanks = [
        i
        for i in range(site_idx - 2, site_idx + 3)
        if i != site_idx and 0 <= i < dosages.shape[1]
    ]
    donors = dosages[dosages[:, site_idx] != 3]
    target_flanks = dosages[file_idx, flanks]
    donor_flanks = donors[:, flanks]
    factors = np.where(
        donor_flanks == 3,
        UNKNOWN_WEIGHT,
        MISMATCH_WEIGHT ** abs(target_flanks - donor_flanks),
    )
    weights = np.where(target_flanks == 3, 1, factors).prod(axis=1)
    exact_matches = donors[weights == 1, site_idx]
    return (exact_matches.sum() + np.average(donors[:, site_idx], weights=weights)) / (
        len(exact_matches) + 1
    )


def test_imputes_across_chunk_boundaries_without_shuffling_dense_matrix(spark):
    dosages = np.random.default_rng(1).choice(4, (150, 90), p=[0.75, 0.11, 0.11, 0.03])
    gt_by_dosage = {1: "0|1", 2: "1|1", 3: "./."}
    files = {
        str(file_idx): [
            call(pos, gt_by_dosage[dosage])
            for pos, dosage in enumerate(file_dosages)
            if dosage
        ]
        for file_idx, file_dosages in enumerate(dosages)
    }
    lines_df = make_lines_df(spark, files)
    with logged_tasks(spark) as task_log:
        actual = {
            (int(row.file_name), row.pos): row.dosage
            for row in impute_dosages(lines_df).collect()
        }
    missing_indices = map(tuple, np.argwhere(dosages == 3).tolist())
    assert actual == pytest.approx(
        {idx: reference_dosage(dosages, *idx) for idx in missing_indices}
    )
    assert 0 < max(task_log.shuffled_rows.values()) < 2 * lines_df.count()
