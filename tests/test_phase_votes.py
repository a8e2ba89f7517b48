"""Test vote-based phasing against the held-out phase and a simple majority vote."""

from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise

import pytest

from cohortqc.genetics import queries
from cohortqc.genetics.phase_votes import phase_by_votes
from tests.builders import block, call, make_lines_df
from tests.comparison import assert_rows_equal, query_dense_rows


@pytest.fixture(scope="module")
def phased(spark, study_dir) -> dict[tuple, dict]:
    rows = queries.phase_unphased_calls(spark, study_dir).toArrow().to_pylist()
    return {(row["cohort"], row["file_name"], row["line_no"]): row for row in rows}


@pytest.fixture(scope="module")
def neighbours(phased, study_dir) -> list[tuple[dict, dict, int, int]]:
    """Return each adjacent pair of unique ref/alt het calls with the other files' cis and trans votes."""
    sql = """SELECT cohort, file_name, chrom, pos, min(line_no), min(gt) FROM decoded_records
        WHERE is_variant GROUP BY ALL
        HAVING count(*) = 1 AND min(gt) IN ('0|1', '1|0', '0/1', '1/0')"""
    het_calls = query_dense_rows(sql, study_dir)
    phased_by_site = defaultdict(dict)
    for cohort, file_name, chrom, pos, _, gt in het_calls:
        if "|" in gt:
            phased_by_site[chrom, pos][cohort, file_name] = gt

    @cache
    def get_cis_votes(left_site: tuple, right_site: tuple) -> dict[tuple, bool]:
        voters = phased_by_site[left_site].keys() & phased_by_site[right_site].keys()
        return {
            file: phased_by_site[left_site][file] == phased_by_site[right_site][file]
            for file in voters
        }

    pairs = []
    for left, right in pairwise(het_calls):
        if left[:3] == right[:3]:
            votes = [
                is_cis
                for file, is_cis in get_cis_votes(left[2:4], right[2:4]).items()
                if file != left[:2]
            ]
            calls = (phased[*row[:2], row[4]] for row in (left, right))
            pairs.append((*calls, sum(votes), len(votes) - sum(votes)))
    return pairs


def test_het_calls_preserve_alleles_and_existing_phase(phased, study_dir):
    sql = """SELECT cohort, file_name, line_no FROM decoded_records
        WHERE is_variant AND regexp_full_match(gt, '[0-9]{1,12}[|/][0-9]{1,12}')
          AND len(list_distinct(try_cast(regexp_split_to_array(gt, '[|/]') AS BIGINT[]))) = 2"""
    assert sorted(phased) == query_dense_rows(sql, study_dir)
    for row in phased.values():
        alleles = sorted(row["gt"].replace("/", "|").split("|"))
        assert (
            sorted(row["phased_gt"].split("|"))
            == sorted(row["blind_gt"].split("|"))
            == alleles
        )
        assert "/" in row["gt"] or row["phased_gt"] == row["gt"]


def test_blind_phase_matches_majority_vote_of_other_files(spark, study_dir, neighbours):
    pair_counts, switch_counts = Counter(), Counter()
    for left, right, n_cis, n_trans in neighbours:
        assert (left["blind_gt"] == right["blind_gt"]) == (n_cis >= n_trans)
        if "|" in left["gt"] and "|" in right["gt"]:
            pair_counts[left["cohort"]] += 1
            switch_counts[left["cohort"]] += (left["gt"] == right["gt"]) != (
                n_cis >= n_trans
            )
    assert (
        pair_counts.total() > 5000
        and switch_counts.total() < 0.15 * pair_counts.total()
    )
    result = queries.phase_switch_errors(spark, study_dir).drop("switch_error")
    assert_rows_equal(
        result,
        [
            (cohort, pair_counts[cohort], switch_counts[cohort])
            for cohort in pair_counts
        ],
    )


def test_unphased_neighbours_follow_unanimous_vote(neighbours):
    matches_vote = [
        (left["phased_gt"] == right["phased_gt"]) == (n_cis > 0)
        for left, right, n_cis, n_trans in neighbours
        if "/" in left["gt"] + right["gt"]
        and n_cis + n_trans >= 10
        and not n_cis * n_trans
    ]
    assert len(matches_vote) > 500 and sum(matches_vote) >= 0.98 * len(matches_vote)


def test_existing_phase_anchors_calls_without_leaking_into_blind_phase(spark):
    voters = {
        f"voter {i}": [call(1, "0|1"), call(2, "1|0"), call(3, "1|0")]
        for i in range(70)
    }
    voters["voter 0"].append(call(4, "0|1"))
    edge_cases = [
        call(7, "2/01"),
        call(8, "1/0"),
        call(8, "1/0"),
        call(9, "1/1"),
        block(10, 12, "0/1"),
    ]
    files = {
        "a": [
            call(1, "0/1"),
            call(2, "0|1"),
            call(3, "0/1"),
            call(4, "0|1"),
            *edge_cases,
        ],
        "swapped": [call(1, "1/0"), call(2, "1|0"), call(3, "1/0"), call(4, "0|1")],
    }
    result = phase_by_votes(make_lines_df(spark, voters | files)).filter(
        "file_name NOT LIKE 'v%'"
    )
    blind_gts = ["0|1", "1|0", "1|0", "0|1", "01|2", "0|1", "0|1"]
    phased_gts = {
        "a": ["1|0", "0|1", "0|1", "0|1", *blind_gts[4:]],
        "swapped": blind_gts[:4],
    }
    assert_rows_equal(
        result.select("file_name", "line_no", "phased_gt", "blind_gt"),
        [
            (name, i + 1, gt, blind_gts[i])
            for name in files
            for i, gt in enumerate(phased_gts[name])
        ],
    )
