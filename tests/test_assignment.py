"""Tests for one-to-one matching of sample IDs to files, checked against a brute-force search."""

from collections.abc import Iterator
from random import Random

from pyspark.sql.functions import format_string, lit

from cohortqc.operators import assignment
from cohortqc.operators.assignment import assign_files
from cohortqc.operators.counts import build_resolved_cohort_table
from tests.builders import call, make_df, make_lines_df
from tests.comparison import assert_rows_equal

IDS = "cohort string, sample_id string"
FILES = "cohort string, file_name string"


def enumerate_assignments(
    candidates: list[list[str]], assigned: tuple = ()
) -> Iterator[tuple]:
    if len(assigned) == len(candidates):
        yield assigned
        return
    for file_name in {None, *candidates[len(assigned)]}.difference(
        filter(None, assigned)
    ):
        yield from enumerate_assignments(candidates, (*assigned, file_name))


def test_statuses_are_consistent_with_all_maximum_matchings(spark):
    rng = Random(0)

    def random_names(max_count: int, max_length: int) -> set[str]:
        lengths = (rng.randint(0, max_length) for _ in range(rng.randint(1, max_count)))
        return {"".join(rng.choices("1112é", k=length)) for length in lengths}

    cohorts = {
        f"Cohort_{i}": (sorted(random_names(7, 4)), random_names(8, 5))
        for i in range(500)
    }
    ids = [
        (cohort, sample_id)
        for cohort, (sample_ids, _) in cohorts.items()
        for sample_id in sample_ids
    ]
    files = [
        (cohort, f"{stem}.gz")
        for cohort, (_, stems) in cohorts.items()
        for stem in stems
    ]
    actual = assign_files(
        make_df(spark, ids * 2, IDS), make_df(spark, files, FILES)
    ).collect()
    assert len(actual) == len(ids)
    rows_by_key = {(row.cohort, row.sample_id): row for row in actual}
    for cohort, (sample_ids, stems) in cohorts.items():
        candidates = [
            [f"{stem}.gz" for stem in stems if stem.startswith(sample_id)]
            for sample_id in sample_ids
        ]
        matchings = list(enumerate_assignments(candidates))
        min_unmatched = min(matching.count(None) for matching in matchings)
        maximum_matchings = {
            matching for matching in matchings if matching.count(None) == min_unmatched
        }
        assert (
            tuple(rows_by_key[cohort, sample_id].file_name for sample_id in sample_ids)
            in maximum_matchings
        )
        for sample_id, candidate_files, assigned_files in zip(
            sample_ids, candidates, map(set, zip(*maximum_matchings))
        ):
            if None in assigned_files:
                expected = ("CONTESTED" if candidate_files else "MISSING", None)
            else:
                expected = (
                    ("FORCED", *assigned_files)
                    if len(assigned_files) == 1
                    else ("CHOICE", None)
                )
            assert rows_by_key[cohort, sample_id][2:5] == (
                len(candidate_files),
                *expected,
            ), (sample_ids, stems, sample_id)
    rerun_df = assign_files(
        make_df(spark, ids[::-1], IDS), make_df(spark, files, FILES).repartition(5)
    )
    assert_rows_equal(rerun_df, actual)


def test_resolves_ambiguous_prefix_and_nulls_contested_counts(spark):
    sample_keys = [
        ("Cohort_A", sample_id) for sample_id in ("S1", "S10", "S1", "T1", "T10")
    ] + [("Other", "S1")]
    rows = [
        (cohort, row_no, sample_id)
        for row_no, (cohort, sample_id) in enumerate(sample_keys)
    ]
    samples_df = make_df(spark, rows, "samples")
    call_counts = {"S1.gz": 1, "S10.gz": 2, "T10.gz": 3, "T1.txt": 4}
    lines_df = make_lines_df(
        spark, {name: [call(1, "0|1")] * count for name, count in call_counts.items()}
    )
    result_df = build_resolved_cohort_table(
        samples_df, lines_df.select("cohort", "file_name").distinct(), lines_df
    )
    expected = [("S1", 1, "FORCED")] * 2 + [("S10", 2, "FORCED")]
    expected += [("T1", None, "CONTESTED"), ("T10", None, "CONTESTED")]
    assert_rows_equal(result_df.select("sample_id", "het_count", "status"), expected)


def test_candidate_files_for_empty_id_are_pruned_before_shuffle(spark, monkeypatch):
    plans, original_stored = [], assignment.stored

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df)

    monkeypatch.setattr(assignment, "stored", capture_plan)
    file_name = format_string("%06d.gz", "id").alias("file_name")
    files_df = spark.range(200_000).select(lit("Cohort_A").alias("cohort"), file_name)
    result_df = assign_files(make_df(spark, [("Cohort_A", "")], IDS), files_df)
    assert_rows_equal(
        result_df, [("Cohort_A", "", 200_000, "CHOICE", None, "000000.gz")]
    )
    (window_plan,) = (plan for plan in plans if "Window" in plan)
    assert "row_number(), 2, Partial" in window_plan.partition("Exchange")[2]
