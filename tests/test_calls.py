"""Tests for parsing and filtering variant lines."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortqc.functions import text
from cohortqc.functions.calls import ANY_HET, CallFilter
from cohortqc.operators.funnel import (
    filter_funnel,
    filtered_variants,
    het_counts,
    kept_lines,
    with_outcome,
)
from cohortqc.operators.records import parse_records
from tests.builders import (
    CALL_CASES,
    CASE_RECORDS,
    HEADERS,
    call,
    make_df,
    make_lines_df,
    record,
)
from tests.comparison import assert_rows_equal


def collect_in_line_order(df, *columns):
    return [tuple(row) for row in df.orderBy("line_no").select(*columns).collect()]


def test_outcome_reports_first_failed_filter(spark):
    labelled_df = with_outcome(make_lines_df(spark, {"a": CASE_RECORDS}))
    assert collect_in_line_order(labelled_df, "outcome") == [
        case[2:] for case in CALL_CASES
    ]


def test_funnel_counts_records_only(spark):
    nine_field_line = call(1, "0|1").rpartition("\t")[0]
    lines = [*HEADERS, *CASE_RECORDS, nine_field_line, "", "#" + call(1, "0|1")]
    funnel_df = filter_funnel(
        make_lines_df(spark, {"a": lines, "b": HEADERS}).repartition(5)
    )
    assert_rows_equal(
        funnel_df.drop("cohort"),
        [("a", 32, 27, 4, 17, 11, 8, 8), ("b", 2, 0, 0, 0, 0, 0, 0)],
    )


def test_filter_uses_only_first_sample_column(spark):
    files = {
        "first": [call(1, "0|1") + "\t0|0:1:1"],
        "second": [call(1, "0|0") + "\t0|1:99:99"],
    }
    assert_rows_equal(
        het_counts(make_lines_df(spark, files)), [("Cohort_A", "first", 1)]
    )


def test_custom_filter_changes_counts_and_file_suffix(spark):
    call_filter = CallFilter(ANY_HET, dp_above=19, gq_from=29)
    assert (
        het_counts(make_lines_df(spark, {"a": CASE_RECORDS}), call_filter)
        .first()
        .het_count
        == 11
    )
    assert call_filter.file_suffix == ".het_dp19_gq29.gz"


def test_filtering_preserves_order_and_duplicates_and_is_idempotent(spark):
    lines = [call(9, "0|1"), call(8, "1|1"), "#late", "", call(9, "0|1")]
    filtered_df = filtered_variants(make_lines_df(spark, {"a": lines}))
    assert collect_in_line_order(filtered_df, "line_no", "out_line_no") == [
        (1, 1),
        (3, 2),
        (5, 3),
    ]
    assert_rows_equal(kept_lines(filtered_df), filtered_df)


def test_reference_blocks_require_valid_position_and_integer_end(spark):
    info_values = ["END=7", "X;END=x;END=8;END=9", "SVEND=7", "END=7 "]
    lines = [
        *(record(5, info=info) for info in info_values),
        record("five", info="END=7"),
    ]
    actual = collect_in_line_order(
        parse_records(make_lines_df(spark, {"a": lines})), "block_end", "is_variant"
    )
    assert actual == [(7, False), (8, False), (None, True), (None, True), (None, False)]


FORMAT_KEY_LISTS = st.lists(
    st.sampled_from(["GT", "DP", "GQ", "MIN_DP", "dp", ""]), min_size=1, max_size=6
)
SAMPLE_VALUE_LISTS = st.lists(st.text("01|/.25é ", max_size=3), min_size=1, max_size=6)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(FORMAT_KEY_LISTS, SAMPLE_VALUE_LISTS), min_size=30, max_size=60)
)
def test_format_field_parsing_matches_dict_lookup(spark, calls):
    lines = [record(1, ":".join(values), ":".join(keys)) for keys, values in calls]
    actual = collect_in_line_order(
        parse_records(make_lines_df(spark, {"a": lines})), "gt", "dp", "gq"
    )
    assert actual == [
        tuple(map(dict(zip(*pair)).get, ["GT", "DP", "GQ"])) for pair in calls
    ]


@pytest.mark.parametrize(
    ("reading", "accepted", "refused"),
    [
        (
            text.as_digits,
            {"025": 25, "9" * 22: 1e22},
            ["", "+25", "25.0", " 25", "25\n", "٢٥"],
        ),
        (text.as_integer, {"007": 7, "9" * 12: 10**12 - 1}, ["1" * 13, "-1", "7.0"]),
        (
            text.as_number,
            {" 41 ": 41, "-.5": -0.5, "5.": 5, "1e2": 100},
            ["41d", "NaN", "1e999"],
        ),
        (text.as_whole_number, {"7.0": 7, "-3": -3, "1e3": 1000}, ["7.5", "1e15", "x"]),
        (text.null_if_missing, {" NA": " NA", "na": "na"}, text.MISSING_MARKERS),
        (text.cells, {'"a""b"\t"\t\t "c"': ['a"b', '"', "", ' "c"']}, [None]),
    ],
)
def test_strict_text_parsing(spark, reading, accepted, refused):
    cases = {**accepted, **dict.fromkeys(refused)}
    cells_df = make_df(spark, zip(cases), "cell string")
    assert_rows_equal(cells_df.select("cell", reading(col("cell"))), cases.items())
