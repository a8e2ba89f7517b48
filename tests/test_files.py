"""Tests for readers and writers, using real files on disk."""

import gzip
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import left, lit, spark_partition_id

from cohortqc.columns import COUNTER_COLUMNS, COUNTS_COLUMNS
from cohortqc.operators.logs import get_latest_entries, parse_log_entries
from cohortqc.sources import files, saved, sinks, text_files
from cohortqc.sources.keyed_table import KeyedTable
from cohortqc.sources.sheet_records import parse_sheet_records
from cohortqc.sources.study import (
    list_cohort_files,
    read_variant_lines,
    load_study_from_folder,
)
from cohortqc.sources.text_files import (
    new_file,
    lines_to_chunks,
    write_lines,
    write_text_files,
)
from cohortqc.workspace import get_default_scratch_dir, new_scratch_path
from tests.builders import make_df, gzip_lines, read_part_lines, write_tree
from tests.comparison import assert_rows_equal


def read_tree(spark, root):
    return read_variant_lines(list_cohort_files(spark, root)).drop("cohort")


def test_gzip_reader_handles_invalid_utf8_and_mixed_line_endings(spark, tmp_path):
    tree = {
        "Cohort_A/_ends.gz": gzip.compress(b"a\r\nb\rc\n\nlast"),
        "Cohort_A/.bytes.gz": gzip.compress(b"caf\xe9\n")
        + gzip.compress("\u2028é\n".encode()),
        "Cohort_A/empty.gz": [],
        "Cohort_A/zero bytes.gz": b"",
        "Cohort_A/deeper/ignored.gz": ["x"],
    }
    expected = [
        ("_ends.gz", line_no, line)
        for line_no, line in enumerate(["a", "b", "c", "", "last"], 1)
    ]
    expected += [(".bytes.gz", 1, "caf\ufffd"), (".bytes.gz", 2, "\u2028é")]
    assert_rows_equal(read_tree(spark, write_tree(tmp_path, tree)), expected)


def test_gzip_file_is_read_in_chunks_by_single_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CHUNK_BYTES", 1000)
    lines = [f"line {line_no}" for line_no in range(1, 5001)]
    lines_df = read_tree(spark, write_tree(tmp_path, {"Cohort_A/big.gz": lines}))
    assert_rows_equal(lines_df.drop("file_name"), enumerate(lines, 1))
    assert lines_df.select(spark_partition_id()).distinct().count() == 1


@pytest.mark.parametrize(
    "content", [b"not gzip", gzip.compress(b"cut short\n" * 99)[:-9]]
)
def test_corrupt_gzip_raises_error_with_file_name(spark, tmp_path, content):
    with pytest.raises(PySparkException, match="Unreadable gzip file .*bad.gz"):
        read_tree(spark, write_tree(tmp_path, {"Cohort_A/bad.gz": content})).count()


def test_each_sample_sheet_is_parsed_with_its_own_header(spark, tmp_path):
    tree = {
        "Cohort_A/metadata.tsv": [
            "\ufeffSampleID\tNotes\tAge",
            '001\t"tab\there\nand"\t41',
            "",
        ],
        "Cohort_B/metadata.tsv": ["IQ\tSampleID\tAncestry\r", "99\t x \r"],
    }
    samples_df = load_study_from_folder(spark, write_tree(tmp_path, tree)).samples
    expected = [
        ("Cohort_A", 1, "001", "41", None, None),
        ("Cohort_B", 1, " x ", None, None, "99"),
    ]
    assert_rows_equal(samples_df, expected)


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (['1\t"North', "2\tSouth"], [["1", '"North'], ["2", "South"]]),
        (['1\t"North', '2\t"South'], [["1", '"North'], ["2", '"South']]),
        (
            ['1\t"North', "2\tx", '3\t5 ft 9"'],
            [["1", '"North'], ["2", "x"], ["3", '5 ft 9"']],
        ),
        (['"a" b\t"c ""d"""', ""], [['"a" b', 'c "d"'], []]),
        (['1\t"North', 'East"'], [["1", "North\nEast"]]),
    ],
)
def test_unbalanced_quote_in_sample_sheet_does_not_drop_rows(lines, expected):
    assert (
        list(parse_sheet_records(iter(["SampleID\tAncestry", *lines])))[1:] == expected
    )


def test_error_lists_all_invalid_sheets_including_empty_ones(spark, tmp_path):
    tree = {f"Cohort_{i}/metadata.tsv": ["Age"] * (i % 2) for i in range(30)}
    with pytest.raises(ValueError, match="30 file") as exc_info:
        load_study_from_folder(spark, write_tree(tmp_path, tree))
    assert all(f"{name} lacks SampleID" in str(exc_info.value) for name in tree)


def test_latest_attempt_is_selected_regardless_of_mtime(spark, tmp_path):
    names_df = make_df(
        spark, [("a.gz", "a.out.gz")], "file_name string, filtered_gz_file string"
    )
    write_tree(tmp_path, {"log.txt/attempt=8/part-0.txt": ["[OK] in=a.gz Het_Count=5"]})
    for count in (8, 1):
        counters_df = names_df.withColumns(dict.fromkeys(COUNTER_COLUMNS, lit(count)))
        sinks.write_log(counters_df, str(tmp_path), "append")
    (latest_part,) = tmp_path.glob("log.txt/attempt=10/part-*")
    os.utime(latest_part, (0, 0))
    entries_df = get_latest_entries(
        parse_log_entries(saved.read_log(spark, f"{tmp_path}/log.txt")), run=()
    )
    assert_rows_equal(entries_df.select("het_count"), [(1,)])


def test_write_text_files_preserves_line_order_and_overwrites_directory(
    spark, tmp_path
):
    schema = "name string, line_no bigint, line string"
    write_text_files(
        lines_to_chunks(make_df(spark, [("old/stale.gz", 1, "x")], schema)),
        str(tmp_path),
    )
    lines = [f"é{i}" for i in range(3000)]
    rows = [("A b/big.gz", 500 * i - 9000, line) for i, line in enumerate(lines)]
    chunks_df = lines_to_chunks(
        make_df(spark, [*rows[::-1], ("plain.txt", 1, "")], schema)
    )
    names_df = make_df(spark, [("A b/none.gz",)], "name string")
    write_text_files(chunks_df, str(tmp_path), names_df, mode="overwrite")
    assert gzip_lines(tmp_path / "A b/big.gz") == lines
    assert gzip_lines(tmp_path / "A b/none.gz") == []
    assert (tmp_path / "plain.txt").read_text() == "\n"
    assert not (tmp_path / "old").exists() and not (tmp_path / "_temporary").exists()


def test_only_trailing_chunks_of_a_file_are_reshuffled(spark, tmp_path, monkeypatch):
    shuffled_names = set()
    original_finish = text_files._finish

    def spy_finish(chunks_df, *args) -> None:
        shuffled_names.update(
            row.name for row in chunks_df.dropna(subset="content").collect()
        )
        original_finish(chunks_df, *args)

    monkeypatch.setattr(text_files, "_finish", spy_finish)
    line_ranges = {
        "short.gz": range(1, 25_000),
        "long.gz": range(-70_000, 200_000, 9),
        "none.gz": (),
    }
    rows = [
        (name, i, f"line {i}")
        for name, line_nos in line_ranges.items()
        for i in line_nos
    ]
    lines_df = make_df(spark, rows[::-1], "name string, line_no bigint, line string")
    write_lines(
        lines_df, f"{tmp_path}/out", make_df(spark, zip(line_ranges), "name string")
    )
    assert shuffled_names == {"long.gz"}
    for name, line_nos in line_ranges.items():
        assert gzip_lines(tmp_path / "out" / name) == [f"line {i}" for i in line_nos]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_failed_write_leaves_existing_files_unchanged(spark, tmp_path, mode):
    schema = "name string, line_no bigint, line string"
    output_dir = tmp_path / "out"
    write_text_files(
        lines_to_chunks(make_df(spark, [("a.gz", 1, "old")], schema)), str(output_dir)
    )
    paths_before = sorted(output_dir.rglob("*"))
    rows = [
        (name, 1, "new") for name in ("a.gz", "b.gz", "c/d.gz", "z/../../outside.gz")
    ]
    with pytest.raises(PythonException, match="leads out"):
        write_text_files(
            lines_to_chunks(make_df(spark, rows, schema)), str(output_dir), mode=mode
        )
    assert sorted(output_dir.rglob("*")) == paths_before
    assert gzip_lines(output_dir / "a.gz") == ["old"]


def test_committed_write_leaves_only_output_files_and_success_marker(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    schema = "name string, line_no bigint, line string"
    output_dir = tmp_path / "out"
    for names, mode, expected in [
        (["a", "b"], "append", ["a", "b"]),
        (["b", "c"], "append", ["a", "b", "c"]),
        (["d"], "overwrite", ["d"]),
        ([], "overwrite", []),
    ]:
        lines_df = make_df(spark, [(name, 1, "".join(names)) for name in names], schema)
        write_text_files(lines_to_chunks(lines_df), str(output_dir), mode=mode)
        assert sorted(path.name for path in output_dir.glob("[!.]*")) == [
            "_SUCCESS",
            *expected,
        ]
        assert all(
            (output_dir / name).read_text() == "".join(names) + "\n" for name in names
        )
        assert list(tmp_path.iterdir()) == [output_dir]


def test_rename_is_idempotent_but_raises_on_missing_file(spark, tmp_path):
    (tmp_path / "draft").write_text("whole")
    schema = "path string, new_path string"
    for _ in range(2):
        files.rename_files(
            make_df(spark, [(f"{tmp_path}/draft", f"{tmp_path}/a/final")], schema)
        )
    assert (tmp_path / "a/final").read_text() == "whole"
    with pytest.raises(PythonException, match="FileNotFoundError"):
        files.rename_files(
            make_df(spark, [(f"{tmp_path}/lost", f"{tmp_path}/other")], schema)
        )


def test_new_file_is_atomic_and_rejects_path_traversal(tmp_path):
    with pytest.raises(InterruptedError), new_file(str(tmp_path), "a.txt") as output:
        output.write(b"half")
        raise InterruptedError
    assert not (tmp_path / "a.txt").exists()
    with pytest.raises(ValueError, match="leads out"), new_file(
        str(tmp_path), "../a.txt"
    ):
        pass


def test_latest_log_entry_is_selected_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    log = [f"[OK] in=a.gz out=a.out.gz Het_Count={count}" for count in range(60)]
    log += [
        "[ERROR] in=x.gz",
        "[OK] Finished",
        " [OK] in=indented.gz",
        "[OK] in=a.gz N_Records=10",
    ]
    log += ["[OK] in=b.gz Het_Count=1 Het_Count=2", "[OK] in=my file.gz Het_Count=7"]
    write_tree(tmp_path, {"log[1].txt": log})
    entries_df = get_latest_entries(
        parse_log_entries(saved.read_log(spark, f"{tmp_path}/log[1].txt")), run=()
    )
    assert_rows_equal(
        entries_df.select("gz_file", "filtered_gz_file", "n_records", "het_count"),
        [("a.gz", None, 10, None), ("b.gz", None, None, 2), ("my", None, None, 7)],
    )


def test_unions_parquet_files_with_mismatched_schemas(spark, tmp_path):
    tables = {
        "a.parquet": {"SampleID": ["001", "002"], "Age": [41, None], "Extra": [1, 2]},
        "b.parquet": {
            "Age": [0.1 + 0.2, float("nan"), float("inf")],
            "Cohort": ["B"] * 3,
        },
        "c.parquet": {
            "het_count": pa.array(["7", "7d"]).dictionary_encode(),
            "IQ": [None, None],
        },
        "ignored.parquet.bak": {"Age": [1]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name, row_group_size=1)
    people_df, column_names = saved.read_cohort_folder(spark, str(tmp_path))
    expected = [
        ("a", "001", 41, None),
        ("a", "002", None, None),
        ("b", None, 0.1 + 0.2, None),
    ]
    expected += [("b", None, None, None)] * 2 + [
        ("c", None, None, 7),
        ("c", None, None, None),
    ]
    result_df = people_df.select(
        left("source_file", lit(1)), "sample_id", "age", "het_count"
    )
    assert_rows_equal(result_df, expected, tolerance=0)
    assert column_names == {"sample_id", "age", "Extra", "cohort", "het_count", "iq"}
    assert "MapInArrow" not in people_df._jdf.queryExecution().executedPlan().toString()


def test_read_all_columns_unions_case_sensitively_and_handles_special_file_names(
    spark, tmp_path
):
    tables = {
        "_hidden.parquet": {"Age": [1], "a.b": ["x"]},
        "b [1]+%20.parquet": {"age": [2], "Age": [3], "a.b": [4]},
        "c:.parquet": {
            "AGE": [5],
            "Age": [6],
            "seen": pa.array([None], pa.timestamp("ns")),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    union_df = saved.read_all_columns(spark, str(tmp_path))
    assert union_df.columns == ["source_file", "Age", "a.b", "age", "AGE", "seen"]
    assert sorted(map(tuple, union_df.collect())) == [
        ("_hidden.parquet", 1, "x", None, None, None),
        ("b [1]+%20.parquet", 3, "4", 2, None, None),
        ("c:.parquet", 6, None, None, 5, None),
    ]


def test_multipart_output_has_single_header_and_preserves_row_order(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(sinks, "ROWS_PER_PART", 50)
    people = [
        (f"Cohort_{2 if row_no % 9 else 10}", row_no, f"S{row_no}")
        for row_no in range(-5, 300)
    ]
    people.append(("Cohort_10", 999, 'two\r\n"lines"'))
    null_columns = dict.fromkeys(
        set(COUNTS_COLUMNS) - {"cohort", "sample_id"}, lit(None)
    )
    counts_df = make_df(
        spark, people[::-1], "cohort string, row_no bigint, sample_id string"
    )
    counts_df = counts_df.withColumns(
        null_columns | {"line_count": lit(None), "note": lit("MISSING")}
    )
    for write in (
        sinks.write_manifest,
        sinks.write_all_counts,
        sinks.write_cohort_counts,
    ):
        write(counts_df, str(tmp_path))
    sinks.write_work_list(counts_df.withColumn("gz_file", lit("")), str(tmp_path))

    multipart_dir = tmp_path / "cohort_counts/file=Cohort_2_progressive_counts.tsv"
    ids = [sample_id for cohort, _, sample_id in people if cohort == "Cohort_2"]
    assert len(list(multipart_dir.glob("part-*"))) > 1
    assert [line.split("\t")[0] for line in read_part_lines(multipart_dir)] == [
        "SampleID",
        *ids,
    ]
    manifest_df = saved.read_ordered_manifest(
        spark, f"{tmp_path}/file_check.tsv"
    ).orderBy("row_no")
    assert [row.sample_id for row in manifest_df.collect()][-len(ids) :] == ids
    assert saved.read_counts(spark, f"{tmp_path}/cohort_counts").count() == len(people)
    exports_df = saved.read_exports(spark, str(tmp_path)).filter(
        "output LIKE 'Cohort_10%'"
    )
    assert exports_df.orderBy("position").collect()[-1][1:] == (
        len(people) - len(ids) + 1,
        '"two\r\n""lines"""\tNA\tNA\tNA\tCohort_10' + "\tNA" * 7,
    )


def test_keyed_table_ignores_replayed_versions_and_uncommitted_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], snapshot_every=2)

    def make_batch(*pairs):
        return make_df(spark, pairs, "key string, value int")

    assert table.upsert(make_batch(("a", 1), (None, 1), ("b", 1)), 0)
    assert not table.upsert(make_batch(("a", 99)), 0)
    write_tree(tmp_path, {"000000000001-changes/part-0.parquet": b"left by a crash"})
    assert table.latest_version() == 0 and table.read().count() == 3
    for version, change in enumerate([("a", None), (None, 2), ("c", 3)], 1):
        table.upsert(make_batch(change), version)
        assert_rows_equal(table.written_by(version), [change])
    assert_rows_equal(table.read(), [("a", None), (None, 2), ("b", 1), ("c", 3)])
    assert not any("000000000000-" in path for path in table.read().inputFiles())


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "job")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir) and scratch_path != new_scratch_path(
        spark, "job"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_scratch_dir_defaults_to_warehouse_not_local_temp(master):
    assert get_default_scratch_dir(master, "hdfs:///warehouse").startswith(
        "hdfs:///warehouse/"
    )
