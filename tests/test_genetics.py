"""Tests for genetics analyses with no SQL equivalent, using brute force and synthetic ground truth."""

import gzip
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, starmap
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    format_string,
    isnull,
    lit,
    log2,
    sqrt,
    when,
)

from cohortqc.columns import FILE_KEY
from cohortqc.genetics import queries, sketches
from cohortqc.genetics.duplicates import find_duplicate_people
from cohortqc.genetics.joint_vcf import write_joint_vcfs
from cohortqc.genetics.phasing import count_hets_after_phasing, phase_calls
from cohortqc.genetics.sites import compute_site_iq_association
from tests.builders import HEADERS, block, call, make_df, make_lines_df
from tests.comparison import assert_rows_equal, to_sorted_rows, query_rows

OWNERS_SCHEMA = (
    "cohort string, file_name string, row_no bigint, sample_id string, iq string"
)


def test_unrelated_files_match_greedy_independent_set(spark, data_dir):
    relatives = {file: set() for file in query_rows("FROM variant_files", data_dir)}
    for pair in query_rows("FROM related_file_pairs", data_dir):
        relatives[pair[:2]].add(pair[2:4])
        relatives[pair[2:4]].add(pair[:2])
    selected = set()
    for file in sorted(relatives, key=lambda file: (len(relatives[file]), file)):
        if not relatives[file] & selected:
            selected.add(file)
    expected = [
        (*file, len(neighbors), file in selected)
        for file, neighbors in relatives.items()
    ]
    assert_rows_equal(queries.unrelated_files(spark, data_dir), expected)


def find_similar_pairs(site_sets):
    pairs = combinations(sorted(site_sets), 2)
    scored = [
        (*a, *b, len(site_sets[a] & site_sets[b]) / len(site_sets[a] | site_sets[b]))
        for a, b in pairs
    ]
    return [pair for pair in scored if pair[-1] >= 0.8]


def test_duplicates_match_brute_force_jaccard(spark, data_dir):
    site_sets = defaultdict(set)
    query = """SELECT cohort, file_name, chrom, pos FROM decoded_records
        WHERE gt IN ('0|1', '1|0', '0/1', '1/0') AND pos IS NOT NULL"""
    for row in query_rows(query, data_dir):
        site_sets[row[:2]].add(row[2:])
    assert_rows_equal(
        queries.approx_duplicate_people(spark, data_dir), find_similar_pairs(site_sets)
    )


def test_detects_duplicates_at_threshold_across_file_sizes(spark):
    site_sets = {f"copy {n}": range(7) for n in range(5)} | {
        "near the copies": range(8),
        "lone": [9],
    }
    for i, size in enumerate([5, 10, 10, 50, 50, 400, 400, 6000], 1):
        sites = range(i * 10**5, i * 10**5 + size)
        overlaps = {"whole": 1, "most": 0.8, "some": 0.6}
        site_sets |= {
            f"{name} {i}": sites[: int(size * overlap)]
            for name, overlap in overlaps.items()
        }
    files = {
        name: [call(pos, "0/1") for pos in sites] for name, sites in site_sets.items()
    }
    expected = find_similar_pairs(
        {("Cohort_A", name): set(sites) for name, sites in site_sets.items()}
    )
    actual = find_duplicate_people(make_lines_df(spark, files)).toArrow()
    assert_rows_equal(actual, expected, tolerance=0.01)
    # Only the largest files exceed the sample size, so only their similarity is approximate.
    assert [pair[1] for pair in to_sorted_rows(actual) if pair not in expected] == [
        "most 8"
    ]


def test_sampled_similarity_separates_duplicates_from_pairs_below_threshold(spark):
    def make_file_df(name: str, start: int, size: int):
        line = format_string(call("%d", "0/1"), "id")
        return spark.range(start, start + size).select(
            lit("Cohort_A"), lit(name), "id", line
        )

    lines_df = make_lines_df(spark, {})
    for i, overlap in enumerate([0.8, 0.8, 0.8, 0.699, 0.699, 0.699]):
        lines_df = lines_df.union(make_file_df(f"{i}a", i * 10**6, 40_000))
        lines_df = lines_df.union(
            make_file_df(f"{i}b", i * 10**6, int(40_000 * overlap))
        )
    result_df = find_duplicate_people(lines_df).select("file_a", "file_b", "similarity")
    assert_rows_equal(
        result_df, [(f"{i}a", f"{i}b", 0.8) for i in range(3)], tolerance=0.03
    )


def test_depth_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values_by_group = defaultdict(list)
    query = """SELECT cohort, if(length(dp) <= 12, depth, NULL),
            if(length(gq) <= 12, quality, NULL), nullif(try_cast(f[6] AS DOUBLE), 'nan')
        FROM decoded_records WHERE is_variant"""
    for cohort, *values in query_rows(query, data_dir):
        for metric, value in zip(["DP", "GQ", "QUAL"], values):
            if value is not None:
                values_by_group[cohort, metric].append(value)
    rows = queries.approx_depth_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * len(values_by_group)
    for cohort, metric, percent, n, quantile in rows:
        values = values_by_group[cohort, metric]
        assert n == len(values) and quantile in values
        assert 100 * sum(value < quantile for value in values) <= (percent + 1) * n
        assert 100 * sum(value <= quantile for value in values) >= (percent - 1) * n


@pytest.fixture(scope="module")
def many_calls(spark):
    """Generate more sites than the sketches can hold, with a few heavy hitters and a cohort with no calls."""
    row_id = col("id")
    pos = when(row_id % 3 == 0, floor(sqrt(row_id) / 2)).otherwise(row_id % 150_001)
    cohort = concat(lit("Cohort_"), floor(log2(row_id + 1)))
    calls_df = spark.range(240_000).select(cohort.alias("cohort"), pos.alias("pos"))
    lines_df = calls_df.select(
        "cohort", lit("a"), lit(1), format_string(call("%d", "0|1"), "pos")
    )
    return make_lines_df(spark, {"a": HEADERS}).union(lines_df), calls_df.toPandas()


def test_distinct_sites_are_estimated_within_five_percent(many_calls, many_partitions):
    lines_df, calls = many_calls
    rows = sketches.estimate_distinct_het_sites(lines_df).collect()
    assert len(rows) == calls["cohort"].nunique() + 1
    for cohort, n_calls, n_sites, n_cumulative_sites in rows:
        cohort_pos = calls.pos[calls.cohort == cohort]
        cumulative_pos = calls.pos[calls.cohort <= cohort]
        assert n_calls == len(cohort_pos)
        assert n_sites == pytest.approx(cohort_pos.nunique(), rel=0.05)
        assert n_cumulative_sites == pytest.approx(cumulative_pos.nunique(), rel=0.05)


def test_finds_all_frequent_sites_with_bounded_count_error(many_calls):
    lines_df, calls = many_calls
    counts = calls["pos"].value_counts()
    total = len(calls)
    rows = sketches.find_frequent_het_sites(lines_df).collect()
    required, allowed = (
        set(counts.index[counts >= support * total]) for support in (0.002, 0.001)
    )
    assert required and required <= {row.pos for row in rows} <= allowed
    for chrom, pos, n_calls, n_total in rows:
        assert (chrom, n_total) == ("chr1", total) and abs(
            n_calls - counts[pos]
        ) <= 0.0005 * total


def test_frequent_sites_are_empty_without_passing_calls(spark):
    assert (
        sketches.find_frequent_het_sites(
            make_lines_df(spark, {"a": [call(1, "0/1")]})
        ).count()
        == 0
    )


@pytest.mark.parametrize("other_iq", ["100.1", "90.7"])
def test_t_value_is_null_only_when_both_groups_have_zero_variance(spark, other_iq):
    owners = [
        ("Cohort_A", str(n), n, str(n), "100.1" if n < 6 else other_iq)
        for n in range(13)
    ]
    files = {str(n): [call(1, "0|1"), call(2, "0|1" if n else "0|0")] for n in range(6)}
    sites_df = compute_site_iq_association(
        make_df(spark, owners, OWNERS_SCHEMA), make_lines_df(spark, files)
    )
    assert_rows_equal(
        sites_df.select("pos", isnull("t_value")), [(1, True), (2, other_iq == "100.1")]
    )


def make_owners_df(spark, file_names):
    rows = [
        ("Cohort_A", name, row_no, name.upper())
        for row_no, name in enumerate(file_names)
    ]
    return make_df(spark, rows, OWNERS_SCHEMA)


def read_joint_lines(folder):
    """Concatenate a joint VCF's part files byte for byte and return the decompressed lines."""
    compressed = b"".join(part.read_bytes() for part in sorted(folder.glob("part-*")))
    return gzip.decompress(compressed).decode().split("\n")[:-1]


def test_joint_vcf_merges_alleles_and_fills_from_reference_blocks(spark, tmp_path):
    files = {
        "b": [
            call(5, "0|1", alt="t,<NON_REF>"),
            call(9, "0|1"),
            call(9, "1|1"),
            block(1, 20),
        ],
        "a": [
            call(5, "1/2", alt="G,C"),
            call(3, "1", chrom="chr10"),
            block(6, 8),
            block(9, 9, "./."),
        ],
        "c": [
            block(5, 9),
            call(7, "0|2", chrom="chr2", alt="G,<*>"),
            call(2, "x", chrom="chrX"),
        ],
        "unclaimed": [call(4, "0|1")],
    }
    records_df = write_joint_vcfs(
        make_owners_df(spark, "bacd"), make_lines_df(spark, files), str(tmp_path)
    )
    lines = read_joint_lines(tmp_path / "joint_vcf/file=Cohort_A.vcf.gz")
    assert lines[0] == "##fileformat=VCFv4.2"
    assert [line.replace("\t", " ") for line in lines[3:]] == [
        "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT B A C D",
        "chr1 5 . A C,G,T . . NS=3 GT 0|3 2/1 0/0 ./.",
        "chr1 9 . A G . . NS=2 GT 1|1 ./. 0/0 ./.",
        "chr2 7 . A G . . NS=1 GT ./. ./. 0|. ./.",
        "chr10 3 . A G . . NS=1 GT ./. 1 ./. ./.",
        "chrX 2 . A G . . NS=0 GT ./. ./. ./. ./.",
    ]
    first_site_df = records_df.filter("site_no = 0").select(
        "n_from_blocks", "own_calls"
    )
    assert_rows_equal(first_site_df, [(1, "B=0|3\tA=2/1")])


def test_joint_vcf_is_correct_across_panel_and_tile_boundaries(spark, tmp_path):
    rng = random.Random(8)
    people = [f"P{i}" for i in range(7)]
    positions = [i * 10**6 for i in range(60)]
    calls, blocks, files = {}, {}, {}
    for person in people:
        calls[person] = {
            pos: rng.choice(["0|1", "1/1"]) for pos in rng.sample(positions, 6)
        }
        blocks[person] = [rng.choices(positions, k=2) for _ in range(3)]
        files[person] = [
            *starmap(call, calls[person].items()),
            *starmap(block, blocks[person]),
        ]
    owners_df = make_owners_df(spark, people)
    lines_df = make_lines_df(spark, files)
    write_joint_vcfs(
        owners_df, lines_df, str(tmp_path), people_per_panel=4, sites_per_tile=5
    )

    def get_expected_gt(person, pos):
        is_covered = any(start <= pos <= end for start, end in blocks[person])
        return calls[person].get(pos, "0/0" if is_covered else "./.")

    sites = sorted({pos for person_calls in calls.values() for pos in person_calls})
    vcf_lines = read_joint_lines(tmp_path / "joint_vcf/file=Cohort_A.vcf.gz")
    header, *rows = (line.split("\t") for line in vcf_lines[3:])
    assert header[9:] == people and [int(row[1]) for row in rows] == sites
    assert [row[9:] for row in rows] == [
        [get_expected_gt(p, pos) for p in people] for pos in sites
    ]
    assert [row[7] for row in rows] == [f"NS={7 - row.count('./.')}" for row in rows]


def test_large_cohort_writes_single_joint_vcf_and_removes_stale_output(spark, tmp_path):
    (tmp_path / "joint_vcf/file=Cohort_Gone.vcf.gz").mkdir(parents=True)
    people = [f"P{i}" for i in range(10_001)]
    lines_df = make_lines_df(
        spark, dict.fromkeys(people, [call(5, "0|1"), call(6, "1|1")])
    )
    records_df = write_joint_vcfs(
        make_owners_df(spark, people), lines_df, str(tmp_path)
    )
    expected = [(5, 10_001, 10_001), (6, 10_001, 10_001)]
    assert_rows_equal(records_df.select("pos", "n_people", "n_called"), expected)
    (vcf_dir,) = tmp_path.glob("joint_vcf/file=*")
    header, *rows = (line.split("\t") for line in read_joint_lines(vcf_dir)[3:])
    assert header[9:] == people
    assert [(row[7], len(row)) for row in rows] == [("NS=10001", len(header))] * 2


def test_written_joint_vcfs_match_returned_records(spark, odd_dir, tmp_path):
    records_df = queries.joint_cohort_vcf(spark, odd_dir, str(tmp_path))
    written = [
        (
            unquote(path.name)[5:],
            site_no,
            fields[0],
            int(fields[1]),
            fields[4],
            len(fields) - 9,
        )
        for path in tmp_path.glob("joint_vcf/*.gz")
        for site_no, fields in enumerate(
            line.split("\t") for line in read_joint_lines(path)[4:]
        )
    ]
    assert_rows_equal(
        records_df.select("joint_file", "site_no", "chrom", "pos", "alt", "n_people"),
        written,
    )


def test_phasing_recovers_held_out_haplotypes(spark):
    rng = random.Random(9)
    founders = [[rng.randrange(2) for _ in range(60)] for _ in range(6)]

    def simulate_haplotype():
        crossover = rng.randrange(60)
        return rng.choice(founders)[:crossover] + rng.choice(founders)[crossover:]

    truth, files = {}, {}
    for person in map(str, range(100)):
        mask_rate = {"0": 1, "1": 1, "2": 0.2}.get(person[-1], 0)
        files[person] = [call(int(person) + 1, "0/1")]
        for site, alleles in enumerate(
            zip(simulate_haplotype(), simulate_haplotype()), 1
        ):
            truth[person, site * 10**6] = phased = "{}|{}".format(*alleles)
            unphased = "{}/{}".format(*sorted(alleles))
            is_masked = rng.random() < mask_rate
            files[person].append(call(site * 10**6, unphased if is_masked else phased))
    rows = (
        phase_calls(make_lines_df(spark, files)).orderBy("file_name", "pos").collect()
    )

    singletons = [row for row in rows if row.pos < 10**6]
    assert len(singletons) == 100
    assert {(row.phased_gt, row.phase_set, row.confidence) for row in singletons} == {
        (None,) * 3
    }
    phased_rows = [row for row in rows if row.phased_gt]
    assert len(phased_rows) >= 0.97 * (len(rows) - len(singletons))
    is_correct = {
        row: row.phased_gt == truth[row.file_name, row.pos] for row in phased_rows
    }
    partial_mask_results = [
        is_correct[row]
        for row in phased_rows
        if row.file_name.endswith("2") and row.confidence
    ]
    transitions = Counter(
        (prev.phase_set == curr.phase_set, is_correct[prev] == is_correct[curr])
        for prev, curr in pairwise(
            row for row in phased_rows if not row.file_name.endswith("2")
        )
        if prev.file_name == curr.file_name
    )
    assert (
        transitions[True, True] + transitions[False, True] >= 0.95 * transitions.total()
    )
    assert transitions[True, False] <= 0.02 * transitions[True, True]
    assert sum(partial_mask_results) >= 0.9 * len(partial_mask_results) > 0


def test_only_calls_linked_by_reference_haplotypes_are_phased_and_counted(spark):
    unphased_files = {
        "new": [call(1, "0/1"), call(2, "0/1"), call(3, "1/2"), call(4, "0/2")]
    }
    reference_files = dict.fromkeys(["a", "b"], [call(1, "0|1"), call(2, "1|0")])
    lines_df = make_lines_df(spark, unphased_files | reference_files)
    calls_df = phase_calls(lines_df).select("pos", "phased_gt", "phase_set")
    assert_rows_equal(
        calls_df, [(1, "0|1", 1), (2, "1|0", 1), (3, None, None), (4, None, None)]
    )
    for input_df, expected in (
        (lines_df, (2, 2)),
        (make_lines_df(spark, unphased_files), (0, 4)),
    ):
        counts_df = count_hets_after_phasing(input_df).filter("file_name = 'new'")
        assert_rows_equal(
            counts_df.select("phased_het_count", "n_left_unphased"), [expected]
        )


def test_gained_and_unphased_counts_sum_to_high_quality_unphased_hets(spark, data_dir):
    counts_df = queries.het_counts_after_phasing(spark, data_dir)
    query = """SELECT cohort, file_name, count(*) FILTER (passes), count(*) FILTER (
            depth > 20 AND quality >= 30 AND regexp_full_match(gt, '[0-9]{1,12}/[0-9]{1,12}')
            AND len(list_distinct(try_cast(string_split(gt, '/') AS BIGINT[]))) = 2)
        FROM variant_files LEFT JOIN decoded_records USING (cohort, file_name) GROUP BY ALL"""
    result_df = counts_df.select(
        *FILE_KEY, "het_count", col("n_gained") + col("n_left_unphased")
    )
    assert_rows_equal(result_df, query_rows(query, data_dir))
