"""Tests for allele splitting and trimming."""

from itertools import product

from pyspark.sql.functions import lit

from cohortqc.genetics import alleles
from cohortqc.sources.tables import read_table
from tests.builders import block, call, make_df, make_lines_df, record
from tests.comparison import assert_rows_equal


def reference_trim_alleles(pos: int, ref: str, alt: str) -> tuple[int, str, str]:
    if all(allele.isascii() and allele.isalpha() for allele in (ref, alt)):
        ref, alt = ref.upper(), alt.upper()
        while min(len(ref), len(alt)) > 1 and ref[-1] == alt[-1]:
            ref, alt = ref[:-1], alt[:-1]
        while min(len(ref), len(alt)) > 1 and ref[0] == alt[0]:
            pos, ref, alt = pos + 1, ref[1:], alt[1:]
    return pos, ref, alt


def test_trimming_matches_reference_for_short_and_very_long_alleles(spark):
    sequences = ["".join(bases) for n in range(5) for bases in product("AaC", repeat=n)]
    sequences += [
        "*",
        "<DEL>",
        "aéa",
        "a.a",
        "A" * 20_000 + "C" + "A" * 20_000,
        "A" * 40_001,
    ]
    variants = [(100, ref, alt) for ref, alt in product(sequences, repeat=2)]
    variants_df = make_df(spark, variants, "pos bigint, ref string, alt string")
    actual = alleles.trim_alleles(variants_df).toArrow().to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        reference_trim_alleles(*row) for row in variants
    ]


def test_splits_genotype_and_read_depths_per_allele(spark):
    many_alts = ",".join(["."] * 10 + ["T"])
    lines = [
        record(10, "1|2:3,4,5", "GT:AD", ref="CTT", alt="ct,CTTT"),
        record(20, "./03/1:x,1,2,007", "GT:AD", alt="<*>,,<DEL>,<NON_REF>"),
        record(30, "1|11|110:9", "GT:AD", alt=many_alts),
        record(40, "1|", "GT"),
        record(50, "1000000000000|1", "GT"),
        call(60, "0|1", info="END=70"),
        call("x", "0|1"),
    ]
    result_df = alleles.normalize_variants(make_lines_df(spark, {"a.gz": lines}))
    assert_rows_equal(
        result_df.drop("cohort", "file_name", "chrom"),
        [
            (1, 1, 10, "CT", "C", "1|0", 3, 4),
            (1, 2, 10, "C", "CT", "0|1", 3, 5),
            (2, 3, 20, "A", "<DEL>", "./1/0", None, 7),
            (3, 11, 30, "A", "T", "0|1|0", 9, None),
            (4, 1, 40, "A", "G", None, None, None),
            (5, 1, 50, "A", "G", None, None, None),
        ],
    )


def test_padded_and_minimal_representations_share_variant_key(spark):
    files = {
        "plain.gz": [call(11, "0|1"), call(11, "0|1"), block(1, 9)],
        "padded.gz": [call(10, "1|0", ref="cAT", alt="CGt")],
        "joint.gz": [call(11, "0/2", ref="AT", alt="A,GT,<NON_REF>")],
    }
    expected = [("chr1", 11, "A", "G", 4, 3, 1), ("chr1", 11, "AT", "A", 1, 1, 0)]
    assert_rows_equal(
        alleles.count_variant_representations(make_lines_df(spark, files)), expected
    )


def test_normalization_is_idempotent_and_does_not_shuffle(spark, study_dir):
    normalized_df = alleles.normalize_variants(
        read_table(spark, study_dir, "dense_lines")
    )
    renormalized_df = alleles.trim_alleles(
        alleles.split_alleles(normalized_df.withColumn("ad", lit("")))
    )
    columns = ["file_name", "line_no", *alleles.VARIANT_KEY, "gt"]
    assert (
        normalized_df.select(columns).toArrow().to_pylist()
        == renormalized_df.select(columns).toArrow().to_pylist()
    )
    assert (
        "Exchange"
        not in renormalized_df._jdf.queryExecution().executedPlan().toString()
    )
