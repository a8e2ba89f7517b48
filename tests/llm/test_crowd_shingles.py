"""Check that an already connected cluster of near-duplicates shuffles few rows, whatever its size."""

from random import Random

from pyspark.sql.functions import col, lit

from cohortqc.llm.neardup import blocks, shingles
from cohortqc.llm.neardup.similarity import DEFAULT_SIMILARITY_CONFIG
from tests.builders import make_df
from tests.comparison import assert_rows_equal
from tests.llm.corpora import words
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_near_duplicates import shingles as plain_shingles
from tests.task_log import logged_tasks

TEXTS_SCHEMA = "node bigint, component bigint, text string"
CROWD_SCHEMA = (
    "group bigint, node bigint, component bigint, n_shingles bigint, load double"
)


def make_near_duplicates(n_texts: int, n_unique_words: int) -> list[tuple]:
    """Build rows in one component, each with 100 shared synthetic words followed by unique words."""
    shared_words = words(100, 1)
    return [
        (
            node,
            0,
            " ".join(shared_words + [f"own{node}x{i}" for i in range(n_unique_words)]),
        )
        for node in range(n_texts)
    ]


def test_connected_group_is_not_exploded_into_shingles(spark):
    texts = make_df(spark, make_near_duplicates(200, 10), TEXTS_SCHEMA).drop(
        "component"
    )
    group_df = make_df(
        spark, [(1, node, 0, 106, 1 / 64) for node in range(200)], CROWD_SCHEMA
    )
    with logged_tasks(spark) as log:
        assert (
            blocks.remaining_tiles(group_df, texts, DEFAULT_SIMILARITY_CONFIG).count()
            == 0
        )
    assert 0 < max(log.shuffled_rows.values()) <= 200


def test_shingle_index_deduplicates_shared_shingles(spark):
    rows = [
        *make_near_duplicates(200, 1),
        (200, 200, " ".join(words(100, 1))),
        (201, 201, None),
    ]
    texts = make_df(spark, rows, TEXTS_SCHEMA).withColumn(
        "bundle", lit(0).cast("bigint")
    )
    [index_row] = shingles.build_shingle_index(texts, 5, 1).collect()
    assert len(set(index_row.shingles)) == len(index_row.shingles) == 296
    assert sorted(index_row.holders) == [shingles.MULTIPLE_COMPONENTS] * 96 + [0] * 200
    expected = [(node, 96) for node in range(201)] + [(201, 0)]
    assert_rows_equal(shingles.count_shared_shingles(texts, 5, 1), expected)


def test_disconnected_group_does_not_shuffle_one_row_per_shingle(spark):
    texts = make_df(spark, make_near_duplicates(200, 40), TEXTS_SCHEMA).drop(
        "component"
    )
    group_df = make_df(
        spark, [(1, node, node, 136, 1 / 64) for node in range(200)], CROWD_SCHEMA
    )
    with logged_tasks(spark) as log:
        assert (
            blocks.remaining_tiles(group_df, texts, DEFAULT_SIMILARITY_CONFIG).count()
            == 0
        )
    assert 0 < max(log.shuffled_rows.values()) <= 200


def test_counts_shared_shingles_across_bundles_and_shards(spark):
    rng = Random(5)
    variants = [
        apply_random_edits(words(40, node // 3), rng.randint(0, 3), rng)
        for node in range(90)
    ]
    rows = [
        (node, node // 4, " ".join(variant)) for node, variant in enumerate(variants)
    ]
    rows += [
        (90, 90, "few words"),
        (91, 91, "Few  words"),
        (92, 92, " ".join(words(300_000, 1))),
    ]
    shingle_sets = [(component, plain_shingles(text)) for _, component, text in rows]
    expected = [
        (
            node,
            len(
                set().union(
                    *(
                        left & right
                        for right_id, right in shingle_sets
                        if right_id != left_id
                    )
                )
            ),
        )
        for node, (left_id, left) in enumerate(shingle_sets)
    ]
    texts = make_df(spark, rows, TEXTS_SCHEMA).withColumn("bundle", col("node") % 7)
    assert_rows_equal(shingles.count_shared_shingles(texts, 5, 5), expected)
