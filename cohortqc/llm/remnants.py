"""Line deduplication for pipelines, which also drops documents left with no useful content.

There are two kinds of such *remnants*: documents that fail the quality rules once their duplicate
lines are removed, and near duplicates, which later stages can no longer detect once they lose the
lines shared with their original. Only modified documents are checked, so all others are kept,
including those with null or empty text.

Duplicate rows get the same result, null ids are treated like any other id, texts are processed in
full, extra columns pass through, and empty input yields no rows. Only Spark built-ins are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    octet_length,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortqc.llm.corpus import join_texts, exclude_documents
from cohortqc.llm.expressions import indices, let
from cohortqc.llm.line_dedup import (
    DEFAULT_CHUNKING_CONFIG,
    ChunkingConfig,
    remove_chunks,
    find_duplicate_chunks,
)
from cohortqc.llm.quality import CURRENT_POLICY, QualityPolicy, is_accepted
from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75


def deduplicate_lines_and_drop_remnants(
    docs_df: DataFrame,
    chunking: ChunkingConfig = DEFAULT_CHUNKING_CONFIG,
    policy: QualityPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Remove duplicate lines, dropping modified rows that are near duplicates or fail ``policy``."""
    duplicates_df = find_duplicate_chunks(docs_df, chunking).withColumn(
        "n_bytes", octet_length("body")
    )
    duplicates_df = stored(duplicates_df.drop("body"))
    cleaned_df = remove_chunks(
        exclude_documents(
            docs_df, stored(_find_near_duplicates(docs_df, duplicates_df))
        ),
        duplicates_df,
    )
    passes_policy = when(
        col("n_lines_removed") > 0, is_accepted(col("doc.text"), policy)
    )
    return cleaned_df.filter(passes_policy.otherwise(True)).select("doc.*")


def _find_near_duplicates(docs_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return the ``key`` of each document that is a near duplicate of its main source.

    The main source is the document it duplicates the most bytes from, with ties broken by lowest
    key. Pairs are prefiltered by shingle count, so a long document's shingles are not shuffled to
    the many short documents that share a passage with it.
    """
    by_source = duplicates_df.groupBy("key", col("original.key").alias("source"))
    overlap_df = by_source.agg(F.sum("n_bytes").alias("n_bytes"))
    main_source = min_by("source", struct(-col("n_bytes"), "source")).alias("source")
    pairs_df = stored(overlap_df.groupBy("key").agg(main_source))
    keys_df = stored(
        pairs_df.select(explode(array("key", "source")).alias("key")).distinct()
    )
    shingles_df = stored(
        join_texts(docs_df, keys_df).select("key", inline(array(_shingle_set())))
    )

    def join_both_sides(df: DataFrame, col_name: str) -> DataFrame:
        lookup_df = shingles_df.select("key", col_name)
        return join_lookup(
            join_lookup(df, lookup_df, ["key"]),
            lookup_df.toDF("source", f"source_{col_name}"),
            ["source"],
        )

    def meets_jaccard_threshold(intersection_size: Column) -> Column:
        union_size = col("size") + col("source_size") - intersection_size
        return 100 * intersection_size.cast("long") >= SIMILARITY_PERCENT * union_size

    candidates_df = join_both_sides(pairs_df, "size").filter(
        meets_jaccard_threshold(least("size", "source_size"))
    )
    intersection_size = size(array_intersect("shingles", "source_shingles"))
    return (
        join_both_sides(candidates_df, "shingles")
        .filter(let(intersection_size, meets_jaccard_threshold))
        .select("key")
    )


def _shingle_set() -> Column:
    """Return a struct of the distinct hashed ``shingles`` of ``text`` and their count (``size``)."""

    def hash_shingles(words: Column) -> Column:
        starts = indices(greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start + 1, SHINGLE_WORDS))
        )

    def with_size(hashes: Column) -> Column:
        return struct(hashes.alias("shingles"), size(hashes).cast("long").alias("size"))

    words = array_remove(split(lower("text"), r"\s"), "")
    return let(array_distinct(let(words, hash_shingles)), with_size)
