"""Assign files to sample IDs one-to-one, using maximum bipartite matching on the prefix matches.

IDs that match the same file form a chain of prefixes, so a cohort's IDs form a forest in which each
ID matches all the files of its descendants. A greedy bottom-up pass therefore finds a maximum
matching without augmenting paths. Starting from the longest IDs, each ID takes one available file
and propagates the rest to its parent.

This takes one Spark job per level of the forest, regardless of the number of IDs. An ID at depth d
has only d - 1 ancestors, so it keeps just d + 1 candidate files, and Spark applies that limit before
the shuffle. This avoids skew even for the empty ID, which matches every file in its cohort.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    isnull,
    left,
    length,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    when,
)

from cohortqc.columns import FILE_KEY, MISSING, MULTIPLE_MATCH, NORMAL, PERSON_KEY
from cohortqc.functions.names import in_cohort_folder
from cohortqc.operators.joins import join_lookup
from cohortqc.operators.matching import candidate_ids
from cohortqc.workspace import checkpoint_eagerly, stored

FORCED = "FORCED"
CHOICE = "CHOICE"
CONTESTED = "CONTESTED"


def assign_files(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Return each distinct ID in a cohort folder with its ``file_name`` in a maximum matching.

    ``status`` describes the ID's outcome across all maximum matchings:

    - ``MISSING``: no file matches, so ``n_matches`` is 0;
    - ``FORCED``: it is always assigned the same file, given in ``forced_file``;
    - ``CHOICE``: it is always assigned a file, but not always the same one;
    - ``CONTESTED``: it is unassigned in at least one matching.

    The result is deterministic: an ID prefers files that do not match a longer ID, and ties are
    broken by file name.
    """
    ids = checkpoint_eagerly(
        samples.filter(in_cohort_folder()).select(*PERSON_KEY).distinct()
    )
    matches = stored(
        join_lookup(
            candidate_ids(ids, files.select(*FILE_KEY)), ids, PERSON_KEY, "left_semi"
        )
    )
    selected_files = (
        _rank_candidate_files(matches)
        .groupBy(*PERSON_KEY)
        .agg(
            min_by("file_name", "rank").alias("file_name"),
            # A file propagated from a longer ID could be swapped with that ID's assigned file.
            ((count("*") == 1) & ~bool_or("is_passed_on")).alias("has_no_choice"),
        )
    )
    match_counts = matches.groupBy(*PERSON_KEY).agg(count("*").alias("n_matches"))
    assignments = stored(match_counts.join(selected_files, PERSON_KEY, "left"))
    # An unassigned ID could displace any ID that was assigned one of its matching files.
    unassigned_ids = assignments.filter(isnull("file_name")).select(*PERSON_KEY)
    contested_files = (
        join_lookup(matches, unassigned_ids, PERSON_KEY, "left_semi")
        .select(*FILE_KEY)
        .distinct()
    )
    flagged_assignments = assignments.join(
        contested_files.withColumn("is_coveted", lit(True)), FILE_KEY, "left"
    )
    status = (
        when(isnull("n_matches"), MISSING)
        .when(isnull("file_name") | col("is_coveted"), CONTESTED)
        .when(col("has_no_choice"), FORCED)
        .otherwise(CHOICE)
    )
    return ids.join(flagged_assignments, PERSON_KEY, "left").select(
        *PERSON_KEY,
        coalesce("n_matches", lit(0)).alias("n_matches"),
        status.alias("status"),
        when(status == FORCED, col("file_name")).alias("forced_file"),
        "file_name",
    )


def resolve_samples(samples: DataFrame, files: DataFrame) -> DataFrame:
    """Like ``match_samples``, but assign a file only when all maximum matchings agree on it.

    In that case ``note`` is ``NORMAL``, regardless of how many files match. ``MULTIPLE_MATCH`` marks
    IDs with more than one valid assignment, and ``CONTESTED`` marks IDs that could lose their file
    to another ID.
    """
    status = col("status")
    note = (
        when(status == FORCED, NORMAL)
        .when(status == CHOICE, MULTIPLE_MATCH)
        .otherwise(status)
    )
    assignments = assign_files(samples, files).select(
        *PERSON_KEY,
        "n_matches",
        col("forced_file").alias("file_name"),
        note.alias("note"),
    )
    return join_lookup(samples, assignments, PERSON_KEY)


def _rank_candidate_files(matches: DataFrame) -> DataFrame:
    """Return the top available files for each ID with their ``rank``. Rank 1 is the assigned file."""
    # A file matches at most one ID of each length, so the file name length bounds the array size.
    id_lengths = sort_array(collect_set(length("sample_id"))).alias("id_lengths")
    prefix_chains = stored(matches.groupBy(*FILE_KEY).agg(id_lengths))
    file_depth = size("id_lengths")
    rank_window = Window.partitionBy(*PERSON_KEY).orderBy("is_passed_on", "file_name")
    levels = []
    propagated_files = prefix_chains.limit(0)
    for depth in range(prefix_chains.agg(F.max(file_depth)).first()[0] or 1, 0, -1):
        candidates = (
            prefix_chains.filter(file_depth == depth)
            .union(propagated_files)
            .withColumn("sample_id", left("file_name", element_at("id_lengths", depth)))
            .withColumn("is_passed_on", file_depth > depth)
            .withColumn("rank", row_number().over(rank_window))
        )
        levels.append(stored(candidates.filter(col("rank") <= depth + 1)))
        propagated_files = (
            levels[-1].filter(col("rank") > 1).select(*prefix_chains.columns)
        )
    return reduce(DataFrame.union, levels)
