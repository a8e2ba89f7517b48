"""Detect faults in conversations and repair each to match ``(system? (user assistant)+)?``.

A turn's fault is the first of these that applies:

- blank: its text contains only ASCII whitespace;
- duplicate: an earlier turn in the conversation has the same role and text;
- truncated: its text does not end in ``.``, ``!`` or ``?``, ignoring trailing whitespace.

Blank and duplicate turns must be deleted. Otherwise the minimum-cost edits are chosen, using the
costs defined in ``transfer``. Roles are identified by their first letter.
"""

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    left,
    lit,
    octet_length,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cohortqc.functions.arrays import evaluate_once
from cohortqc.llm.expressions import let, total
from cohortqc.llm.repair.edits import (
    SEGMENT_KEYS,
    min_cost_edits,
    compute_segment_states,
    conversation_boundary_states,
)
from cohortqc.llm.repair.transfer import FAULTS, ROLE_INITIALS
from cohortqc.operators.joins import join_lookup, attach_measured
from cohortqc.operators.running import with_range_bucket, with_running_aggregates
from cohortqc.workspace import stored

SEGMENT_BYTES = 2**22
DEFAULT_FAN_IN = 1024
COUNT_COLUMNS = ["gaps", *FAULTS[1:], "illegal", "cost"]

# Fixed overhead added to each turn's size estimate. It also caps the number of turns per segment.
TURN_OVERHEAD_BYTES = 2**12

_TURN_SORT_KEYS = ["turn", "role", "text"]
_WHITESPACE = " \t\n\x0b\x0c\r"
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")


def repair_conversations(
    df: DataFrame, segment_bytes: int = SEGMENT_BYTES, fan_in: int = DEFAULT_FAN_IN
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per conversation, with a null ``segment``. A conversation larger than
    ``segment_bytes`` is instead split into numbered segments of about that size, one row each, so
    that no task holds all of it. Splitting does not change the repair.

    Each row has the repaired ``turns`` (inserted turns have a null number and empty text), the
    ``audit`` and the ``COUNT_COLUMNS``: missing turn numbers, the three faults, illegal role
    transitions and the edit cost. Cost ties are broken by the ASCII order of the audit.

    Turns are ordered by number (nulls first), then by role and text. A null role or text is
    treated as empty, rows with a null ``conv_id`` form one conversation, and a repeated row counts
    as a duplicate. Texts are compared in full regardless of length. Empty input gives empty output.
    """
    content_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    key = struct("conv_id").alias("key")
    turns = df.select(key, "conv_id", col("turn").cast("long"), *content_cols)
    sizes = turns.groupBy("key").agg(F.sum(_estimated_turn_bytes()).alias("weight"))
    oversized_keys = stored(sizes.filter(col("weight") > segment_bytes).select("key"))
    unsegmented_turns = attach_measured(
        turns, oversized_keys, ["key"], "left_anti"
    ).withColumns({"segment": lit(None).cast("long"), "seen_before": lit(False)})
    segments = _detect_faults(unsegmented_turns).select(
        "*", conversation_boundary_states()
    )
    segments = segments.withColumn(
        "previous", lit(None).cast("struct<turn:long, role:string>")
    )
    if not oversized_keys.isEmpty():
        segmented_turns = _assign_segments(
            attach_measured(turns, oversized_keys, ["key"], "left_semi"), segment_bytes
        )
        segments = segments.unionByName(
            _with_segment_context(stored(_detect_faults(segmented_turns)), fan_in)
        )
    edited = segments.withColumn("edits", min_cost_edits(col("symbols"), col("states")))
    return edited.select(
        *SEGMENT_KEYS,
        *_fault_count_columns(),
        "edits.cost",
        "edits.audit",
        _apply_edits(),
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Return one row per conversation with its ``COUNT_COLUMNS``, ``audit`` and ``repaired_sha256``.

    The digest covers the repaired turns as ``role:text`` lines. Hashing is sequential, so the
    segments of a long conversation are streamed through a single task, one at a time.
    """
    lines = transform("turns", lambda turn: concat_ws(":", turn.role, turn.text))
    serialized = repaired.withColumn(
        "text", array_join(lines, "\n").cast("binary")
    ).drop("turns")
    digest = sha2("text", 256).alias("repaired_sha256")
    unsegmented = serialized.filter(isnull("segment")).select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    segmented = serialized.filter(isnotnull("segment")).repartition("conv_id")
    digest_partition = partial(
        _digest_segments, schema=to_arrow_schema(unsegmented.schema)
    )
    return unsegmented.union(
        segmented.sortWithinPartitions(*SEGMENT_KEYS).mapInArrow(
            digest_partition, unsegmented.schema
        )
    )


def _estimated_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + TURN_OVERHEAD_BYTES
    )


def _assign_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Add ``segment``, and ``seen_before`` to flag a role and text found in an earlier segment."""
    # Salt with the input partition ID so that even identical rows can be spread across buckets.
    salted = turns.withColumn("salt", spark_partition_id())
    bucketed = with_range_bucket(salted, "conv_id", *_TURN_SORT_KEYS, "salt")
    aggregates = {"earlier": (F.sum, _estimated_turn_bytes())}
    with_offsets = with_running_aggregates(
        bucketed, ["conv_id"], _TURN_SORT_KEYS, col("range_bucket"), aggregates
    )
    segment = floor(coalesce("earlier", lit(0)) / segment_bytes).alias("segment")
    segmented = stored(
        with_offsets.select(
            "conv_id", segment, *_TURN_SORT_KEYS, sha2("text", 256).alias("digest")
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    first_segments = segmented.groupBy(*dedup_keys).agg(F.min("segment").alias("first"))
    return join_lookup(segmented, first_segments, dedup_keys).withColumn(
        "seen_before", col("segment") > col("first")
    )


def _detect_faults(turns: DataFrame) -> DataFrame:
    """Return each segment's sorted ``turns`` with their ``faults`` and terminal ``symbols``."""

    def classify_turns(contents: Column) -> Column:
        def classify_turn(turn: Column, index: Column) -> Column:
            last_char = right(rtrim(turn.text, lit(_WHITESPACE)), lit(1))
            is_duplicate = turn.seen_before | (
                array_position(contents, contents[index]) <= index
            )
            return (
                when(~turn.text.rlike(f"[^{_WHITESPACE}]"), "blank")
                .when(is_duplicate, "duplicate")
                .when(~last_char.isin(".", "!", "?"), "truncated")
            )

        return transform("turns", classify_turn)

    def encode_symbol(turn: Column, fault: Column) -> Column:
        role_index = array_position(lit(list(ROLE_INITIALS[1:])), _role_initial(turn))
        fault_index = coalesce(array_position(lit(list(FAULTS[1:])), fault), lit(0))
        return (role_index * len(FAULTS) + fault_index).cast("tinyint")

    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_KEYS, "seen_before")))
    contents = transform("turns", lambda turn: struct(turn.role, turn.text))
    return (
        turns.groupBy(*SEGMENT_KEYS)
        .agg(sorted_turns.alias("turns"))
        .withColumn("faults", evaluate_once(let(contents, classify_turns)))
        .withColumn("symbols", zip_with("turns", "faults", encode_symbol))
    )


def _with_segment_context(segments: DataFrame, fan_in: int) -> DataFrame:
    """Add the boundary ``states`` and the ``previous`` turn to each segment of a long conversation."""
    last_turn = element_at("turns", -1).dropFields("text", "seen_before")
    previous = lag(last_turn).over(Window.partitionBy("conv_id").orderBy("segment"))
    previous_turns = segments.select(*SEGMENT_KEYS, previous.alias("previous"))
    return join_lookup(
        segments,
        join_lookup(
            previous_turns, compute_segment_states(segments, fan_in), SEGMENT_KEYS
        ),
        SEGMENT_KEYS,
    )


def _role_initial(turn: Column) -> Column:
    return left(turn.role, lit(1))


def _fault_count_columns() -> list[Column]:
    def gap_size(previous: Column, current: Column) -> Column:
        return greatest(current.turn - previous.turn - 1, lit(0))

    def is_illegal(previous: Column, current: Column) -> Column:
        transition = concat(_role_initial(previous), _role_initial(current))
        return when(~transition.isin(*_VALID_ROLE_TRANSITIONS), 1).otherwise(0)

    def count_fault(fault: str) -> Column:
        return size(F.filter("faults", lambda x: x == fault)).cast("long").alias(fault)

    turns = transform("turns", lambda turn: turn.dropFields("text", "seen_before"))
    predecessors = concat(array("previous"), turns)
    return [
        total(zip_with(predecessors, turns, gap_size)).alias("gaps"),
        *map(count_fault, FAULTS[1:]),
        total(zip_with(predecessors, turns, is_illegal)).alias("illegal"),
    ]


def _apply_edits() -> Column:
    def apply_step(step: Column) -> Column:
        original = get("turns", step.place)
        role = coalesce(step.role, original.role)
        text = coalesce(original.text, lit(""))
        return struct(
            original.turn.alias("turn"), role.alias("role"), text.alias("text")
        )

    return transform("edits.steps", apply_step).alias("turns")


def _digest_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in batches for row in batch.to_pylist())
    for conv_id, conv_segments in groupby(segments, lambda row: row["conv_id"]):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for row in conv_segments:
            totals = {name: count + row[name] for name, count in totals.items()}
            audits.append(row["audit"])
            if row["text"]:
                digest.update(separator + row["text"])
                separator = b"\n"
        summary = {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **summary}], schema
        )
