"""Spark wrappers for the repair dynamic program. Only symbols and costs reach Python, never text.

One grammar is built per Arrow batch, so turn sequences shared by its conversations are solved once.
"""

from collections.abc import Callable, Iterator
from functools import cache, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    floor,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortqc.llm.repair import transfer
from cohortqc.llm.repair.transfer import CLOSED, START, TransferMatrix
from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import stored

SEGMENT_KEYS = ["conv_id", "segment"]

_EDITS_SCHEMA = "struct<cost: bigint, audit: string, steps: array<struct<place: int, role: string>>>"
_COSTS_SCHEMA = "array<struct<entry: int, end: int, cost: bigint>>"
_STATES_SCHEMA = "array<struct<entry: int, end: int>>"


def conversation_boundary_states() -> Column:
    """Return the entry and end ``states`` of a complete conversation."""
    return struct(lit(START).alias("entry"), lit(CLOSED).alias("end")).alias("states")


def min_cost_edits(symbols: Column, states: Column) -> Column:
    """Return the ``cost``, ``audit`` and ``steps`` of the cheapest repair between two ``states``.

    Each step describes an output turn: its original index in ``place`` (null if inserted) and its
    new ``role`` (null if unchanged).
    """

    def solve_batch(sequences: list[list[int]], borders: list[dict]) -> Iterator[tuple]:
        factors = transfer.build_matrix_factors(map(tuple, sequences))

        @cache
        def find_edits(sequence: tuple[int, ...], entry: int, end: int) -> tuple:
            cost, leaves = transfer.find_min_cost_path(factors[sequence], entry, end)
            audit = "".join(leaves)
            return cost, audit, list(transfer.replay_edits(sequence, audit, entry))

        return (
            find_edits(tuple(sequence), **boundary)
            for sequence, boundary in zip(sequences, borders)
        )

    return _apply_arrow_udf(solve_batch, _EDITS_SCHEMA, symbols, states)


def compute_segment_states(segments: DataFrame, fan_in: int) -> DataFrame:
    """Return each segment's entry and end ``states`` in its conversation's minimum-cost repair.

    The transfer matrices of the segments' ``symbols`` are multiplied in a tree reduction,
    ``fan_in`` at a time, and the optimal states are then propagated back down. This avoids
    collecting all segments of a conversation in one task.
    """

    def compute_costs(sequences: list[list[int]]) -> Iterator[list[tuple]]:
        factors = transfer.build_matrix_factors(map(tuple, sequences))
        return (_product_costs(factors[tuple(sequence)]) for sequence in sequences)

    costs = stored(
        segments.select(
            *SEGMENT_KEYS,
            _apply_arrow_udf(compute_costs, _COSTS_SCHEMA, "symbols").alias("costs")
        )
    )
    return _propagate_states_down(costs, costs.agg(F.max("segment")).first()[0], fan_in)


def _propagate_states_down(
    nodes: DataFrame, max_segment: int | None, fan_in: int
) -> DataFrame:
    if not max_segment:
        return nodes.select(*SEGMENT_KEYS, conversation_boundary_states())
    parent = floor(col("segment") / fan_in).alias("segment")
    children = sort_array(collect_list(struct("segment", "costs"))).alias("children")
    product = _apply_arrow_udf(
        _multiply_child_matrices, _COSTS_SCHEMA, "children.costs"
    )
    parents = stored(
        nodes.groupBy("conv_id", parent).agg(children).withColumn("costs", product)
    )
    resolved_parents = join_lookup(
        parents,
        _propagate_states_down(parents, max_segment // fan_in, fan_in),
        SEGMENT_KEYS,
    )
    child_states = _apply_arrow_udf(
        _resolve_child_states, _STATES_SCHEMA, "children.costs", "states"
    ).alias("states")
    resolved_children = resolved_parents.select(
        "conv_id", "children.segment", child_states
    )
    return resolved_children.select("conv_id", inline(arrays_zip("segment", "states")))


def _multiply_child_matrices(families: list[list[list[dict]]]) -> Iterator[list[tuple]]:
    return (
        _product_costs([_costs_to_matrix(child) for child in children])
        for children in families
    )


def _resolve_child_states(
    families: list[list[list[dict]]], borders: list[dict]
) -> Iterator[list[tuple]]:
    for children, boundary in zip(families, borders):
        _, entry_states = transfer.find_min_cost_path(
            [_costs_to_matrix(child) for child in children], **boundary
        )
        yield list(pairwise([*entry_states[: len(children)], boundary["end"]]))


def _product_costs(factors: list[TransferMatrix]) -> list[tuple[int, int, int]]:
    """Multiply the matrices and drop the ropes. The order of the entries is enough to break ties."""
    rows = reduce(transfer.compose, factors).items()
    return [(entry, end, cost) for entry, row in rows for end, (cost, _) in row.items()]


def _costs_to_matrix(costs: list[dict]) -> TransferMatrix:
    """Build a transfer matrix whose ropes hold the entry state instead of an audit."""
    matrix = {}
    for transition in costs:
        matrix.setdefault(transition["entry"], {})[transition["end"]] = (
            transition["cost"],
            transition["entry"],
        )
    return matrix


def _apply_arrow_udf(
    func: Callable[..., Iterator], return_type: str, *columns: Column | str
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*(array.to_pylist() for array in arrays)), arrow_type)

    return arrow_udf(apply, return_type)(*columns)
