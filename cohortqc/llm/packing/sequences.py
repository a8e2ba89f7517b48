"""Pack tokenized documents into fixed-length sequences with few splits and little padding.

Only the length histogram is collected to the driver. Each piece's position is derived from its rank
among pieces of the same length, so a common length never has to be gathered in one partition.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from cohortqc.llm.expressions import indices, let
from cohortqc.llm.packing.plan import Slot, plan_slots
from cohortqc.llm.packing.tokens import TOKEN_ID_DTYPE, as_bytes
from cohortqc.operators.joins import attach_measured
from cohortqc.workspace import create_small_table, stored

DEFAULT_CONTEXT_LENGTH = 2048
MAX_PADDING = 8

_RUN_KEYS = ["block", "length"]


def pack_documents(
    docs: DataFrame,
    window: int = DEFAULT_CONTEXT_LENGTH,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Split the ``ids`` from ``with_token_ids`` into pieces and assign each piece to a sequence.

    Each output row has the piece's ``doc_id``, ``start`` within the document, ``length`` and
    ``ids``, the document's token count ``doc_tokens``, and the assigned ``sequence_id`` and
    ``offset``. Sequence ids and offsets start at 0 and have no gaps. Sequences with the same layout
    are adjacent, so shuffle them before training.

    A document is split into full windows and a remainder. The remainder is split once more only if
    it fits no sequence with at most ``max_padding`` unused tokens. Only the last sequence may
    exceed that limit.

    Every row with token ids is packed, including duplicates and rows with a null ``doc_id``. Pieces
    of equal length are placed in input order. Other columns are ignored, and empty input gives an
    empty result.
    """
    index_cols = {"block": spark_partition_id(), "row": monotonically_increasing_id()}
    pieces = stored(_pieces(docs, window).withColumns(index_cols))
    run_counts = stored(pieces.groupBy(*_RUN_KEYS).agg(F.count("*").alias("n")))
    histogram = np.zeros(window + 1, np.int64)
    for length, count in run_counts.groupBy("length").sum("n").collect():
        histogram[length] = count
    slots = np.array(plan_slots(histogram, max_padding), np.int64).reshape(
        -1, len(Slot._fields)
    )
    schema = ", ".join(f"{name} bigint" for name in Slot._fields)
    return _assign_to_slots(
        _rank_pieces(pieces, run_counts),
        create_small_table(docs.sparkSession, schema, slots.T),
        window,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = DEFAULT_CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, padded ``ids`` and ``pieces``.

    ``pieces`` records the document boundaries, for building attention masks and position ids.
    """
    piece_struct = struct("offset", "length", "doc_id", "start", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            concatenated_ids, window * TOKEN_ID_DTYPE.itemsize, lit(as_bytes([pad_id]))
        ).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _count_token_ids(ids: Column | str) -> Column:
    return floor(F.length(ids) / TOKEN_ID_DTYPE.itemsize)


def _slice_token_ids(ids: Column | str, start: Column, length: Column) -> Column:
    first_byte = start * TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = length * TOKEN_ID_DTYPE.itemsize
    return substring(ids, first_byte.cast("int"), n_bytes.cast("int"))


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    def split_into_pieces(ids: Column) -> Column:
        def build_piece(index: Column) -> Column:
            start = index.cast("long") * window
            piece_ids = _slice_token_ids(ids, start, lit(window))
            return struct(
                start.alias("start"),
                _count_token_ids(ids).alias("doc_tokens"),
                piece_ids.alias("ids"),
            )

        return transform(indices(ceil(_count_token_ids(ids) / window)), build_piece)

    pieces = docs.select("doc_id", inline(let(col("ids"), split_into_pieces)))
    return pieces.withColumn("length", _count_token_ids("ids"))


def _rank_pieces(pieces: DataFrame, run_counts: DataFrame) -> DataFrame:
    """Add each piece's ``rank`` among pieces of the same length, computed without the token ids.

    A run is the set of same-length pieces in one input partition (``block``). Each run is ranked
    independently, then offset by the number of same-length pieces in earlier partitions.
    """
    run_offset = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - col(
        "n"
    )
    rank_in_run = row_number().over(Window.partitionBy(*_RUN_KEYS).orderBy("row")) - 1
    with_offsets = pieces.select(*_RUN_KEYS, "row").join(
        run_counts.withColumn("earlier", run_offset), _RUN_KEYS, "left"
    )
    ranks = stored(
        with_offsets.select("row", (col("earlier") + rank_in_run).alias("rank"))
    )
    return attach_measured(pieces, ranks, ["row"])


def _assign_to_slots(
    ranked_pieces: DataFrame, slots: DataFrame, window: int
) -> DataFrame:
    def int_div(dividend: Column, divisor: Column) -> Column:
        return call_function("div", dividend, divisor)

    rank_in_slot = col("rank") - col("first_rank")
    length = col("length")
    copies = col("copies")
    offset_in_slot = (
        int_div(rank_in_slot, copies) * col("stride") + rank_in_slot % copies * length
    )
    # The plan is small enough to broadcast: a few slots per length, up to the window size.
    with_slots = ranked_pieces.join(broadcast(slots), "length").filter(
        (rank_in_slot >= 0) & (rank_in_slot < col("count"))
    )
    with_positions = with_slots.withColumn(
        "position", col("first_position") + offset_in_slot
    )
    head_length = least(length, window - col("position") % window)
    head = struct(lit(0).cast("long").alias("skipped"), head_length.alias("n"))
    tail = struct(head_length.alias("skipped"), (length - head_length).alias("n"))
    part_offset = col("skipped")
    part_length = col("n")
    parts = with_positions.select("*", inline(array(head, tail))).filter(
        part_length > 0
    )
    return parts.select(
        "doc_id",
        (col("start") + part_offset).alias("start"),
        part_length.alias("length"),
        _slice_token_ids("ids", part_offset, part_length).alias("ids"),
        "doc_tokens",
        int_div(col("position") + part_offset, lit(window)).alias("sequence_id"),
        ((col("position") + part_offset) % window).alias("offset"),
    )
