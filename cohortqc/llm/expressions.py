"""Array expressions whose cost scales near-linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at each reference inside a lambda, for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return 0 to ``count - 1``. If ``count`` <= 0 this is empty, whereas ``sequence`` counts down."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def totals_before(values: Column) -> Column:
    """Return the exclusive prefix sums of ``values``, which should be bound with ``let``.

    Appending one element at a time is O(n^2). Summing blocks of size sqrt(n) takes O(n * sqrt(n)).
    """
    block_size = floor(sqrt(size(values))).cast("int") + 1
    block_sums = transform(
        indices(block_size),
        lambda i: total(F.slice(values, i * block_size + 1, block_size)),
    )

    def prefix_sum(index: Column, sums: Column) -> Column:
        block_index = floor(index / block_size).cast("int")
        offset = index % block_size
        partial_block = F.slice(values, index - offset + 1, offset)
        return total(F.slice(sums, 1, block_index)) + total(partial_block)

    return let(
        block_sums, lambda sums: transform(values, lambda _, i: prefix_sum(i, sums))
    )


def covered_length(starts: Column, width: int) -> Column:
    """Count the positions covered by at least one window of ``width`` beginning at ``starts``."""

    def coverage_increments(sorted_starts: Column) -> Column:
        return transform(
            sorted_starts,
            lambda start, i: least(lit(width), get(sorted_starts, i + 1) - start),
        )

    return total(let(sort_array(starts), coverage_increments))
