"""Array helpers that avoid lambdas and maps to stay compatible with whole-stage codegen."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, explode, get, size, when


def evaluate_once(value: Column) -> Column:
    """Return ``value`` unchanged, evaluated once per row even if downstream filters reference it.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    Filters on a generator's output cannot be pushed below it, so this single-row generator
    prevents an expensive expression such as ``split`` from being recomputed.
    """
    return explode(array(value))


def last_index(reversed_names: Column | str, name: str) -> Column:
    """Return the zero-based index of the last ``name``, given the reversed array; null if absent."""
    position_from_end = array_position(reversed_names, name)
    return when(position_from_end > 0, size(reversed_names) - position_from_end).cast(
        "int"
    )


def last_value(reversed_names: Column | str, values: Column | str, name: str) -> Column:
    """Return the element of ``values`` at the index of the last occurrence of ``name``."""
    return get(values, last_index(reversed_names, name))
