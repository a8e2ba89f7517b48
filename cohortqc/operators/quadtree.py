"""An adaptive quadtree for plotting arbitrarily many scatter points.

The tree is not built level by level. Points are aggregated directly into the cells of the deepest
level, of which there are at most 4 ** level per plot. Only a single-point cell can move up: to its
shallowest ancestor that contains no other point.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    struct,
    when,
)

from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import checkpoint_eagerly

MAX_LEVEL = 10

_AXES = {"x": "x", "y": "het_count"}
_CELL_KEY = ["x_measure", "cell_x", "cell_y"]


def density_cells(points: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Return the quadtree leaves for ``scatter_series`` points, with one tree per ``x_measure``.

    The root spans all points. A cell with two or more is split in four, down to ``max_level``.
    Each leaf has ``level``, ``cell_x``, ``cell_y``, the point count ``n``, ``n_cohorts``,
    ``top_cohort`` (ties broken by name), ``mean_x`` and ``mean_y``.
    """
    finest_cells = checkpoint_eagerly(_finest_cells(points, max_level))
    ancestor_coords = [
        call_function("shiftright", name, max_level - col("level")).alias(name)
        for name in _CELL_KEY[1:]
    ]
    singleton_levels = (
        finest_cells.select(
            *_CELL_KEY, "n", explode(lit(list(range(max_level + 1)))).alias("level")
        )
        .groupBy("x_measure", "level", struct(*ancestor_coords))
        .agg(
            F.sum("n").alias("n"), *(F.min(name).alias(name) for name in _CELL_KEY[1:])
        )
        .filter(col("n") == 1)
        .groupBy(*_CELL_KEY)
        .agg(F.min("level").alias("level"))
    )
    leaves = join_lookup(finest_cells, singleton_levels, _CELL_KEY, "left").fillna(
        max_level, ["level"]
    )
    return leaves.select(
        "x_measure", "level", *ancestor_coords, *finest_cells.drop(*_CELL_KEY).columns
    )


def _finest_cells(points: DataFrame, level: int) -> DataFrame:
    def cell_index(axis: str) -> Column:
        value, low, high = map(col, (_AXES[axis], f"min_{axis}", f"max_{axis}"))
        scaled = when(high > low, (value - low) / (high - low)).otherwise(0)
        return least(floor(scaled * 2**level), lit(2**level - 1)).cast("int")

    def aggregate_axes(function: str) -> list[Column]:
        return [
            expr(f"{function}({name}) AS {function}_{axis}")
            for axis, name in _AXES.items()
        ]

    # Safe to broadcast: there is only one row of extents per plot.
    extents = broadcast(
        points.groupBy("x_measure").agg(*aggregate_axes("min"), *aggregate_axes("max"))
    )
    return (
        points.join(extents, "x_measure")
        .withColumns({f"cell_{axis}": cell_index(axis) for axis in _AXES})
        .groupBy(*_CELL_KEY, "cohort")
        .agg(count("*").alias("n"), *aggregate_axes("sum"))
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_cohorts"),
            F.min(struct(-col("n"), "cohort"))["cohort"].alias("top_cohort"),
            *(
                (F.sum(f"sum_{axis}") / F.sum("n")).alias(f"mean_{axis}")
                for axis in _AXES
            ),
        )
    )
