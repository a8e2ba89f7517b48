"""Test the scatter plot quadtree against a recursive reference implementation."""

from collections import Counter
from collections.abc import Iterator
from random import Random
from statistics import fmean

import pytest

from cohortqc.operators.quadtree import density_cells
from tests.builders import make_df
from tests.comparison import assert_rows_equal


def reference_leaves(
    points: list[tuple[str, float, float]], last_level: int
) -> Iterator[tuple]:
    extents = [(min(values), max(values)) for values in list(zip(*points))[1:]]

    def get_cell(point: tuple, level: int) -> tuple[int, ...]:
        fractions = (
            (coord - low) / (high - low or 1)
            for coord, (low, high) in zip(point[1:], extents)
        )
        return tuple(
            min(int(fraction * 2**level), 2**level - 1) for fraction in fractions
        )

    def iter_leaves(cell_points: list[tuple], level: int) -> Iterator[tuple]:
        if len(cell_points) > 1 and level < last_level:
            for quadrant in {get_cell(point, level + 1) for point in cell_points}:
                child_points = [
                    point
                    for point in cell_points
                    if get_cell(point, level + 1) == quadrant
                ]
                yield from iter_leaves(child_points, level + 1)
        else:
            cohorts, xs, ys = zip(*cell_points)
            top_cohort = max(sorted(set(cohorts)), key=Counter(cohorts).get)
            counts = len(cell_points), len(set(cohorts))
            yield level, *get_cell(cell_points[0], level), *counts, top_cohort, fmean(
                xs
            ), fmean(ys)

    return iter_leaves(points, 0)


@pytest.mark.parametrize("last_level", [0, 3, 10])
def test_leaves_match_recursive_reference(spark, last_level):
    rng = Random(1)
    dense_points = [
        (rng.choice("BAC"), 30 + i % 11, rng.gauss(90, 2)) for i in range(3000)
    ]
    plots = {
        "crowd": [
            *dense_points,
            ("A", -5.0, 0.0),
            ("B", 999.0, 4000.0),
            ("C", 500.0, 1.0),
        ],
        "one point": [("A", 7.0, 7.0)],
        "equal points": [("B", 1.0, 2.0), ("A", 1.0, 2.0)],
        "a line": [("A", 3.0, float(y)) for y in range(9)],
    }
    rows = [(plot, *point) for plot, points in plots.items() for point in points]
    points_df = make_df(
        spark, rows, "x_measure string, cohort string, x double, het_count double"
    )
    result = density_cells(points_df, last_level).toArrow()
    expected = [
        (plot, *leaf)
        for plot in plots
        for leaf in reference_leaves(plots[plot], last_level)
    ]
    assert_rows_equal(result, expected)
    assert sum(result["n"].to_pylist()) == len(rows)
