import numpy as np
import pytest
from pyspark.sql.functions import col, least

from shoalmark.functions.search import find_roots, find_minimum

GRID = np.linspace(-4, 4, 17)


def test_find_roots_detects_sign_changes_and_ignores_double_roots(evaluate):
    roots = find_roots(lambda x: (x - col("a")) * (x - col("b")) * (x - col("c")), GRID)
    rows = [(-3.3, 0.1, 0.9), (1.0, 1.0, 2.5), (-9.0, 5.0, 6.0), (None, 1.0, 2.0)]
    actual = evaluate(roots, "a double, b double, c double", rows)
    assert actual == [
        pytest.approx([-3.3, 0.1, 0.9], abs=1e-12),
        pytest.approx([2.5], abs=1e-12),
        [],
        [],
    ]


def test_finds_global_minimum_between_grid_points_or_at_boundary(evaluate):
    def objective(x):
        return least((x + 2) ** 2, 30 * (x - col("narrow")) ** 2 - 1)

    actual = evaluate(
        find_minimum(objective, GRID)["x"], "narrow double", [2.26, 4.1, 9.0]
    )
    assert actual == pytest.approx([2.26, 4, -2], abs=1e-6)
