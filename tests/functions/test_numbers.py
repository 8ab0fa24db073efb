import math
import statistics

from pyspark.sql.functions import array, col, struct
from pytest import approx

from shoalmark.functions import aggregates, numbers, weights


def test_invalid_values_become_null(evaluate):
    values = [2.0, 0.0, -0.0, -1.0, None]
    assert evaluate(numbers.positive_or_null("v"), "v double", values) == [
        2,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.null_if_zero("v"), "v double", values) == [
        2,
        None,
        None,
        -1,
        None,
    ]
    assert evaluate(
        numbers.finite_or_null("v"), "v double", [1.0, math.nan, math.inf, -math.inf]
    ) == [1, None, None, None]


def test_bins_are_right_closed(evaluate):
    assert evaluate(
        numbers.bin_number("v", 25), "v double", [0.0, 0.1, 25.0, 25.1]
    ) == [0, 1, 1, 2]
    assert evaluate(
        numbers.band_number("v", [200, 300]), "v double", [200.0, 200.5, 301.0, None]
    ) == [1, 2, 3, None]
    assert evaluate(numbers.plus_group("v", 60), "v int", [60, 61, None]) == [
        60,
        60,
        None,
    ]
    assert evaluate(
        numbers.round_half_away_from_zero(col("v")), "v double", [-2.5, -2.4, 2.5, None]
    ) == [-3, -2, 3, None]


def test_ternary_coordinates_at_vertices(evaluate):
    point = array(*numbers.ternary_coordinates(*map(col, "abc")))
    vertices = evaluate(
        point, "a int, b int, c int", [(5, 0, 0), (0, 5, 0), (0, 0, 5), (0, 0, 0)]
    )
    assert vertices == [[0, 0], [1, 0], [0.5, approx(math.sqrt(3) / 2)], [None, None]]


def test_means_use_positive_values_only(evaluate):
    positive_values = [1.0, 4.0, 16.0]
    means = array(
        aggregates.geometric_mean("v"),
        aggregates.harmonic_mean("v"),
        aggregates.harmonic_mean_std_error("v"),
        aggregates.harmonic_spread("v"),
    )
    harmonic = statistics.harmonic_mean(positive_values)
    reciprocals = [1 / value for value in positive_values]
    expected = [
        4,
        harmonic,
        harmonic**2 * statistics.stdev(reciprocals) / 3**0.5,
        1 / statistics.pstdev(reciprocals),
    ]
    assert evaluate(means, "v double", [*positive_values, 0.0, -3.0, None]) == [
        approx(expected)
    ]
    assert evaluate(means, "v double", [0.0, None]) == [[0, 0, None, None]]


def test_delta_moments(evaluate):
    moments = array(*aggregates.delta_moments("v"))
    assert evaluate(moments, "v double", [0.0, 0.0, 1.0, 3.0]) == [
        approx([4, 0.5, 2, math.sqrt(2) / 2])
    ]
    assert evaluate(moments, "v double", [0.0, 0.0, 0.0, 3.0]) == [[4, 0.75, 3, 0.5]]
    assert evaluate(moments, "v double", [0.0, 0.0]) == [[2, 1, None, None]]


def test_missing_weight_is_estimated_from_piece_count(evaluate):
    schema = "landed_kg double, landed_pcs int, discarded_kg double, discarded_pcs int, piece double"
    rows = [
        (7.0, 3, None, None, 2.0),
        (0.0, 3, 1.0, None, 2.0),
        (-4.0, None, None, 2, None),
    ]
    assert evaluate(weights.recorded_weight_kg("landed", "piece"), schema, rows) == [
        7,
        6,
        -4,
    ]
    assert evaluate(weights.gross_catch_kg("piece"), schema, rows) == [7, 7, 1]


def test_unit_conversion(evaluate):
    slips = [(2.20459, " pnd"), (3.0, "KGM"), (0.5, "Met"), (1.0, "TON")]
    assert evaluate(
        weights.landing_slip_kg(), "weight double, weight_unit string", slips
    ) == [1, 3, 500, None]
    depths = evaluate(
        weights.convert_length("a", "u", "m"),
        "a double, u string",
        [(10.0, "fm"), (1.0, "cubit")],
    )
    assert depths == [approx(18.288), None]


def test_dry_concentration_converts_units(evaluate):
    schema = "amount double, amount_unit string, per_amount double, per_unit string, moisture double"
    assays = [
        (2.0, "mg", 1.0, "kg", 0.5),
        (2.0, "IU", 1.0, "kg", 0.0),
        (2.0, "mg", 1.0, "kg", 1.0),
    ]
    assert evaluate(
        weights.dry_concentration(struct("*"), "mcg", "g"), schema, assays
    ) == [
        {"concentration": approx(4), "unit": "mcg/g"},
        {"concentration": approx(0.002), "unit": "IU/g"},
        {"concentration": None, "unit": "mcg/g"},
    ]
