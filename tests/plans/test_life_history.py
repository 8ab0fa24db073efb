"""Tests of growth and maturity fits against a global search within the parameter bounds."""

import numpy as np
import pytest

from shoalmark.operators.curves import fit_least_squares
from shoalmark.plans.biology import growth, maturity
from tests.rows import fish_row, sample_row
from tests.support import (
    collect_by_key,
    collect_records,
    read_report_rows,
    table,
    write_source,
)


def von_bertalanffy(age, linf, k, t0):
    return linf * (1 - np.exp(-k * (age - t0)))


def general_curve(age, a, b, y1, y2):
    f = (1 - np.exp(-a * (age - 5))) / (1 - np.exp(-75 * a))
    return np.maximum(1e-8, y1**b + (y2**b - y1**b) * f) ** (1 / b)


def double_normal(age, p1, p2):
    return np.where(age <= p1, np.exp(-((age - p1) ** 2) / p2), 1)


def logistic(age, p1, p2):
    return 1 / (1 + 19.0 ** np.minimum((p1 - age) / p2, 200))


def find_min_sum_of_squares(model, bounds, x, y, weight=1.0):
    """Return the minimum weighted sum of squared errors found by differential evolution."""
    rng = np.random.default_rng(0)
    low, high = np.array(list(bounds.values()), dtype=float).T

    def compute_sse(candidates):
        return (weight * (model(x, *candidates.T[..., None]) - y) ** 2).sum(axis=1)

    population = low + (high - low) * rng.random((150, len(low))) ** 2
    for _ in range(400):
        a, b, c = (rng.permutation(population) for _ in range(3))
        trial = np.clip(a + rng.uniform(0.3, 0.9) * (b - c), low, high)
        population = np.where(
            (compute_sse(trial) < compute_sse(population))[:, None], trial, population
        )
    return compute_sse(population).min()


@pytest.fixture(scope="module")
def grown():
    rng = np.random.default_rng(14)
    age = rng.integers(2, 60, 300)
    length = np.round(von_bertalanffy(age, 45, 0.15, -1) + rng.normal(0, 2, 300), 1)
    length[0] *= 3
    return age, length


@pytest.fixture
def source(grown, tmp_path):
    fish = [
        fish_row(age=int(age), length_mm=10 * length_cm)
        for age, length_cm in zip(*grown)
    ]
    fish += [
        fish_row(age=9, length_mm=0.0),
        fish_row(age=9, length_mm=300.0, resolution_code=9),
    ]
    fish += [fish_row(sex=1, age=5 + i % 4, length_mm=300.0) for i in range(30)]
    fish += [fish_row(2, age=5 + i, length_mm=300.0 + i % 2) for i in range(12)]
    return write_source(
        tmp_path,
        specimens=fish,
        bio_samples=[sample_row(1), sample_row(2, species_code="418")],
    )


@pytest.mark.parametrize("seed", [*range(8), 254, 307, 316, 317])
def test_fit_reaches_minimum_on_small_samples_with_outliers(seed):
    rng = np.random.default_rng(seed)
    age = np.sort(
        rng.choice(
            np.arange(1.0, rng.choice([12, 40, 100])),
            rng.integers(5, 11),
            replace=False,
        )
    )
    weight = rng.integers(1, 5, len(age)).astype(float)
    outlier_factors = rng.choice([1, 1, 1, 1, 10, 0.1], len(age))
    length = (
        von_bertalanffy(age, 50, 0.2, -1) + rng.normal(0, 3, len(age))
    ) * outlier_factors
    for model, curve in [
        (von_bertalanffy, growth.VON_BERTALANFFY),
        (general_curve, growth.GENERAL_CURVE),
    ]:
        min_sse = find_min_sum_of_squares(model, curve.bounds, age, length, weight)
        assert fit_least_squares(curve, age, length, weight)[1] <= 1.001 * min_sse
    proportion_mature = rng.binomial(2, logistic(age, 10, 12)) / 2
    for model, curve in zip(
        (double_normal, logistic), maturity.MATURITY_CURVES.values()
    ):
        min_sse = find_min_sum_of_squares(model, curve.bounds, age, proportion_mature)
        assert (
            fit_least_squares(curve, age, proportion_mature, np.ones(len(age)))[1]
            <= 1.001 * min_sse + 1e-6
        )


def test_general_curve_reaches_minimum_when_last_length_is_low_outlier():
    age = np.array([12.0, 30, 41, 77, 106])
    length = np.array([90.3, 99.7, 87.3, 96.4, 9.6])
    min_sse = find_min_sum_of_squares(
        general_curve, growth.GENERAL_CURVE.bounds, age, length
    )
    assert (
        fit_least_squares(growth.GENERAL_CURVE, age, length, np.ones(5))[1]
        <= 1.005 * min_sse
    )


def test_growth_curve_minimises_squared_error_over_all_fish(
    spark, grown, source, tmp_path
):
    age, length = grown
    fits = collect_by_key(
        growth.growth_curve_fit(spark, source, tmp_path), "species_code", "sex"
    )
    assert set(fits) == {("396", 2), ("418", 2)}
    n, *parameters, sigma = list(fits["396", 2].values())[2:]
    assert n == 300 and sigma == pytest.approx(
        np.sqrt(np.mean((von_bertalanffy(age, *parameters) - length) ** 2))
    )
    assert n * sigma**2 <= 1.00001 * find_min_sum_of_squares(
        von_bertalanffy, growth.VON_BERTALANFFY.bounds, age, length
    )
    age_10_row = read_report_rows(tmp_path, "length_at_age")[9]
    assert float(age_10_row["length_cm"]) == pytest.approx(
        von_bertalanffy(10, *parameters)
    )

    stock_fits_df = growth.growth_curve_fit(
        spark, source, lengths_cm=(5, 60), by=["stock", "minor"]
    )
    filtered_fit = collect_by_key(stock_fits_df, "species_code", "stock", "minor")[
        "396", "5AB", 999
    ]
    assert [
        filtered_fit[name] for name in ("n", "linf", "k", "sigma")
    ] == pytest.approx([299, 45, 0.15, 2], rel=0.1)


def test_general_growth_fit_and_derived_parameters(spark, grown, source):
    age, length = grown
    n, *parameters, rmse = list(
        collect_by_key(growth.general_growth_fit(spark, source), "species_code")[
            "396"
        ].values()
    )[2:]
    assert rmse == pytest.approx(
        np.sqrt(np.mean((general_curve(age, *parameters) - length) ** 2))
    )
    assert n * rmse**2 <= 1.0001 * find_min_sum_of_squares(
        general_curve, growth.GENERAL_CURVE.bounds, age, length
    )

    sigmoid_parameters = (0.2, 0.4, 20.0, 50.0)
    fits_df = table(
        spark,
        "a double, b double, y1 double, y2 double",
        [sigmoid_parameters, (0.2, 2.0, 30.0, 30.0)],
    )
    sigmoid_row, flat_row = collect_records(
        growth.add_derived_growth_parameters(fits_df)
    )
    ages = np.linspace(sigmoid_row["zero_size_age"], 40, 40_001)
    inflection_age = ages[np.argmax(np.diff(general_curve(ages, *sigmoid_parameters)))]
    assert sigmoid_row["asymptotic_cm"] == pytest.approx(
        general_curve(1e4, *sigmoid_parameters)
    )
    assert general_curve(ages[0], *sigmoid_parameters) == pytest.approx(0, abs=1e-9)
    assert sigmoid_row["inflection_age"] == pytest.approx(inflection_age, abs=0.01)
    assert sigmoid_row["inflection_cm"] == pytest.approx(
        general_curve(inflection_age, *sigmoid_parameters), abs=0.01
    )
    assert (flat_row["zero_size_age"], flat_row["inflection_age"]) == (None, None)


def test_residual_quantiles_match_per_fish_calculation(spark, grown, source):
    age, length = grown
    parameters, sse = fit_least_squares(
        growth.VON_BERTALANFFY, age.astype(float), length, np.ones(300)
    )
    leverage = 1 / 300 + (age - age.mean()) ** 2 / np.sum((age - age.mean()) ** 2)
    residual = (length - von_bertalanffy(age, *parameters)) / np.sqrt(
        sse / 297 * (1 - leverage)
    )
    actual = collect_by_key(
        growth.growth_residuals(spark, source), "species_code", "age"
    )
    assert set(actual) == {("396", fish_age) for fish_age in age}
    for (_, fish_age), row in actual.items():
        expected = [
            np.sum(age == fish_age),
            *np.quantile(residual[age == fish_age], [0.05, 0.5, 0.95]),
        ]
        assert list(row.values())[3:] == pytest.approx(expected, abs=1e-4)


def test_maturity_curves_fit_observed_proportions(spark, tmp_path):
    rng = np.random.default_rng(15)
    ages = np.arange(2, 25)
    n_mature = rng.binomial(8, logistic(ages, 9, 5))
    fish = [
        fish_row(age=int(age), maturity=3 if i < n else 2)
        for age, n in zip(ages, n_mature)
        for i in range(8)
    ]
    fish += [
        fish_row(age=5, maturity=0),
        *(fish_row(sex=1, age=age, maturity=5) for age in (5, 6, 7, 8)),
    ]
    source = write_source(tmp_path, specimens=fish, bio_samples=[sample_row(1)])
    fits = collect_by_key(
        maturity.maturity_curve_fits(spark, source, tmp_path), "model"
    )
    report_rows = read_report_rows(tmp_path, "maturity_at_age")
    for model in (double_normal, logistic):
        fit = fits[model.__name__]
        curve = maturity.MATURITY_CURVES[model.__name__]
        predicted = model(ages, fit["p1"], fit["p2"])
        assert fit["ssq"] == pytest.approx(np.sum((predicted - n_mature / 8) ** 2))
        assert fit["ssq"] <= 1.0001 * find_min_sum_of_squares(
            model, curve.bounds, ages, n_mature / 8
        )
        assert model(fit["age50"], fit["p1"], fit["p2"]) == pytest.approx(0.5)
        assert [float(row[model.__name__]) for row in report_rows] == pytest.approx(
            predicted
        )


def test_maturity_logistic_fit_requires_overlapping_classes(spark):
    rng = np.random.default_rng(16)
    age = rng.integers(1, 20, 200)
    length_mm = 200.0 + 10 * age + 5 * rng.integers(-8, 9, 200)
    outcomes = {
        "overlap": rng.random(200) < logistic(age, 10, 6),
        "separated": length_mm + 10 * age > 402,
        "touching": (age > 10) | ((age == 10) & (rng.random(200) < 0.5)),
        "few": age > 18,
    }
    samples = [
        sample_row(sample_id, species_code=name)
        for sample_id, name in enumerate(outcomes)
    ]
    fish = [
        fish_row(
            sample_id,
            age=int(fish_age),
            length_mm=length,
            maturity=4 if is_mature else 1,
        )
        for sample_id, outcome in enumerate(outcomes.values())
        for fish_age, length, is_mature in zip(age, length_mm, outcome)
    ]
    fits_df = maturity.fit_maturity_logistic(
        table(spark, "specimens", fish), table(spark, "bio_samples", samples)
    )
    fits = collect_by_key(fits_df, "species_code")
    has_fit = {name: row["deviance"] is not None for name, row in fits.items()}
    assert has_fit == {"overlap": True, "separated": False, "touching": False}
    n, n_mature, *beta, _ = list(fits["overlap"].values())[2:]
    design = np.column_stack([np.ones(n), age, length_mm / 10])
    assert n_mature == outcomes["overlap"].sum()
    assert design.T @ (
        outcomes["overlap"] - 1 / (1 + np.exp(-design @ beta))
    ) == pytest.approx(np.zeros(3), abs=1e-6)


def test_aicc_prefers_general_curve_only_for_sigmoid_data(spark):
    ages = np.repeat(np.arange(5, 45), 2)
    curves = {
        "plain": von_bertalanffy(ages, 50, 0.1, -1),
        "sigmoid": general_curve(ages, 0.2, 0.2, 5, 60),
    }
    noise = np.resize([-0.5, 0.5], len(ages))
    rows = [
        (code, 2, int(age), length_cm)
        for code, lengths in curves.items()
        for age, length_cm in zip(ages, lengths + noise)
    ]
    fish_df = table(
        spark, "species_code string, sex int, age int, length_cm double", rows
    )
    von_bertalanffy_aicc, general_aicc = (
        collect_by_key(growth.fit_growth(fish_df, curve), "species_code", value="aicc")
        for curve in (growth.VON_BERTALANFFY, growth.GENERAL_CURVE)
    )
    deviance = 80 * (np.log(2 * np.pi * 0.25) + 1)
    assert (von_bertalanffy_aicc["plain"], general_aicc["plain"]) == pytest.approx(
        (deviance + 8 + 40 / 75, deviance + 10 + 60 / 74)
    )
    assert general_aicc["sigmoid"] < von_bertalanffy_aicc["sigmoid"] - 10
