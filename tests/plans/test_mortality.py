"""Catch curve tests: age classes and peaks against hand calculations, and fits against a per-age reference likelihood."""

import math

import numpy as np
import pytest

from shoalmark.operators.dirichlet import log_gamma_with_derivatives
from shoalmark.plans.biology.mortality import (
    CatchCurveConfig,
    build_age_profiles,
    catch_curve_mortality,
)
from tests.rows import fish_row, sample_row
from tests.support import (
    group_by_key,
    collect_by_key,
    read_report_rows,
    table,
    write_source,
)

AGES = np.arange(10, 301)
lgamma = np.vectorize(math.lgamma)


def shares(peaks, z, alpha, beta, tau, *rhos):
    selectivity = 1 - (1 - beta) * (np.maximum(25 - AGES, 0) / 15) ** alpha
    recruitment = 1 + sum(
        rho * np.exp(-0.5 * ((AGES - peak) / tau) ** 2)
        for peak, rho in zip(peaks, rhos)
    )
    catch_at_age = np.exp(-z * AGES) * selectivity * recruitment
    return catch_at_age / catch_at_age.sum(axis=-1, keepdims=True)


def loss(first_ages, observed, peaks, n_effective, *parameters):
    concentration = n_effective * np.add.reduceat(
        shares(peaks, *parameters), first_ages - 10, axis=-1
    )
    return (lgamma(concentration) - (concentration - 1) * np.log(observed)).sum(
        axis=-1
    ) - lgamma(concentration.sum(axis=-1))


def find_min_loss(first_ages, observed, peaks):
    """Return the minimum loss found by differential evolution."""
    rng = np.random.default_rng(0)
    low, high = np.array(
        [(10, 1000), (0, 1), (2, 25), (1e-6, 1), (0.01, 5), *[(0, 20)] * len(peaks)]
    ).T
    population = rng.uniform(low, high, (60, len(low)))
    losses = loss(first_ages, observed, peaks, *population.T[..., None])
    for _ in range(500):
        a, b, c = population[rng.integers(len(population), size=(3, len(population)))]
        trials = np.clip(
            np.where(rng.random(population.shape) < 0.9, a + 0.6 * (b - c), population),
            low,
            high,
        )
        trial_losses = loss(first_ages, observed, peaks, *trials.T[..., None])
        population[trial_losses < losses], losses = trials[
            trial_losses < losses
        ], np.minimum(trial_losses, losses)
    return losses.min()


def test_log_gamma_and_its_derivatives():
    x = np.geomspace(1e-12, 1000, 200)
    assert log_gamma_with_derivatives(x)[0] == pytest.approx(lgamma(x), abs=1e-9)
    assert np.ravel(log_gamma_with_derivatives(np.ones(1))) == pytest.approx(
        [0, -np.euler_gamma, np.pi**2 / 6], abs=1e-9
    )


def test_age_profiles_bin_by_min_share_and_select_most_frequent_peak_candidates(spark):
    counts = {
        9: 99,
        10: 7,
        11: 3,
        13: 300,
        20: 300,
        21: 2,
        30: 4,
        31: 1,
        45: 75,
        58: 4,
        69: 2,
        500: 2,
    }
    rows = [("396", 2000, age) for age, count in counts.items() for _ in range(count)]
    rows += [("396", 2001, 12)] * 49 + [("396", 2002, 12)] * 200 + [("396", 2002, 40)]
    profiles = collect_by_key(
        build_age_profiles(
            table(spark, "species_code string, year int, age int", rows)
        ),
        "year",
    )
    classes = {
        year: [tuple(age_class.values()) for age_class in row["classes"]]
        for year, row in profiles.items()
    }
    assert classes == {
        2000: [(10, 7), (11, 303), (14, 300), (21, 7), (32, 75), (46, 8)],
        2002: [(10, 201)],
    }
    assert {year: row["peaks"] for year, row in profiles.items()} == {
        2000: [10, 13, 30, 45, 58],
        2002: [12, 40],
    }


def test_catch_curve_recovers_known_mortality_and_minimises_loss(spark, tmp_path):
    rng = np.random.default_rng(21)
    ages = {
        "396": rng.choice(AGES, 4000, p=shares([16, 34], 0.08, 3, 0.2, 1.2, 4, 6)),
        "418": rng.choice(AGES, 120, p=shares([14], 0.3, 8, 0.6, 1, 3)),
        "614": np.full(60, 11),
    }
    samples = [
        sample_row(sample_id, species_code=code) for sample_id, code in enumerate(ages)
    ]
    fish = [
        fish_row(sample_id, age=int(age))
        for sample_id, sample_ages in enumerate(ages.values())
        for age in sample_ages
    ]
    source = write_source(tmp_path / "in", bio_samples=samples, specimens=fish)
    fits = collect_by_key(
        catch_curve_mortality(spark, source, str(tmp_path)), "species_code"
    )
    assert fits["396"]["z"] == pytest.approx(0.08, abs=0.01) and fits["396"][
        "tau"
    ] == pytest.approx(1.2, abs=0.2)
    assert (fits["614"]["peak1"], fits["614"]["peak2"], fits["614"]["rho2"]) == (
        11,
        None,
        None,
    )

    for code, classes in group_by_key(
        read_report_rows(tmp_path, "catch_curve_classes"), "species_code"
    ).items():
        fit, first_ages = fits.pop(code), np.array(
            [int(row["first_age"]) for row in classes]
        )
        observed = np.histogram(ages[code], [*first_ages, 999])[0] / len(ages[code])
        peaks, rhos = (
            [fit[f"{name}{k}"] for k in range(1, 6) if fit[f"peak{k}"]]
            for name in ("peak", "rho")
        )
        parameters = [fit["z"], fit["alpha"], fit["beta"], fit["tau"], *rhos]
        assert [float(row["observed"]) for row in classes] == pytest.approx(observed)
        fitted = np.add.reduceat(shares(peaks, *parameters), first_ages - 10)
        assert [float(row["fitted"]) for row in classes] == pytest.approx(fitted)
        assert fit["loss"] == pytest.approx(
            loss(first_ages, observed, peaks, fit["n_effective"], *parameters), abs=1e-7
        )
        assert fit["loss"] <= find_min_loss(first_ages, observed, peaks) + 0.02
    assert not fits and len(read_report_rows(tmp_path, "catch_curve_ages")) == 3 * len(
        AGES
    )


def test_config_rejects_fully_selected_youngest_age():
    with pytest.raises(ValueError, match="youngest"):
        CatchCurveConfig(youngest=25)
