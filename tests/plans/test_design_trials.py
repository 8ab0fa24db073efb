"""Survey design tests: precision against hand calculations, and simulations against a NumPy reference."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from shoalmark.plans.survey.densities import survey_design_precision
from shoalmark.plans.survey.design_trials import TrialConfig, survey_design_simulation
from shoalmark.sources import Workspace
from tests.rows import SPECIES, stratum_row, tow_row
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_records,
    write_source,
)

# Stratum 1 has 0, 0, 0, 1, 2 and 3 t/km2 on 100 km2: p = 1/2, mu = 2, rho = 1/2, 100 t, and a variance of 3/2.
# Stratum 2 has 3, 4 and 5 t/km2 on 300 km2: p = 0, mu = 4, rho = 1/4, 1200 t, and a variance of 1.
VARIANCES_T = (100**2 * 1.5, 300**2 * 1.0)


@pytest.fixture
def source(tmp_path):
    tows = [tow_row(kg) for kg in (0, 0, 0, 100, 200, 300)] + [
        tow_row(kg, stratum_id=2) for kg in (300, 400, 500)
    ]
    tows += [
        tow_row(kg, stratum_id=stratum_id)
        for stratum_id, kg in {3: 0, 4: 50}.items()
        for _ in range(2)
    ]
    strata = [stratum_row(1, area_km2=100.0), stratum_row(2, area_km2=300.0)]
    strata += [stratum_row(stratum_id, survey_id=stratum_id) for stratum_id in (3, 4)]
    return write_source(
        tmp_path / "in", survey_sets=tows, survey_strata=strata, species_codes=SPECIES
    )


def standard_error_t(*tow_counts):
    return math.sqrt(
        sum(variance / count for variance, count in zip(VARIANCES_T, tow_counts))
    )


def simulate_confidence_limits(rng, upper_prob):
    """Simulate strata of eight and four tows; return the estimate and each method's limits as offsets from it."""
    strata = [
        200 * rng.gamma(4, 1 / 4, 8) * (rng.random(8) < 0.5),
        1200 * rng.gamma(16, 1 / 16, 4),
    ]
    estimate = sum(map(np.mean, strata))
    normal = NormalDist()
    deviations = (
        sum(rng.choice(tows, (400, len(tows))).mean(axis=1) for tows in strata)
        - estimate
    )
    influence = np.concatenate([(tows - tows.mean()) / len(tows) for tows in strata])
    acceleration = np.sum(influence**3) / 6 / np.sum(influence**2) ** 1.5
    bias = normal.inv_cdf(np.mean(deviations < 0))
    z = np.array([-1, 1]) * normal.inv_cdf(upper_prob)
    return estimate, {
        "normal": z * deviations.std(ddof=1) - deviations.mean(),
        "basic": -np.quantile(deviations, [upper_prob, 1 - upper_prob]),
        "percentile": np.quantile(deviations, [1 - upper_prob, upper_prob]),
        "bca": np.quantile(
            deviations,
            list(map(normal.cdf, bias + (bias + z) / (1 - acceleration * (bias + z)))),
        ),
    }


def test_design_precision_for_two_strata(spark, source):
    # The budget of 100 tows splits 6 : 3 as fished, and 122.5 : 300 by area times standard deviation.
    assert collect_by_key(survey_design_precision(spark, source), "survey_id")[
        1
    ] == pytest.approx(
        {
            "survey_id": 1,
            "biomass_t": 1300,
            "n_fished": 9,
            "cv_fished": 0.1386750,
            "n_proportional": 100,
            "cv_proportional": standard_error_t(67, 33) / 1300,
            "n_optimal": 100,
            "cv_optimal": standard_error_t(29, 71) / 1300,
        }
    )


def test_simulated_spread_and_coverage_match_reference(spark, source, tmp_path):
    config = {"budget": 12, "simulations": 1000, "resamples": 400, "levels": [50, 90]}
    actual = collect_by_key(
        survey_design_simulation(spark, source, str(tmp_path), **config),
        "survey_id",
        "method",
        "level",
    )
    intervals_df = Workspace(spark, str(tmp_path)).saved("simulated_intervals")
    means = collect_by_key(
        intervals_df.groupBy("method", "level").avg("estimate_t", "lower_t", "upper_t"),
        "method",
        "level",
    )
    assert intervals_df.count() == 1000 * len(actual) == 8000
    rng = np.random.default_rng(22)
    reference_runs = {
        level: [
            simulate_confidence_limits(rng, (100 + level) / 200) for _ in range(3000)
        ]
        for level in config["levels"]
    }
    for (_, method, level), row in actual.items():
        assert (row["true_t"], row["true_sd"]) == pytest.approx(
            (1300, standard_error_t(8, 4))
        )
        assert (row["sim_mean"], row["sim_sd"]) == pytest.approx(
            (1300, standard_error_t(8, 4)), abs=16
        )
        estimates = np.array([estimate for estimate, _ in reference_runs[level]])
        offsets = np.array(
            [by_method[method] for _, by_method in reference_runs[level]]
        )
        covered = (estimates + offsets[:, 0] <= 1300) & (
            1300 <= estimates + offsets[:, 1]
        )
        assert row["coverage"] == pytest.approx(covered.mean(), abs=0.06)
        *_, centre, lower, upper = means[method, level].values()
        assert [lower - centre, upper - centre] == pytest.approx(
            offsets.mean(axis=0), rel=0.05
        )


def test_seeded_simulation_is_deterministic_across_partitionings(
    spark, source, configure
):
    def simulate(seed):
        config = {
            "allocation": "optimal",
            "simulations": 5,
            "resamples": 20,
            "seed": seed,
        }
        return collect_records(survey_design_simulation(spark, source, **config))

    baseline = simulate(1)
    assert baseline[0]["true_sd"] == pytest.approx(standard_error_t(29, 71))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_same_rows(simulate(1), baseline)
    assert simulate(2)[0]["sim_mean"] != pytest.approx(baseline[0]["sim_mean"])


def test_config_rejects_unknown_allocation():
    with pytest.raises(ValueError, match="proportional, optimal"):
        TrialConfig(allocation="even")
