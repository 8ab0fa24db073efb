"""Tests for the standardised catch rate map against hand-calculated values."""

import pytest

from tests.rows import catch_row


def test_standardised_rates_remove_vessel_effects(run):
    def make_tow(vessel_id, longitude, kg, **overrides):
        return catch_row(
            vessel_id=vessel_id,
            longitude=longitude,
            latitude=49.61,
            landed_kg=kg,
            **overrides
        )

    # Vessel 2 has four times vessel 1's catch rate and is the only vessel in the third cell. Vessel 3 shares no cell.
    shared_cell_tows = [
        make_tow(1, -134.15, 100.0),
        make_tow(2, -134.15, 400.0),
        make_tow(1, -134.05, 200.0),
        make_tow(2, -134.05, 800.0),
    ]
    unshared_cell_tows = [make_tow(2, -133.95, 400.0), make_tow(3, -133.85, 900.0)]
    invalid_tows = [
        make_tow(None, -134.15, 5.0),
        make_tow(1, -134.15, 0.0),
        make_tow(1, 0.0, 5.0),
        make_tow(1, -134.15, 5.0, end_time=None),
    ]
    actual = run(
        "standardised_rate_map",
        merged_catch=[*shared_cell_tows, *unshared_cell_tows, *invalid_tows],
    )
    expected = [
        (0, 0, 2, 2, 200, 200),
        (1, 0, 2, 2, 400, 400),
        (2, 0, 1, 1, 400, 200),
        (3, 0, 1, 1, 900, None),
    ]
    assert actual == [pytest.approx(row) for row in expected]
