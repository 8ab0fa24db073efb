"""Tests that fitting, search and clustering jobs return no rows on empty input instead of failing."""

import pytest

from shoalmark.sources.schemas import TABLE_SCHEMAS

JOBS = (
    "account_valuations",
    "age_error_loess",
    "caller_statement_runs",
    "catch_curve_mortality",
    "species_dendrogram",
    "standardised_rate_map",
    "survey_design_simulation",
    "vessel_fishing_power",
)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(run, name):
    assert run(name, **dict.fromkeys(TABLE_SCHEMAS, ())) == []
