import math

from shoalmark.plans.assessment import posteriors
from tests.support import collect_by_key, read_report_rows, table, write_source


def draw(draw_no, b=(4.0, 8.0), u=(0.1, 0.2), bmsy=8.0, umsy=0.1):
    yearly_values = [
        (name, year, value)
        for name, values in (("B", b), ("U", u))
        for year, value in zip((2020, 2021), values)
    ]
    return [
        (1, "north", draw_no, *entry)
        for entry in [*yearly_values, ("Bmsy", None, bmsy), ("Umsy", None, umsy)]
    ]


def test_drops_entire_draw_if_any_value_is_invalid(spark):
    invalid_rows = draw(200) + draw(202, b=(4.0, math.nan)) + draw(203, u=(0.1,))
    invalid_rows += draw(204, bmsy=0.0) + draw(205, umsy=math.inf)
    invalid_year_rows = [
        (1, "north", 201, "Bmsy", 1999, 1.0),
        (1, "north", 201, "B", None, 99.0),
    ]
    ratios_df = posteriors.compute_status_ratios(
        table(spark, "posterior_draws", [*draw(201), *invalid_year_rows, *invalid_rows])
    )
    status = collect_by_key(
        posteriors.compute_status_quantiles(ratios_df),
        "model_year",
        "n",
        "b_q50",
        "u_q95",
        value="zone",
    )
    assert status == {(2020, 1, 0.5, 1): "cautious", (2021, 1, 1, 2): "healthy"}


def test_retained_draws_are_exported_with_years_as_columns(spark, tmp_path):
    source = write_source(
        tmp_path,
        posterior_draws=[
            *draw(200),
            *draw(1200, b=(5.0, None)),
            *draw(201),
            *draw(1201),
        ],
    )
    posteriors.posterior_extract(spark, source, tmp_path)
    report_rows = read_report_rows(
        tmp_path, "posterior_draws", "stock=north/quantity=B"
    )
    actual = [(row["draw_no"], row["2020"], row["2021"]) for row in report_rows]
    assert actual == [("201", "4.0", "8.0"), ("1200", "5.0", "")]
