import pytest

from tests.support import collect_records, table


@pytest.fixture
def evaluate(spark):
    """Evaluate a Column expression on row tuples, or scalars for a single column, and return the results in order."""

    def evaluate_expression(expr, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row["result"]
            for row in collect_records(
                table(spark, schema, rows).select(expr.alias("result"))
            )
        ]

    return evaluate_expression
