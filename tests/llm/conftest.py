"""Spark configuration for the corpus tests, which run many small jobs."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})
