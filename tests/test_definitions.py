"""Check that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shoalmark.plans.definitions import definition, find_definition_files
from shoalmark.registry import get_all_jobs, run_job
from tests.support import (
    assert_same_rows,
    get_data_folder,
    get_physical_plan,
    query,
    collect_records,
)

DEFINED_JOBS = [name for name in get_all_jobs() if name in find_definition_files()]

# The second folder has the same tables with extra nulls, duplicate rows and duplicate keys.
DATA_FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected jobs in a thread pool, since scheduling overhead dominates on small tables."""

    def run(name, folder):
        result_df = run_job(spark, name, str(get_data_folder(folder)))
        return collect_records(result_df), get_physical_plan(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["folder"]): pool.submit(run, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_FOLDERS)
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(runs, name, folder):
    if not get_data_folder(folder).exists():
        pytest.skip(f"There is no folder {folder} of test tables")
    rows, plan = runs.pop((name, folder)).result()
    assert_same_rows(rows, query(get_data_folder(folder), definition(name)))
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan


def test_every_sql_definition_is_used_by_a_job():
    statements = "\n".join(map(definition, DEFINED_JOBS))
    assert [
        name
        for name in find_definition_files()
        if f"{name} AS MATERIALIZED" not in statements
    ] == []
