"""Compare each job's result with an independent reference on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from gleanery.catalog import load_equivalent_sql, discover_jobs
from gleanery.operators import joins
from gleanery.session import changed_settings
from tests.support.compare import assert_same_rows, run_sql
from tests.support.frames import LARGE_DATA_CONF
from tests.support.models import REFERENCE_MODELS

JOBS = discover_jobs()
JOBS_WITH_REFERENCE = sorted(
    name
    for name, job in JOBS.items()
    if load_equivalent_sql(job) or name in REFERENCE_MODELS
)

# Free-text and generated ID columns are excluded here and covered by the job output tests.
FREE_TEXT_COLUMNS = {
    "card_rejects": "html_sample",
    "cloud_queue_cycle": "error_message",
    "land_scraped_venues": "run_id",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def harvest(request, spark):
    """Yield a dataset and futures for the selected jobs' results. The "odd" dataset uses large-data query plans.

    Jobs spend most of their time waiting on inputs this small, so they run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_tests = {item.name for item in request.session.items}

    def run_job(name):
        return (
            JOBS[name](spark, data_dir).drop(FREE_TEXT_COLUMNS.get(name, "")).toArrow()
        )

    with ExitStack() as stack:
        if request.param == "odd":
            stack.enter_context(changed_settings(spark, LARGE_DATA_CONF))
            stack.enter_context(patch.object(joins, "BROADCAST_ROWS", -1))
        pool = stack.enter_context(ThreadPoolExecutor(4))
        futures = {
            name: pool.submit(run_job, name)
            for name in JOBS_WITH_REFERENCE
            if f"test_result[{request.param}-{name}]" in selected_tests
        }
        yield SimpleNamespace(
            data_dir=data_dir, has_rows=request.param != "empty", results=futures
        )


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_result(harvest, name):
    sql = load_equivalent_sql(JOBS[name])
    expected = (
        run_sql(sql, harvest.data_dir)
        if sql
        else list(REFERENCE_MODELS[name](harvest.data_dir))
    )
    result = harvest.results[name].result()
    assert expected or not harvest.has_rows
    assert_same_rows(result.to_pylist(), expected)
    if sql and expected:
        assert result.column_names == list(expected[0])
