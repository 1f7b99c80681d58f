"""Compare each job with an independent reference on the supplied data plus edge-case rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gazeloom import jobs
from gazeloom.equivalent_sql import get_equivalent_sql
from tests import plain_readers
from tests.support import assert_matches_sql, assert_rows

JOBS_WITH_SQL = [
    name for name in jobs.__all__ if get_equivalent_sql(getattr(jobs, name))
]
JOBS_WITH_REFERENCE_READER = [
    name for name in jobs.__all__ if hasattr(plain_readers, name)
]

# These jobs have no exact expected output, so other modules test their properties instead.
ESTIMATION_JOBS = [
    "approx_contributors",
    "approx_sample_rates",
    "bootstrap_timecourse",
    "fit_accuracy_logit",
    "fit_drift_diffusion",
    "relabel_positions",
    "smooth_timecourse",
]


@pytest.fixture(scope="module", autouse=True)
def jobs_run_side_by_side(request, run, activity):
    """Run the selected jobs concurrently, since small jobs spend most of their time waiting.

    A job that fails here is rerun by its own test, which reports the failure.
    """
    items = [item for item in request.session.items if item.module is request.module]
    job_names = [
        item.callspec.params["name"] for item in items if hasattr(item, "callspec")
    ]
    with activity() as metrics, ThreadPoolExecutor(6) as pool:
        for name in job_names:
            pool.submit(run, getattr(jobs, name))
    return metrics


def test_plans_avoid_cross_joins_single_partitions_and_row_udfs(jobs_run_side_by_side):
    banned = {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    }
    assert not banned & jobs_run_side_by_side.operators


def test_every_job_has_test_coverage():
    assert sorted(
        JOBS_WITH_SQL + JOBS_WITH_REFERENCE_READER + ESTIMATION_JOBS
    ) == sorted(jobs.__all__)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(name, run, data_dir):
    job = getattr(jobs, name)
    assert assert_matches_sql(run(job).result, job, data_dir) > 0


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_READER)
def test_job_matches_reference_reader(name, run, tables):
    expected = list(getattr(plain_readers, name)(tables))
    assert expected
    assert_rows(run(getattr(jobs, name)).result, expected)
