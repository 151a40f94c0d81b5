"""Check that every job with a reference SQL query returns the same columns and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_results import EXPECTED_SQL_BY_JOB
from tests.support import NO_BROADCAST_CONF, assert_matches_sql

INPUTS = ("sample", "odd", "empty")
# Stateful jobs use different query plans when broadcast joins are disabled.
_STATEFUL_JOB_PREFIXES = (
    *("refresh_", "merge_order", "stream_", "append_"),
    *("apply_", "maintain_", "load_enr", "change_"),
)
CASES = [(job, dataset, True) for job in EXPECTED_SQL_BY_JOB for dataset in INPUTS] + [
    (job, "odd", False)
    for job in EXPECTED_SQL_BY_JOB
    if job.__name__.startswith(_STATEFUL_JOB_PREFIXES)
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    data_dirs = {name: request.getfixturevalue(name) for name in INPUTS}
    no_broadcast_session = spark.newSession()
    for name, value in NO_BROADCAST_CONF.items():
        no_broadcast_session.conf.set(name, value)

    def compare(job, tables, broadcasts):
        result_df = job(
            spark if broadcasts else no_broadcast_session, data_dirs[tables]
        )
        assert_matches_sql(result_df, data_dirs[tables], EXPECTED_SQL_BY_JOB[job])

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "tables", "broadcasts"), CASES)
def test_job_matches_reference_sql(comparisons, request, job, tables, broadcasts):
    comparisons[request.node].result()
