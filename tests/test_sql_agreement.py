"""Compare each query with its reference SQL on sample, edge-case (with skew) and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.conftest import SMALL_TASK_CONF
from tests.sql_cases import SQL_CASES

# Maps each data fixture to the Spark session config used to query it.
CONF_BY_DATA_FIXTURE = {
    "sample_dir": {},
    "awkward_dir": SMALL_TASK_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected cases in a thread pool, since small queries mostly wait on Spark."""

    def compare(query, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dir), SQL_CASES[query], data_dir)

    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            query, fixture_name = (
                item.callspec.params["query"],
                item.callspec.params["tables"],
            )
            data_dir = request.getfixturevalue(fixture_name)
            futures[query, fixture_name] = pool.submit(
                compare, query, data_dir, CONF_BY_DATA_FIXTURE[fixture_name]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", CONF_BY_DATA_FIXTURE)
@pytest.mark.parametrize("query", SQL_CASES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
