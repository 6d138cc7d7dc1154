"""Compare each query that has reference SQL against it, on regular and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.faults import NO_BROADCAST_CONF
from tripflow.queries.catalog import get_all_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=["data_dir", "odd_dir"])
def outcomes(spark, request):
    """Return a comparison future per selected query, with broadcasts disabled for edge-case data.

    Comparisons run concurrently because small jobs leave most cores idle.
    """
    input_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting in NO_BROADCAST_CONF.items() if request.param == "odd_dir" else ():
        session.conf.set(*setting)

    def check_query(query):
        assert_matches_sql(
            query(session, input_dir), input_dir, get_reference_sql(query)
        )

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_names = {item.callspec.params["name"] for item in test_items}
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(check_query, QUERIES_WITH_SQL[name])
            for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    outcomes[name].result()
