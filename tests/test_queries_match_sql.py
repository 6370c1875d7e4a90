"""Tests that queries match their reference SQL, where defined, on typical, edge-case and empty datasets.

The edge-case dataset runs with the execution plans intended for very large inputs.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from journeykit.queries.directory import all_queries
from tests.compare import assert_matches_sql
from tests.shop import TINY_TASK_SETTINGS

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def compare(spark, data_dir: str, name: str) -> None:
    query, statement = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, because a single small query leaves most cores idle."""
    tiny_task_session = spark.newSession()
    for key, value in TINY_TASK_SETTINGS.items():
        tiny_task_session.conf.set(key, str(value))
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for params in selected_params:
        shop, name = params["shop"], params["name"]
        session = tiny_task_session if shop == "odd_shop" else spark
        futures[shop, name] = pool.submit(
            compare, session, request.getfixturevalue(shop), name
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_query_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
