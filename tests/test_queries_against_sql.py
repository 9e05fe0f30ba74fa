"""Compare each query that can be expressed in SQL against its reference SQL statement."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pytest

from tests.support import assert_matches_sql


class Case(NamedTuple):
    corpus: str
    query: Callable
    sql: str


def discover_query_cases(
    corpus: str, *packages: str, reading: str = ""
) -> Iterator[Case]:
    for package in packages:
        queries = import_module(f"newsmill.{package}.queries")
        for name, sql in vars(import_module(f"newsmill.{package}.sql")).items():
            if name[0].isupper() and hasattr(queries, name.lower()) and reading in sql:
                yield Case(corpus, getattr(queries, name.lower()), sql)


QUERY_CASES = [
    *discover_query_cases(
        "sample", "plans", "serving", "quality", "reports", "streaming"
    ),
    *discover_query_cases(
        "odd", "serving", "quality", "reports", reading="FROM articles"
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, corpus_folder, odd_folder):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def compare(case: Case) -> None:
        folder = {"sample": corpus_folder, "odd": odd_folder}[case.corpus]
        assert_matches_sql(case.query(spark, folder), case.sql, folder)

    tests = [test for test in request.session.items if test.module is request.module]
    selected = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", QUERY_CASES, ids=lambda case: f"{case.corpus}-{case.query.__name__}"
)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
