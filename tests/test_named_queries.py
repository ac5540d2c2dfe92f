"""Tests comparing each named query with its reference SQL."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.made_up import write_tables
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_data_dir,
    load_expected_sql,
    collect_rows,
    run_sql,
)
from tickloom.plans.catalog import discover_queries
from tickloom.session import settings
from tickloom.sources.inputs import TABLE_SCHEMAS

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_expected_sql(name)]


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Yield a future of each selected query's rows.

    The queries run concurrently because small queries spend most of their time waiting.
    """
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    names = [test.callspec.params["name"] for test in selected_tests]

    def run_query(name):
        return collect_rows(QUERIES[name](spark, folder))

    with settings(spark, request.cls.SETTINGS), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    SETTINGS = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder():
        return get_data_dir("sf0.001")

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, folder, name):
        assert_same_rows(
            results[name].result(), run_sql(load_expected_sql(name), folder)
        )


class TestOddSampleTables(TestSampleTables):
    @pytest.fixture(scope="class")
    @staticmethod
    def folder():
        if not os.path.isdir(get_data_dir("odd")):
            pytest.skip("the sample tables come without their odd variant")
        return get_data_dir("odd")


class TestOddRowsAsIfLarge:
    SETTINGS = LARGE_SCALE_CONF

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(odd_folder):
        return odd_folder

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, results, folder, name):
        expected = run_sql(load_expected_sql(name), folder)
        assert expected
        assert_same_rows(results[name].result(), expected)


class TestEmptyTables:
    SETTINGS = {}

    @pytest.fixture(scope="class")
    @staticmethod
    def folder(spark, tmp_path_factory):
        return write_tables(
            dict.fromkeys(TABLE_SCHEMAS, []), tmp_path_factory.mktemp("empty")
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows(self, results, name):
        assert results[name].result() == []
