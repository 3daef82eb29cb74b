"""Every query with expected-result SQL returns exactly the rows that SQL states (as a multiset)."""

from __future__ import annotations

import pytest

from riskscreen.plans import catalog
from riskscreen.plans.expected_sql import available, expected_sql
from tests.helpers import as_rows, duckdb_for

NAMES = available()


def _compare(spark, tables_dir, name):
    expected = duckdb_for(tables_dir).execute(expected_sql(name)).df()
    got = getattr(catalog, name)(spark, tables_dir).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert as_rows(got) == as_rows(expected)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf0001, name):
    _compare(spark, sf0001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    _compare(spark, odd_dir, name)
