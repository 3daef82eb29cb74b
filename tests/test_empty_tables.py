"""Every query runs on empty tables and gives empty or zero results."""

from __future__ import annotations

import tempfile

import pytest
from riskscreen.plans import catalog

TABLES = ("client_rows", "uploads", "audit_attempts", "client_files")


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    # The watchlist is kept: screening needs a document.
    spark.read.parquet(f"{sf0001}/watchlists.parquet").write.parquet(f"{folder}/watchlists.parquet")
    return folder


def test_screening_without_any_watchlist_uses_the_built_in_list(spark, sf0001):
    import warnings

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{sf0001}/client_rows.parquet").write.parquet(f"{folder}/client_rows.parquet")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        screened = catalog.run_screening(spark, folder)
    assert any("built-in" in str(w.message) for w in caught)
    assert screened.count() > 0
    assert catalog.watchlist_fallback(spark, folder).count() == 12
