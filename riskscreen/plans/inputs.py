"""Shared reads of the stored tables for jobs and entry points."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskscreen.operators.normalize import normalize_clients
from riskscreen.schemas import CLIENT_FIELDS
from riskscreen.operators.screening import run_screening
from riskscreen.sources import tables as T
from riskscreen.sources.watchlist import load_watchlists_or_none, watchlist_fallback


class Inputs:
    """Lazily built frames over one folder of stored tables.

    Nothing here runs a job; each property is a DataFrame plan.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return T.table_path(self.tables_dir, name)

    @cached_property
    def lines(self) -> DataFrame:
        """Client lines: text fields, missing tokens nulled, one row per row_id."""
        return T.read_client_rows(self.spark, self.path(T.CLIENT_ROWS))

    @cached_property
    def check_lines(self) -> DataFrame:
        """Client lines for the file checks: six client fields and a notes-present flag."""
        return T.read_lines_for_checks(self.spark, self.path(T.CLIENT_ROWS))

    @cached_property
    def client_fields(self) -> DataFrame:
        """Client lines with the six client fields only (no notes)."""
        return T.read_client_rows(self.spark, self.path(T.CLIENT_ROWS), CLIENT_FIELDS)

    @cached_property
    def clients(self) -> DataFrame:
        return normalize_clients(self.client_fields)

    @cached_property
    def uploads(self) -> DataFrame:
        return T.read_uploads(self.spark, self.path(T.UPLOADS))

    @cached_property
    def watchlists(self) -> DataFrame:
        return T.read_watchlists(self.spark, self.path(T.WATCHLISTS))

    @cached_property
    def entries(self) -> DataFrame:
        """Entries of the current watchlist document, or the built-in list (with a warning) when none exists.

        A document that exists but is broken (a null array) fails the job.
        """
        return watchlist_fallback(self.spark, load_watchlists_or_none(self.spark, self.path(T.WATCHLISTS)))

    @cached_property
    def screened(self) -> DataFrame:
        """Screenable lines under the default policy and the current watchlist."""
        return run_screening(self.clients, self.entries)

    @cached_property
    def attempts(self) -> DataFrame:
        return T.read_audit_attempts(self.spark, self.path(T.AUDIT_ATTEMPTS))

    @cached_property
    def client_files(self) -> DataFrame:
        """Client files in their original CSV form."""
        return self.spark.read.parquet(self.path(T.CLIENT_FILES))
