"""Readers of the stored screening tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import schemas
from riskscreen.functions.text import null_missing

CLIENT_ROWS = "client_rows"
UPLOADS = "uploads"
WATCHLISTS = "watchlists"
AUDIT_ATTEMPTS = "audit_attempts"
CLIENT_FILES = "client_files"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_client_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw client lines as stored, with the declared schema (every field text)."""
    return spark.read.schema(schemas.CLIENT_ROWS).parquet(path)


def client_lines(raw: DataFrame, fields: tuple[str, ...] = schemas.TEXT_FIELDS) -> DataFrame:
    """Client lines with missing-value tokens nulled and redelivered copies collapsed.

    A line delivered twice is stored twice with the same ``row_id`` and the
    same fields, so one row per (row_id, upload_id, line_no) is one row per
    line.  Grouping on all three keys lets a filter on the upload or the
    line position run at the scan, before the shuffle; the text fields ride
    along and Catalyst drops any a query does not use.  Pass only the fields
    a job needs.  This is the one shuffle that grows with the client table;
    its key has no hot values.
    """
    return with_missing_nulled(raw, fields).dropDuplicates(["row_id", "upload_id", "line_no"])


def lines_for_checks(raw: DataFrame) -> DataFrame:
    """Client lines for the file checks: the six client fields plus ``has_notes``.

    The checks only ask whether the free-text notes are present, so the
    notes (sometimes thousands of characters) are reduced to a flag at the
    scan and never reach the shuffle.
    """
    keyed = raw.select(
        "row_id",
        "upload_id",
        "line_no",
        *[null_missing(F.col(c)).alias(c) for c in schemas.CLIENT_FIELDS],
        null_missing(F.col("notes")).isNotNull().alias("has_notes"),
    )
    return keyed.dropDuplicates(["row_id", "upload_id", "line_no"])


def read_lines_for_checks(spark: SparkSession, path: str) -> DataFrame:
    return lines_for_checks(read_client_lines(spark, path))


def with_missing_nulled(raw: DataFrame, fields: tuple[str, ...] = schemas.TEXT_FIELDS) -> DataFrame:
    """Key columns and ``fields``, each field null when empty or a missing-value token."""
    return raw.select("row_id", "upload_id", "line_no", *[null_missing(F.col(c)).alias(c) for c in fields])


def read_client_rows(
    spark: SparkSession, path: str, fields: tuple[str, ...] = schemas.TEXT_FIELDS, where=None
) -> DataFrame:
    """:func:`read_client_lines` followed by :func:`client_lines`.

    ``where`` is an optional predicate over the key columns and ``fields``
    (missing-value tokens already null).  Copies of a line are identical, so
    filtering before collapsing them keeps exactly the same lines, and only
    the lines that pass are shuffled.
    """
    lines = with_missing_nulled(read_client_lines(spark, path), fields)
    if where is not None:
        lines = lines.filter(where)
    return lines.dropDuplicates(["row_id", "upload_id", "line_no"])


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.UPLOADS).parquet(path)


def read_watchlists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.WATCHLISTS).parquet(path)


def read_audit_attempts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.AUDIT_ATTEMPTS).parquet(path)
