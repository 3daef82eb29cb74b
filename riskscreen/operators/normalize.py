"""Typing of raw client fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.text import strip_space, to_number, to_verified, to_whole_number

NORMALIZED_COLUMNS = (
    "row_id",
    "upload_id",
    "line_no",
    "name",
    "age",
    "country",
    "is_verified",
    "transaction_amount",
    "risk_score",
)


def normalize_clients(lines: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Type the text fields of client lines.

    * ``age``: the number truncated toward zero; null when not a number or
      beyond the bigint range.
    * ``country``: surrounding white space removed (tabs and no-break spaces
      too); case, inner spaces and accents unchanged.
    * ``is_verified``: true exactly for true / 1 / yes after trimming and
      lower-casing; anything else, null included, is false.
    * ``transaction_amount`` and ``risk_score``: the number as a double, else null.

    Other columns of ``lines`` are dropped, except those named in ``keep``,
    which follow the typed columns.
    """
    return lines.select(
        "row_id",
        "upload_id",
        "line_no",
        "name",
        to_whole_number(F.col("age")).alias("age"),
        strip_space(F.col("country")).alias("country"),
        to_verified(F.col("is_verified")).alias("is_verified"),
        to_number(F.col("transaction_amount")).alias("transaction_amount"),
        to_number(F.col("risk_score")).alias("risk_score"),
        *keep,
    )


def screenable(clients: DataFrame) -> DataFrame:
    """Lines that can be screened: age and amount are both numbers."""
    return clients.filter(F.col("age").isNotNull() & F.col("transaction_amount").isNotNull())
