"""Continuous screening of client lines as they arrive.

Redelivered copies of a line are dropped by keyed state on ``row_id`` with no
watermark, so a copy is dropped however late it arrives; the state holds one
key per distinct line and is spread over the shuffle partitions (use the
RocksDB state store for large volumes).  Screening itself is stateless: a
stream-static join with the broadcast watchlist lookup and projections.  The
Parquet file sink records committed batches in its own log, so a restarted
query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscreen import policy as P
from riskscreen.operators.normalize import normalize_clients
from riskscreen.operators.screening import run_screening
from riskscreen.schemas import CLIENT_FIELDS
from riskscreen.functions.text import null_missing
from riskscreen.sources.tables import with_missing_nulled


def distinct_lines(
    stream: DataFrame, fields: tuple[str, ...] = CLIENT_FIELDS, max_lateness: str | None = None
) -> DataFrame:
    """Streaming client lines with missing tokens nulled, each ``row_id`` emitted once.

    By default a copy is recognised however late it arrives, so the state
    keeps every row_id.  With ``max_lateness`` (for example ``"7 days"``) the
    state only covers copies arriving within that time of each other (by
    ``received_at``) and stays bounded; a copy arriving later than that is
    emitted again.
    """
    if max_lateness is None:
        return with_missing_nulled(stream, fields).dropDuplicates(["row_id"])
    # Watermarks need a zoned timestamp; the arrival time only measures lateness here.
    arrival = F.col("received_at").cast("timestamp").alias("_arrival")
    nulled = stream.select(
        "row_id", "upload_id", "line_no", *[null_missing(F.col(c)).alias(c) for c in fields], arrival
    )
    return (
        nulled.withWatermark("_arrival", max_lateness)
        .dropDuplicatesWithinWatermark(["row_id"])
        .drop("_arrival")
    )


def screen_stream(
    stream: DataFrame,
    entries: DataFrame,
    tx_limit: int = P.DEFAULT_POLICY.tx_limit,
    min_age: int = P.DEFAULT_POLICY.min_age,
    max_lateness: str | None = None,
) -> DataFrame:
    """Screened rows of a client-line stream (the run_screening columns); no file-level gate."""
    return run_screening(normalize_clients(distinct_lines(stream, max_lateness=max_lateness)), entries, tx_limit, min_age)


def start_screening_stream(
    stream: DataFrame,
    entries: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    tx_limit: int = P.DEFAULT_POLICY.tx_limit,
    min_age: int = P.DEFAULT_POLICY.min_age,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Start screening ``stream`` into the Parquet table at ``table`` (appending).

    ``available_now`` processes everything that has landed and then stops;
    otherwise the query keeps running.  Restarting with the same
    ``checkpoint`` resumes after the last committed batch.
    """
    writer = (
        screen_stream(stream, entries, tx_limit, min_age, max_lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
