"""Continuous de-duplication of logged screening runs: first record per session, file and minute.

Each micro-batch stores its earliest record per (session, file, minute), by
time, then run id.  The log is the earliest stored record per group over all
batches, so a record that arrives days late still replaces a later one, and
arrival order never changes the final log.  The stream keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscreen.operators.audit import minute_key
from riskscreen.schemas import AUDIT_LOG_COLUMNS
from riskscreen.streaming import changelog


def first_per_minute(records: DataFrame) -> DataFrame:
    """The earliest record per session, file and minute."""
    record = F.struct(*[F.col(c) for c in AUDIT_LOG_COLUMNS])
    return (
        records.groupBy("session_id", "file_screened", minute_key(F.col("timestamp")).alias("_minute"))
        .agg(F.min_by(record, F.struct("timestamp", "run_id")).alias("r"))
        .select("r.*")
    )


def start_audit_dedup_stream(
    stream: DataFrame,
    log_changes: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start de-duplicating ``stream`` into the changelog at ``log_changes``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(first_per_minute(batch), batch_id, log_changes)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_log(spark: SparkSession, log_changes: str) -> DataFrame:
    """The de-duplicated log as it stands: the earliest record per group over all batches."""
    return first_per_minute(spark.read.parquet(log_changes))
