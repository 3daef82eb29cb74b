"""Running per-upload screening counts over a stream of client lines.

Lines are de-duplicated by keyed state on ``row_id`` (a copy counts once,
however late).  Each micro-batch then reads the uploads table as it stands,
screens the lines of known uploads with their upload's own thresholds, and
stores the per-upload counts of that batch, combined map-side so a huge
upload is no hotter than a small one.  Lines of an upload that is not
registered yet are kept in a pending snapshot and retried with the next
batch.  The current count of an upload is the sum of its batch counts.

Per batch, the counts and the pending snapshot go to ``batch_id=<n>``
folders that a replayed batch simply rewrites, so a restart neither loses
nor double counts lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskscreen.functions.rules import APPROVED, BLOCKED
from riskscreen.operators.normalize import normalize_clients
from riskscreen.operators.screening import run_screening
from riskscreen.session import broadcast_if_small
from riskscreen.streaming import changelog
from riskscreen.streaming.screening import distinct_lines

COUNT_COLUMNS = ["upload_id", "total_clients", "approved", "blocked", "high_critical"]


def batch_counts(lines: DataFrame, uploads: DataFrame, entries: DataFrame) -> DataFrame:
    """Per-upload counts of screened lines whose upload is in ``uploads`` (no file-level gate)."""
    policies = uploads.select(
        "upload_id", F.col("tx_limit").alias("_tx_limit"), F.col("min_age").alias("_min_age")
    )
    known = lines.join(broadcast_if_small(policies), "upload_id")
    clients = normalize_clients(known, keep=["_tx_limit", "_min_age"])
    screened = run_screening(clients, entries, tx_limit=F.col("_tx_limit"), min_age=F.col("_min_age"))
    return screened.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("status") == F.lit(APPROVED)).alias("approved"),
        F.count_if(F.col("status") == F.lit(BLOCKED)).alias("blocked"),
        F.count_if(F.col("rag_rating").isin("High", "Critical")).alias("high_critical"),
    )


def _pending_before(spark: SparkSession, pending: str, batch_id: int, schema) -> DataFrame:
    """Lines still waiting for their upload after the previous batch (none before the first).

    Every batch writes its snapshot, an empty one too, so a missing snapshot means lost lines and is an error.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{pending}/batch_id={batch_id - 1}")


def start_upload_count_stream(
    stream: DataFrame,
    load_uploads: Callable[[], DataFrame],
    entries: DataFrame,
    changes: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting into ``changes`` (per-batch counts) with pending lines under ``<changes>_pending``.

    ``load_uploads`` returns the uploads table as it stands; it is called
    once per micro-batch, so uploads registered after the query started are
    picked up.
    """
    pending = f"{changes}_pending"

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()  # written twice below: counts and waiting lines
        try:
            lines = batch.unionByName(_pending_before(spark, pending, batch_id, batch.schema))
            uploads = load_uploads()
            changelog.write_batch(batch_counts(lines, uploads, entries), batch_id, changes)
            unknown = lines.join(uploads.select("upload_id"), "upload_id", "left_anti")
            unknown.write.mode("overwrite").parquet(f"{pending}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = (
        distinct_lines(stream)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(store)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, changes: str) -> DataFrame:
    """The counts as they stand: per upload, the sum of its batch counts."""
    return (
        spark.read.parquet(changes)
        .groupBy("upload_id")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS[1:]])
    )
