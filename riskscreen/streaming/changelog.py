"""Changelog tables written by update-mode streams.

Each micro-batch writes the rows it changed into its own ``batch_id=<n>``
folder, replacing that folder if the batch is replayed after a failure, so
the changelog is exactly-once without a transactional table format.  The
current table is the latest change per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(changes: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of changed rows under ``<path>/batch_id=<n>`` (idempotent)."""
    changes.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def latest(spark: SparkSession, path: str, key: list[str], columns: list[str]) -> DataFrame:
    """The latest stored change per key (a grouped max-by, combined map-side)."""
    changes = spark.read.parquet(path)
    record = F.struct(*[F.col(c) for c in columns])
    return changes.groupBy(*key).agg(F.max_by(record, F.col(BATCH_COLUMN)).alias("r")).select("r.*")
