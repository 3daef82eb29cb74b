"""Landing folders read as streams: client lines and audit records arrive as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskscreen import schemas


def client_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Client lines landing as Parquet files in ``landing``, oldest files first."""
    reader = spark.readStream.schema(schemas.CLIENT_ROWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def audit_record_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Logged screening runs landing as Parquet files in ``landing``, oldest files first."""
    reader = spark.readStream.schema(schemas.AUDIT_ATTEMPTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)
