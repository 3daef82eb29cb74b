"""The stored audit log: one record per screening run, append-only.

The log is Parquet partitioned by the run date (``log_date``).  Appends skip
run ids that are already stored, reading only the partitions of the dates
being appended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscreen import schemas
from riskscreen.functions.text import null_missing
from riskscreen.operators.ranking import with_position
from riskscreen.sources.csv_files import read_csv_back, write_csv

PARTITION_COLUMN = "log_date"


def _stored_schema():
    return T.StructType([*schemas.AUDIT_LOG.fields, T.StructField(PARTITION_COLUMN, T.DateType())])


def _read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(_stored_schema()).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e.getCondition() or "") or "Path does not exist" in str(e):
            return None
        raise


def audit_load(spark: SparkSession, path: str) -> DataFrame:
    """The stored log with the log schema; an absent log is an empty table, not an error."""
    stored = _read_stored(spark, path)
    if stored is None:
        return spark.createDataFrame([], schemas.AUDIT_LOG)
    return stored.select(*schemas.AUDIT_LOG_COLUMNS).dropDuplicates(["run_id"])


def stored_on_days(spark: SparkSession, path: str, records: DataFrame) -> DataFrame | None:
    """Stored log rows on the calendar days of ``records`` (None when there is no log yet).

    The distinct days of the records (at most one per calendar day) are
    collected so that only those partitions of the log are read.
    """
    stored = _read_stored(spark, path)
    if stored is None:
        return None
    days = [r[0] for r in records.select(F.to_date("timestamp")).distinct().collect()]
    return stored.filter(F.col(PARTITION_COLUMN).isin(*days))


def audit_log_rows(records: DataFrame) -> DataFrame:
    """Records in log layout (the twelve log columns), copies of a run id counted once."""
    return records.select(*[F.col(f.name).cast(f.dataType) for f in schemas.AUDIT_LOG.fields]).dropDuplicates(
        ["run_id"]
    )


def audit_append(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Append records whose run id is not yet stored; create the log on first use.

    Stored rows are never changed or removed, so repeating an append (or
    restarting a job that stopped after it) adds nothing.  Assumes one writer
    per log at a time.
    """
    rows = audit_log_rows(records).withColumn(PARTITION_COLUMN, F.to_date("timestamp"))
    existing = stored_on_days(spark, path, rows)
    if existing is not None:
        rows = rows.join(existing.select(PARTITION_COLUMN, "run_id"), [PARTITION_COLUMN, "run_id"], "left_anti")
    (
        rows.repartitionByRange(PARTITION_COLUMN, "run_id")
        .sortWithinPartitions(PARTITION_COLUMN, "run_id")
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def read_csv_log(spark: SparkSession, path: str, log_name: str) -> DataFrame:
    """An audit log kept as CSV with the ten original columns, in log layout.

    Such a log only grows at its end, so a record is known by its place: ``session_id`` is the name of the log and the
    record's number from 0, and ``run_id`` is made from it. Equal records at different places are different runs. Empty
    fields and missing-value tokens are null.
    """
    text = T.StructType([T.StructField(name, T.StringType()) for name in schemas.AUDIT_EXPORT_COLUMNS])
    raw = read_csv_back(spark, path, text).select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_place"))
    placed = with_position(raw, [F.col("_file"), F.col("_place")], "_position")
    place = F.concat(F.lit(f"{log_name}#"), (F.col("_position") - 1).cast("string"))
    types = {field.name: field.dataType for field in schemas.AUDIT_LOG.fields}
    fields = [null_missing(F.col(name)).try_cast(types[name]).alias(name) for name in schemas.AUDIT_EXPORT_COLUMNS]
    return placed.select(F.xxhash64(place).alias("run_id"), place.alias("session_id"), *fields)


def import_csv_log(spark: SparkSession, path: str, log_name: str, log_path: str) -> None:
    """Add the runs of a CSV log to the stored log. Runs imported before, from a shorter state of the file, stay as they are."""
    audit_append(spark, read_csv_log(spark, path, log_name), log_path)


def imported_runs(spark: SparkSession, log_path: str, log_name: str) -> DataFrame:
    """The stored runs that came from a CSV log, with record_no, their place in it."""
    number = F.substring_index("session_id", "#", -1).try_cast("bigint").alias("record_no")
    own = F.startswith("session_id", F.lit(f"{log_name}#"))
    return audit_load(spark, log_path).where(own).select(number, *schemas.AUDIT_EXPORT_COLUMNS)


def audit_export_csv(log_rows: DataFrame, path: str) -> DataFrame:
    """Write the log as CSV with its original ten columns and text timestamps, oldest first.

    Returns the exported records.  The folder name should carry the export
    date (``aml_audit_log_<yyyyMMdd>``); see :func:`audit_export_name`.
    """
    exported = log_rows.orderBy("timestamp", "run_id").select(
        F.substring(F.col("timestamp").cast("string"), 1, 19).alias("timestamp"),
        *schemas.AUDIT_EXPORT_COLUMNS[1:],
    )
    write_csv(exported, path)
    return exported


def audit_export_name(day) -> str:
    return f"aml_audit_log_{day:%Y%m%d}"
