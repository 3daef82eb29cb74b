"""The audit trail: one record per screening run, de-duplicated, summarised and listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.operators.ranking import with_position
from riskscreen.operators.summaries import block_rate, per_upload_counts
from riskscreen.schemas import AUDIT_LOG_COLUMNS

def minute_key(ts: Column) -> Column:
    """The run time cut to the minute, as 'yyyy-MM-dd HH:mm' text (part of the de-duplication key).

    Taken from the timestamp's own text, so no session time zone (and no
    daylight-saving gap) can move it.
    """
    return F.substring(ts.cast("string"), 1, 16)


def audit_dedup(attempts: DataFrame) -> DataFrame:
    """Keep the first record per session, file name and minute (earliest time, then smallest run id).

    Page reruns log the same run again seconds later; only the first of a
    minute counts.  Redelivered copies (same run id) are identical, so they
    cannot change the pick.  One grouped min-by, combined map-side, so a busy
    session costs no more than a quiet one.  Arrival time plays no part.
    """
    record = F.struct(*[F.col(c) for c in AUDIT_LOG_COLUMNS])
    return (
        attempts.groupBy("session_id", "file_screened", minute_key(F.col("timestamp")).alias("_minute"))
        .agg(F.min_by(record, F.struct("timestamp", "run_id")).alias("r"))
        .select("r.*")
    )


def audit_summary(log: DataFrame) -> DataFrame:
    """Runs, clients screened, clients blocked and distinct analysts (exact text)."""
    return log.agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("total_clients"), F.lit(0)).cast("bigint").alias("total_clients"),
        F.coalesce(F.sum("blocked"), F.lit(0)).cast("bigint").alias("total_blocked"),
        F.count_distinct("analyst").alias("unique_analysts"),
    )


def audit_summary_approx(log: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`audit_summary`, with a HyperLogLog++ estimate of distinct analysts.

    The sketch is merged map-side, so no task ever sees all analyst names.
    At the default 1% relative standard deviation, a 5% error is five
    standard deviations away.
    """
    return log.agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("total_clients"), F.lit(0)).cast("bigint").alias("total_clients"),
        F.coalesce(F.sum("blocked"), F.lit(0)).cast("bigint").alias("total_blocked"),
        F.approx_count_distinct("analyst", relative_sd).cast("double").alias("unique_analysts"),
    )


def audit_history(log: DataFrame, labels: bool = False) -> DataFrame:
    """Every run, newest first (ties: larger run id first), marking runs that blocked anyone.

    With ``labels``, columns carry Title Case display headers ('Block Rate Pct').
    """
    marked = log.select(*AUDIT_LOG_COLUMNS).withColumn("has_blocked", F.col("blocked") > 0)
    history = with_position(marked, [F.col("timestamp").desc(), F.col("run_id").desc()])
    if labels:
        return history.withColumnsRenamed({c: title_case(c) for c in history.columns})
    return history


def title_case(column: str) -> str:
    """'block_rate_pct' -> 'Block Rate Pct'."""
    return " ".join(part.capitalize() for part in column.split("_"))


def audit_trend(log: DataFrame) -> DataFrame:
    """Clients screened per run, oldest first, one point per run (no time buckets)."""
    points = log.select("run_id", "timestamp", "total_clients")
    return with_position(points, [F.col("timestamp").asc(), F.col("run_id").asc()])


def analyst_activity(log: DataFrame) -> DataFrame:
    """Per analyst (exact text): runs, clients screened, clients blocked, block rate and last run."""
    per_analyst = log.groupBy("analyst").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("total_clients").cast("bigint").alias("total_clients"),
        F.sum("blocked").cast("bigint").alias("total_blocked"),
        F.max("timestamp").alias("last_run"),
    )
    return per_analyst.select(
        "analyst", "runs", "total_clients", "total_blocked",
        block_rate(F.col("total_blocked"), F.col("total_clients")).alias("block_rate_pct"),
        "last_run",
    )


def file_reruns(log: DataFrame) -> DataFrame:
    """Files logged more than once in a session: runs, first and last run, distinct threshold settings.

    ``log``: all logged attempts, those of the same minute included; copies of
    a run id count once.  A rerun of the same file with other thresholds is
    what a reviewer looks for.  One grouped aggregation, combined map-side.
    """
    per_file = log.groupBy("session_id", "file_screened").agg(
        F.count_distinct("run_id").alias("runs"),
        F.min("timestamp").alias("first_run"),
        F.max("timestamp").alias("last_run"),
        F.count_distinct("tx_limit", "min_age").alias("threshold_settings"),
    )
    return per_file.filter(F.col("runs") > 1)


def analyst_or_default(analyst: Column) -> Column:
    """The typed analyst, or 'Not specified' when null or empty (white space alone is kept)."""
    return F.when(analyst.isNull() | (analyst == F.lit("")), F.lit(P.NOT_SPECIFIED_ANALYST)).otherwise(analyst)


def run_id() -> Column:
    """The id of a run: the same when its job is restarted, another for each session, file, time and upload."""
    return F.xxhash64("session_id", "file_screened", "timestamp", "upload_id")


def audit_record(screened: DataFrame, uploads: DataFrame, accepted: DataFrame) -> DataFrame:
    """The audit record of each accepted upload's run: who, which file, when, outcome, thresholds.

    ``accepted``: ids of accepted uploads.  An accepted upload without lines
    gets a record with zero counts.
    """
    counts = per_upload_counts(screened).select("upload_id", "total_clients", "approved", "blocked", "high_critical")
    runs = uploads.join(accepted.select("upload_id"), "upload_id", "left_semi")
    joined = runs.join(counts, "upload_id", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("total_clients", "approved", "blocked", "high_critical")}
    return joined.select(
        "upload_id",
        "session_id",
        F.col("uploaded_at").alias("timestamp"),
        analyst_or_default(F.col("analyst")).alias("analyst"),
        F.col("file_name").alias("file_screened"),
        n["total_clients"].alias("total_clients"),
        n["approved"].alias("approved"),
        n["blocked"].alias("blocked"),
        n["high_critical"].alias("high_critical"),
        block_rate(n["blocked"], n["total_clients"]).alias("block_rate_pct"),
        "tx_limit",
        "min_age",
    )


def append_first_per_minute(spark, records: DataFrame, log_path: str) -> None:
    """Append run records to the stored log, keeping only the first per session, file and minute.

    A record is skipped when its (session, file, minute) already has a record
    in the log, or when its run id is stored; re-running therefore appends
    nothing.  Assumes one writer per log at a time.
    """
    from riskscreen.sources.audit_log import audit_append, stored_on_days

    first = audit_dedup(records).withColumn("_minute", minute_key(F.col("timestamp")))
    stored = stored_on_days(spark, log_path, records)
    if stored is not None:
        taken = stored.select("session_id", "file_screened", minute_key(F.col("timestamp")).alias("_minute"))
        first = first.join(taken, ["session_id", "file_screened", "_minute"], "left_anti")
    audit_append(spark, first.drop("_minute"), log_path)
