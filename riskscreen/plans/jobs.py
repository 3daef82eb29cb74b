"""End-to-end jobs: screening, legacy batch decisions, audit review and risk review.

Each job writes its outputs below an output folder with overwrite semantics
and deterministic names, and appends to the audit log only run ids (and
session/file/minute groups) that are not stored yet, so a job restarted after
a stop leaves no duplicate rows, files or audit records.  Intermediate
results that feed several outputs are written once and read back, which
also cuts their lineage: a lost executor recomputes from the stored copy,
not from the raw input.  Outputs that do not depend on each other are
submitted from driver threads so that their Spark jobs run side by side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.operators import audit as A
from riskscreen.operators import legacy, reports, summaries, views
from riskscreen.operators.normalize import normalize_clients
from riskscreen.operators.screening import explanation, factor_contributions, run_screening
from riskscreen.operators.validation import upload_checks, upload_verdicts, validation_report
from riskscreen.policy import RunInfo
from riskscreen.schemas import AUDIT_LOG, REQUIRED_COLUMNS
from riskscreen.session import broadcast_if_small, run_together
from riskscreen.sources import exports
from riskscreen.sources.audit_log import audit_append, audit_export_csv, audit_export_name, audit_load
from riskscreen.sources.client_files import files_at, parse_client_files
from riskscreen.sources.csv_files import write_csv


def _write(df: DataFrame, path: str, resume: bool = False) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return the stored copy.

    With ``resume``, an output already completed by an earlier attempt of the
    same run (its ``_SUCCESS`` marker exists) is read back instead of
    recomputed.
    """
    if not (resume and _completed(df.sparkSession, path)):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished (Spark leaves a ``_SUCCESS`` marker on commit)."""
    try:
        spark.read.text(f"{path}/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def _run_time(spark: SparkSession, path: str) -> dt.datetime | None:
    """The time stored at ``path``, or None."""
    return spark.read.parquet(path).first()["run_time"] if _completed(spark, path) else None


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def screen_accepted_uploads(lines: DataFrame, uploads: DataFrame, entries: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Screen every distinct line of each accepted upload with that upload's own thresholds.

    The per-upload thresholds are one small row per upload: broadcast when
    their count allows, otherwise a shuffle join whose hot upload (one file
    may hold a third of all lines) is split by adaptive skew-join handling.
    """
    policies = uploads.join(verdicts.filter(F.col("accepted")), "upload_id", "left_semi").select(
        "upload_id", F.col("tx_limit").alias("_tx_limit"), F.col("min_age").alias("_min_age")
    )
    accepted_lines = lines.join(broadcast_if_small(policies), "upload_id")
    clients = normalize_clients(accepted_lines, keep=["_tx_limit", "_min_age"])
    return run_screening(clients, entries, tx_limit=F.col("_tx_limit"), min_age=F.col("_min_age"))


def screening_job(
    spark: SparkSession,
    lines: DataFrame,
    uploads: DataFrame,
    entries: DataFrame,
    out_dir: str,
    audit_log_path: str | None = None,
    run_time: dt.datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Validate, screen accepted uploads, export, report and log one audit record per upload.

    ``lines``: client lines after ``read_client_rows`` or, cheaper,
    ``read_lines_for_checks`` (notes reduced to a presence flag);
    ``entries``: the current watchlist entries.  A rejected upload yields no screened rows,
    exports, report or audit record.  Outputs below ``out_dir``:

    * ``validation_report`` and ``upload_verdicts``;
    * ``screened`` - screened rows of accepted uploads (returned);
    * ``exports/aml_results_<stamp>`` and ``exports/aml_blocked_<stamp>`` -
      CSV, one ``upload_id=`` sub-folder per upload;
    * ``report_summary``, ``report_results``, ``report_blocked_detail``;
    * the audit log (``audit_log_path``, default ``<out_dir>/audit_log``).

    ``resume`` restarts a stopped run of the same inputs into the same
    ``out_dir``: the stored lines, checks, verdicts and screened rows that
    an earlier attempt completed are reused, and the rest is redone.  Without
    it everything is redone, but an unfinished run in ``out_dir`` keeps its run
    time, so its exports are replaced.  The audit append skips what is already
    logged either way.
    """
    if run_time is None:
        # A restart names its exports after the first start, so it replaces them instead of adding a second set.
        unfinished = _run_time(spark, f"{out_dir}/run_time")
        if not resume and unfinished == _run_time(spark, f"{out_dir}/finished"):
            unfinished = None
        started = spark.range(1).select(F.lit(unfinished or _now()).cast("timestamp_ntz").alias("run_time"))
        run_time = _write(started, f"{out_dir}/run_time").first()["run_time"]
    audit_log_path = audit_log_path or f"{out_dir}/audit_log"
    # Validation, verdicts and screening all read the de-duplicated lines:
    # store them once instead of shuffling the raw lines three times.
    lines = _write(lines, f"{out_dir}/lines", resume)
    checks = _write(upload_checks(lines, uploads), f"{out_dir}/upload_checks", resume)
    run_together(
        lambda: _write(validation_report(lines, uploads, checks), f"{out_dir}/validation_report", resume),
        lambda: _write(upload_verdicts(lines, uploads, checks), f"{out_dir}/upload_verdicts", resume),
    )
    verdicts = spark.read.parquet(f"{out_dir}/upload_verdicts")
    screened = _write(screen_accepted_uploads(lines, uploads, entries, verdicts), f"{out_dir}/screened", resume)

    per_upload = ["upload_id"]
    in_file_order = ["line_no"]
    accepted = verdicts.filter(F.col("accepted")).select("upload_id")
    records = _write(A.audit_record(screened, uploads, accepted), f"{out_dir}/audit_records")
    # Independent outputs: submitted together so that their jobs overlap on the cluster.
    run_together(
        lambda: write_csv(
            screened.select(*exports.RESULT_COLUMNS, *per_upload, *in_file_order),
            f"{out_dir}/exports/{exports.results_name(run_time)}",
            partition_by=per_upload,
            order_by=in_file_order,
            also={f"{out_dir}/exports/{exports.blocked_name(run_time)}": exports.is_blocked()},
        ),
        lambda: _write(reports.report_summary(records), f"{out_dir}/report_summary"),
        lambda: _write(reports.report_results(screened), f"{out_dir}/report_results"),
        lambda: _write(reports.report_blocked_detail(screened), f"{out_dir}/report_blocked_detail"),
        lambda: A.append_first_per_minute(spark, records.withColumn("run_id", A.run_id()), audit_log_path),
    )
    _write(spark.range(1).select(F.lit(run_time).cast("timestamp_ntz").alias("run_time")), f"{out_dir}/finished")
    return screened


def batch_decisions_job(lines: DataFrame, out_dir: str) -> DataFrame:
    """Decide every screenable line by the legacy KYC-first rules; no validation.

    Writes ``decisions`` (CSV, batch layout name, country, risk_score,
    decision) and ``decision_totals`` (per upload) below ``out_dir``, and
    returns the decided lines.
    """
    decided = _write(legacy.kyc_first_decisions(normalize_clients(lines)), f"{out_dir}/decided")
    exports.export_decisions_csv(decided, f"{out_dir}/decisions", layout="batch")
    _write(legacy.decision_totals(decided), f"{out_dir}/decision_totals")
    return decided.select("row_id", "upload_id", "name", "country", "risk_score", "decision")


def audit_review_job(
    spark: SparkSession, attempts: DataFrame | None, out_dir: str, export_day: dt.date | None = None
) -> DataFrame:
    """Load and de-duplicate the log, then write summary, trend and a CSV export; return the history.

    ``attempts``: logged attempts (None when no log exists, which reads as
    an empty log).  The de-duplicated log is stored at ``<out_dir>/audit_log``.
    """
    log_path = f"{out_dir}/audit_log"
    if attempts is None:
        attempts = spark.createDataFrame([], AUDIT_LOG)
    audit_append(spark, A.audit_dedup(attempts), log_path)
    log = audit_load(spark, log_path)
    run_together(
        lambda: _write(A.audit_summary(log), f"{out_dir}/audit_summary"),
        lambda: _write(A.audit_trend(log), f"{out_dir}/audit_trend"),
        lambda: audit_export_csv(log, f"{out_dir}/{audit_export_name(export_day or _now().date())}"),
        lambda: _write(A.audit_history(log), f"{out_dir}/audit_history"),
    )
    return spark.read.parquet(f"{out_dir}/audit_history")


def risk_review_job(screened: DataFrame, out_dir: str, tx_limit: int = P.DEFAULT_POLICY.tx_limit) -> DataFrame:
    """Portfolio risk review of one screening: distribution, breakdown, chart data and explanations.

    Writes ``rag_distribution``, ``risk_breakdown``, ``amount_vs_score`` and
    ``factor_contributions`` below ``out_dir``; returns one row per line with
    its explanation.  The explanations are made from the stored screening as the
    returned rows are read, so their long texts are not stored here first.
    """
    stored = _write(screened, f"{out_dir}/screened")
    run_together(
        lambda: _write(summaries.rag_distribution(stored), f"{out_dir}/rag_distribution"),
        lambda: _write(views.risk_breakdown(stored), f"{out_dir}/risk_breakdown"),
        lambda: _write(views.amount_vs_score(stored), f"{out_dir}/amount_vs_score"),
        lambda: _write(factor_contributions(stored), f"{out_dir}/factor_contributions"),
    )
    return stored.select("row_id", "name", "weighted_score", "rag_rating", explanation(tx_limit).alias("explanation"))


def screen_client_files(
    spark: SparkSession,
    files: DataFrame,
    entries: DataFrame,
    out_dir: str,
    audit_log_path: str | None = None,
    run_time: dt.datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Screen client files in their original CSV form, each as a run of its own with its own thresholds.

    ``files``: file_id, file_name, session_id, analyst, uploaded_at, tx_limit, min_age, content. The screening job does the
    rest, with ``upload_id`` for the file and ``line_no`` 2 for its first record. ``rejected_files`` below ``out_dir`` says
    why a file was unreadable or which checks it failed; such a file never stops others. A line whose only text is in a
    further column isn't empty.
    """
    parsed = _write(parse_client_files(files), f"{out_dir}/parsed_files", resume)
    line_no = (F.col("record_no") + 2).alias("line_no")
    has_notes = F.exists("extras", lambda field: field.isNotNull()).alias("has_notes")
    lines = parsed.where("record_no is not null").select(line_no.alias("row_id"), F.col("file_id").alias("upload_id"), line_no, *REQUIRED_COLUMNS, has_notes)
    readable = parsed.where("record_no is null and problem is null").select("file_id", "header")
    uploads = files.drop("content", "header").join(readable, "file_id").withColumnRenamed("file_id", "upload_id")
    screened = screening_job(spark, lines, uploads, entries, out_dir, audit_log_path, run_time, resume)
    failed = spark.read.parquet(f"{out_dir}/validation_report").where("not passed").select(F.col("upload_id").alias("file_id"), "check_no", "message")
    problems = parsed.where("problem is not null").select("file_id", F.lit(0).cast("bigint").alias("check_no"), F.col("problem").alias("message"))
    _write(problems.union(failed), f"{out_dir}/rejected_files")
    return screened


def screen_client_file(
    spark: SparkSession,
    path: str,
    entries: DataFrame,
    out_dir: str,
    run: RunInfo,
    policy: P.Policy = P.DEFAULT_POLICY,
    upload_id: int = 0,
    audit_log_path: str | None = None,
) -> DataFrame:
    """Screen the client CSV file at ``path``: :func:`screen_client_files` for one file.

    ``run`` has the time, analyst, file name and session; ``policy`` the thresholds. Returns the screened rows, or no rows
    when the file is unreadable or fails a check.
    """
    known = {
        "file_id": F.lit(upload_id).cast("bigint"), "file_name": F.lit(run.file_name), "session_id": F.lit(run.session_id),
        "analyst": F.lit(run.analyst).cast("string"), "uploaded_at": F.lit(run.timestamp).cast("timestamp_ntz"),
        "tx_limit": F.lit(policy.tx_limit).cast("bigint"), "min_age": F.lit(policy.min_age).cast("bigint"),
    }
    files = files_at(spark, path).select(*[column.alias(name) for name, column in known.items()], "content")
    return screen_client_files(spark, files, entries, out_dir, audit_log_path, run.timestamp)
