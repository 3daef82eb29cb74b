"""Table-level entry points: one function per query, each ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the stored Parquet tables ``client_rows``,
``uploads``, ``watchlists``, ``audit_attempts`` and ``client_files``.  Defaults are those of a
screening run: transaction limit 50,000, minimum age 18 and the current
watchlist (latest by ``published_at``).  Functions whose query writes files
put them in a fresh folder below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import schemas
from riskscreen.functions.text import to_number, to_verified
from riskscreen.operators import audit as A
from riskscreen.operators import client_register, legacy, linked_transactions as linked, near_misses, reports, screening, summaries, validation, views
from riskscreen.operators.normalize import normalize_clients as normalize_lines
from riskscreen.operators.normalize import screenable
from riskscreen.operators.screening import country_lookup, with_sanction_flag
from riskscreen.operators.watchlist_change import watchlist_change_impact as _change_impact
from riskscreen.plans import jobs
from riskscreen.plans.inputs import Inputs
from riskscreen.schemas import CLIENT_FIELDS
from riskscreen.session import fresh_folder, reliable_checkpoint, stored
from riskscreen.sources import audit_log, client_files, exports
from riskscreen.sources import tables as T
from riskscreen.sources import watchlist as W
from riskscreen.sources.csv_files import read_csv_back

# Parameters of the parameterised views when run as stand-alone queries.
STATUS_FILTER = "BLOCKED"
NAME_PATTERN = "holdings|ström"
NAME_TEXT = "a. k"
DECLARED_ABOVE = 2
CLIENT_POSITION = 0
EARLIER_WATCHLIST_ID = 1


# --- sources -----------------------------------------------------------------

def read_client_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client lines as text, missing-value tokens nulled, one row per line (redelivered copies collapsed)."""
    return Inputs(spark, tables_dir).lines


def read_clients_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of every readable client file, as text by header name, with their place in the file."""
    return client_files.read_clients_csv(Inputs(spark, tables_dir).client_files)


def normalize_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client lines with typed fields: trimmed country, KYC flag, truncated age, amount and declared score."""
    return Inputs(spark, tables_dir).clients


def client_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client name of every line."""
    inputs = Inputs(spark, tables_dir)
    return views.client_names(T.read_client_rows(spark, inputs.path(T.CLIENT_ROWS), ("name",)))


def client_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, the first line in file order."""
    inputs = Inputs(spark, tables_dir)
    return views.client_at(T.read_client_rows(spark, inputs.path(T.CLIENT_ROWS), ("name",)), CLIENT_POSITION)


def watchlist_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of the current watchlist document, one row per sanctioned or high-risk entry."""
    return W.watchlist_load(Inputs(spark, tables_dir).watchlists)


def watchlist_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current watchlist's entries, or the built-in list (with a warning) when there is no document."""
    inputs = Inputs(spark, tables_dir)
    return W.watchlist_fallback(spark, W.load_watchlists_or_none(spark, inputs.path("watchlists")))


def watchlist_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version, last update and joined sources of every watchlist version."""
    return W.watchlist_metadata(Inputs(spark, tables_dir).watchlists)


def watchlist_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed country of the current watchlist; sanctioned wins over high-risk."""
    return W.watchlist_countries(W.watchlist_load(Inputs(spark, tables_dir).watchlists))


# --- validation --------------------------------------------------------------

def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload, the required columns its header lacks."""
    return validation.check_required_columns(Inputs(spark, tables_dir).uploads)


def _check(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        inputs = Inputs(spark, tables_dir)
        return fn(inputs.check_lines, inputs.uploads)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


check_empty_rows = _check(validation.check_empty_rows)
check_age_numeric = _check(validation.check_age_numeric)
check_amount_numeric = _check(validation.check_amount_numeric)
check_risk_score_range = _check(validation.check_risk_score_range)
check_verified_domain = _check(validation.check_verified_domain)
check_duplicate_names = _check(validation.check_duplicate_names)
validation_report = _check(validation.validation_report)
upload_verdicts = _check(validation.upload_verdicts)


# --- screening ---------------------------------------------------------------

def run_screening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every screenable line screened under the default policy and the current watchlist."""
    return Inputs(spark, tables_dir).screened


def country_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country score and note of every line."""
    inputs = Inputs(spark, tables_dir)
    return screening.country_risk(inputs.clients, inputs.entries)


def transaction_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction score of every line with a numeric amount."""
    return screening.transaction_risk(Inputs(spark, tables_dir).clients)


def kyc_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KYC score of every line."""
    return screening.kyc_risk(Inputs(spark, tables_dir).clients)


def age_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age score of every line with a numeric age."""
    return screening.age_risk(Inputs(spark, tables_dir).clients)


def weighted_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four factor scores and the weighted score of every screened line."""
    return screening.weighted_score(Inputs(spark, tables_dir).screened)


def rag_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted score and rating of every screened line."""
    return screening.rag_rating(Inputs(spark, tables_dir).screened)


def screen_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision and status of every screened line."""
    return screening.screen_decision(Inputs(spark, tables_dir).screened)


def block_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked lines with the reason of the first rule that blocked them."""
    return screening.block_reason(Inputs(spark, tables_dir).screened)


def factor_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four rows per screened line: each factor's raw score, weight and points."""
    return screening.factor_contributions(Inputs(spark, tables_dir).screened)


def explain_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A plain-text explanation of every screened line's score."""
    return screening.explain_score(Inputs(spark, tables_dir).screened)


# --- views -------------------------------------------------------------------

def filter_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened lines with status BLOCKED."""
    return views.filter_by_status(Inputs(spark, tables_dir).screened, STATUS_FILTER)


def _matching_lines(spark: SparkSession, tables_dir: str, where) -> DataFrame:
    """Client lines passing a line-level predicate, filtered before the copies are collapsed."""
    path = T.table_path(tables_dir, T.CLIENT_ROWS)
    return normalize_lines(T.read_client_rows(spark, path, CLIENT_FIELDS, where=where))


def search_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose name matches the example pattern 'holdings|ström', ignoring case."""
    lines = _matching_lines(spark, tables_dir, views.name_matches(NAME_PATTERN))
    return lines.select("row_id", "upload_id", "name")


def search_by_name_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose name contains the example text 'a. k', ignoring case."""
    lines = _matching_lines(spark, tables_dir, views.name_contains(NAME_TEXT))
    return lines.select("row_id", "upload_id", "name")


def results_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked screened lines whose name matches the example pattern, as the results table.

    Screening is a function of each line alone, so the name search runs
    before the copies are collapsed and only matching lines are shuffled.
    """
    lines = _matching_lines(spark, tables_dir, views.name_matches(NAME_PATTERN))
    screened = screening.run_screening(lines, Inputs(spark, tables_dir).entries)
    return views.results_view(screened, STATUS_FILTER, NAME_PATTERN)


def filter_verified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose KYC flag reads as verified."""
    lines = _matching_lines(spark, tables_dir, to_verified(F.col("is_verified")))
    return lines.select("row_id", "upload_id", "name")


def filter_declared_high_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose declared risk score is above 2."""
    lines = _matching_lines(spark, tables_dir, to_number(F.col("risk_score")) > F.lit(float(DECLARED_ABOVE)))
    return lines.select("row_id", "name", "risk_score")


def risk_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Factor scores, total and rating of every screened line."""
    return views.risk_breakdown(Inputs(spark, tables_dir).screened)


def amount_vs_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, weighted score and rating of every screened line (chart data)."""
    return views.amount_vs_score(Inputs(spark, tables_dir).screened)


def client_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and name, the first screened line carrying exactly that name."""
    return views.client_lookup(Inputs(spark, tables_dir).screened)


# --- summaries ---------------------------------------------------------------

def screening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients, approvals, blocks, High/Critical ratings and block rate of the whole run."""
    return summaries.screening_summary(Inputs(spark, tables_dir).screened)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened lines per status."""
    return summaries.status_counts(Inputs(spark, tables_dir).screened)


def block_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked lines per block reason."""
    return summaries.block_reason_counts(screening.block_reason(Inputs(spark, tables_dir).screened))


def rag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened lines per rating, four rows Low to Critical."""
    return summaries.rag_distribution(Inputs(spark, tables_dir).screened)


def declared_vs_computed_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened lines per declared risk score (1-4) and computed rating."""
    return summaries.declared_vs_computed_risk(Inputs(spark, tables_dir).screened)


def country_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened clients, blocks and High/Critical ratings per listed country."""
    return summaries.country_exposure(Inputs(spark, tables_dir).screened)


def check_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file check: uploads checked, uploads failing it and total violations."""
    inputs = Inputs(spark, tables_dir)
    return summaries.check_failure_summary(validation.validation_report(inputs.check_lines, inputs.uploads))


def limit_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approvals and blocks under every transaction limit from 1,000 to 200,000."""
    inputs = Inputs(spark, tables_dir)
    flagged = with_sanction_flag(screenable(inputs.clients), country_lookup(inputs.entries))
    return summaries.limit_sensitivity(spark, flagged)


def watchlist_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose country score or status differs between watchlist 1 and the current one."""
    inputs = Inputs(spark, tables_dir)
    old = W.watchlist_load(inputs.watchlists, EARLIER_WATCHLIST_ID)
    return _change_impact(inputs.clients, old, inputs.entries)


# --- accepted uploads: records, reports and per-upload summaries -------------

def _accepted_screening(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    # Checks and screening both read the de-duplicated lines: keep one copy, so that
    # the raw lines are shuffled once. Verdicts are one row per upload but cost a pass over
    # the lines: sizing them for the broadcast must not recompute them either.
    lines = stored(inputs.check_lines, "lines")
    verdicts = reliable_checkpoint(validation.upload_verdicts(lines, inputs.uploads))
    screened = jobs.screen_accepted_uploads(lines, inputs.uploads, inputs.entries, verdicts)
    return screened, verdicts.filter(F.col("accepted")).select("upload_id")


def audit_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit record of each accepted upload's screening run."""
    inputs = Inputs(spark, tables_dir)
    screened, accepted = _accepted_screening(inputs)
    return A.audit_record(screened, inputs.uploads, accepted)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report header and summary of each accepted upload as ordered metric/value pairs."""
    return reports.report_summary(audit_record(spark, tables_dir))


def report_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report's results table of each accepted upload."""
    screened, _ = _accepted_screening(Inputs(spark, tables_dir))
    return reports.report_results(screened)


def report_blocked_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One detail sentence per blocked client of each accepted upload."""
    screened, _ = _accepted_screening(Inputs(spark, tables_dir))
    return reports.report_blocked_detail(screened)


def upload_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted upload: counts by decision and rating, and block rate."""
    screened, accepted = _accepted_screening(Inputs(spark, tables_dir))
    return summaries.upload_summaries(screened, accepted)


def watchlist_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened clients whose country misses the watchlist only by case, accents or white space, and their outcome if matched."""
    inputs = Inputs(spark, tables_dir)
    return near_misses.watchlist_near_misses(inputs.screened, inputs.entries)


def client_risk_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of all clients of accepted uploads: latest outcome, change since the previous one, and counts."""
    inputs, path = Inputs(spark, tables_dir), fresh_folder(spark, "client_register")
    client_register.update_register(_accepted_screening(inputs)[0], inputs.uploads, path)
    return client_register.client_risk_register(spark, path)


def linked_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved clients of accepted uploads whose amounts exceed the limit only together, within 90 days."""
    inputs = Inputs(spark, tables_dir)
    return linked.linked_transactions(_accepted_screening(inputs)[0], inputs.uploads)


# --- legacy rule sets --------------------------------------------------------

def _legacy(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(Inputs(spark, tables_dir).clients)

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


screen_kyc_first = _legacy(legacy.screen_kyc_first)
kyc_gate = _legacy(legacy.kyc_gate)
eligibility = _legacy(legacy.eligibility)
amount_band_4 = _legacy(legacy.amount_band_4)
amount_band_3 = _legacy(legacy.amount_band_3)
review_tier = _legacy(legacy.review_tier)
country_tier = _legacy(legacy.country_tier)
flag_large_amount = _legacy(legacy.flag_large_amount)
client_profile = _legacy(legacy.client_profile)


def decision_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: lines, approvals and blocks under the legacy batch rules."""
    return legacy.decision_totals(legacy.kyc_first_decisions(Inputs(spark, tables_dir).clients))


# --- audit -------------------------------------------------------------------

def _first_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.audit_dedup(Inputs(spark, tables_dir).attempts)


def audit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged attempts, first record per session, file and minute, appended to a stored log.

    Records already in the log are skipped; the returned rows are the
    records kept, read back from the log.
    """
    path = fresh_folder(spark, "audit_log")
    audit_log.audit_append(spark, _first_per_minute(spark, tables_dir), path)
    return audit_log.audit_load(spark, path)


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, clients screened, clients blocked and distinct analysts of the log."""
    return A.audit_summary(_first_per_minute(spark, tables_dir))


def audit_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As audit_summary, with an estimated distinct-analyst count."""
    return A.audit_summary_approx(_first_per_minute(spark, tables_dir))


def analyst_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, clients, blocks, block rate and last run per analyst."""
    return A.analyst_activity(_first_per_minute(spark, tables_dir))


def file_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files logged more than once in a session, with their span and distinct threshold settings."""
    return A.file_reruns(Inputs(spark, tables_dir).attempts)


def audit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged runs newest first, marking runs that blocked anyone."""
    return A.audit_history(_first_per_minute(spark, tables_dir))


def audit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients screened per logged run, oldest first."""
    return A.audit_trend(_first_per_minute(spark, tables_dir))


def audit_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged attempts read as a stored log (copies of a run id count once)."""
    return audit_log.audit_load(spark, Inputs(spark, tables_dir).path("audit_attempts"))


def audit_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the de-duplicated attempts to a new log, twice, and read the log back."""
    path = fresh_folder(spark, "audit_log")
    kept = _first_per_minute(spark, tables_dir)
    audit_log.audit_append(spark, kept, path)
    audit_log.audit_append(spark, kept, path)
    return audit_log.audit_load(spark, path)


def audit_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the de-duplicated log and read the written files back."""
    folder = fresh_folder(spark, "audit_export")
    path = f"{folder}/{audit_log.audit_export_name(dt.date.today())}"
    audit_log.audit_export_csv(_first_per_minute(spark, tables_dir), path)
    return read_csv_back(spark, path, schemas.AUDIT_EXPORT)


# --- exports (each reads its written files back) ------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def export_results_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every screened line exported as CSV, read back from the written files."""
    path = exports.export_results_csv(Inputs(spark, tables_dir).screened, fresh_folder(spark, "exports"), _now())
    return read_csv_back(spark, path, schemas.RESULTS_EXPORT)


def export_blocked_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked screened lines exported as CSV, read back from the written files."""
    path = exports.export_blocked_csv(Inputs(spark, tables_dir).screened, fresh_folder(spark, "exports"), _now())
    return read_csv_back(spark, path, schemas.RESULTS_EXPORT)


def export_decisions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy batch decisions exported as CSV (batch layout), read back from the written files."""
    decided = legacy.kyc_first_decisions(Inputs(spark, tables_dir).clients)
    path = exports.export_decisions_csv(decided, f"{fresh_folder(spark, 'exports')}/decisions")
    return read_csv_back(spark, path, schemas.DECISIONS_EXPORT)


# --- jobs --------------------------------------------------------------------

def screening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full screening job; returns the screened rows of accepted uploads."""
    inputs = Inputs(spark, tables_dir)
    return jobs.screening_job(
        spark, inputs.check_lines, inputs.uploads, inputs.entries, fresh_folder(spark, "screening_job")
    )


def screen_client_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen every stored client file end to end, each as a run of its own; returns the rows of accepted files."""
    inputs = Inputs(spark, tables_dir)
    screened = jobs.screen_client_files(spark, inputs.client_files, inputs.entries, fresh_folder(spark, "client_files"))
    own = (c for c in schemas.SCREENED_COLUMNS if c not in ("row_id", "upload_id", "line_no"))
    return screened.select(F.col("upload_id").alias("file_id"), (F.col("line_no") - 2).alias("record_no"), *own)


def batch_decisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the legacy batch decisions job; returns the decided lines."""
    return jobs.batch_decisions_job(Inputs(spark, tables_dir).lines, fresh_folder(spark, "batch_decisions_job"))


def audit_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the audit review; returns the run history."""
    inputs = Inputs(spark, tables_dir)
    return jobs.audit_review_job(spark, inputs.attempts, fresh_folder(spark, "audit_review_job"))


def risk_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the portfolio risk review; returns each line's score, rating and explanation."""
    return jobs.risk_review_job(Inputs(spark, tables_dir).screened, fresh_folder(spark, "risk_review_job"))
