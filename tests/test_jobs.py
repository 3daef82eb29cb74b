"""End-to-end jobs on the smallest stored tables: outputs, rejected uploads and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from riskscreen.plans import jobs
from riskscreen.plans.inputs import Inputs
from riskscreen.sources.audit_log import audit_load


def test_screening_job_outputs_and_restart(spark, sf0001, scratch_dir):
    inputs = Inputs(spark, sf0001)
    out = f"{scratch_dir}/job"
    run_time = dt.datetime(2026, 7, 1, 9, 30, 0)
    first = jobs.screening_job(spark, inputs.lines, inputs.uploads, inputs.entries, out, run_time=run_time)
    n_rows, n_log = first.count(), audit_load(spark, f"{out}/audit_log").count()

    verdicts = spark.read.parquet(f"{out}/upload_verdicts")
    rejected = verdicts.filter(~F.col("accepted")).select("upload_id")
    assert first.join(rejected, "upload_id", "left_semi").count() == 0
    assert n_log == verdicts.filter("accepted").count()
    for name in ("validation_report", "report_summary", "report_results", "report_blocked_detail"):
        assert (Path(out) / name / "_SUCCESS").exists()
    exports = Path(out) / "exports"
    assert (exports / "aml_results_20260701_093000").is_dir() and (exports / "aml_blocked_20260701_093000").is_dir()

    export_files = sorted(str(p.relative_to(exports)) for p in exports.rglob("*.csv"))

    again = jobs.screening_job(spark, inputs.lines, inputs.uploads, inputs.entries, out, run_time=run_time)
    assert again.count() == n_rows
    assert audit_load(spark, f"{out}/audit_log").count() == n_log
    assert len(sorted(str(p.relative_to(exports)) for p in exports.rglob("*.csv"))) == len(export_files)


def test_batch_decisions_job_writes_file_and_totals(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/batch"
    decided = jobs.batch_decisions_job(Inputs(spark, sf0001).lines, out)
    totals = spark.read.parquet(f"{out}/decision_totals")
    assert totals.agg(F.sum("total_clients")).collect()[0][0] == decided.count()
    header = next(Path(out, "decisions").glob("part-*.csv")).read_text(encoding="utf-8").splitlines()[0]
    assert header == "name,country,risk_score,decision"


def test_audit_review_job_with_and_without_a_log(spark, sf0001, scratch_dir):
    history = jobs.audit_review_job(spark, Inputs(spark, sf0001).attempts, f"{scratch_dir}/review")
    positions = sorted(r["position"] for r in history.select("position").collect())
    assert positions == list(range(1, len(positions) + 1))
    assert Path(scratch_dir, "review", "audit_summary", "_SUCCESS").exists()
    empty = jobs.audit_review_job(spark, None, f"{scratch_dir}/empty")
    assert empty.count() == 0


def test_risk_review_job_side_outputs(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/risk"
    rows = jobs.risk_review_job(Inputs(spark, sf0001).screened, out)
    dist = spark.read.parquet(f"{out}/rag_distribution")
    assert dist.count() == 4 and dist.agg(F.sum("clients")).collect()[0][0] == rows.count()
    assert spark.read.parquet(f"{out}/factor_contributions").count() == 4 * rows.count()


def test_risk_review_explains_the_stored_screening(spark, sf0001, scratch_dir):
    """The returned rows need no second stored copy of the lines; the command line keeps them below its output folder."""
    from riskscreen.__main__ import run_job
    from riskscreen.operators.screening import explain_score

    screened = Inputs(spark, sf0001).screened
    rows = jobs.risk_review_job(screened.union(screened.limit(1)), f"{scratch_dir}/risk")
    assert {Path(file).parent.name for file in rows.inputFiles()} == {"screened"}
    assert rows.count() == screened.count() + 1
    run_job(spark, "risk-review-job", sf0001, f"{scratch_dir}/command")
    kept = spark.read.parquet(f"{scratch_dir}/command/explanations")
    assert kept.columns == ["row_id", "name", "weighted_score", "rag_rating", "explanation"]
    assert sorted(kept.select("row_id", "explanation").collect()) == sorted(explain_score(screened).collect())


def test_screen_one_uploaded_file(spark, scratch_dir):
    """The sample clients (made up) as an uploaded CSV file, with reordered and extra columns."""
    from riskscreen.policy import RunInfo
    from riskscreen.sources.watchlist import watchlist_load
    from tests import builders as B

    path = f"{scratch_dir}/clients.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("country,name,age,is_verified,transaction_amount,risk_score,branch\n")
        for name, age, country, verified, amount, risk in B.SAMPLE_CLIENTS:
            f.write(f"{country},{name},{age},{verified},{amount},{risk},north\n")
    run = RunInfo(timestamp=dt.datetime(2026, 6, 30, 23, 0), analyst="", file_name="clients.csv", session_id="s1")
    out = f"{scratch_dir}/file_job"
    screened = jobs.screen_client_file(spark, path, watchlist_load(B.sample_watchlists(spark)), out, run)
    got = {r["name"]: (r["line_no"], r["weighted_score"], r["decision"]) for r in screened.collect()}
    assert got["Ada Lindqvist"] == (2, 18, "APPROVED")
    assert got["Tomas Reyes"] == (3, 15, "BLOCKED: Transaction limit crossed (£50,001 > £50,000)")
    record = audit_load(spark, f"{out}/audit_log").collect()
    assert [(r["analyst"], r["total_clients"], r["blocked"], r["block_rate_pct"]) for r in record] == [("Not specified", 7, 5, 71.4)]


def test_uploaded_file_failing_validation_is_not_screened(spark, scratch_dir):
    from riskscreen.policy import RunInfo
    from riskscreen.sources.watchlist import watchlist_load
    from tests import builders as B

    path = f"{scratch_dir}/bad.csv"
    # A made-up file whose header spells a required column in another case.
    with open(path, "w", encoding="utf-8") as f:
        f.write("name,Age,country,is_verified,transaction_amount,risk_score\nWren,41,Norway,True,900,1\n")
    run = RunInfo(timestamp=dt.datetime(2026, 6, 30, 23, 0), analyst="Ann", file_name="bad.csv", session_id="s1")
    out = f"{scratch_dir}/bad_job"
    screened = jobs.screen_client_file(spark, path, watchlist_load(B.sample_watchlists(spark)), out, run)
    assert screened.count() == 0
    report = spark.read.parquet(f"{out}/validation_report").collect()
    assert [(r["check_no"], r["message"]) for r in report] == [(1, "Missing columns: age")]
    assert audit_load(spark, f"{out}/audit_log").count() == 0


def test_resumed_screening_job_reuses_completed_steps(spark, sf0001, scratch_dir):
    import os

    inputs = Inputs(spark, sf0001)
    out = f"{scratch_dir}/resume"
    run_time = dt.datetime(2026, 7, 2, 8, 0, 0)
    first = sorted(r["row_id"] for r in jobs.screening_job(
        spark, inputs.check_lines, inputs.uploads, inputs.entries, out, run_time=run_time
    ).select("row_id").collect())
    stamp = os.path.getmtime(f"{out}/screened/_SUCCESS")
    again = jobs.screening_job(spark, inputs.check_lines, inputs.uploads, inputs.entries, out, run_time=run_time, resume=True)
    assert sorted(r["row_id"] for r in again.select("row_id").collect()) == first
    assert os.path.getmtime(f"{out}/screened/_SUCCESS") == stamp
    assert audit_load(spark, f"{out}/audit_log").count() == spark.read.parquet(f"{out}/upload_verdicts").filter("accepted").count()


def test_every_file_run_is_logged_once(spark, scratch_dir):
    from riskscreen.policy import RunInfo
    from riskscreen.sources.watchlist import watchlist_load
    from tests import builders as B

    path, log = f"{scratch_dir}/one.csv", f"{scratch_dir}/shared_log"
    # A made-up client file.
    with open(path, "w", encoding="utf-8") as f:
        f.write("name,age,country,is_verified,transaction_amount,risk_score\nWren,41,Norway,True,900,1\n")
    entries = watchlist_load(B.sample_watchlists(spark))
    runs = [RunInfo(dt.datetime(2026, 6, day, 9, 0), "Ann", name) for day, name in ((1, "a.csv"), (1, "b.csv"), (2, "a.csv"))]
    for k, run in enumerate([*runs, runs[0]]):  # the first is repeated
        jobs.screen_client_file(spark, path, entries, f"{scratch_dir}/job{k}", run, audit_log_path=log)
    assert sorted((r["file_screened"], r["timestamp"].day) for r in audit_load(spark, log).collect()) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]


def test_restart_without_a_run_time_reuses_the_first(spark, sf0001, scratch_dir, monkeypatch):
    import os

    inputs, out = Inputs(spark, sf0001), f"{scratch_dir}/restart"
    for day, resume in ((1, False), (2, True)):
        monkeypatch.setattr(jobs, "_now", lambda day=day: dt.datetime(2026, 7, day, 8, 0))
        jobs.screening_job(spark, inputs.check_lines, inputs.uploads, inputs.entries, out, resume=resume)
    assert len([name for name in os.listdir(f"{out}/exports") if not name.startswith(".")]) == 2
