"""Physical plans: no Python in the row path, broadcast lookups, pruned scans, no single-task windows."""

from __future__ import annotations

import re

from riskscreen.operators import audit as A
from riskscreen.operators import views
from riskscreen.plans.inputs import Inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screening_plan(spark, sf0001):
    plan = plan_of(Inputs(spark, sf0001).screened)
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("row_id" in line for line in exchanges)


def test_scan_prunes_unused_columns(spark, sf0001):
    plan = plan_of(Inputs(spark, sf0001).screened.select("row_id", "weighted_score"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "client_rows" in line)
    assert "notes" not in scan and "received_at" not in scan


def test_name_filter_reaches_the_scan(spark, sf0001):
    from pyspark.sql import functions as F

    plan = plan_of(Inputs(spark, sf0001).lines.filter(F.col("upload_id") == 5))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(upload_id), EqualTo(upload_id,5)]" in scan


def test_positions_do_not_use_a_single_partition_window(spark, sf0001):
    """Only the per-partition row counts (one row per partition) ever meet in one task."""
    plan = plan_of(A.audit_history(A.audit_dedup(Inputs(spark, sf0001).attempts)))
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_part" in lines[i + 1]


def test_client_at_splits_each_upload_into_buckets(spark, sf0001):
    plan = plan_of(views.client_at(Inputs(spark, sf0001).lines, 0))
    assert "hashpartitioning(upload_id#" in plan and "_bucket" in plan
    # Each map task keeps at most position + 1 lines per upload and bucket before the shuffle.
    assert plan.count("WindowGroupLimit") >= 4 and "Partial" in plan


def test_checks_shuffle_a_notes_flag_not_the_notes(spark, sf0001):
    from riskscreen.operators.validation import validation_report

    inputs = Inputs(spark, sf0001)
    plan = plan_of(validation_report(inputs.check_lines, inputs.uploads))
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any(re.search(r"[^_]notes#", line) for line in aggregates)
    assert any("has_notes" in line for line in aggregates)


def test_name_search_runs_before_the_shuffle(spark, sf0001):
    from riskscreen.plans import catalog

    plan = plan_of(catalog.search_by_name(spark, sf0001))
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(row_id" in line)
    assert any("RLIKE" in line.upper() for line in lines[exchange:])


def test_numbers_are_checked_before_anything_is_stripped(spark, sf0001):
    """Stripping Unicode spaces costs more than the rest of the parsing; few fields need it."""
    plan = plan_of(Inputs(spark, sf0001).screened)
    assert "RLIKE" in plan and "RLIKE(trim(" not in plan


def test_scores_are_rounded_without_decimals(spark, sf0001):
    assert "bround(" not in plan_of(Inputs(spark, sf0001).screened)


def test_near_misses_shuffle_the_lines_once(spark, sf0001):
    from riskscreen.plans import catalog

    plan = plan_of(catalog.watchlist_near_misses(spark, sf0001))
    assert plan.count("Exchange hashpartitioning(row_id") == 1
    assert "isnotnull(pythonUDF" not in plan  # such a filter makes the keys a second time


WRITING = {
    "screening_job", "batch_decisions_job", "audit_review_job", "risk_review_job", "audit_append",
    "audit_dedup", "audit_export_csv", "export_results_csv", "export_blocked_csv", "export_decisions_csv",
}
