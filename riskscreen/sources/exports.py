"""CSV exports of screening results and legacy decisions.

Exports are folders of CSV part files written in parallel; the folder name
carries the run time (``aml_results_<yyyyMMdd_HHmmss>``).  Each writer
returns the exported records, so a caller can check or reuse them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.sources.csv_files import write_csv

RESULT_COLUMNS = ("name", "country", "weighted_score", "rag_rating", "decision")
BATCH_LAYOUT = {"name": "name", "country": "country", "risk_score": "risk_score", "decision": "decision"}
DISPLAY_LAYOUT = {"name": "Name", "country": "Country", "decision": "Decision"}


def stamp(run_time: dt.datetime) -> str:
    return f"{run_time:%Y%m%d_%H%M%S}"


def results_name(run_time: dt.datetime) -> str:
    return f"aml_results_{stamp(run_time)}"


def blocked_name(run_time: dt.datetime) -> str:
    return f"aml_blocked_{stamp(run_time)}"


def result_records(screened: DataFrame) -> DataFrame:
    """Every screened row's exported fields (no view filter applies)."""
    return screened.select(*RESULT_COLUMNS)


def is_blocked() -> Column:
    """Whether the decision contains 'BLOCKED'."""
    return F.col("decision").contains("BLOCKED")


def blocked_records(screened: DataFrame) -> DataFrame:
    """Exported fields of rows whose decision contains 'BLOCKED'."""
    return screened.filter(is_blocked()).select(*RESULT_COLUMNS)


def export_results_csv(screened: DataFrame, folder: str, run_time: dt.datetime) -> str:
    """Write all screened rows to ``<folder>/aml_results_<stamp>``; returns that path."""
    path = f"{folder.rstrip('/')}/{results_name(run_time)}"
    write_csv(result_records(screened), path)
    return path


def export_blocked_csv(screened: DataFrame, folder: str, run_time: dt.datetime) -> str:
    """Write blocked rows to ``<folder>/aml_blocked_<stamp>``; returns that path."""
    path = f"{folder.rstrip('/')}/{blocked_name(run_time)}"
    write_csv(blocked_records(screened), path)
    return path


def decision_records(decided: DataFrame, layout: str = "batch") -> DataFrame:
    """Legacy decisions in the batch layout (name, country, risk_score, decision) or the display layout."""
    columns = BATCH_LAYOUT if layout == "batch" else DISPLAY_LAYOUT
    return decided.select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def export_decisions_csv(decided: DataFrame, path: str, layout: str = "batch") -> str:
    write_csv(decision_records(decided, layout), path)
    return path
