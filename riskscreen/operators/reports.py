"""Run reports as tables: header and summary, results, and blocked-client detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.functions.text import or_empty, pounds


def generated_text(ts: Column) -> Column:
    """'30 June 2026 at 23:00' (English month names) from a timestamp without time zone."""
    return F.concat(
        F.date_format(ts.cast("date"), "dd MMMM yyyy"), F.lit(" at "), F.substring(ts.cast("string"), 12, 5)
    )


def report_summary(records: DataFrame) -> DataFrame:
    """Eleven ordered (metric, value) text pairs per run, from its audit record."""
    rate = F.when(F.col("total_clients") == 0, F.lit("0%")).otherwise(
        F.format_string("%.1f%%", F.col("block_rate_pct"))
    )
    pairs = [
        ("Generated", generated_text(F.col("timestamp"))),
        ("Analyst", F.col("analyst")),
        ("File", F.col("file_screened")),
        ("Total clients screened", F.col("total_clients").cast("string")),
        ("Approved", F.col("approved").cast("string")),
        ("Blocked", F.col("blocked").cast("string")),
        ("Block rate", rate),
        ("High / Critical risk", F.col("high_critical").cast("string")),
        ("Transaction limit", pounds(F.col("tx_limit"))),
        ("Minimum age", F.col("min_age").cast("string")),
        ("Thresholds applied", F.lit(P.THRESHOLDS_LABEL)),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(m).alias("metric"), v.alias("value"))
            for i, (m, v) in enumerate(pairs)
        ]
    )
    return records.select("upload_id", F.inline(rows))


def report_results(screened: DataFrame) -> DataFrame:
    """The results table as report text; its risk score is the weighted score, not the declared one."""
    return screened.select(
        "upload_id",
        "row_id",
        or_empty(F.col("name")).alias("client"),
        or_empty(F.col("country")).alias("country"),
        pounds(F.col("transaction_amount")).alias("transaction"),
        F.col("weighted_score").cast("string").alias("risk_score"),
        F.col("rag_rating").alias("rag"),
        "decision",
    )


def report_blocked_detail(screened: DataFrame) -> DataFrame:
    """One sentence per blocked client: name (country) — score [rating] — decision."""
    detail = F.concat(
        or_empty(F.col("name")),
        F.lit(" ("),
        or_empty(F.col("country")),
        F.lit(") — Risk score: "),
        F.col("weighted_score").cast("string"),
        F.lit("/100 ["),
        F.col("rag_rating"),
        F.lit("] — "),
        F.col("decision"),
    )
    return screened.filter(F.col("status") == F.lit("BLOCKED")).select("upload_id", "row_id", detail.alias("detail"))
