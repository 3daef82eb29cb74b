"""The seven file checks and the per-upload verdict.

``lines`` are client lines with the six client fields and either the notes
text or a ``has_notes`` flag (see ``sources.tables.lines_for_checks``).

A file (upload) is screened only when every check passes.  Check 1 looks at
the header alone; checks 2-7 look at the lines and run only for uploads whose
header holds every required column.  All line checks reduce to one
aggregation per upload with map-side partial counts, so a huge upload costs
one counter per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.text import KYC_TOKENS, is_number, to_number
from riskscreen.schemas import REQUIRED_COLUMNS, TEXT_FIELDS
from riskscreen.session import broadcast_if_small

CHECKS = (
    (1, "check_required_columns", None),
    (2, "check_empty_rows", "File contains completely empty rows — please clean your data."),
    (3, "check_age_numeric", "Column age contains non-numeric values."),
    (4, "check_amount_numeric", "Column transaction_amount contains non-numeric values."),
    (5, "check_risk_score_range", "Column risk_score must contain values between 1 and 4."),
    (6, "check_verified_domain", "Column is_verified must be True/False, Yes/No, or 1/0."),
    (7, "check_duplicate_names", None),
)


def _missing_required(header: Column) -> Column:
    """Required column names absent from the header (exact, case-sensitive), in contract order."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return F.filter(required, lambda c: ~F.coalesce(F.array_contains(header, c), F.lit(False)))


def header_complete(header: Column) -> Column:
    return F.size(_missing_required(header)) == F.lit(0)


def checked_uploads(uploads: DataFrame) -> DataFrame:
    """Ids of uploads whose header holds all six required columns."""
    return uploads.filter(header_complete(F.col("header"))).select("upload_id")


# Per-line failure predicates of checks 2-6 (true = the line fails).
def empty_line(columns: list[str]) -> Column:
    """Every field missing, the notes included (given as text or as a ``has_notes`` flag)."""
    if "has_notes" in columns:
        return _all_null(REQUIRED_COLUMNS) & ~F.col("has_notes")
    return _all_null(TEXT_FIELDS)


def _all_null(cols) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else cond & F.col(c).isNull()
    return cond


def bad_age() -> Column:
    return ~is_number(F.col("age"))


def bad_amount() -> Column:
    return ~is_number(F.col("transaction_amount"))


def bad_risk_score() -> Column:
    v = to_number(F.col("risk_score"))
    return ~F.coalesce(v.between(1.0, 4.0), F.lit(False))


def bad_kyc_flag() -> Column:
    return ~F.coalesce(F.lower(F.col("is_verified")).isin(*KYC_TOKENS), F.lit(False))


def check_required_columns(uploads: DataFrame) -> DataFrame:
    """One row per upload and required column its header lacks, with its 1-based position."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    return (
        uploads.select("upload_id", "header", F.posexplode(required).alias("pos", "column_name"))
        .filter(~F.coalesce(F.array_contains("header", F.col("column_name")), F.lit(False)))
        .select("upload_id", "column_name", (F.col("pos") + 1).cast("bigint").alias("position"))
    )


def _checked_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    return lines.join(broadcast_if_small(checked_uploads(uploads)), "upload_id", "left_semi")


def _failing(lines: DataFrame, uploads: DataFrame, predicate: Column, field: str | None) -> DataFrame:
    cols = ["upload_id", "row_id", "line_no"] + ([field] if field else [])
    return _checked_lines(lines, uploads).filter(predicate).select(*cols)


def check_empty_rows(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines whose every field, the notes column included, is missing."""
    return _failing(lines, uploads, empty_line(lines.columns), None)


def check_age_numeric(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines of checked uploads whose age is missing or not a number."""
    return _failing(lines, uploads, bad_age(), "age")


def check_amount_numeric(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines of checked uploads whose transaction amount is missing or not a number."""
    return _failing(lines, uploads, bad_amount(), "transaction_amount")


def check_risk_score_range(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines of checked uploads whose declared risk score is missing, not a number or outside 1 to 4."""
    return _failing(lines, uploads, bad_risk_score(), "risk_score")


def check_verified_domain(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Lines whose KYC flag, lower-cased but not trimmed, is not one of the six tokens."""
    return _failing(lines, uploads, bad_kyc_flag(), "is_verified")


def _repeated_names(lines: DataFrame) -> DataFrame:
    """(upload, name) pairs held by two or more distinct lines; null names count as one value."""
    return (
        lines.groupBy("upload_id", "name")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("occurrences") > 1)
    )


def check_duplicate_names(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Names held by more than one line of a checked upload, compared exactly."""
    return (
        _repeated_names(lines)
        .join(broadcast_if_small(checked_uploads(uploads)), "upload_id", "left_semi")
        .select("upload_id", "name", F.col("occurrences").cast("bigint"), "first_line_no")
    )


def _line_stats(lines: DataFrame) -> DataFrame:
    """Per upload: counts of lines failing checks 2-6, and of distinct lines."""
    return lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(empty_line(lines.columns)).alias("v2"),
        F.count_if(bad_age()).alias("v3"),
        F.count_if(bad_amount()).alias("v4"),
        F.count_if(bad_risk_score()).alias("v5"),
        F.count_if(bad_kyc_flag()).alias("v6"),
    )


def _duplicate_stats(lines: DataFrame) -> DataFrame:
    """Per upload: the number of repeated names and the non-null ones in order of first line.

    The message lists every repeated name, so its length grows with the
    number of repeated names in that one upload; the counts themselves are
    combined map-side.
    """
    named = F.filter(
        F.array_sort(F.collect_list(F.struct("first_line_no", "name"))), lambda x: x.getField("name").isNotNull()
    )
    return (
        _repeated_names(lines)
        .groupBy("upload_id")
        .agg(
            F.count(F.lit(1)).alias("v7"),
            F.array_join(F.transform(named, lambda x: x.getField("name")), ", ").alias("dup_names"),
        )
    )


def upload_checks(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per upload: missing required columns, line count and violations of checks 2-7.

    Both the report and the verdicts read this table; it costs one
    aggregation per upload over the lines, plus one over (upload, name) for
    repeated names.
    """
    return (
        uploads.select("upload_id", _missing_required(F.col("header")).alias("missing"))
        .join(_line_stats(lines), "upload_id", "left")
        .join(_duplicate_stats(lines), "upload_id", "left")
        .select(
            "upload_id",
            "missing",
            F.size("missing").cast("bigint").alias("v1"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("lines", "v2", "v3", "v4", "v5", "v6", "v7")],
            F.coalesce(F.col("dup_names"), F.lit("")).alias("dup_names"),
        )
    )


def validation_report(lines: DataFrame, uploads: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Per upload, the verdict of each check with a violation count and message.

    Every upload gets check 1; checks 2-7 appear only when check 1 passes.
    An upload without lines passes checks 2-7.
    """
    checks = upload_checks(lines, uploads) if checks is None else checks

    def check(no: int, name: str, message: Column) -> Column:
        v = F.col(f"v{no}")
        return F.struct(
            F.lit(no).cast("bigint").alias("check_no"),
            F.lit(name).alias("check_name"),
            (v == 0).alias("passed"),
            v.alias("violations"),
            F.when(v > 0, message).alias("message"),
        )

    rows = [
        check(1, CHECKS[0][1], F.concat(F.lit("Missing columns: "), F.array_join("missing", ", "))),
        *[check(no, name, F.lit(msg)) for no, name, msg in CHECKS[1:6]],
        check(7, CHECKS[6][1], F.concat(F.lit("Duplicate names found: "), F.col("dup_names"))),
    ]
    return (
        checks.select("upload_id", "v1", F.array(*rows).alias("checks"))
        .select("upload_id", "v1", F.inline("checks"))
        .filter((F.col("check_no") == 1) | (F.col("v1") == 0))
        .drop("v1")
    )


def failed_checks(checks: DataFrame) -> Column:
    """Number of failed checks of an upload row of :func:`upload_checks`."""
    line_checks = sum(F.when(F.col(f"v{n}") > 0, F.lit(1)).otherwise(F.lit(0)) for n in range(2, 8))
    return F.when(F.col("v1") > 0, F.lit(1)).otherwise(line_checks).cast("bigint")


def upload_verdicts(lines: DataFrame, uploads: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Per upload: accepted when no check failed, the number of failed checks and of distinct lines."""
    checks = upload_checks(lines, uploads) if checks is None else checks
    return checks.select(
        "upload_id",
        (failed_checks(checks) == 0).alias("accepted"),
        failed_checks(checks).alias("failed_checks"),
        "lines",
    )
