"""Filters, searches and projections over client lines and screened results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.policy import FACTOR_WEIGHTS_TENTHS

ALL = "All"
RESULTS_VIEW_COLUMNS = ("row_id", "name", "age", "country", "transaction_amount", "weighted_score", "rag_rating", "decision")
# Display headers of the factor scores: each factor with its weight.
FACTOR_HEADERS = {score: f"{label} ({10 * tenths}%)" for label, score, tenths in FACTOR_WEIGHTS_TENTHS}


def filter_by_status(screened: DataFrame, status: str = ALL) -> DataFrame:
    """Rows with the given status ('APPROVED' or 'BLOCKED', case-sensitive); 'All' keeps every row."""
    if status == ALL:
        return screened
    return screened.filter(F.col("status") == F.lit(status))


def name_matches(pattern: str) -> Column:
    """The name matches the regular expression anywhere, ignoring case (non-ASCII too).

    The pattern uses Java regular-expression syntax.  Null names never match;
    an empty pattern matches every row.
    """
    if pattern == "":
        return F.lit(True)
    return F.col("name").rlike("(?iu)" + pattern)


def name_contains(text: str) -> Column:
    """The name contains ``text`` literally when both are lower-cased; empty text matches every row."""
    if text == "":
        return F.lit(True)
    return F.lower(F.col("name")).contains(F.lower(F.lit(text)))


def search_by_name(df: DataFrame, pattern: str) -> DataFrame:
    """Rows whose name matches the regular expression anywhere, ignoring case (see :func:`name_matches`)."""
    return df.filter(name_matches(pattern))


def search_by_name_literal(df: DataFrame, text: str) -> DataFrame:
    """Rows whose name contains ``text`` literally when both are lower-cased."""
    return df.filter(name_contains(text))


def results_view(screened: DataFrame, status: str = ALL, pattern: str = "") -> DataFrame:
    """Screened rows passing the status filter and the name search, as the results table."""
    return search_by_name(filter_by_status(screened, status), pattern).select(*RESULTS_VIEW_COLUMNS)


def filter_verified(clients: DataFrame) -> DataFrame:
    return clients.filter(F.col("is_verified"))


def filter_declared_high_risk(clients: DataFrame, above: float = 2) -> DataFrame:
    """Lines whose declared risk score is strictly above ``above``; unrelated to the computed score."""
    return clients.filter(F.col("risk_score") > F.lit(float(above)))


def client_names(df: DataFrame) -> DataFrame:
    return df.select("row_id", "name")


def risk_breakdown(screened: DataFrame, labels: bool = False) -> DataFrame:
    cols = ["row_id", "name", "country", "country_score", "tx_score", "kyc_score", "age_score", "weighted_score", "rag_rating"]
    out = screened.select(*cols)
    return out.withColumnsRenamed(FACTOR_HEADERS) if labels else out


def amount_vs_score(screened: DataFrame) -> DataFrame:
    """Data behind the amount-versus-score chart (guide lines at 36 and 61, the Medium and High floors)."""
    return screened.select("row_id", "name", "transaction_amount", "weighted_score", "rag_rating")


def client_lookup(screened: DataFrame) -> DataFrame:
    """Per upload and non-null name: the screened line with the smallest line_no carrying exactly that name.

    A grouped min-by, combined map-side, so an upload of any size is spread
    over many tasks.
    """
    picked = F.min_by(F.struct("row_id", "weighted_score", "rag_rating", "decision"), F.col("line_no"))
    return (
        screened.filter(F.col("name").isNotNull())
        .groupBy("upload_id", "name")
        .agg(picked.alias("p"))
        .select("upload_id", "name", "p.row_id", "p.weighted_score", "p.rag_rating", "p.decision")
    )


def lookup_client(screened: DataFrame, name: str) -> DataFrame:
    """The first screened line (by upload, then line order) carrying exactly ``name``; at most one row."""
    return screened.filter(F.col("name") == F.lit(name)).orderBy("upload_id", "line_no", "row_id").limit(1)


def client_at(lines: DataFrame, position: int = 0, salt_buckets: int = 64) -> DataFrame:
    """Per upload, the line at 0-based ``position`` in line order; uploads with fewer lines give no row.

    Two steps keep a huge upload off a single task: each line first competes
    only inside a hash bucket of its upload (``salt_buckets`` buckets), where
    the first ``position + 1`` lines survive; the winner is then picked among
    those few survivors per upload.  The result is exact for every position.
    """
    keep = position + 1
    salted = lines.select("upload_id", "row_id", "line_no", "name").withColumn(
        "_bucket", F.pmod(F.xxhash64("row_id"), F.lit(salt_buckets))
    )
    in_bucket = Window.partitionBy("upload_id", "_bucket").orderBy("line_no", "row_id")
    survivors = salted.withColumn("_r", F.row_number().over(in_bucket)).filter(F.col("_r") <= keep)
    in_upload = Window.partitionBy("upload_id").orderBy("line_no", "row_id")
    return (
        survivors.withColumn("_r", F.row_number().over(in_upload))
        .filter(F.col("_r") == keep)
        .select("upload_id", "row_id", "line_no", "name")
    )
