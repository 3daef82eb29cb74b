"""Counts over screened lines: run summary, per-status, per-reason, per-rating and what-if tables.

Every summary is one aggregation whose partial counts are combined on the
map side, so the shuffle carries one small row per task and key, however
large or skewed the input is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.functions.rules import APPROVED, BLOCKED

HIGH_RATINGS = ("High", "Critical")


def block_rate(blocked: Column, total: Column) -> Column:
    """blocked / total x 100 to one decimal, halves to even on (blocked / total) x 1000; 0 for no rows."""
    rate = F.bround(blocked.cast("double") / total.cast("double") * F.lit(1000.0), 0) / F.lit(10.0)
    return F.when(total > 0, rate).otherwise(F.lit(0.0))


def run_counts() -> list[Column]:
    """total_clients, approved, blocked and high_critical as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("status") == F.lit(APPROVED)).alias("approved"),
        F.count_if(F.col("status") == F.lit(BLOCKED)).alias("blocked"),
        F.count_if(F.col("rag_rating").isin(*HIGH_RATINGS)).alias("high_critical"),
    ]


def screening_summary(screened: DataFrame) -> DataFrame:
    """One row over the whole run (no view filter): counts and block rate."""
    return screened.agg(*run_counts()).select(
        "total_clients", "approved", "blocked", "high_critical",
        block_rate(F.col("blocked"), F.col("total_clients")).alias("block_rate_pct"),
    )


def status_counts(screened: DataFrame) -> DataFrame:
    """Clients per status present, largest first (ties by status)."""
    return (
        screened.groupBy("status")
        .agg(F.count(F.lit(1)).alias("clients"))
        .orderBy(F.col("clients").desc(), F.col("status"))
    )


def block_reason_counts(reasons: DataFrame) -> DataFrame:
    """Blocked clients per reason (input: ``block_reason`` rows), largest first."""
    return (
        reasons.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("clients"))
        .orderBy(F.col("clients").desc(), F.col("reason"))
    )


def rag_distribution(screened: DataFrame) -> DataFrame:
    """Always four rows, Low to Critical, zero-filled: one pass of conditional counts, then unpivoted."""
    bands = [name for name, _, _ in P.RATING_BANDS]
    counts = screened.agg(*[F.count_if(F.col("rag_rating") == F.lit(b)).alias(f"n{i}") for i, b in enumerate(bands)])
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(b).alias("rating"), F.col(f"n{i}").alias("clients"))
            for i, b in enumerate(bands)
        ]
    )
    return counts.select(F.inline(rows))


def per_upload_counts(screened: DataFrame) -> DataFrame:
    """Per upload: run counts plus counts per rating."""
    bands = [name for name, _, _ in P.RATING_BANDS]
    return screened.groupBy("upload_id").agg(
        *run_counts(), *[F.count_if(F.col("rag_rating") == F.lit(b)).alias(b.lower()) for b in bands]
    )


def upload_summaries(screened: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per accepted upload (``accepted``: upload ids), zero for an upload without lines."""
    counts = per_upload_counts(screened)
    cols = ["total_clients", "approved", "blocked", "high_critical", "low", "medium", "high", "critical"]
    joined = accepted.select("upload_id").join(counts, "upload_id", "left")
    filled = joined.select("upload_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return filled.select(
        "upload_id", "total_clients", "approved", "blocked", "high_critical",
        block_rate(F.col("blocked"), F.col("total_clients")).alias("block_rate_pct"),
        "low", "medium", "high", "critical",
    )


def declared_vs_computed_risk(screened: DataFrame) -> DataFrame:
    """Clients per (declared risk score, computed rating), declared scores 1 to 4 only."""
    return (
        screened.filter(F.col("risk_score").between(1.0, 4.0))
        .groupBy("risk_score", "rag_rating")
        .agg(F.count(F.lit(1)).alias("clients"))
    )


def limit_sensitivity(
    spark: SparkSession,
    flagged: DataFrame,
    min_age: int = P.DEFAULT_POLICY.min_age,
    limits: tuple[int, int, int] = P.TX_LIMIT_RANGE,
    sanction_flag: str = "_is_sanctioned",
) -> DataFrame:
    """Approved, blocked and limit-blocked counts for every transaction limit on a grid.

    Only the amount rule depends on the limit, and it comes last, so a line
    passing the first three rules is blocked by exactly the grid limits below
    its amount.  Each such line therefore falls into one histogram bucket
    ``k`` = the number of grid limits below its amount, and the count for the
    i-th limit is the number of lines in buckets ``k >= i``.  One aggregation
    over the lines, then work on at most (grid size + 2) rows; there is no
    per-limit copy of the data.

    ``flagged``: screenable lines with the sanction flag column.
    """
    lo, hi, step = limits
    n = (hi - lo) // step + 1
    amount = F.col("transaction_amount")
    early_block = (
        F.coalesce(F.col(sanction_flag), F.lit(False)) | ~F.col("is_verified") | (F.col("age") < F.lit(min_age))
    )
    # Number of grid limits L_i = lo + (i - 1) * step strictly below the amount.
    approx = F.ceil((amount - F.lit(float(lo))) / F.lit(float(step))).cast("bigint")
    k0 = F.least(F.greatest(approx, F.lit(0)), F.lit(n))

    def limit_at(i: Column) -> Column:
        return F.lit(float(lo)) + (i - F.lit(1)).cast("double") * F.lit(float(step))

    k1 = F.when((k0 < F.lit(n)) & (limit_at(k0 + F.lit(1)) < amount), k0 + F.lit(1)).otherwise(k0)
    k = F.when((k1 > F.lit(0)) & (limit_at(k1) >= amount), k1 - F.lit(1)).otherwise(k1)
    bucket = F.when(early_block, F.lit(-1)).otherwise(k)
    hist = flagged.groupBy(bucket.alias("k")).agg(F.count(F.lit(1)).alias("c"))
    grid = spark.range(1, n + 1).select(F.col("id").alias("k"), F.lit(0).cast("bigint").alias("c"))
    everything = Window.partitionBy(F.lit(0))
    from_k_up = Window.partitionBy(F.lit(0)).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # At most n + 2 rows here (grid plus histogram buckets), so these windows are small.
    table = (
        hist.unionByName(grid)
        .groupBy("k")
        .agg(F.sum("c").alias("c"))
        .withColumn("total", F.sum("c").over(everything))
        .withColumn("early", F.sum(F.when(F.col("k") == -1, F.col("c")).otherwise(F.lit(0))).over(everything))
        .withColumn("by_limit", F.sum(F.when(F.col("k") >= 1, F.col("c")).otherwise(F.lit(0))).over(from_k_up))
        .filter(F.col("k").between(1, n))
    )
    return table.select(
        (F.lit(lo) + (F.col("k") - 1) * F.lit(step)).cast("bigint").alias("tx_limit"),
        (F.col("total") - F.col("early") - F.col("by_limit")).cast("bigint").alias("approved"),
        (F.col("early") + F.col("by_limit")).cast("bigint").alias("blocked"),
        F.col("by_limit").cast("bigint").alias("blocked_by_limit"),
    )


def country_exposure(screened: DataFrame) -> DataFrame:
    """Screened clients per listed country of the watchlist: clients, blocked and High / Critical.

    Listed countries are those with a non-zero country score, so no join is
    needed; partial counts are combined map-side.
    """
    return (
        screened.filter(F.col("country_score") > 0)
        .groupBy("country", "country_score")
        .agg(
            F.count(F.lit(1)).alias("clients"),
            F.count_if(F.col("status") == F.lit(BLOCKED)).alias("blocked"),
            F.count_if(F.col("rag_rating").isin(*HIGH_RATINGS)).alias("high_critical"),
        )
    )


def check_failure_summary(report: DataFrame) -> DataFrame:
    """Per file check: uploads checked, uploads failing it and total violations."""
    return report.groupBy("check_no", "check_name").agg(
        F.count(F.lit(1)).alias("uploads_checked"),
        F.count_if(~F.col("passed")).alias("uploads_failed"),
        F.sum("violations").cast("bigint").alias("violations"),
    )
