"""Effects of a new watchlist version on already screened clients.

Only the country factor depends on the watchlist, so a new version can
change a client's country score, note, weighted score, rating and (through
the sanctions rule) decision, and nothing else.

The stored screened table is partitioned by a hash bucket of the country.
Re-screening after an update rewrites only the buckets that hold a changed
row; all other files are left as they were, and a repeated run finds nothing
to change and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen import policy as P
from riskscreen.functions import rules
from riskscreen.operators.normalize import NORMALIZED_COLUMNS, screenable
from riskscreen.operators.screening import country_lookup, score_and_decide, with_sanction_flag
from riskscreen.schemas import SCREENED_COLUMNS
from riskscreen.session import fresh_folder

BUCKET_COLUMN = "country_bucket"
DEFAULT_BUCKETS = 64


def watchlist_change_impact(
    clients: DataFrame,
    old_entries: DataFrame,
    new_entries: DataFrame,
    tx_limit: int = P.DEFAULT_POLICY.tx_limit,
    min_age: int = P.DEFAULT_POLICY.min_age,
) -> DataFrame:
    """Lines whose country score or status differs between two watchlist versions.

    Both versions are broadcast lookups; each line is screened once under
    each in the same pass, with no shuffle of the client side.
    """
    flagged = with_sanction_flag(
        with_sanction_flag(screenable(clients), country_lookup(old_entries), "_old"),
        country_lookup(new_entries),
        "_new",
    )

    def status(flag: str):
        return rules.status_of(
            rules.screen_decision(
                F.col("country"), F.col(flag), F.col("is_verified"), F.col("age"), F.col("transaction_amount"),
                tx_limit, min_age,
            )
        )

    out = flagged.select(
        "row_id",
        "country",
        rules.country_score(F.col("_old")).alias("old_country_score"),
        rules.country_score(F.col("_new")).alias("new_country_score"),
        status("_old").alias("old_status"),
        status("_new").alias("new_status"),
    )
    return out.filter(
        (F.col("old_country_score") != F.col("new_country_score")) | (F.col("old_status") != F.col("new_status"))
    )


def country_bucket(country, buckets: int = DEFAULT_BUCKETS):
    return F.pmod(F.xxhash64(F.coalesce(country, F.lit(""))), F.lit(buckets)).cast("int")


def write_screened_table(screened: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store screened rows as Parquet partitioned by country bucket (replacing ``path``)."""
    (
        screened.select(*SCREENED_COLUMNS)
        .withColumn(BUCKET_COLUMN, country_bucket(F.col("country"), buckets))
        .write.mode("overwrite")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )


def read_screened_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SCREENED_COLUMNS)


def rescreen_after_watchlist_update(
    spark: SparkSession,
    path: str,
    new_entries: DataFrame,
    tx_limit: int = P.DEFAULT_POLICY.tx_limit,
    min_age: int = P.DEFAULT_POLICY.min_age,
) -> int:
    """Re-screen the stored table at ``path`` under ``new_entries``; rewrite only changed buckets.

    Returns the number of rows whose columns changed (0 on a repeated run,
    which then writes nothing).  Old and new values are compared within each
    stored row, so finding the changes is one scan with no shuffle.  The
    affected buckets (at most ``buckets`` ids) are recomputed, staged under
    the checkpoint folder and swapped in with a dynamic partition overwrite.
    """
    stored = spark.read.parquet(path)
    derived = SCREENED_COLUMNS[9:]
    carried = [F.col(c).alias(f"_old_{c}") for c in derived] + [F.col(BUCKET_COLUMN)]
    flagged = with_sanction_flag(
        stored.select(*NORMALIZED_COLUMNS, *carried), country_lookup(new_entries)
    )
    fresh = score_and_decide(flagged, tx_limit, min_age, extra=[f"_old_{c}" for c in derived] + [BUCKET_COLUMN])
    differs = None
    for c in derived:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else differs | d
    per_bucket = fresh.filter(differs).groupBy(BUCKET_COLUMN).agg(F.count(F.lit(1)).alias("n"))
    # One row per affected bucket: bounded by the bucket count.
    affected = {r[BUCKET_COLUMN]: r["n"] for r in per_bucket.collect()}
    if not affected:
        return 0
    in_affected = stored.filter(F.col(BUCKET_COLUMN).isin(*sorted(affected)))
    rewritten = score_and_decide(
        with_sanction_flag(in_affected.select(*NORMALIZED_COLUMNS, BUCKET_COLUMN), country_lookup(new_entries)),
        tx_limit,
        min_age,
        extra=[BUCKET_COLUMN],
    )
    staging = fresh_folder(spark, "rescreen-staging")
    rewritten.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(staging)
    (
        spark.read.parquet(staging)
        .select(*SCREENED_COLUMNS, BUCKET_COLUMN)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COLUMN)
        .parquet(path)
    )
    return int(sum(affected.values()))
