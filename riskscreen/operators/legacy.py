"""Table operators for the older batch rule sets (see :mod:`riskscreen.functions.legacy`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.functions import legacy as L
from riskscreen.functions.rules import APPROVED, status_of
from riskscreen.operators.normalize import screenable


def kyc_first_decisions(clients: DataFrame, labels: dict | None = None) -> DataFrame:
    """Screenable lines decided by the batch rules, keeping upload_id and the declared score."""
    decision = L.kyc_first_decision(
        F.col("is_verified"), F.col("age"), F.col("country"), F.col("transaction_amount"), labels
    )
    return screenable(clients).select(
        "row_id", "upload_id", "name", "country", "risk_score", decision.alias("decision")
    ).withColumn("status", status_of(F.col("decision")))


def screen_kyc_first(clients: DataFrame, labels: dict | None = None) -> DataFrame:
    """Not verified, then under 18, then Iran / North Korea, then amount >= 50,000; the watchlist is not used."""
    return kyc_first_decisions(clients, labels).select("row_id", "name", "country", "decision", "status")


def decision_totals(decided: DataFrame) -> DataFrame:
    """Per upload with decided lines: lines, approvals and blocks (everything not approved)."""
    return decided.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("total_clients"),
        F.count_if(F.col("decision") == F.lit(APPROVED)).alias("approved"),
        F.count_if(F.col("decision") != F.lit(APPROVED)).alias("blocked"),
    )


def kyc_gate(clients: DataFrame) -> DataFrame:
    """Lines with an age gated on KYC and age 18, in the legacy wording."""
    age = F.col("age")
    return clients.filter(age.isNotNull()).select("row_id", L.kyc_gate(F.col("is_verified"), age).alias("kyc_result"))


def eligibility(clients: DataFrame) -> DataFrame:
    """Lines with an age marked Eligible (verified and 18 or over) or Ineligible."""
    age = F.col("age")
    return clients.filter(age.isNotNull()).select("row_id", L.eligibility(F.col("is_verified"), age).alias("eligibility"))


def amount_band_4(clients: DataFrame) -> DataFrame:
    """Four legacy amount bands: up to 10,000, 30,000, 50,000, and above."""
    amount = F.col("transaction_amount")
    return clients.filter(amount.isNotNull()).select("row_id", "transaction_amount", L.amount_band_4(amount).alias("band"))


def amount_band_3(clients: DataFrame) -> DataFrame:
    """Three legacy amount bands: up to 10,000, 30,000, and above."""
    amount = F.col("transaction_amount")
    return clients.filter(amount.isNotNull()).select("row_id", "transaction_amount", L.amount_band_3(amount).alias("band"))


def review_tier(clients: DataFrame) -> DataFrame:
    """Manual review tier of each amount: Critical, High, Medium or Auto Approved."""
    return clients.filter(F.col("transaction_amount").isNotNull()).select(
        "row_id", "transaction_amount", L.review_tier(F.col("transaction_amount")).alias("review_tier")
    )


def country_tier(clients: DataFrame) -> DataFrame:
    """Legacy country tier: High for Iran, North Korea, Syria; Medium for Nigeria, Pakistan; else Low."""
    return clients.select("row_id", "country", L.country_tier(F.col("country")).alias("country_tier"))


def flag_large_amount(clients: DataFrame, threshold: float = L.LARGE_AMOUNT_THRESHOLD) -> DataFrame:
    """Whether each amount is strictly above the threshold (default 10,000)."""
    return clients.filter(F.col("transaction_amount").isNotNull()).select(
        "row_id", "transaction_amount", L.is_large_amount(F.col("transaction_amount"), threshold).alias("is_suspicious")
    )


def client_profile(clients: DataFrame) -> DataFrame:
    """Eligibility, three-level band and country status; approved when eligible, clear and band < 4.

    The three-level band stops at 3, so the amount never blocks here.
    """
    elig = L.eligibility(F.col("is_verified"), F.col("age"))
    band = L.amount_band_3(F.col("transaction_amount"))
    status = F.when(F.col("country").isin(*L.LEGACY_SANCTIONED), F.lit("SANCTIONED")).otherwise(F.lit("CLEAR"))
    return screenable(clients).select(
        "row_id", "name", elig.alias("eligibility"), band.alias("amount_band"), status.alias("country_status")
    ).withColumn(
        "final_decision",
        F.when(
            (F.col("eligibility") == "Eligible") & (F.col("country_status") == "CLEAR") & (F.col("amount_band") < 4),
            F.lit("APPROVED"),
        ).otherwise(F.lit("BLOCKED")),
    )
