"""Rules of the older batch tools, kept as separate presets.

They disagree with the main screening rules (and with one another) on rule
order, boundaries and country lists, so none of them is used by
:mod:`riskscreen.functions.rules`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscreen.functions.rules import first_match

# Countries the batch tools block by name (exact, case-sensitive).
LEGACY_SANCTIONED = ("Iran", "North Korea")
# Country tiers of the early rule script.
LEGACY_HIGH_TIER = ("Iran", "North Korea", "Syria")
LEGACY_MEDIUM_TIER = ("Nigeria", "Pakistan")

LEGACY_MIN_AGE = 18
LEGACY_AMOUNT_LIMIT = 50_000
LARGE_AMOUNT_THRESHOLD = 10_000

# Decision wording of the batch decisions file.
KYC_FIRST_LABELS = {
    "kyc": "BLOCKED: KYC not verified",
    "underage": "BLOCKED: Underage",
    "sanctioned": "BLOCKED: Sanctioned country",
    "limit": "BLOCKED: Transaction limit crossed",
    "approved": "APPROVED",
}


def kyc_first_decision(is_verified: Column, age: Column, country: Column, amount: Column, labels=None) -> Column:
    """Not verified, then age < 18, then Iran / North Korea, then amount >= 50,000."""
    lab = dict(KYC_FIRST_LABELS, **(labels or {}))
    return first_match(
        [
            (~is_verified, lab["kyc"]),
            (age < F.lit(LEGACY_MIN_AGE), lab["underage"]),
            (country.isin(*LEGACY_SANCTIONED), lab["sanctioned"]),
            (amount >= F.lit(float(LEGACY_AMOUNT_LIMIT)), lab["limit"]),
        ],
        lab["approved"],
    )


def kyc_gate(is_verified: Column, age: Column) -> Column:
    return first_match(
        [(~is_verified, "Blocked: KYC not Completed!"), (age < F.lit(LEGACY_MIN_AGE), "Blocked: Minor")],
        "Approved",
    )


def eligibility(is_verified: Column, age: Column) -> Column:
    return F.when(is_verified & (age >= F.lit(LEGACY_MIN_AGE)), F.lit("Eligible")).otherwise(F.lit("Ineligible"))


def amount_band_4(amount: Column) -> Column:
    """<= 10,000: 1; <= 30,000: 2; <= 50,000: 3; else 4 (upper bounds inclusive)."""
    return first_match(
        [(amount <= F.lit(10_000.0), F.lit(1)), (amount <= F.lit(30_000.0), F.lit(2)), (amount <= F.lit(50_000.0), F.lit(3))],
        F.lit(4),
    ).cast("bigint")


def amount_band_3(amount: Column) -> Column:
    """<= 10,000: 1; <= 30,000: 2; else 3."""
    return first_match(
        [(amount <= F.lit(10_000.0), F.lit(1)), (amount <= F.lit(30_000.0), F.lit(2))], F.lit(3)
    ).cast("bigint")


def review_tier(amount: Column) -> Column:
    """> 50,000 Critical; 20,000-50,000 High; strictly between 10,000 and 20,000 Medium; else Auto Approved."""
    return first_match(
        [
            (amount > F.lit(50_000.0), "Critical"),
            ((amount >= F.lit(20_000.0)) & (amount <= F.lit(50_000.0)), "High"),
            ((amount > F.lit(10_000.0)) & (amount < F.lit(20_000.0)), "Medium"),
        ],
        "Auto Approved",
    )


def country_tier(country: Column) -> Column:
    return first_match(
        [(country.isin(*LEGACY_HIGH_TIER), "High"), (country.isin(*LEGACY_MEDIUM_TIER), "Medium")], "Low"
    )


def is_large_amount(amount: Column, threshold: float = LARGE_AMOUNT_THRESHOLD) -> Column:
    return amount > F.lit(float(threshold))
