"""Parsing of raw fields and the legacy rule presets at their boundaries.

All values and clients here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskscreen.functions import legacy as L
from riskscreen.functions.text import is_number, null_missing, to_number, to_verified, to_whole_number, strip_space


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text, number",
    [("17.9", 17.9), (" 30", 30.0), ("1e3", 1000.0), ("7500.", 7500.0), (".5", 0.5), ("-1", -1.0), ("+2", 2.0),
     (" 12\t", 12.0), ("abc", None), ("5d", None), ("inf", None), ("NaN", None), ("1,000", None),
     ("£500", None), ("0x1p3", None), ("1e999", None), ("", None), (None, None), ("12k", None)],
)
def test_to_number(spark, text, number):
    assert one(spark, to_number, text) == number
    assert one(spark, is_number, text) == (number is not None)


@pytest.mark.parametrize(
    "text, age",
    [("17.9", 17), ("-17.9", -17), ("25", 25), ("1e20", None), ("9223372036854775807", None), ("-9.223372036854775808e18", -9223372036854775808)],
)
def test_whole_number_truncates_and_guards_the_range(spark, text, age):
    assert one(spark, to_whole_number, text) == age


@pytest.mark.parametrize(
    "flag, verified",
    [("True", True), ("YES", True), ("1", True), (" yes ", True), ("no", False), ("0", False), ("y", False),
     ("t", False), ("maybe", False), (None, False), ("", False)],
)
def test_verified_flag(spark, flag, verified):
    assert one(spark, to_verified, flag) is verified


@pytest.mark.parametrize(
    "text, out", [("NA", None), ("", None), ("null", None), (" NA", " NA"), ("na", "na"), ("None", None), ("x", "x")]
)
def test_missing_tokens_match_whole_untrimmed_values(spark, text, out):
    assert one(spark, null_missing, text) == out


def test_strip_space_keeps_inner_spaces_and_case(spark):
    assert one(spark, strip_space, "\t Kestrel  Isles　") == "Kestrel  Isles"


@pytest.mark.parametrize("amount, band4, band3", [(5000, 1, 1), (10000, 1, 1), (15000, 2, 2), (30000, 2, 2), (35000, 3, 3), (50000, 3, 3), (60000, 4, 3), (-5, 1, 1)])
def test_amount_bands(spark, amount, band4, band3):
    assert one(spark, L.amount_band_4, float(amount), "double") == band4
    assert one(spark, L.amount_band_3, float(amount), "double") == band3


@pytest.mark.parametrize(
    "amount, tier",
    [(10000, "Auto Approved"), (10001, "Medium"), (19999, "Medium"), (20000, "High"), (50000, "High"), (50001, "Critical"), (500, "Auto Approved")],
)
def test_review_tier(spark, amount, tier):
    assert one(spark, L.review_tier, float(amount), "double") == tier


def test_large_amount_flag(spark):
    assert one(spark, L.is_large_amount, 10000.0, "double") is False
    assert one(spark, L.is_large_amount, 10001.0, "double") is True


def test_kyc_first_boundaries_and_eligibility(spark):
    rows = [(True, 30, "India", 50000.0), (True, 30, "Syria", 100.0), (False, 30, "Iran", 100.0), (True, 17, "Iran", 100.0)]
    df = spark.createDataFrame(rows, "is_verified boolean, age long, country string, transaction_amount double")
    got = [
        r[0]
        for r in df.select(
            L.kyc_first_decision(F.col("is_verified"), F.col("age"), F.col("country"), F.col("transaction_amount"))
        ).collect()
    ]
    assert got == [
        "BLOCKED: Transaction limit crossed",
        "APPROVED",
        "BLOCKED: KYC not verified",
        "BLOCKED: Underage",
    ]
    elig = spark.createDataFrame([(True, 25), (False, 20), (True, 12)], "v boolean, a long")
    assert [r[0] for r in elig.select(L.eligibility(F.col("v"), F.col("a"))).collect()] == ["Eligible", "Ineligible", "Ineligible"]
    gate = [r[0] for r in elig.select(L.kyc_gate(F.col("v"), F.col("a"))).collect()]
    assert gate == ["Approved", "Blocked: KYC not Completed!", "Blocked: Minor"]


def test_client_profile_never_blocks_on_amount(spark):
    from riskscreen.operators.legacy import client_profile
    from riskscreen.operators.normalize import normalize_clients
    from riskscreen.sources.tables import client_lines
    from tests import builders as B

    clients = normalize_clients(client_lines(B.client_lines(spark, [("Rich", "40", "India", "yes", "1000000", "4")])))
    row = client_profile(clients).collect()[0]
    assert (row["amount_band"], row["country_status"], row["final_decision"]) == (3, "CLEAR", "APPROVED")


def test_country_tier(spark):
    df = spark.createDataFrame([("Iran",), ("Syria",), ("Nigeria",), ("iran",), (None,)], "c string")
    assert [r[0] for r in df.select(L.country_tier(F.col("c"))).collect()] == ["High", "High", "Medium", "Low", "Low"]
