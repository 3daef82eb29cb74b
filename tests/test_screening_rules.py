"""Screening rules on the sample clients and at every boundary.

All clients and watchlists here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskscreen.operators import legacy, screening, summaries
from riskscreen.operators.normalize import normalize_clients
from riskscreen.sources.tables import client_lines
from riskscreen.sources.watchlist import watchlist_load
from tests import builders as B


def screen(spark, rows, tx_limit=50_000, min_age=18):
    clients = normalize_clients(client_lines(B.client_lines(spark, rows)))
    entries = watchlist_load(B.sample_watchlists(spark))
    return screening.run_screening(clients, entries, tx_limit, min_age)


def by_name(df, *cols):
    return {r["name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_sample_clients_scores_and_decisions(spark):
    got = by_name(
        screen(spark, B.SAMPLE_CLIENTS),
        "country_score", "tx_score", "kyc_score", "age_score", "weighted_score", "rag_rating", "decision",
    )
    assert got == {
        "Ada Lindqvist": (0, 50, 0, 30, 18, "Low", "APPROVED"),
        "Tomas Reyes": (0, 50, 0, 0, 15, "Low", "BLOCKED: Transaction limit crossed (£50,001 > £50,000)"),
        "Noor Haddad": (100, 0, 0, 30, 43, "Medium", "BLOCKED: Sanctioned country (Iran)"),
        "Ife Okoro": (60, 40, 0, 0, 36, "Medium", "APPROVED"),
        "Bram de Wit": (0, 2, 0, 100, 11, "Low", "BLOCKED: Underage (age 17, minimum 18)"),
        "Lena Vogt": (0, 10, 100, 0, 23, "Low", "BLOCKED: KYC not verified"),
        "Rosa Blanco": (100, 70, 100, 0, 81, "Critical", "BLOCKED: Sanctioned country (Cuba)"),
    }


def test_sample_clients_summaries(spark):
    screened = screen(spark, B.SAMPLE_CLIENTS)
    assert summaries.screening_summary(screened).collect()[0].asDict() == {
        "total_clients": 7, "approved": 2, "blocked": 5, "high_critical": 1, "block_rate_pct": 71.4,
    }
    reasons = {r["reason"]: r["clients"] for r in summaries.block_reason_counts(screening.block_reason(screened)).collect()}
    assert reasons == {"Sanctioned country": 2, "Underage": 1, "KYC not verified": 1, "Transaction limit crossed": 1}
    dist = [(r["position"], r["rating"], r["clients"]) for r in summaries.rag_distribution(screened).orderBy("position").collect()]
    assert dist == [(1, "Low", 4), (2, "Medium", 2), (3, "High", 0), (4, "Critical", 1)]


def test_kyc_first_decisions(spark):
    """KYC comes before the country, Cuba isn't on the short country list, and the limit itself is already too much."""
    clients = normalize_clients(client_lines(B.client_lines(spark, B.SAMPLE_CLIENTS)))
    got = {r["name"]: r["decision"] for r in legacy.screen_kyc_first(clients).collect()}
    assert got == {
        "Ada Lindqvist": "BLOCKED: Transaction limit crossed",
        "Tomas Reyes": "BLOCKED: Transaction limit crossed",
        "Noor Haddad": "BLOCKED: Sanctioned country",
        "Ife Okoro": "APPROVED",
        "Bram de Wit": "BLOCKED: Underage",
        "Lena Vogt": "BLOCKED: KYC not verified",
        "Rosa Blanco": "BLOCKED: KYC not verified",
    }


@pytest.mark.parametrize(
    "amount, score",
    [("500", 0), ("1500", 2), ("2500", 2), ("54500", 55), ("57500", 57), ("250000", 100), ("-10000", -10)],
)
def test_transaction_risk_rounds_half_to_even_without_floor(spark, amount, score):
    out = screen(spark, [("A", "30", "India", "yes", amount, "1")]).collect()[0]
    assert out["tx_score"] == score


@pytest.mark.parametrize("age, score", [("17", 100), ("18", 30), ("24", 30), ("25", 0), ("-3", 100), ("17.9", 100)])
def test_age_risk(spark, age, score):
    assert screen(spark, [("A", age, "India", "yes", "100", "1")]).collect()[0]["age_score"] == score


def test_rating_bands_and_negative_scores(spark):
    from riskscreen.functions.rules import rag_rating

    df = spark.createDataFrame([(s,) for s in (-3, 0, 35, 36, 60, 61, 80, 81, 100)], "s long")
    got = [r[0] for r in df.select(rag_rating(F.col("s"))).collect()]
    assert got == ["Low", "Low", "Low", "Medium", "Medium", "High", "High", "Critical", "Critical"]


def test_limit_boundary_and_half_pound_text(spark):
    got = by_name(
        screen(spark, [("At", "30", "India", "1", "50000", "1"), ("Over", "30", "India", "1", "50000.5", "1")]),
        "decision",
    )
    assert got == {"At": ("APPROVED",), "Over": ("BLOCKED: Transaction limit crossed (£50,000 > £50,000)",)}


def test_country_matching_is_exact_after_trimming(spark):
    rows = [
        ("Padded", "30", " Iran\t", "1", "100", "1"),
        ("Lower", "30", "iran", "1", "100", "1"),
        ("High", "30", "Nigeria", "1", "100", "1"),
        ("Missing", "30", None, "1", "100", "1"),
        ("NoBreak", "30", " Iran ", "1", "100", "1"),
    ]
    got = by_name(screen(spark, rows), "country_score", "status")
    assert got == {
        "Padded": (100, "BLOCKED"),
        "Lower": (0, "APPROVED"),
        "High": (60, "APPROVED"),
        "Missing": (0, "APPROVED"),
        "NoBreak": (100, "BLOCKED"),
    }


def test_non_default_policy(spark):
    got = by_name(
        screen(spark, [("A", "20", "India", "1", "30000", "1")], tx_limit=20_000, min_age=21),
        "decision", "tx_score", "age_score",
    )
    assert got == {"A": ("BLOCKED: Underage (age 20, minimum 21)", 75, 100)}


def test_repeated_watchlist_country_does_not_multiply_clients(spark):
    wl = B.watchlists(spark, [(1, ["Iran", "Iran", "Cuba"], ["Cuba", "Nigeria", "Nigeria"], B.T0)])
    clients = normalize_clients(client_lines(B.client_lines(spark, [
        ("A", "30", "Iran", "1", "100", "1"), ("B", "30", "Cuba", "1", "100", "1"), ("C", "30", "Nigeria", "1", "100", "1"),
    ])))
    out = screening.run_screening(clients, watchlist_load(wl))
    assert out.count() == 3
    assert {r["name"]: r["country_score"] for r in out.collect()} == {"A": 100, "B": 100, "C": 60}


def test_unscreenable_lines_are_left_out(spark):
    rows = [("A", "abc", "India", "1", "100", "1"), ("B", "30", "India", "1", "1,000", "1"), ("C", "30", "India", "1", "7500.", "1")]
    assert [r["name"] for r in screen(spark, rows).collect()] == ["C"]


def test_points_and_explanation_text(spark):
    screened = screen(spark, [("Lior", "22", "Cuba", "no", "30000", "1")])
    text = screening.explain_score(screened).collect()[0]["explanation"]
    assert text.split("\n") == [
        "Why Lior scored 72/100:",
        "- Country risk — Sanctioned jurisdiction → raw score 100/100 → 40.0 points (40% weight)",
        "- Transaction risk — £30,000 vs £50,000 limit → raw score 30/100 → 9.0 points (30% weight)",
        "- KYC risk — Not verified → raw score 100/100 → 20.0 points (20% weight)",
        "- Age risk — Age 22 → raw score 30/100 → 3.0 points (10% weight)",
    ]
    points = {r["factor"]: r["points"] for r in screening.factor_contributions(screened).collect()}
    assert points == {"Country risk": 40.0, "Transaction risk": 9.0, "KYC risk": 20.0, "Age risk": 3.0}


def test_a_limit_must_be_positive(spark):
    with pytest.raises(ValueError):
        screen(spark, B.SAMPLE_CLIENTS, tx_limit=0)


def test_weighted_score_over_every_factor_combination(spark):
    """All 1,818 combinations of factor scores against Python's half-to-even rounding."""
    from itertools import product

    from riskscreen.functions.rules import rag_rating, weighted_score

    combos = list(product((0, 60, 100), range(0, 101), (0, 100), (0, 30, 100)))
    df = spark.createDataFrame(combos, "c long, t long, k long, a long")
    got = df.select(
        "c", "t", "k", "a",
        weighted_score(F.col("c"), F.col("t"), F.col("k"), F.col("a")).alias("w"),
    ).withColumn("r", rag_rating(F.col("w"))).collect()
    bands = (("Low", 0, 35), ("Medium", 36, 60), ("High", 61, 80), ("Critical", 81, 100))
    assert len(got) == 1818
    for row in got:
        expected = round(row["c"] * 0.4 + row["t"] * 0.3 + row["k"] * 0.2 + row["a"] * 0.1)
        assert row["w"] == expected, row
        assert row["r"] == next((n for n, lo, hi in bands if lo <= expected <= hi), "Low")
