"""Laws that hold on any input, checked on the stored tables and on random made-up clients.

The random clients are compared with a plain-Python statement of the rules
(a brute-force check, one client at a time).
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskscreen.operators import screening, summaries
from riskscreen.operators.normalize import normalize_clients, screenable
from riskscreen.operators.screening import country_lookup, with_sanction_flag
from riskscreen.plans.inputs import Inputs
from riskscreen.sources.tables import client_lines
from riskscreen.sources.watchlist import watchlist_load
from tests import builders as B


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return Inputs(spark, sf0001)


def test_screening_laws(inputs):
    screened = inputs.screened.cache()
    n = screenable(inputs.clients).count()
    assert screened.count() == n
    s = summaries.screening_summary(screened).collect()[0]
    assert s["approved"] + s["blocked"] == s["total_clients"] == n
    assert screened.filter((F.col("status") == "APPROVED") & (F.col("weighted_score") > 42)).count() == 0
    assert screened.filter((F.col("rag_rating") == "Critical") & F.col("is_verified")).count() == 0
    reasons = summaries.block_reason_counts(screening.block_reason(screened)).agg(F.sum("clients")).collect()[0][0]
    assert (reasons or 0) == s["blocked"]
    dist = summaries.rag_distribution(screened).agg(F.sum("clients")).collect()[0][0]
    assert dist == s["total_clients"]
    screened.unpersist()


def test_raising_the_limit_never_blocks_more(inputs):
    low = screening.run_screening(inputs.clients, inputs.entries, tx_limit=20_000)
    high = screening.run_screening(inputs.clients, inputs.entries, tx_limit=80_000)
    blocked_low = low.filter(F.col("status") == "BLOCKED").select("row_id")
    blocked_high = high.filter(F.col("status") == "BLOCKED").select("row_id")
    assert blocked_high.subtract(blocked_low).count() == 0


def test_limit_sensitivity_laws(spark, inputs):
    flagged = with_sanction_flag(screenable(inputs.clients), country_lookup(inputs.entries))
    rows = summaries.limit_sensitivity(spark, flagged).orderBy("tx_limit").collect()
    n = screenable(inputs.clients).count()
    assert [r["tx_limit"] for r in rows] == list(range(1000, 200001, 1000))
    assert all(r["approved"] + r["blocked"] == n for r in rows)
    assert all(a["blocked"] >= b["blocked"] and a["blocked_by_limit"] >= b["blocked_by_limit"] for a, b in zip(rows, rows[1:]))
    at_default = next(r for r in rows if r["tx_limit"] == 50_000)
    s = summaries.screening_summary(inputs.screened).collect()[0]
    assert (at_default["approved"], at_default["blocked"]) == (s["approved"], s["blocked"])


def _expected(name, age, country, verified, amount, tx_limit=50_000, min_age=18):
    """The screening rules for one client, in plain Python."""
    sanctioned = country in B.SAMPLE_SANCTIONED
    high = country in B.SAMPLE_HIGH_RISK
    cs = 100 if sanctioned else 60 if high else 0
    raw = amount / (tx_limit * 2) * 100
    tx = min(100, round(raw))
    ks = 0 if verified else 100
    ages = 100 if age < min_age else 30 if age < 25 else 0
    ws = round(cs * 0.4 + tx * 0.3 + ks * 0.2 + ages * 0.1)
    rating = next((n for n, lo, hi in (("Low", 0, 35), ("Medium", 36, 60), ("High", 61, 80), ("Critical", 81, 100)) if lo <= ws <= hi), "Low")
    if sanctioned:
        decision = f"BLOCKED: Sanctioned country ({country})"
    elif not verified:
        decision = "BLOCKED: KYC not verified"
    elif age < min_age:
        decision = f"BLOCKED: Underage (age {age}, minimum {min_age})"
    elif amount > tx_limit:
        decision = f"BLOCKED: Transaction limit crossed (£{amount:,.0f} > £{tx_limit:,})"
    else:
        decision = "APPROVED"
    return cs, tx, ks, ages, ws, rating, decision


def test_random_clients_match_plain_python(spark):
    rng = random.Random(7)
    countries = list(B.SAMPLE_SANCTIONED + B.SAMPLE_HIGH_RISK) + ["India", "Japan", "iran", "Atlantis"]
    rows, expected = [], {}
    for i in range(600):
        age = rng.randint(-2, 90)
        amount = rng.choice([rng.randint(-20_000, 300_000), rng.randint(0, 400) * 500, rng.randint(0, 200) * 250 + 0.5])
        country = rng.choice(countries)
        verified = rng.random() < 0.8
        name = f"client {i}"
        rows.append((name, str(age), country, "yes" if verified else "no", repr(float(amount)), "1"))
        expected[name] = _expected(name, age, country, verified, float(amount))
    clients = normalize_clients(client_lines(B.client_lines(spark, rows)))
    out = screening.run_screening(clients, watchlist_load(B.sample_watchlists(spark)))
    got = {
        r["name"]: (r["country_score"], r["tx_score"], r["kyc_score"], r["age_score"], r["weighted_score"], r["rag_rating"], r["decision"])
        for r in out.collect()
    }
    assert got == expected
    assert not any(math.isnan(v[4]) for v in got.values())


def test_limit_sensitivity_matches_screening_at_each_limit(spark, inputs):
    """Brute force: re-screen at several limits and count, against the histogram answer."""
    flagged = with_sanction_flag(screenable(inputs.clients), country_lookup(inputs.entries))
    table = {r["tx_limit"]: r for r in summaries.limit_sensitivity(spark, flagged).collect()}
    for limit in (1_000, 7_000, 25_000, 50_000, 123_000, 200_000):
        screened = screening.run_screening(inputs.clients, inputs.entries, tx_limit=limit)
        counts = screened.groupBy().agg(
            F.count_if(F.col("status") == "APPROVED").alias("approved"),
            F.count_if(F.col("status") == "BLOCKED").alias("blocked"),
            F.count_if(F.col("decision").startswith("BLOCKED: Transaction limit crossed")).alias("by_limit"),
        ).collect()[0]
        row = table[limit]
        assert (row["approved"], row["blocked"], row["blocked_by_limit"]) == (
            counts["approved"], counts["blocked"], counts["by_limit"]
        ), limit
