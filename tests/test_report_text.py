"""Report text against Python's own formatting, on random made-up run records."""

from __future__ import annotations

import datetime as dt
import random

from riskscreen.operators import reports

SCHEMA = (
    "upload_id long, session_id string, timestamp timestamp_ntz, analyst string, file_screened string, "
    "total_clients long, approved long, blocked long, high_critical long, block_rate_pct double, "
    "tx_limit long, min_age long"
)


def test_report_summary_text_matches_python_formatting(spark):
    rng = random.Random(17)
    records = []
    for i in range(300):
        ts = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randint(0, 400 * 86400))
        total = rng.choice([0, rng.randint(1, 5000)])
        blocked = rng.randint(0, total)
        rate = 0.0 if total == 0 else round(blocked / total * 1000) / 10
        records.append((i, "s", ts, "Ann", f"f{i}.csv", total, total - blocked, blocked, 0, rate,
                        rng.randrange(1000, 200001, 1000), rng.randint(16, 21)))
    df = spark.createDataFrame(records, SCHEMA)
    got = {(r["upload_id"], r["metric"]): r["value"] for r in reports.report_summary(df).collect()}
    for i, _, ts, _, _, total, _, blocked, _, rate, limit, min_age in records:
        assert got[(i, "Generated")] == ts.strftime("%d %B %Y at %H:%M")
        assert got[(i, "Block rate")] == ("0%" if total == 0 else f"{rate:.1f}%")
        assert got[(i, "Transaction limit")] == f"£{limit:,}"
        assert got[(i, "Blocked")] == str(blocked) and got[(i, "Minimum age")] == str(min_age)


def test_results_amount_text_matches_python_formatting(spark):
    rng = random.Random(5)
    amounts = [rng.choice([rng.uniform(-20000, 2_000_000), rng.randint(0, 4000) * 250 + 0.5, float(rng.randint(0, 10**7))])
               for _ in range(500)]
    rows = [(i, i, "n", "c", a, 1, "Low", "APPROVED") for i, a in enumerate(amounts)]
    df = spark.createDataFrame(
        rows, "upload_id long, row_id long, name string, country string, transaction_amount double, "
              "weighted_score long, rag_rating string, decision string",
    )
    got = {r["row_id"]: r["transaction"] for r in reports.report_results(df).collect()}
    assert all(got[i] == f"£{a:,.0f}" for i, a in enumerate(amounts))


def test_explanations_match_python_formatting(spark):
    from riskscreen.operators.screening import explain_score

    rng = random.Random(8)
    rows = []
    for i in range(400):
        scores = [rng.choice([0, 60, 100]), rng.randint(-50, 100), rng.choice([0, 100]), rng.choice([0, 30, 100])]
        rows.append((i, rng.choice(["Ann", None, "Ström & Co"]), rng.choice(["Standard jurisdiction", "Sanctioned jurisdiction"]),
                     rng.uniform(-20000, 300000), rng.random() < 0.5, rng.randint(-1, 90), *scores, rng.randint(-20, 100)))
    df = spark.createDataFrame(
        rows,
        "row_id long, name string, country_note string, transaction_amount double, is_verified boolean, age long, "
        "country_score long, tx_score long, kyc_score long, age_score long, weighted_score long",
    )
    got = {r["row_id"]: r["explanation"] for r in explain_score(df).collect()}
    for i, name, note, amount, verified, age, cs, tx, ks, ags, ws in rows:
        expected = "\n".join([
            f"Why {name or ''} scored {ws}/100:",
            f"- Country risk — {note} → raw score {cs}/100 → {cs * 4 / 10:.1f} points (40% weight)",
            f"- Transaction risk — £{amount:,.0f} vs £50,000 limit → raw score {tx}/100 → {tx * 3 / 10:.1f} points (30% weight)",
            f"- KYC risk — {'Verified' if verified else 'Not verified'} → raw score {ks}/100 → {ks * 2 / 10:.1f} points (20% weight)",
            f"- Age risk — Age {age} → raw score {ags}/100 → {ags / 10:.1f} points (10% weight)",
        ])
        assert got[i] == expected, i
