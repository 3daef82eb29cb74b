"""Small tables built inside tests.

The clients, uploads, watchlists and audit records here are made up for the
tests; none is real data.
"""

from __future__ import annotations

import datetime as dt

from riskscreen import schemas

SAMPLE_SANCTIONED = ("North Korea", "Iran", "Syria", "Russia", "Belarus", "Cuba", "Myanmar", "Venezuela")
SAMPLE_HIGH_RISK = ("Afghanistan", "Pakistan", "Nigeria", "South Sudan")

# Made-up clients on the edges of the rules (limit 50,000, minimum age 18): name, age, country, is_verified, amount,
# declared risk.
SAMPLE_CLIENTS = [
    ("Ada Lindqvist", "18", "Norway", "yes", "50000", "1"),  # at the minimum age and at the limit
    ("Tomas Reyes", "25", "Portugal", "yes", "50001", "2"),  # just over the limit
    ("Noor Haddad", "24", "Iran", "yes", "0", "1"),  # sanctioned, and nothing else
    ("Ife Okoro", "40", "Nigeria", "yes", "40000", "3"),  # high-risk country, at the floor of Medium
    ("Bram de Wit", "17", "Netherlands", "yes", "2000", "1"),  # just under age
    ("Lena Vogt", "52", "Germany", "no", "10000", "2"),  # not verified, and nothing else
    ("Rosa Blanco", "33", "Cuba", "no", "70000", "4"),  # three rules at once, at the floor of Critical
]

T0 = dt.datetime(2026, 6, 30, 23, 0, 0)


def client_lines(spark, rows, upload_id: int = 1, notes=None, first_row_id: int = 1):
    """Raw client lines (all text) from (name, age, country, is_verified, amount, risk) tuples."""
    data = []
    for i, r in enumerate(rows):
        note = notes[i] if notes else None
        data.append((first_row_id + i, upload_id, i + 2, *r, note, T0))
    return spark.createDataFrame(data, schemas.CLIENT_ROWS)


def watchlists(spark, docs):
    """Watchlist versions from (id, sanctioned names, high-risk names, published_at) tuples.

    A names value of None makes that array null.
    """
    rows = []
    for wid, sanctioned, high_risk, published in docs:
        s = None if sanctioned is None else [(c, "List A", "Critical") for c in sanctioned]
        h = None if high_risk is None else [(c, "Strategic deficiencies") for c in high_risk]
        rows.append((wid, s, h, ("1.0", "2026-04", ["List A", "List B"]), published))
    return spark.createDataFrame(rows, schemas.WATCHLISTS)


def sample_watchlists(spark):
    return watchlists(spark, [(1, SAMPLE_SANCTIONED, SAMPLE_HIGH_RISK, T0)])


def uploads(spark, rows):
    """Uploads from (upload_id, file_name, session_id, analyst, uploaded_at, tx_limit, min_age, header)."""
    return spark.createDataFrame(rows, schemas.UPLOADS)


FULL_HEADER = ["name", "age", "country", "is_verified", "transaction_amount", "risk_score"]
